"""Count the tokens a unigram tokenizer would produce for each text, without materializing them.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts its distinct
pre-tokens into a trie, runs the forward step of the Viterbi algorithm once per node, and reads each pre-token's
count from its terminal node. Nothing is shuffled, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from playmart.llm.arrays import iter_text_slices
from playmart.llm.columns import packed, sanitize_text, unpack_with_results

# The SentencePiece marker for the space before a word.
WORD_START = "▁"
# Log-probability penalty for each byte of an unknown character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0
# The trie is reset once it exceeds this many nodes, which bounds task memory without affecting counts.
_MOST_NODES = 600_000
# Longer prefixes are rarely shared, so their nodes are computed but not linked into the trie.
_MAX_TRIE_DEPTH = 256
_CODE_POINT_BITS = 21
_COUNT_FIELDS = ("n_pretokens", "n_tokens", "log_probability")


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Read the log-probability of each non-special piece from a SentencePiece model file.

    A unigram model stores these as its scores. A BPE model stores ranks instead, which are converted to
    probabilities using Zipf's law, so the resulting counts only approximate those of the actual BPE merges.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], text_column: str = "text"
) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and ``log_probability`` to every row, replacing columns of those names.

    The full text is split on every space, and each pre-token, even an empty one, is prefixed with ``WORD_START``.
    The most probable segmentation is used, with ties broken by fewest tokens. An out-of-vocabulary character can
    fall back to one token per UTF-8 byte. Null or empty text has no tokens. Duplicate rows each get their counts,
    other columns pass through, and empty input produces empty output.
    """
    unknown_score = min(piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY
    # Include suffixes that are not pieces themselves, so the search for longer pieces can stop at the first miss.
    suffix_scores = {
        piece[start:]: -math.inf
        for piece in piece_scores
        for start in range(len(piece))
    } | dict(piece_scores)
    vocabulary = docs.sparkSession.sparkContext.broadcast(suffix_scores)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = _ScoredTrie(vocabulary.value, unknown_score)
        for texts in batches:
            yield from (
                _count_text_tokens(text_slice, trie)
                for text_slice in iter_text_slices(texts, megabytes=8)
            )

    count_udf = arrow_udf(
        count_batch_tokens, "n_pretokens long, n_tokens long, log_probability double"
    )
    packed_docs = packed(docs, counts=count_udf(sanitize_text(text_column)))
    return unpack_with_results(
        packed_docs, **{name: col("counts")[name] for name in _COUNT_FIELDS}
    )


class _ScoredTrie:
    """A trie of pre-token prefixes that stores the score and token count of each prefix's best segmentation."""

    def __init__(self, suffix_scores: Mapping[str, float], unknown_score: float):
        self._endings = suffix_scores
        self._unknown_score = unknown_score
        self._clear()

    def insert(self, pretoken: str) -> tuple[int, float]:
        """Insert a pre-token and return its token count and score. Only new nodes are computed."""
        if len(self._counts) > _MOST_NODES:
            self._clear()
        children, node, path = self._children, 0, [0]
        for code_point in map(ord, pretoken):
            edge = node << _CODE_POINT_BITS | code_point
            node = children.get(edge)
            if node is None:
                node = self._new_node(pretoken, path)
                if len(path) <= _MAX_TRIE_DEPTH:
                    children[edge] = node
            path.append(node)
        return self._counts[node], self._scores[node]

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def _new_node(self, pretoken: str, path: list[int]) -> int:
        """Add a node with one Viterbi forward step, scoring each piece ending here from the ancestor it starts at."""
        scores = self._scores
        counts = self._counts
        get_score = self._endings.get
        end = len(path)
        best_score, best_count = -math.inf, 0
        if get_score(pretoken[end - 1], best_score) == best_score:
            num_bytes = len(pretoken[end - 1].encode())
            best_score = scores[path[-1]] + num_bytes * self._unknown_score
            best_count = counts[path[-1]] + num_bytes
        for start in range(end - 1, -1, -1):
            score = get_score(pretoken[start:end])
            if score is None:
                break
            score += scores[path[start]]
            if (
                score > best_score
                or score == best_score
                and counts[path[start]] < best_count
            ):
                best_score = score
                best_count = counts[path[start]] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(counts) - 1


def _count_text_tokens(texts: pa.Array, trie: _ScoredTrie) -> pa.StructArray:
    non_empty = np.flatnonzero(pc.binary_length(texts))
    word_lists = pc.split_pattern(texts.take(non_empty), " ")
    encoded = word_lists.flatten().dictionary_encode()
    text_indices = np.repeat(non_empty, word_lists.value_lengths())
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    stats = np.fromiter(
        (trie.insert(WORD_START + word) for word in distinct_words),
        (float, 2),
        len(distinct_words),
    )
    token_counts, scores = (
        np.bincount(text_indices, column[encoded.indices.to_numpy()], len(texts))
        for column in stats.T
    )
    pretoken_counts = np.bincount(text_indices, minlength=len(texts))
    return pa.StructArray.from_arrays(
        [pretoken_counts, token_counts.astype(np.int64), scores.astype(float)],
        _COUNT_FIELDS,
    )
