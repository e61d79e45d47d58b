import math
import os
import random

import pytest
import sentencepiece

from playmart.llm import queries, token_counts
from playmart.llm.token_counts import count_tokens, read_piece_scores
from tests.compare import assert_same_rows
from tests.llm.rows import physical_plan, table, with_conflicting_columns

# Use whole-number scores so that different segmentations tie exactly.
PIECE_SCORES = {
    "▁": -2.0,
    "a": -2.0,
    "b": -3.0,
    "ab": -5.0,
    "▁a": -3.0,
    "bab": -4.0,
    "aaaa": -8.0,
    "aéb": -6.0,
}
UNKNOWN_BYTE_SCORE = -18.0


def score_segmentations(word):
    """Yield the score and negated token count for every segmentation of the word."""
    if not word:
        yield 0.0, 0
        return
    prefixes = [
        (len(piece), score, 1)
        for piece, score in PIECE_SCORES.items()
        if word.startswith(piece)
    ]
    if word[0] not in PIECE_SCORES:
        prefixes.append(
            (1, UNKNOWN_BYTE_SCORE * len(word[0].encode()), len(word[0].encode()))
        )
    for length, score, num_tokens in prefixes:
        yield from (
            (score + suffix_score, negated_count - num_tokens)
            for suffix_score, negated_count in score_segmentations(word[length:])
        )


def test_counts_match_optimal_segmentation_across_trie_resets(spark, monkeypatch):
    rng = random.Random(7)
    docs = [
        (n, "".join(rng.choices("aaabb é\n😀", k=rng.randrange(1, 25))))
        for n in range(400)
    ]
    monkeypatch.setattr(token_counts, "_MOST_NODES", 100)
    expected = []
    for doc_id, text in docs:
        scores, negated_counts = zip(
            *(max(score_segmentations("▁" + word)) for word in text.split(" "))
        )
        expected.append((doc_id, text, len(scores), -sum(negated_counts), sum(scores)))
    counts_df = count_tokens(table(spark, docs), PIECE_SCORES)
    assert_same_rows(counts_df.collect(), expected)
    assert "Exchange" not in physical_plan(counts_df)


def test_handles_edge_cases_and_very_long_texts(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, " "),
        (None, " "),
        (3, "a" * 200_001),
        (4, "a " * 5_000_000 + "a"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, docs, files=1)), PIECE_SCORES
    )
    expected = [(1, 0), (2, 0), (None, 2), (None, 2), (3, 50_001), (4, 5_000_001)]
    assert_same_rows(counts_df.select("doc_id", "n_tokens").collect(), expected)
    assert counts_df.select("counts").first() == ("my counts",)


def test_empty_table_and_null_text(spark):
    assert not count_tokens(table(spark, []), PIECE_SCORES).collect()
    assert count_tokens(table(spark, [(1, None)]), {}).collect() == [
        (1, None, 0, 0, 0.0)
    ]


def test_query_approximates_sentencepiece_token_count(spark, small_data):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    assert sum(map(math.exp, read_piece_scores(path).values())) == pytest.approx(1)
    texts = [
        row.text for row in queries.read_table(spark, small_data, "documents").collect()
    ]
    expected = sum(
        map(
            len,
            sentencepiece.SentencePieceProcessor(model_file=path).encode(
                texts, num_threads=1
            ),
        )
    )
    actual = sum(
        row.n_tokens
        for row in queries.document_token_counts(spark, small_data).collect()
    )
    assert actual == pytest.approx(expected, rel=0.05)
