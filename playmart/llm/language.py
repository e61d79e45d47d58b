"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text per partition and sums the counts in one shuffle. Scoring
broadcasts the log-probability matrix, whose size depends only on the number of languages, and needs no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct

from playmart.llm.arrays import iter_text_slices
from playmart.llm.columns import packed, sanitize_text, unpack_with_results

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_SIZE = 3
_BUCKET_BITS = 17
# Bucket 0 is reserved for positions where no n-gram starts, and has zero weight.
_NUM_BUCKETS = 2**_BUCKET_BITS + 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARACTERS = 32_768
_SPACE = ord(" ")
# Unicode has no letters beyond its first four planes.
_CODE_POINTS = 0x40000


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods[bucket, language]`` is zero for buckets not seen in training."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(
    docs: DataFrame,
    smoothing: float = 0.1,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train on the full text of every row that has a label and at least one letter. Rows are not deduplicated.

    Without such rows, the model has no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    examples = docs.select(
        col(label_column).cast("string").alias("label"),
        sanitize_text(text_column).alias("text"),
    )
    examples = examples.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    counts_by_label = dict(
        sorted(examples.groupBy("label").count().take(MAX_LANGUAGES + 1))
    )
    if len(counts_by_label) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {label_column} holds more than {MAX_LANGUAGES} languages."
        )
    languages = tuple(counts_by_label)
    folding_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_case_folding_table()
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat_counts = np.zeros(len(languages) * _NUM_BUCKETS, np.int64)
        for batch in batches:
            label_offsets = (
                pc.index_in(batch["label"], pa.array(languages, pa.string())).to_numpy()
                * _NUM_BUCKETS
            )
            for rows, bounds, buckets in _iter_ngram_chunks(
                batch["text"], folding_broadcast.value
            ):
                np.add.at(
                    flat_counts,
                    (buckets + np.repeat(label_offsets[rows], np.diff(bounds))).ravel(),
                    1,
                )
        nonzero_indexes = np.flatnonzero(flat_counts)
        yield pa.record_batch(
            {"cell": nonzero_indexes, "grams": flat_counts[nonzero_indexes]}
        )

    totals = (
        examples.mapInArrow(count_ngrams, "cell long, grams long")
        .groupBy("cell")
        .agg(F.sum("grams"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    counts[:, 0] = 0
    seen_buckets = counts.any(axis=0)
    smoothed_counts = counts[:, seen_buckets] + smoothing
    log_likelihoods = np.zeros((_NUM_BUCKETS, len(languages)), np.float32)
    log_likelihoods[seen_buckets] = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    ).T
    doc_counts = np.array(list(counts_by_label.values()), float)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_likelihoods
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, scoring each row independently on its full text.

    The score is the language's posterior probability times the fraction of the text's n-grams seen in training, so
    an unknown script scores near 0. A text that is null or has no letters gets ``und`` with score 0, as does every
    text if the model has no languages. Ties go to the language that sorts first. Duplicate rows are each scored,
    other columns pass through, and empty input returns no rows.
    """
    scored_docs = packed(
        docs, verdict=_predict_language(docs.sparkSession, model, text_column)
    )
    return unpack_with_results(
        scored_docs, lang_pred=col("verdict.language"), score=col("verdict.score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that ``identify_languages`` assigns to ``languages`` with at least ``min_score``.

    All of the model's languages are allowed by default. If it has none, only texts without a letter are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text_column).rlike(r"\p{L}"))
    is_allowed = col("verdict.language").isin(
        list(model.languages if languages is None else languages)
    )
    scored_docs = packed(
        docs, verdict=_predict_language(docs.sparkSession, model, text_column)
    )
    return unpack_with_results(
        scored_docs.filter(is_allowed & (col("verdict.score") >= min_score))
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    # Two indicator columns let the same matrix product also count each text's known and total n-grams.
    indicators = [model.log_likelihoods.any(axis=1), np.arange(_NUM_BUCKETS) > 0]
    model_broadcast = spark.sparkContext.broadcast(
        (
            np.column_stack([model.log_likelihoods, *indicators]),
            _build_case_folding_table(),
        )
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors

    def predict(texts: pa.Array) -> pa.Array:
        weights, folding_table = model_broadcast.value
        sums = np.zeros((len(texts), weights.shape[1]))
        for rows, bounds, buckets in _iter_ngram_chunks(texts, folding_table):
            sums[rows] += np.add.reduceat(
                weights.take(buckets, axis=0).sum(axis=0), bounds[:-1], dtype=float
            )
        log_joint = sums[:, :-2] + log_priors
        known_ngrams = sums[:, -2]
        total_ngrams = sums[:, -1]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        language = labels.take(
            np.where(has_letter, log_joint.argmax(axis=1), len(labels) - 1)
        )
        score = np.where(
            has_letter, posterior * known_ngrams / np.maximum(total_ngrams, 1), 0.0
        )
        return pa.StructArray.from_arrays([language, score], ["language", "score"])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice when filtering on the prediction.
    return arrow_udf(predict, "language string, score double").asNondeterministic()(
        sanitize_text(text_column)
    )


def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lowercase and everything else to a space."""
    characters = map(chr, range(_CODE_POINTS))
    folded = (
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in characters
    )
    return np.fromiter(map(ord, folded), np.uint32)


def _iter_ngram_chunks(
    texts: pa.Array, folding_table: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Iterate over the texts' sparse n-gram matrix in chunks of bounded size. A long text may span several chunks.

    Yields the rows in the chunk, their boundary offsets, and ``buckets[n - 1, position]``.
    """
    row_offset = 0
    for text_slice in iter_text_slices(texts):
        padded = [f" {text} " for text in text_slice.to_pylist()]
        stream = "".join(padded)
        end_offsets = np.cumsum([len(text) for text in padded])
        for start in range(0, len(stream), _CHUNK_CHARACTERS):
            size = min(_CHUNK_CHARACTERS, len(stream) - start)
            first_row, last_row = np.searchsorted(
                end_offsets, [start, start + size - 1], side="right"
            )
            read_size = size + _MAX_NGRAM_SIZE - 1
            code_points = np.frombuffer(
                stream[start : start + read_size].ljust(read_size).encode("utf-32-le"),
                "<u4",
            )
            bounds = np.concatenate(
                [[0], end_offsets[first_row:last_row] - start, [size]]
            )
            yield slice(
                row_offset + first_row, row_offset + last_row + 1
            ), bounds, _hash_ngrams(folding_table.take(code_points, mode="clip"), size)
        row_offset += len(text_slice)


def _hash_ngrams(code_points: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-grams that start at each position, skipping single spaces and n-grams with consecutive spaces."""
    is_letter = code_points != _SPACE
    buckets = np.empty((_MAX_NGRAM_SIZE, size), np.intp)
    hashes = np.zeros(size, np.uint32)
    is_valid = np.ones(size, bool)
    for offset in range(_MAX_NGRAM_SIZE):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[offset : offset + size]
        ) * _HASH_MULTIPLIER
        if offset:
            is_valid &= (
                is_letter[offset - 1 : offset - 1 + size]
                | is_letter[offset : offset + size]
            )
        buckets[offset] = ((hashes >> (32 - _BUCKET_BITS)) + 1) * (
            is_valid if offset else is_letter[:size]
        )
    return buckets
