"""Detect benchmark passages in documents by winnowing, using only built-in Spark expressions.

Both sides hash their k-grams and keep the minimum hash of each sliding window (Schleimer, Wilkerson and Aiken,
"Winnowing: Local Algorithms for Document Fingerprinting", 2003). A shared span that covers a whole window has
the same minimum hash on both sides, so joining the fingerprints finds every such span. Each match is then extended
word by word, which also discards hash collisions.

The corpus is scanned once and never shuffled: only fingerprints that pass a Bloom filter built from the benchmark
reach the join, each with a few words of context.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    flatten,
    get,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from playmart.llm.columns import (
    ascii_lower,
    document_key,
    packed,
    sanitize_text,
    unpack_with_results,
)
from playmart.llm.sieve import with_bloom_filter
from playmart.operators.joins import skew_join
from playmart.scratch import materialize

# Applied after lowercasing: matches runs of a-z, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A fingerprint stores its position in the low bits, so ties between equal hashes go to the leftmost.
_POSITION_BITS = 30
_POSITION_MASK = 2**_POSITION_BITS - 1


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find passages that match ``window`` consecutive words of a benchmark item, or all words of a shorter item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z matched case-insensitively. A null or empty
    text has no words, and long texts are never truncated. Every document row produces a result row, even if its id
    is null or duplicated. Duplicate items count once, and an item with a null id matches words but is not listed.
    An empty benchmark matches nothing, and empty ``docs`` returns no rows. Other columns are ignored.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.

    Returns:
        The id, ``n_words``, ``n_hit`` (words inside matched passages), ``spans`` (the merged passages as word
        positions from ``start`` to ``end``, exclusive), ``item_ids`` (sorted) and ``text_hash``, the ``xxhash64``
        that distinguishes texts with the same id.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    items = (
        benchmark.select("item_id", _words("text").alias("words"))
        .filter(size("words") > 0)
        .distinct()
    )
    min_match_length = least(size("words"), lit(window))
    items = materialize(
        items.withColumns(
            {
                "needed": min_match_length,
                "guarantee": _guarantee_threshold(min_match_length, window),
            }
        )
    )
    thresholds = sorted(
        row.guarantee for row in items.select("guarantee").distinct().collect()
    ) or [window]

    item_fingerprints = _compute_fingerprints(
        items, thresholds, lambda threshold: col("guarantee") == threshold
    )
    item_fingerprints = materialize(
        item_fingerprints.select(
            "hash", "item_id", "needed", _context_words(window).alias("item_context")
        )
    )

    tokenized_docs = docs.select(
        document_key(docs, id_column, text_column).alias("key"),
        _words(text_column).alias("words"),
    )
    doc_fingerprints = with_bloom_filter(
        _compute_fingerprints(tokenized_docs, thresholds, lambda _: lit(True)),
        item_fingerprints,
        "hash",
    )
    context = when(col("passes"), _context_words(window)).alias("context")
    n_words = size("words").cast("long").alias("n_words")
    # Always keep each document's first row, so its word count is available without a second scan.
    doc_fingerprints = doc_fingerprints.filter(col("passes") | col("is_first"))
    doc_fingerprints = materialize(
        doc_fingerprints.select(
            "key", n_words, "is_first", "passes", "hash", "position", context
        )
    )

    passages = _merge_spans(
        _extend_matches(
            skew_join(doc_fingerprints.filter("passes"), item_fingerprints, ["hash"]),
            window,
        )
    )
    return skew_join(
        doc_fingerprints.filter("is_first").select("key", "n_words"),
        passages,
        ["key"],
        "left",
    ).select(
        col("key.id").alias(id_column),
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("key.text_hash").alias("text_hash"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows in which ``find_benchmark_passages`` finds a match, preserving all columns."""
    matched_docs = find_benchmark_passages(
        docs, benchmark, window, id_column, text_column
    ).filter(col("n_hit") > 0)
    contaminated_keys = materialize(
        matched_docs.select(struct(id_column, "text_hash").alias("key")).distinct()
    )
    packed_docs = packed(
        docs, key=struct(id_column, xxhash64(text_column).alias("text_hash"))
    )
    return unpack_with_results(packed_docs.join(contaminated_keys, "key", "left_anti"))


def _words(text_column: str) -> Column:
    return regexp_extract_all(
        ascii_lower(sanitize_text(text_column)), lit(_WORD_PATTERN), 0
    )


def _guarantee_threshold(min_match_length: Column, window: int) -> Column:
    """Return the match length that winnowing must detect for an item: ``window``, halved until it fits the item."""
    thresholds = [window >> shift for shift in range(window.bit_length())]
    return coalesce(
        *(when(min_match_length >= threshold, threshold) for threshold in thresholds)
    )


def _compute_fingerprints(
    texts: DataFrame, thresholds: Sequence[int], uses_threshold: Callable[[int], Column]
) -> DataFrame:
    """Return a row with ``hash`` and ``position`` per fingerprint of ``words``, or one with nulls if there are none."""
    ngram_sizes = {
        threshold: max((threshold + 1) // 2, min(threshold, 4))
        for threshold in thresholds
    }
    hashed = texts.withColumns(
        {
            f"hashes_{threshold}": _ngram_hashes(ngram_size, threshold)
            for threshold, ngram_size in ngram_sizes.items()
        }
    )
    fingerprint_arrays = [
        when(
            uses_threshold(threshold),
            _window_minima(col(f"hashes_{threshold}"), threshold - ngram_size + 1),
        ).otherwise(array())
        for threshold, ngram_size in ngram_sizes.items()
    ]
    winnowed = hashed.select(*texts.columns, concat(*fingerprint_arrays).alias("picks"))
    exploded = winnowed.select(
        *texts.columns, posexplode_outer("picks").alias("nth", "pick")
    )
    return exploded.select(
        *texts.columns,
        (coalesce("nth", lit(0)) == 0).alias("is_first"),
        shiftright("pick", _POSITION_BITS).alias("hash"),
        col("pick").bitwiseAND(_POSITION_MASK).cast("int").alias("position"),
    )


def _ngram_hashes(ngram_size: int, seed: int) -> Column:
    def hash_with_position(start: Column, words: list[Column]) -> Column:
        return xxhash64(lit(seed), *words).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    return _map_sliding_windows(col("words"), ngram_size, hash_with_position)


def _window_minima(hashes: Column, width: int) -> Column:
    return (
        hashes
        if width == 1
        else array_distinct(
            _map_sliding_windows(hashes, width, lambda _, values: least(*values))
        )
    )


def _map_sliding_windows(
    values: Column, width: int, combine: Callable[[Column, list[Column]], Column]
) -> Column:
    """Apply ``combine(start, elements)`` to each sliding window.

    Avoids ``slice``, which would copy the whole array on every call inside a lambda.
    """

    def combine_window(start: Column) -> Column:
        return combine(
            start,
            [
                get(values, start + offset if offset else start)
                for offset in range(width)
            ],
        )

    last_start = size(values) - width
    return when(
        last_start >= 0, transform(sequence(lit(0), last_start), combine_window)
    ).otherwise(array())


def _context_words(window: int) -> Column:
    """Return the words within ``window - 1`` of ``position``, padded with nulls beyond the ends of the text."""
    return array(
        *(
            get("words", col("position") + offset)
            for offset in range(1 - window, window)
        )
    )


def _extend_matches(candidates: DataFrame, window: int) -> DataFrame:
    """Extend each candidate in both directions while the words match, and keep those that reach the minimum length."""

    def count_leading_true(flags: Column) -> Column:
        return array_position(array_append(flags, False), False) - 1

    match_flags = zip_with(
        "context",
        "item_context",
        lambda doc_word, item_word: coalesce(doc_word == item_word, lit(False)),
    )
    start = col("position") - count_leading_true(
        reverse(F.slice(match_flags, 1, window - 1))
    )
    end = col("position") + count_leading_true(F.slice(match_flags, window, window))
    matches = candidates.select(
        "key", "item_id", "needed", start.alias("start"), end.alias("end")
    )
    return matches.filter(col("end") - col("start") >= col("needed"))


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans, returning one row per document.

    Duplicate rows produce identical matches, which are deduplicated before being shuffled to the same task.
    """
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.distinct().withColumn(
        "after_gap", col("start") > previous_max_end
    )
    spans = flagged.withColumn("span", count_if("after_gap").over(doc_window)).groupBy(
        "key", "span"
    )
    spans = spans.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        collect_set("item_id").alias("items"),
    )
    return spans.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("items")))).alias("item_ids"),
    )
