"""Equi-joins, aggregations and set differences that handle key skew on the large side."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from playmart.operators.layout import (
    estimate_size_bytes,
    get_shuffle_partitions,
    estimate_parallelism,
)
from playmart.scratch import materialize

# Sampling is only used to detect hot keys. Every row is joined either way.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
# A hot key's salt buckets hash to arbitrary tasks, so use several per task to balance the load.
_SPLITS_PER_TASK = 4
# Memory footprint of one 8-byte hash in a broadcast hash table.
_BYTES_PER_HASH = 40
# Target number of rows for one task to aggregate in memory.
ROWS_PER_GROUPING = 300_000


def fits_broadcast(rows: DataFrame, fan_out: int = 1) -> bool:
    """Whether the rows' estimated size, times ``fan_out``, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) * fan_out <= _get_broadcast_threshold(rows)


class SkewedKeys:
    """Skew handling for the join keys of a large table. Hot keys are detected lazily and cached across joins.

    Args:
        fan_out: The factor by which an ``explode`` multiplied ``rows``, which Spark's size estimate ignores.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], fan_out: int = 1):
        self._rows = rows
        self._keys = list(keys)
        self._fan_out = fan_out

    def join(self, large: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``large``, which shares this table's key distribution, to ``other`` (inner, left, semi or anti).

        ``other`` is broadcast if it is small enough. Otherwise each hot key is salted in proportion to its
        share of the rows, and only that key's rows in ``other`` are replicated to each salt bucket.
        """
        if fits_broadcast(other):
            return large.join(broadcast(other), self._keys, how)
        if self._hot is None:
            return large.join(other, self._keys, how)
        num_salts = coalesce("_ways", lit(1))
        # Salt by partition ID: it is stable on recomputation and can separate even exact duplicates.
        salted = self._with_ways(large).withColumn(
            "_salt", pmod(spark_partition_id(), num_salts)
        )
        replicated = self._with_ways(other).withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        if self._fan_out > 1:
            # Force a sort-merge join, or Spark might broadcast the large side based on its pre-explode size.
            replicated = replicated.hint("merge")
        return (
            salted.drop("_ways")
            .join(replicated.drop("_ways"), [*self._keys, "_salt"], how)
            .drop("_salt")
        )

    def split(self) -> tuple[DataFrame, DataFrame | None, int]:
        """Return the non-skewed rows, the hot-key rows (or None) and the exact total row count, using one pass."""
        key_hash = xxhash64(*self._keys)
        num_splits = _SPLITS_PER_TASK * get_shuffle_partitions(self._rows.sparkSession)
        # Unsampled rows have a null key, as does the rollup's grand total, which is the largest count.
        counts = (
            self._rows.select(
                when(rand(seed=0) < _SAMPLE_FRACTION, key_hash).alias("key")
            )
            .rollup("key")
            .count()
        )
        frequent = counts.filter(
            col("key").isNull() | (col("count") >= _MIN_SAMPLED_ROWS)
        )
        top_counts = frequent.orderBy(desc("count")).take(num_splits + 2)
        total = max((count for _, count in top_counts), default=0)
        hot_hashes = [
            value
            for value, count in top_counts
            if value is not None and count * num_splits > total * _SAMPLE_FRACTION
        ]
        if not hot_hashes:
            return self._rows, None, total
        return (
            self._rows.filter(~key_hash.isin(hot_hashes)),
            self._rows.filter(key_hash.isin(hot_hashes)),
            total,
        )

    @cached_property
    def _hot(self) -> DataFrame | None:
        """Keys that need multiple salt buckets. Their shares sum to at most 1, so they are few enough to broadcast."""
        if fits_broadcast(self._rows, self._fan_out):
            return None
        sample = self._rows.select(xxhash64(*self._keys).alias("_key")).sample(
            _SAMPLE_FRACTION, seed=0
        )
        counts = sample.groupBy("_key").count()
        share = col("count") / counts.agg(F.sum("count")).scalar()
        num_salts = ceil(
            share * _SPLITS_PER_TASK * get_shuffle_partitions(sample.sparkSession)
        ).cast("int")
        frequent = counts.filter(col("count") >= _MIN_SAMPLED_ROWS).select(
            "_key", num_salts.alias("_ways")
        )
        return materialize(frequent.filter(col("_ways") > 1))

    def _with_ways(self, rows: DataFrame) -> DataFrame:
        hashed = rows.withColumn("_key", xxhash64(*self._keys))
        return hashed.join(broadcast(self._hot), "_key", "left").drop("_key")


def skew_join(
    large: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``large.join(other, keys, how)``, but distribute each hot key of ``large`` across tasks.

    The join keys must have the same types on both sides.
    """
    return SkewedKeys(large, keys).join(large, other, how)


def spread_grouping(
    rows: DataFrame, together: Sequence[str], group: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``group``, a high-cardinality aggregation whose grouping keys include ``together``, to ``rows``.

    When most groups have one row, map-side aggregation saves nothing but buffers or spills a whole file split. Rows
    are instead repartitioned first, based on the row count, and only hot keys are aggregated before the shuffle.
    Rows with equal ``together`` values are colocated, so the more other values they share, the better they compress.
    """
    if fits_broadcast(rows):
        return group(rows)
    non_skewed_rows, hot_rows, num_rows = SkewedKeys(rows, together).split()
    num_partitions = max(num_rows // ROWS_PER_GROUPING + 1, estimate_parallelism(rows))
    grouped = group(non_skewed_rows.repartition(num_partitions, *together))
    return grouped if hot_rows is None else grouped.unionByName(group(hot_rows))


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, together: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing``, using null-safe equality.

    If the incoming row hashes are small enough to broadcast, they prefilter the existing rows during the
    scan, which avoids shuffling the full history. The final comparison always uses whole rows.

    Args:
        together: For wide rows, the columns that ``spread_grouping`` repartitions by. Existing rows are then
            prefiltered however many rows are incoming, at the cost of shuffling both sides' hashes.
    """
    columns = incoming.columns
    existing = existing.select(*columns)
    hashes = incoming.select(xxhash64(*columns).alias("_hash")).distinct()
    # The estimate is based on compressed sizes, so it only serves to skip the count for clearly oversized input.
    if fits_broadcast(
        hashes
    ) and incoming.count() * _BYTES_PER_HASH <= _get_broadcast_threshold(hashes):
        existing = existing.join(
            broadcast(hashes), xxhash64(*columns) == col("_hash"), "left_semi"
        )
    elif together:
        existing = _prefilter_by_hash(existing, incoming)
    combined = incoming.withColumn("_stored", lit(False)).unionByName(
        existing.withColumn("_stored", lit(True))
    )

    def keep_new_rows(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*columns)
            .agg(F.max("_stored").alias("_stored"))
            .filter(~col("_stored"))
            .drop("_stored")
        )

    return (
        spread_grouping(combined, together, keep_new_rows)
        if together
        else keep_new_rows(combined)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _prefilter_by_hash(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return every existing row that matches an incoming row, plus some false positives.

    Hashes found on both sides are set in a bitmap (a single-hash Bloom filter) capped at the broadcast threshold.
    The false positive rate grows with the number of shared hashes.
    """
    num_words = _get_broadcast_threshold(existing) // _BYTES_PER_HASH
    if num_words <= 0 or fits_broadcast(existing):
        return existing
    row_hash = xxhash64(*existing.columns).alias("_hash")
    word_index = pmod("_hash", lit(num_words))
    bit_mask = expr("shiftleft(1L, int(shiftrightunsigned(_hash, 58)))")
    # Force a sort-merge join, or Spark might broadcast all hashes based on its estimate for one compressed column.
    shared_hashes = existing.select(row_hash).join(
        incoming.select(row_hash).distinct().hint("merge"), "_hash", "left_semi"
    )
    bitmap = materialize(
        shared_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return (
        existing.select("*", row_hash)
        .join(broadcast(bitmap), is_bit_set, "left_semi")
        .drop("_hash")
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
