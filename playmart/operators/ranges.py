"""Range-partition rows by time using precomputed boundaries.

``repartitionByRange`` evaluates its entire input an extra time to sample it, and does not guarantee partition sizes.
Here the boundaries come from a scan of only the timestamps, and the full rows are computed and shuffled once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from playmart.functions.timeparts import epoch_seconds, truncated_div
from playmart.operators.ordered import SlicedWindow
from playmart.scratch import materialize

# Each range is sorted by a single task, where this many fact rows take about 300 MB.
ROWS_PER_SORT = 1_000_000
# Number of salt buckets used to split a skewed second across several ranges.
_SALT_BUCKETS = 2**20
# A boundary's rank error is at most 1 / _PRECISION of the rows in a range.
_PRECISION = 50


def repartition_by_time_range(
    df: DataFrame, epoch_second: Column, proxy_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Range-partition ``df`` by ``epoch_second``, using quantiles from the cheaper-to-compute ``proxy_df``.

    A second with enough rows to fill several partitions is spread across them, salted by input partition id.
    """
    probabilities = [i / num_partitions for i in range(1, num_partitions)]
    quantiles = (
        probabilities
        and proxy_df.agg(
            percentile_approx(epoch_second, probabilities, _PRECISION * num_partitions)
        ).first()[0]
    )
    quantile_counts = Counter(quantiles or [])
    boundaries = [
        second * _SALT_BUCKETS + i * _SALT_BUCKETS // count
        for second, count in quantile_counts.items()
        for i in range(count)
    ]
    salt = pmod(xxhash64(spark_partition_id()), lit(_SALT_BUCKETS))
    return _partition_by_boundaries(df, epoch_second * _SALT_BUCKETS + salt, boundaries)


def disjoint_time_ranges(
    df: DataFrame, ts_col: str, rows_per_range: int, min_ranges: int = 1
) -> DataFrame:
    """Range-partition ``df`` by ``ts_col`` using exact counts, never splitting a second. Reads ``df`` twice.

    A partition exceeds ``rows_per_range`` by less than the row count of its last second. Regardless of skew, there
    are at least ``min_ranges`` partitions, given that many distinct seconds. Enforcing this minimum adds fewer than
    ``min_ranges`` partitions.
    """
    second_counts = materialize(
        df.groupBy(epoch_seconds(ts_col).alias("second")).agg(
            F.count("*").alias("rows")
        )
    )
    window = SlicedWindow([], ["second"], shiftright("second", 16))
    cumulative = window.with_running_sums(
        second_counts, rows_so_far=col("rows"), rank=lit(1)
    )
    is_size_boundary = _crosses_multiple(
        col("rows_so_far"), col("rows"), rows_per_range
    )
    is_rank_boundary = _crosses_multiple(
        col("rank") * min_ranges, lit(min_ranges), max(second_counts.count(), 1)
    )
    candidates = sorted(
        cumulative.filter(is_size_boundary | is_rank_boundary)
        .select(col("second") + 1, is_size_boundary)
        .collect()
    )[:-1]
    size_boundaries = [boundary for boundary, is_full in candidates if is_full]
    boundaries = (
        size_boundaries
        if len(size_boundaries) >= min_ranges - 1
        else [boundary for boundary, _ in candidates]
    )
    return _partition_by_boundaries(df, epoch_seconds(ts_col), boundaries)


def _crosses_multiple(total: Column, increment: Column, interval: int) -> Column:
    """Check whether the latest ``increment`` took the running ``total`` to or past a new multiple of ``interval``."""
    return truncated_div(total, interval) > truncated_div(total - increment, interval)


def _partition_by_boundaries(
    df: DataFrame, value: Column, boundaries: Sequence[int]
) -> DataFrame:
    """Assign rows with ``n`` boundaries at or below ``value`` to partition ``n``, using an unrolled binary search."""
    boundary_array = split(lit(",".join(map(str, boundaries))), ",").cast(
        "array<bigint>"
    )
    assigned = df.withColumns({"_value": value, "_range": lit(0)})
    for power in reversed(range(len(boundaries).bit_length())):
        candidate_id = col("_range") + 2**power
        reaches_boundary = get(boundary_array, candidate_id - 1) <= col("_value")
        assigned = assigned.withColumn(
            "_range", when(reaches_boundary, candidate_id).otherwise(col("_range"))
        )
    return (
        assigned.drop("_value")
        .repartitionById(len(boundaries) + 1, "_range")
        .drop("_range")
    )
