"""Ranking and order statistics that avoid shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, row_number, shiftright, struct

from playmart.functions.ordering import nulls_last
from playmart.functions.timeparts import truncated_div

_MEDIAN_BUCKET_BITS = 16


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Spark plans this filter as a group limit before the shuffle: each task emits only its own first
    ``limit`` rows per group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key, comparing ``columns`` in order with nulls last."""
    return _select_row_per_key(df, keys, columns, F.min(nulls_last(*columns)))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing ``columns`` in order with null as the lowest value."""
    return _select_row_per_key(df, keys, columns, F.max(struct(*columns)))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], agg_expr: Column
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(agg_expr.alias("_row"))
        .select(*keys, *(f"_row.{name}" for name in columns))
    )


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of an integer column per key, averaging the middle two values for even counts.

    A histogram with buckets of 65,536 values locates the median, and only the distinct values in the
    matching buckets are sorted. Rows with a null key or value are ignored.
    """
    counts = df.filter(col(value_col).isNotNull()).groupBy(key, value_col).count()
    counts = counts.withColumn("_bucket", shiftright(value_col, _MEDIAN_BUCKET_BITS))
    key_window = Window.partitionBy(key)
    total = F.sum("count").over(key_window)
    buckets = counts.groupBy(key, "_bucket").agg(F.sum("count").alias("count"))
    buckets = buckets.withColumns(
        {
            "_before": F.sum("count").over(key_window.orderBy("_bucket"))
            - col("count"),
            "_low": truncated_div(total + 1, 2),
            "_high": truncated_div(total + 2, 2),
        }
    )
    contains_median = (col("_before") < col("_high")) & (
        col("_before") + col("count") >= col("_low")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(key, "_bucket").orderBy(value_col)
    )
    return (
        counts.join(buckets.filter(contains_median).drop("count"), [key, "_bucket"])
        .withColumn("_before", col("_before") + running_count - col("count"))
        .filter(contains_median)
        .groupBy(key)
        .agg(avg(value_col).alias("median"))
    )
