"""Distributed row numbering, in any sort order, for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from playmart.scratch import materialize


def numbered(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Add ``number``, a zero-based row number per group. Keys must be non-null and the ordering must have no ties.

    Rows are range-partitioned and sorted, so the window only processes one count per group and partition.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_columns = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    sorted_df = materialize(sorted_df.withColumns(position_columns))
    partition_stats = sorted_df.groupBy(*keys, "_range").agg(
        count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - col("_rows")
    offsets = partition_stats.select(
        *keys, "_range", (preceding_rows - col("_first")).alias("_shift")
    )
    row_number = (col("_row") + col("_shift")).alias("number")
    return sorted_df.join(offsets, [*keys, "_range"]).select(*df.columns, row_number)
