"""Window functions over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    last,
    lead,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from playmart.operators.joins import fits_broadcast
from playmart.operators.layout import get_shuffle_partitions
from playmart.scratch import materialize, materialize_steps

_SLICE = "_slice"
# Sampling only determines where skewed slices are split. The result does not depend on the boundaries.
_SAMPLE_FRACTION = 0.01
_BOUNDARIES_PER_TASK = 4


class SlicedWindow:
    """An ordered window whose groups are split into slices, such as the hours of a session.

    A standard window sorts each group in one task. Here each slice is sorted independently, and values
    carried between slices come from a second window over one summary row per slice. The results match
    those of the standard window.

    Args:
        keys: The grouping columns. Must be non-null; wrap nullable columns in a struct.
        order_by: The columns that sort a group's rows, ascending and without ties.
        slice_expr: A row's slice. Must be non-null and non-decreasing in the sort order.
        bursts_of: A DataFrame with the same key and sort column distribution as the input. Pass it if slice size
            is unbounded: skewed slices are then split into sub-slices, each a fraction of a task's input.
    """

    def __init__(
        self,
        keys: Sequence[str],
        order_by: Sequence[str],
        slice_expr: Column,
        bursts_of: DataFrame | None = None,
    ):
        self._order = list(order_by)
        self._slice_of = slice_expr
        self._slice_keys = [*keys, _SLICE]
        self._within = Window.partitionBy(*self._slice_keys).orderBy(*order_by)
        self._across = Window.partitionBy(*keys).orderBy(_SLICE)
        self._rows_so_far = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self._earlier_slices = self._across.rowsBetween(Window.unboundedPreceding, -1)
        self._cuts = (
            None
            if bursts_of is None or fits_broadcast(bursts_of)
            else self._cuts_of(bursts_of)
        )

    def with_next(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Add ``next``: the sort columns and ``value_cols`` of the next row, or null for a group's last row."""
        return self._with_neighbour(df, "next", value_cols, lead, F.min)

    def with_previous(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Add ``previous``: the sort columns and ``value_cols`` of the prior row, or null for a group's first row."""
        return self._with_neighbour(df, "previous", value_cols, lag, F.max)

    def with_running_sums(self, df: DataFrame, **exprs: Column) -> DataFrame:
        """Add a per-group running sum for each named expression, including the current row."""
        df = self._sliced(df)
        slice_totals = df.groupBy(*self._slice_keys).agg(
            *(F.sum(expr).alias(name) for name, expr in exprs.items())
        )
        offsets = struct(
            *(F.sum(name).over(self._earlier_slices).alias(name) for name in exprs)
        )
        local_df = df.withColumns(
            {name: F.sum(expr).over(self._rows_so_far) for name, expr in exprs.items()}
        )
        running_sums = {
            name: col(name) + coalesce(f"_carried.{name}", lit(0)) for name in exprs
        }
        return (
            self._with_carried(local_df, slice_totals, offsets)
            .withColumns(running_sums)
            .drop("_carried")
        )

    def fill_forward(self, df: DataFrame, column: str) -> DataFrame:
        """Forward-fill nulls in ``column`` with the last non-null value in the group."""
        df = self._sliced(df)
        non_null_row = when(col(column).isNotNull(), struct(*self._order, column))
        last_values = df.groupBy(*self._slice_keys).agg(
            F.max(non_null_row)[column].alias(column)
        )
        prior_value = last(column, ignorenulls=True).over(self._earlier_slices)
        local_df = df.withColumn(
            column, last(column, ignorenulls=True).over(self._rows_so_far)
        )
        filled = self._with_carried(local_df, last_values, prior_value).withColumn(
            column, coalesce(column, "_carried")
        )
        return filled.drop("_carried")

    def _with_neighbour(
        self,
        df: DataFrame,
        output_col: str,
        value_cols: Sequence[str],
        offset_fn: Callable,
        edge_agg: Callable,
    ) -> DataFrame:
        df = self._sliced(df)
        row = struct(*self._order, *value_cols)
        slice_edges = df.groupBy(*self._slice_keys).agg(edge_agg(row).alias("_edge"))
        local_df = df.withColumn(output_col, offset_fn(row).over(self._within))
        joined = self._with_carried(
            local_df, slice_edges, offset_fn("_edge").over(self._across)
        )
        return joined.withColumn(output_col, coalesce(output_col, "_carried")).drop(
            "_carried"
        )

    def _cuts_of(self, df: DataFrame) -> DataFrame:
        """Sample evenly spaced boundaries into a sorted ``_cuts`` array per slice, capped at a few per task."""
        spark = df.sparkSession
        sort_key = struct(*self._order).alias("_row")

        def compute_boundaries() -> DataFrame:
            sample = df.withColumn(_SLICE, self._slice_of).select(
                *self._slice_keys, sort_key
            )
            sample = materialize(sample.sample(_SAMPLE_FRACTION, seed=0))
            ranges = sample.repartitionByRange(
                _BOUNDARIES_PER_TASK * get_shuffle_partitions(spark), *sample.columns
            )
            lower_bounds = ranges.groupBy(spark_partition_id()).agg(
                F.min(struct(*sample.columns)).alias("first")
            )
            boundaries = sort_array(collect_list("_row")).alias("_cuts")
            return (
                lower_bounds.select("first.*")
                .groupBy(*self._slice_keys)
                .agg(boundaries)
            )

        return materialize_steps(spark, compute_boundaries)

    def _sliced(self, df: DataFrame) -> DataFrame:
        df = df.withColumn(_SLICE, self._slice_of)
        if self._cuts is None:
            return df
        max_boundaries = _BOUNDARIES_PER_TASK * get_shuffle_partitions(df.sparkSession)
        sub_slice = _bisect_right(
            col("_cuts"), struct(*self._order), max_boundaries
        ).alias("piece")
        with_boundaries = df.join(broadcast(self._cuts), self._slice_keys, "left")
        return with_boundaries.withColumn(_SLICE, struct(_SLICE, sub_slice)).select(
            *df.columns
        )

    def _with_carried(
        self, df: DataFrame, summary_df: DataFrame, carry: Column
    ) -> DataFrame:
        carry_df = summary_df.select(*self._slice_keys, carry.alias("_carried")).filter(
            col("_carried").isNotNull()
        )
        return df.join(carry_df, self._slice_keys, "left").drop(_SLICE)


def _bisect_right(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements of a sorted array that are <= ``value`` using binary search. Return 0 for a null array."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = lit([1 << bit for bit in reversed(range(max_length.bit_length()))])
    return when(sorted_array.isNotNull(), aggregate(steps, lit(0), advance)).otherwise(
        0
    )
