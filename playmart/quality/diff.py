"""Compare two versions of a table row by row, to see what publishing the new one would change."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from playmart.errors import SchemaMismatchError
from playmart.functions.events import SESSION_KEY
from playmart.operators.joins import spread_grouping
from playmart.schemas import Table
from playmart.warehouse import Warehouse


def diff_tables(
    warehouse: Warehouse,
    old_table: Table,
    new_table: Table,
    ignore: Collection[str] = (),
) -> DataFrame:
    """Run ``diff_rows`` on two stored tables, excluding the columns in ``ignore``, such as surrogate keys."""
    old_df, new_df = (
        warehouse.read(table).drop(*ignore) if ignore else warehouse.read(table)
        for table in (old_table, new_table)
    )
    return diff_rows(old_df, new_df)


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two DataFrames, using null-safe comparison.

    The result adds ``old_rows``, ``new_rows`` and ``change`` (``added``, ``removed`` or ``recounted``). Both sides
    are counted in one aggregation. Rows are shuffled by session key when those columns are present, since rows
    from the same session share many values.
    """
    if mismatched_columns := sorted(
        f"{name} {dtype}" for name, dtype in set(old_df.dtypes) ^ set(new_df.dtypes)
    ):
        raise SchemaMismatchError(
            f"Only one of the compared tables has: {', '.join(mismatched_columns)}."
        )
    combined = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True))
    )
    count_exprs = count_if(~col("_is_new")).alias("old_rows"), count_if(
        "_is_new"
    ).alias("new_rows")
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("recounted")
    )
    partition_keys = (
        SESSION_KEY if set(SESSION_KEY) <= set(old_df.columns) else old_df.columns
    )
    row_counts = spread_grouping(
        combined,
        partition_keys,
        lambda df: df.groupBy(*old_df.columns).agg(*count_exprs),
    )
    return row_counts.filter(col("old_rows") != col("new_rows")).withColumn(
        "change", change_type
    )
