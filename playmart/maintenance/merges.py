"""Merge a delivery's new rows into the dimension tables."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_date

from playmart.concurrency import run_concurrently
from playmart.operators.pruning import collect_epoch_days
from playmart.plans import star
from playmart.plans.refresh import table_counts
from playmart.schemas import ARTISTS, DIMENSIONS, SONGS, TIME, USERS
from playmart.scratch import materialize
from playmart.warehouse import Warehouse


def insert_dimension_rows(
    warehouse: Warehouse,
    logs: DataFrame,
    catalog: DataFrame | None = None,
    days: set[int | None] | None = None,
) -> dict[str, int]:
    """Insert the missing dimension rows for the delivered events and songs, and return the inserted count per table.

    Rows are compared on all columns and are never updated or deleted, so the result matches a full rebuild
    from all deliveries, and merging the same delivery twice adds nothing.

    Args:
        days: A superset of the events' days (see ``collect_epoch_days``), if known. Avoids a pass over the events.
    """
    dimensions = (
        {USERS: star.users(logs)}
        if catalog is None
        else star.build_dimensions(logs, catalog)
    )
    inserts = {
        table.name: partial(warehouse.insert_missing, table, df)
        for table, df in dimensions.items()
    }
    inserts[TIME.name] = partial(_insert_time_rows, warehouse, logs, days)
    return dict(zip(inserts, run_concurrently(warehouse.spark, inserts.values())))


def merge_into_dimensions(
    warehouse: Warehouse, logs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Run ``insert_dimension_rows`` and report the rows and keys added to each table, from counts before and after."""
    counts_before = materialize(
        table_counts(warehouse, DIMENSIONS).toDF(
            "table_name", "rows_before", "keys_before"
        )
    )
    insert_dimension_rows(warehouse, logs, catalog)
    return (
        table_counts(warehouse, DIMENSIONS)
        .join(counts_before, "table_name")
        .select(
            "table_name",
            "rows_before",
            (col("row_count") - col("rows_before")).alias("rows_added"),
            col("row_count").alias("rows_after"),
            (col("key_count") - col("keys_before")).alias("new_keys"),
        )
    )


def _insert_time_rows(
    warehouse: Warehouse, logs: DataFrame, event_days: set[int | None] | None
) -> int:
    """Insert missing time dimension rows, reading existing rows only for the events' days.

    Appended rows are pruned by partition, and the rest by Parquet predicate pushdown on year, month and day.
    """
    non_null_days = (
        collect_epoch_days(logs, "ts") if event_days is None else event_days
    ) - {None}
    # Timestamps are truncated toward zero, so before 1970 a day's last milliseconds map to the next day's first second.
    days = list(non_null_days | {day + 1 for day in non_null_days if day < 0})
    day_filter = col("event_day").isin(days) | col("event_day").isNull()
    for date_part in ("year", "month", "day"):
        day_filter &= col(date_part).isin(
            list(
                {getattr(date(1970, 1, 1) + timedelta(day), date_part) for day in days}
            )
        )
    event_day = unix_date(col("start_time").cast("date"))
    return warehouse.insert_missing(
        TIME, star.time(logs), day_filter, event_day=event_day
    )
