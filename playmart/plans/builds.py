"""Build individual star schema tables from staging data."""

from __future__ import annotations

import logging
import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    dense_rank,
    lit,
    nullif,
    row_number,
    substring,
    when,
)

from playmart.functions.events import is_play, all_not_null
from playmart.functions.timeparts import calendar_parts, utc_date, to_utc_timestamp_ntz
from playmart.operators.joins import skew_join
from playmart.operators.ranges import ROWS_PER_SORT, disjoint_time_ranges
from playmart.plans import star
from playmart.schemas import REJECTED_PLAYS, SONGPLAYS, STAGING_LOGS, TIME
from playmart.scratch import materialize, scratch_scope
from playmart.warehouse import Warehouse

log = logging.getLogger(__name__)

_MIN_FILES = 4


class TimeBuildResult(NamedTuple):
    rows: DataFrame
    plays_without_time: int


def write_time_dimension(warehouse: Warehouse, logs: DataFrame) -> TimeBuildResult:
    """Overwrite the time dimension and report how many plays were excluded for a missing timestamp."""
    with scratch_scope(warehouse.spark):
        second_counts = materialize(
            logs.filter(is_play())
            .groupBy(to_utc_timestamp_ntz("ts").alias("start_time"))
            .count()
        )
        null_ts_count = sum(
            row["count"]
            for row in second_counts.filter(~all_not_null("start_time")).collect()
        )
        log.log(
            logging.WARNING if null_ts_count else logging.INFO,
            "%d plays lack a time",
            null_ts_count,
        )
        time_dim = (
            second_counts.filter(all_not_null("start_time"))
            .drop("count")
            .withColumns(calendar_parts("start_time"))
        )
        return TimeBuildResult(warehouse.replace(TIME, time_dim), null_ts_count)


def write_songplays(
    warehouse: Warehouse, logs: DataFrame, catalog: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite the fact table and return the stored rows.

    Plays without a timestamp or user go to ``rejected_plays``. If ``strict``, any such play raises
    ``RequiredValueError`` instead, leaving the existing fact table unchanged.
    """
    build_fact = partial(star.arranged_songplays, logs, catalog, strict)
    warehouse.replace_all(
        {SONGPLAYS.as_arranged(): build_fact, REJECTED_PLAYS: star.rejected_plays(logs)}
    )
    return warehouse.read(SONGPLAYS)


def insert_valid_months(
    warehouse: Warehouse, logs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Append plays to the fact table in atomic monthly batches and return one audit row per batch.

    A batch is rejected if any play lacks a timestamp or user; plays without a timestamp form batch ``unknown``.
    Validation runs before any write, so rejected batches skip the catalog join. Accepted batches are inserted
    in a single validated write, each with its own load number. The audit is stored as ``fact_batches``, where
    ``refused_for`` lists the required columns that contained nulls.
    """
    month = substring(utc_date("ts").cast("string"), 1, len("yyyy-mm"))
    plays = logs.filter(is_play()).withColumn("batch", coalesce(month, lit("unknown")))
    last_load_no = max(
        [0, *warehouse.part_numbers(SONGPLAYS), *warehouse.part_numbers(STAGING_LOGS)]
    )
    audit = warehouse.store("fact_batches", _audit_batches(plays, last_load_no))

    accepted = skew_join(
        plays, audit.filter("accepted").select("batch", "load_no"), ["batch"]
    )
    fact_plays = star.select_fact_plays(accepted, strict=True, keep=["load_no"])
    warehouse.insert(SONGPLAYS, star.with_catalog_ids(fact_plays, catalog))

    inserted = warehouse.read_numbered(SONGPLAYS).filter(col("load_no") > last_load_no)
    counts = inserted.groupBy("load_no").agg(F.count("*").alias("fact_rows"))
    return (
        audit.join(counts, "load_no", "left").fillna(0, ["fact_rows"]).drop("load_no")
    )


def _audit_batches(plays: DataFrame, last_load_no: int) -> DataFrame:
    batches = plays.groupBy("batch").agg(
        F.count("*").alias("plays"),
        count_if(col("ts").isNull()).alias("null_times"),
        count_if(col("user_id").isNull()).alias("null_users"),
    )
    null_counts = {"start_time": col("null_times"), "user_id": col("null_users")}
    invalid_cols = concat_ws(
        ",", *(when(count > 0, column) for column, count in null_counts.items())
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    load_no = last_load_no + row_number().over(Window.orderBy("batch"))
    audit_cols = {
        "accepted": invalid_cols == "",
        "refused_for": nullif(invalid_cols, lit("")),
        "load_no": load_no,
    }
    return batches.withColumns(audit_cols)


def write_fact_in_time_ranges(
    warehouse: Warehouse,
    logs: DataFrame,
    catalog: DataFrame,
    rows_per_file: int = ROWS_PER_SORT,
) -> None:
    """Overwrite the fact table with sorted files, never splitting a second across files.

    The catalog join can fan out plays, so the fact is materialized first and partitioned by exact counts per second.
    At least four files are written, given that many distinct seconds. No file exceeds twice the mean row count plus
    the rows of one second. By default, a file is sized so that one task can sort it in memory.
    """
    with scratch_scope(warehouse.spark):
        fact = materialize(star.songplays(logs, catalog))
        target_rows = min(rows_per_file, math.ceil(max(fact.count(), 1) / _MIN_FILES))
        warehouse.replace(
            SONGPLAYS.as_arranged(),
            disjoint_time_ranges(fact, "start_time", target_rows, _MIN_FILES),
        )


def fact_files_by_day(warehouse: Warehouse) -> DataFrame:
    """Return the fact table's row count, time range and file range per day, with files numbered in time order."""
    file_day_stats = (
        warehouse.read(SONGPLAYS)
        .select("start_time", "_metadata.file_path")
        .groupBy("file_path", col("start_time").cast("date").alias("play_date"))
        .agg(
            F.count("*").alias("rows"),
            F.min("start_time").alias("first"),
            F.max("start_time").alias("last"),
        )
        .withColumn("file_start", F.min("first").over(Window.partitionBy("file_path")))
    )
    # Sorted files share only their boundary days, so this unpartitioned window has one row per file plus one per day.
    ranked = file_day_stats.withColumn(
        "file", dense_rank().over(Window.orderBy("file_start", "file_path"))
    )
    return ranked.groupBy("play_date").agg(
        F.sum("rows").alias("fact_rows"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
        F.min("file").alias("first_file"),
        F.max("file").alias("last_file"),
    )
