"""Sessionize each user's events into visits by inactivity gap, across devices and session ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import is_play, all_not_null
from playmart.functions.timeparts import MINUTE_MS, epoch_day, floor_div
from playmart.operators.pruning import collect_epoch_days
from playmart.schemas import Table
from playmart.scratch import materialize
from playmart.streaming.runner import StreamRun
from playmart.streaming.tables import UpsertTable
from playmart.warehouse import Warehouse

INACTIVITY_GAP_MS = 30 * MINUTE_MS
VISITS = Table(
    "visits",
    dict.fromkeys(("user_id", "start_ts", "end_ts", "events", "plays"), "bigint"),
)
# Visits are split at midnight so that an event only affects its own day partition.
_VISIT_DAYS = VISITS.named("visit_days").partitioned(day="int")
_MERGE_ACROSS_MIDNIGHT_SQL = f"""
    SELECT user_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts, sum(events) AS events, sum(plays) AS plays
    FROM (
        SELECT *, count_if(pause > {INACTIVITY_GAP_MS}) OVER (PARTITION BY user_id ORDER BY start_ts) AS visit
        FROM (SELECT *, start_ts - lag(end_ts) OVER (PARTITION BY user_id ORDER BY start_ts) AS pause FROM ({{days}}))
    )
    GROUP BY user_id, visit
"""


def start_visits(
    warehouse: Warehouse, events: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Start a streaming query that maintains ``visits``: user sessions with no gap longer than 30 minutes.

    Spark's session windows are finalized at the watermark, but here a late event may extend a visit
    or merge two visits at any time. Each micro-batch is therefore upserted into the stored visits of
    the affected days, and ``visits`` is a view that merges them across midnight.
    """
    visits_table = UpsertTable(
        warehouse, _VISIT_DAYS, ["day", "user_id", "start_ts"], live="events > 0"
    )
    warehouse.define_view(
        VISITS, _MERGE_ACROSS_MIDNIGHT_SQL.format(days=visits_table.query)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_df = materialize(_build_partial_visits(batch_df))
        existing_df = visits_table.before(
            batch_id, collect_epoch_days(partial_df, "start_ts")
        ).join(partial_df, ["day", "user_id"], "left_semi")
        visits_table.write(_find_changed_visits(partial_df, existing_df), batch_id)

    return run.start(
        events.filter(all_not_null("user_id", "ts")).select("user_id", "ts", "artist"),
        upsert_batch,
    )


def _build_partial_visits(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into 30-minute buckets (at most 48 per user and day), each within a single visit."""
    buckets = events.groupBy(
        epoch_day("ts").alias("day"),
        "user_id",
        floor_div("ts", INACTIVITY_GAP_MS).alias("cell"),
    )
    return buckets.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
    ).drop("cell")


def _find_changed_visits(partial_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return new and updated visits, plus zero-event tombstones for visits merged into an earlier one."""
    intervals_df = partial_df.withColumn("changed", lit(True)).unionByName(
        existing_df.withColumn("changed", lit(False))
    )
    user_day_window = Window.partitionBy("day", "user_id").orderBy(
        "start_ts", "changed"
    )
    timeout_ts = (
        F.max("end_ts").over(user_day_window.rowsBetween(Window.unboundedPreceding, -1))
        + INACTIVITY_GAP_MS
    )
    intervals_df = intervals_df.withColumn(
        "opens",
        when(timeout_ts.isNull() | (col("start_ts") > timeout_ts), col("start_ts")),
    )
    intervals_df = intervals_df.withColumn(
        "visit_start", F.max("opens").over(user_day_window)
    )

    contribution = struct(
        col("visit_start").alias("start_ts"), "events", "plays", "changed"
    )
    tombstone = struct(
        "start_ts",
        lit(0).alias("events"),
        lit(0).alias("plays"),
        lit(True).alias("changed"),
    )
    is_superseded = ~col("changed") & (col("start_ts") != col("visit_start"))
    changes = when(is_superseded, array(contribution, tombstone)).otherwise(
        array(contribution)
    )
    changes_df = intervals_df.select("day", "user_id", "end_ts", inline(changes))
    merged_df = changes_df.groupBy("day", "user_id", "start_ts").agg(
        F.max("end_ts").alias("end_ts"),
        F.sum("events").alias("events"),
        F.sum("plays").alias("plays"),
        bool_or("changed").alias("changed"),
    )
    return merged_df.filter("changed").drop("changed")
