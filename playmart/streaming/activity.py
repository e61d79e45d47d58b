"""Streaming activity counts over one-hour windows that slide every 15 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import is_error, is_play, all_not_null
from playmart.functions.timeparts import (
    HOUR_MS,
    MINUTE_MS,
    epoch_day,
    floor_div,
    to_utc_timestamp_ntz,
)
from playmart.operators.joins import skew_join
from playmart.operators.pruning import collect_epoch_days
from playmart.schemas import Table
from playmart.streaming.runner import StreamRun
from playmart.streaming.tables import AppendTable, UpsertTable
from playmart.warehouse import Warehouse

WINDOW_MS = HOUR_MS
SLIDE_MS = 15 * MINUTE_MS

_COUNT_COLUMNS = {"events": "bigint", "plays": "bigint", "errors": "bigint"}
HOURLY_ACTIVITY = Table(
    "hourly_activity",
    {"window_start": "timestamp_ntz", **_COUNT_COLUMNS, "listeners": "bigint"},
)
_QUARTER_HOUR_ACTIVITY = Table(
    "activity_quarters", {"quarter_ms": "bigint", "user_id": "bigint", **_COUNT_COLUMNS}
).partitioned(day="int")


def start_hourly_activity(
    warehouse: Warehouse, events: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Maintain ``hourly_activity``: event, play, error and exact distinct listener counts per sliding window.

    Distinct counts are not additive across batches, so each batch stores partial aggregates per 15-minute bucket
    and listener. Every window the batch affects, however old, is then recomputed from those aggregates.
    """
    buckets_table = AppendTable(warehouse, _QUARTER_HOUR_ACTIVITY)
    windows_table = UpsertTable(warehouse, HOURLY_ACTIVITY, ["window_start"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets_table.write(
            _count_by_quarter_hour(batch_df).withColumn("day", epoch_day("quarter_ms")),
            batch_id,
        )
        batch_buckets_df = buckets_table.written_by(batch_id).select("quarter_ms")
        affected_windows_df = (
            _assign_sliding_windows(batch_buckets_df.distinct())
            .select("window_ms")
            .distinct()
        )
        buckets_df = buckets_table.before(
            batch_id + 1,
            collect_epoch_days(batch_buckets_df, "quarter_ms", margin_ms=WINDOW_MS),
        )
        windows_table.write(
            _count_by_window(
                skew_join(
                    _assign_sliding_windows(buckets_df),
                    affected_windows_df,
                    ["window_ms"],
                    "left_semi",
                )
            ),
            batch_id,
        )

    return run.start(
        events.filter(all_not_null("ts")).select("ts", "user_id", "artist", "status"),
        process_batch,
    )


def _count_by_quarter_hour(events: DataFrame) -> DataFrame:
    bucket_start = (floor_div("ts", SLIDE_MS) * SLIDE_MS).alias("quarter_ms")
    return events.groupBy(
        bucket_start, when(is_play(), col("user_id")).alias("user_id")
    ).agg(
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
        count_if(is_error()).alias("errors"),
    )


def _assign_sliding_windows(buckets_df: DataFrame) -> DataFrame:
    window_starts = [
        col("quarter_ms") - offset for offset in range(0, WINDOW_MS, SLIDE_MS)
    ]
    return buckets_df.withColumn("window_ms", explode(array(*window_starts)))


def _count_by_window(buckets_df: DataFrame) -> DataFrame:
    return buckets_df.groupBy(
        to_utc_timestamp_ntz("window_ms").alias("window_start")
    ).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        count_distinct("user_id").alias("listeners"),
    )
