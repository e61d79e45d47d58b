"""Maintain a daily play summary, restating the date partitions affected by late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from playmart.functions.events import all_not_null
from playmart.functions.timeparts import utc_date
from playmart.operators.pruning import collect_epoch_days, build_day_filter
from playmart.schemas import Table
from playmart.scratch import materialize
from playmart.warehouse import Warehouse

DAILY_PLAYS = Table(
    "daily_plays", {"plays": "bigint", "listeners": "bigint"}
).partitioned(play_date="date")


def write_daily_plays(warehouse: Warehouse, logs: DataFrame) -> None:
    """Overwrite the summary with distinct play and listener counts, partitioned by UTC date."""
    warehouse.replace_all(
        {
            DAILY_PLAYS: _repartition_by_day(
                _summarize_daily_plays(_get_dated_plays(logs))
            )
        }
    )


def restate_days(
    warehouse: Warehouse, history: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Overwrite the partitions with new plays in ``delivery``, and return before and after counts for all days.

    ``history`` holds the events already aggregated, and is read only for the delivery's days. Redelivered
    events have no effect.
    """
    incoming_plays = _get_dated_plays(delivery)
    affected_history = history.filter(
        build_day_filter(collect_epoch_days(incoming_plays, "ts"), "ts")
    )
    recomputed = _summarize_daily_plays(
        _get_dated_plays(affected_history).unionByName(incoming_plays)
    )

    before = warehouse.read(DAILY_PLAYS).withColumnsRenamed(
        {"plays": "plays_before", "listeners": "listeners_before"}
    )
    daily_counts = before.join(recomputed, "play_date", "full").fillna(
        0, ["plays_before", "listeners_before"]
    )
    has_new_plays = coalesce(col("plays") > col("plays_before"), lit(False))
    daily_counts = materialize(daily_counts.withColumn("rewritten", has_new_plays))
    warehouse.overwrite_partitions(
        DAILY_PLAYS,
        _repartition_by_day(
            daily_counts.filter("rewritten").select(*DAILY_PLAYS.columns)
        ),
    )

    after = warehouse.read(DAILY_PLAYS).withColumnsRenamed(
        {"plays": "plays_after", "listeners": "listeners_after"}
    )
    return daily_counts.join(after, "play_date").select(
        "play_date",
        "plays_before",
        "listeners_before",
        "plays_after",
        "listeners_after",
        "rewritten",
    )


def _get_dated_plays(logs: DataFrame) -> DataFrame:
    return logs.filter(all_not_null("artist", "ts")).withColumn(
        "play_date", utc_date("ts")
    )


def _summarize_daily_plays(plays: DataFrame) -> DataFrame:
    by_day = plays.distinct().groupBy("play_date")
    return by_day.agg(
        count("*").alias("plays"), count_distinct("user_id").alias("listeners")
    )


def _repartition_by_day(summary: DataFrame) -> DataFrame:
    """Repartition by date to parallelize the write: the rows would fit in one task, but each produces a file."""
    return summary.repartition(
        summary.sparkSession.sparkContext.defaultParallelism, "play_date"
    )
