"""Reports on listening activity by time period and device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    grouping,
    hour,
    lit,
    month,
    try_divide,
    when,
    year,
)

from playmart.functions.events import (
    is_error,
    is_paid,
    is_play,
    all_not_null,
    track_seconds,
)
from playmart.functions.text import extract_device
from playmart.functions.timeparts import utc_date, week_start, weekday

_PERIOD_COLUMNS = ["year", "month", "day"]


def period_rollup(logs: DataFrame) -> DataFrame:
    """Roll up plays, exact distinct listeners and track seconds by day, month, year and overall.

    Each grain is reported per level and across levels. Plays are pre-aggregated by day, level and user,
    so only the aggregated rows are expanded into the eight grouping sets.
    """
    daily_totals = (
        logs.filter(all_not_null("artist", "ts"))
        .groupBy(utc_date("ts").alias("date"), "level", "user_id")
        .agg(count("*").alias("plays"), F.sum(track_seconds()).alias("seconds"))
        .withColumns(
            {"year": year("date"), "month": month("date"), "day": dayofmonth("date")}
        )
    )
    grouping_sets = [
        _PERIOD_COLUMNS[:depth] + level
        for depth in range(len(_PERIOD_COLUMNS) + 1)
        for level in ([], ["level"])
    ]
    grain = coalesce(
        *(when(grouping(part) == 0, part) for part in reversed(_PERIOD_COLUMNS)),
        lit("all"),
    )
    rollup = daily_totals.groupingSets(grouping_sets, *_PERIOD_COLUMNS, "level").agg(
        grain.alias("grain"),
        (grouping("level") == 1).alias("all_levels"),
        F.sum("plays").alias("plays"),
        count_distinct("user_id").alias("listeners"),
        F.sum("seconds").alias("track_seconds"),
    )
    return rollup.select(
        "grain",
        *_PERIOD_COLUMNS,
        "all_levels",
        "level",
        "plays",
        "listeners",
        "track_seconds",
    )


def weekday_hour_activity(fact: DataFrame) -> DataFrame:
    """Count fact rows, paid rows and listeners for all 168 hours of the week, including hours with no plays.

    Weekday and hour match the time dimension, but are derived from ``start_time`` to avoid a join.
    """
    hourly_counts = fact.groupBy(
        weekday("start_time").alias("weekday"), hour("start_time").alias("hour")
    ).agg(
        count("*").alias("play_count"),
        count_if(is_paid()).alias("paid_count"),
        count_distinct("user_id").alias("listeners"),
    )
    hour_spine = fact.sparkSession.range(7 * 24, numPartitions=1)
    all_hours = hour_spine.selectExpr(
        "int(id div 24) AS weekday", "int(id % 24) AS hour"
    ).join(hourly_counts, ["weekday", "hour"], "left")
    day_total = F.sum("play_count").over(Window.partitionBy("weekday"))
    return all_hours.fillna(0).withColumn(
        "share_of_day", try_divide("play_count", day_total)
    )


def weekly_device_errors(logs: DataFrame) -> DataFrame:
    """Count events, plays, users and failed requests by week and device type, with the error rate."""
    return (
        logs.filter(all_not_null("ts"))
        .groupBy(
            week_start("ts").alias("week_start"),
            extract_device("user_agent").alias("device"),
        )
        .agg(
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_distinct("user_id").alias("users"),
            count_if(is_error()).alias("errors"),
            try_divide(count_if(is_error()), count("status")).alias("error_rate"),
        )
    )
