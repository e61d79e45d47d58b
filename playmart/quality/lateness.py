"""Measure event lateness to determine how far back aggregates must be recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, regexp_extract, translate, when

from playmart.functions.timeparts import utc_date


def lateness_by_day(parsed_logs: DataFrame) -> DataFrame:
    """Count valid events by arrival date and whole ``days_late``, with the cumulative share for each date.

    The arrival date comes from the file's ``yyyy/mm/dd`` directory. For events with no timestamp or outside
    such a directory, values that cannot be derived are null. Clock skew can make ``days_late`` negative.
    """
    date_path = regexp_extract("file_path", r"([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*\z", 1)
    arrival_date = translate(date_path, "/", "-").try_cast("date")
    event_counts = (
        parsed_logs.filter(col("reason").isNull())
        .groupBy(
            arrival_date.alias("arrival_date"),
            datediff(arrival_date, utc_date("ts")).alias("days_late"),
        )
        .agg(count("*").alias("events"))
    )
    date_window = Window.partitionBy("arrival_date")
    measured_events = when(col("days_late").isNotNull(), col("events"))
    return event_counts.withColumn(
        "share_within",
        F.sum(measured_events).over(date_window.orderBy("days_late"))
        / F.sum(measured_events).over(date_window),
    )
