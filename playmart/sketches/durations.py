"""Approximate median and tail percentiles of session duration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from playmart.functions.timeparts import week_start
from playmart.reports.sessions import session_spans

# The rank error is at most the number of sessions divided by this value.
_ACCURACY = 2000


def weekly_session_quantiles(
    logs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate session duration percentiles, with one row per session start week and percentile."""
    durations = percentile_approx(
        col("end_ts") - col("start_ts"), [pct / 100 for pct in percentiles], _ACCURACY
    )
    by_week = session_spans(logs).groupBy(week_start("start_ts").alias("week_start"))
    duration_by_percentile = map_from_arrays(lit(list(percentiles)), durations)
    by_week = by_week.agg(
        count("*").alias("sessions"), duration_by_percentile.alias("lengths")
    )
    quantiles = by_week.select("*", explode("lengths").alias("pct", "duration_ms"))
    return quantiles.select("week_start", "pct", "sessions", "duration_ms")
