"""Forecast one week of hourly plays for each location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
)

from playmart.functions.events import all_not_null
from playmart.functions.timeparts import (
    HOUR_MS,
    WEEK_MS,
    floor_div,
    midnight_ms,
    to_utc_timestamp_ntz,
)
from playmart.scratch import materialize

HOURS_PER_WEEK = 168
# Exponential decay factor: the weight of each week relative to the following one.
_WEEKLY_DECAY = 0.7
# The play count at which a location's own hourly seasonality has the same weight as the global one.
_SEASONALITY_PRIOR = 500


def hourly_forecast(logs: DataFrame, cut: date) -> DataFrame:
    """Return ``forecast`` and ``actual`` plays for each known location in the 168 hours from the cutoff ``cut``.

    A forecast is the location's recency-weighted weekly volume, times the weekday's global share of
    plays, times the hour's share at that location. Hourly shares of low-volume locations are shrunk
    toward the global shares. Only plays before the cutoff are used for training.
    """
    cutoff_ms = midnight_ms(cut)
    hour = col("hour")
    time_columns = {
        "hour_of_day": pmod(hour, lit(24)),
        "day_of_week": pmod(floor_div(hour, 24), lit(7)),
    }
    plays = logs.filter(
        all_not_null("artist", "location") & (col("ts") < cutoff_ms + WEEK_MS)
    )
    hourly = materialize(
        plays.groupBy(
            "location", floor_div(col("ts") - cutoff_ms, HOUR_MS).alias("hour")
        ).count()
    )
    history = hourly.filter(hour < 0).withColumns(
        time_columns | {"weeks_back": -floor_div(hour, HOURS_PER_WEEK)}
    )
    global_stats = history.agg(
        _smoothed_shares("hour_of_day", 24),
        _smoothed_shares("day_of_week", 7),
        F.max("weeks_back"),
    )
    global_hour_shares, global_day_shares, num_weeks = global_stats.first()

    weight = (
        F.pow(lit(_WEEKLY_DECAY), col("weeks_back") - 1)
        * (1 - _WEEKLY_DECAY)
        / (1 - _WEEKLY_DECAY ** (num_weeks or 1))
    )
    locations = history.groupBy("location").agg(
        F.sum(col("count") * weight).alias("volume"),
        F.sum("count").alias("seen"),
        _slot_totals("hour_of_day", 24).alias("by_hour"),
    )
    horizon = locations.withColumn(
        "hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).withColumns(time_columns)
    hour_of_day = col("hour_of_day")
    prior_count = _SEASONALITY_PRIOR * lit(global_hour_shares)[hour_of_day]
    hour_share = (col("by_hour")[hour_of_day] + prior_count) / (
        col("seen") + _SEASONALITY_PRIOR
    )
    forecast = col("volume") * lit(global_day_shares)[col("day_of_week")] * hour_share
    # Distributed summation order is nondeterministic, so round to keep the forecast reproducible.
    return (
        horizon.select("location", "hour", F.round(forecast, 9).alias("forecast"))
        .join(hourly.filter(hour >= 0), ["location", "hour"], "left")
        .select(
            "location",
            to_utc_timestamp_ntz(hour.cast("bigint") * HOUR_MS + cutoff_ms).alias(
                "hour_start"
            ),
            "forecast",
            coalesce("count", lit(0)).alias("actual"),
        )
    )


def _slot_totals(slot_col: str, num_slots: int) -> Column:
    """Build an aggregate expression that returns an array of play counts per time slot."""
    return expr(
        f"array({', '.join(f'coalesce(sum(count) FILTER (WHERE {slot_col} = {n}), 0)' for n in range(num_slots))})"
    )


def _smoothed_shares(slot_col: str, num_slots: int) -> Column:
    """Build an aggregate expression for each time slot's share of plays, with add-one (Laplace) smoothing."""
    return transform(
        _slot_totals(slot_col, num_slots),
        lambda plays: (plays + 1) / (coalesce(F.sum("count"), lit(0)) + num_slots),
    )
