"""Track each user's subscription level as a type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playmart.functions.events import all_not_null
from playmart.functions.timeparts import HOUR_MS, floor_div
from playmart.operators.joins import skew_join
from playmart.operators.ordered import SlicedWindow
from playmart.scratch import materialize


def build_level_history(logs: DataFrame) -> DataFrame:
    """Return one row per user and continuous period at a level, valid from ``from_ts`` to ``to_ts`` (exclusive).

    If a user has multiple levels at the same timestamp, the maximum is used.
    """
    user_window = SlicedWindow(["user_id"], ["ts"], floor_div("ts", HOUR_MS))
    levels = (
        _get_candidate_changes(logs)
        .groupBy("user_id", "ts")
        .agg(F.max("level").alias("level"))
    )
    lagged = user_window.with_previous(materialize(levels), "level")
    changes = lagged.filter(~col("level").eqNullSafe(col("previous.level")))
    versions = user_window.with_running_sums(
        materialize(changes.drop("previous")), version_no=lit(1)
    )
    return user_window.with_next(versions).select(
        "user_id",
        col("version_no").cast("int"),
        "level",
        col("ts").alias("from_ts"),
        col("next.ts").alias("to_ts"),
        col("next").isNull().alias("is_current"),
    )


def _get_candidate_changes(logs: DataFrame) -> DataFrame:
    """Return only the events that need sorting: each user's first per hour, plus all in hours with multiple levels."""
    user_hour_key = ["user_id", "hour"]
    events = logs.filter(all_not_null("user_id", "ts", "level"))
    events = events.select(
        "user_id", floor_div("ts", HOUR_MS).alias("hour"), "level", "ts"
    )
    first_events = materialize(
        events.groupBy(*user_hour_key, "level").agg(F.min("ts").alias("ts"))
    )
    multi_level_hours = materialize(
        first_events.groupBy(*user_hour_key).count().filter(col("count") > 1)
    )
    return first_events.unionByName(
        skew_join(events, multi_level_hours, user_hour_key, "left_semi")
    )
