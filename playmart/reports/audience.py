"""Reports on user activity over time.

Events are pre-aggregated to one row per user and day (or week) before any window function, so window
partition size is bounded by the date range, even for the most active user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from playmart.functions.events import is_complete_play, is_play, all_not_null
from playmart.functions.timeparts import DAY_MS, HOUR_MS, utc_date, week_start
from playmart.operators.joins import skew_join
from playmart.operators.ordered import SlicedWindow
from playmart.scratch import materialize

ACTIVITY_WINDOWS = (1, 7, 28)
FUNNEL_WINDOW_MS = 14 * DAY_MS


def listening_profiles(logs: DataFrame) -> DataFrame:
    """Summarize each listener's play count, top artist, longest daily streak and play count percentile."""
    plays = logs.filter(is_complete_play())
    top_artist = F.min(struct((-col("count")).alias("rank"), "artist"))
    user_stats = materialize(
        plays.groupBy("user_id", "artist")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("plays"),
            count("*").alias("artists"),
            top_artist["artist"].alias("top_artist"),
            F.max("count").alias("top_artist_plays"),
        )
    )
    profiles = skew_join(
        user_stats, materialize(_play_count_percentiles(user_stats)), ["plays"]
    ).join(_compute_streaks(plays), "user_id")
    return profiles.select(
        "user_id",
        "plays",
        "artists",
        "active_days",
        "longest_streak",
        "streak_start",
        "top_artist",
        "top_artist_plays",
        "percentile",
    )


def _play_count_percentiles(user_stats: DataFrame) -> DataFrame:
    """Return each distinct play count with the fraction of users who have fewer plays."""
    plays_window = SlicedWindow([], ["plays"], shiftright("plays", 12))
    cumulative_counts = plays_window.with_running_sums(
        user_stats.groupBy("plays").count(), at_most=col("count")
    )
    users_below = col("at_most") - col("count")
    return cumulative_counts.select(
        "plays", (users_below / user_stats.agg(count("*")).scalar()).alias("percentile")
    )


def _compute_streaks(plays: DataFrame) -> DataFrame:
    user_days = plays.select("user_id", utc_date("ts").alias("day")).distinct()
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streaks = user_days.withColumn("run", streak_id).groupBy("user_id", "run")
    streaks = streaks.agg(count("*").alias("days"), F.min("day").alias("start"))
    return streaks.groupBy("user_id").agg(
        F.sum("days").cast("int").alias("active_days"),
        F.max("days").cast("int").alias("longest_streak"),
        F.min(struct((-col("days")).alias("rank"), "start"))["start"].alias(
            "streak_start"
        ),
    )


def active_users(logs: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active users, new users and stickiness (DAU/MAU) per day.

    Each active day counts its user toward the rolling windows only until that user's next active day.
    Counts grouped by day and gap length are therefore additive, which avoids a distinct count per window.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    user_window = Window.partitionBy("user_id").orderBy("day")
    user_days = (
        logs.filter(all_not_null("user_id", "ts"))
        .select("user_id", utc_date("ts").alias("day"))
        .distinct()
    )
    activity_gaps = user_days.select(
        "day",
        least(
            datediff(lead("day").over(user_window), "day"), lit(max_window_days)
        ).alias("pause"),
        lag("day").over(user_window).isNull().alias("is_first"),
    )
    user_counts = materialize(
        activity_gaps.groupBy("day", "pause").agg(
            count("*").alias("users"), count_if("is_first").alias("new")
        )
    )
    days_since_active = col("age")
    daily_totals = (
        user_counts.withColumn("age", explode(sequence(lit(0), col("pause") - 1)))
        .groupBy(date_add("day", days_since_active).alias("activity_date"))
        .agg(
            *(
                F.sum(when(days_since_active < size, col("users"))).alias(
                    f"users_{size}d"
                )
                for size in ACTIVITY_WINDOWS
            ),
            F.sum(when(days_since_active == 0, col("new"))).alias("new_users"),
        )
    )
    date_spine = user_counts.agg(_date_spine().alias("days")).select(
        explode("days").alias("activity_date")
    )
    zero_filled = date_spine.join(daily_totals, "activity_date", "left").fillna(0)
    return zero_filled.withColumn(
        "stickiness", try_divide("users_1d", f"users_{max_window_days}d")
    )


def daily_level_counts(logs: DataFrame) -> DataFrame:
    """Count users per subscription level at the end of each day, with daily gains and losses.

    A user's level comes from their latest event and is carried forward over inactive days. Only level
    changes are aggregated; the user count is their running sum.
    """
    level_last_seen = (
        logs.filter(all_not_null("user_id", "ts", "level"))
        .groupBy("user_id", utc_date("ts").alias("day"), "level")
        .agg(F.max("ts").alias("ts"))
    )
    level_last_seen = materialize(level_last_seen)
    end_of_day_levels = level_last_seen.groupBy("user_id", "day").agg(
        F.max(struct("ts", "level"))["level"].alias("level")
    )
    transitions = end_of_day_levels.withColumn(
        "before", lag("level").over(Window.partitionBy("user_id").orderBy("day"))
    )
    daily_changes = (
        transitions.filter(~col("level").eqNullSafe(col("before")))
        .select("day", posexplode(array("before", "level")).alias("is_gain", "level"))
        .groupBy("day", "level")
        .agg(F.sum("is_gain").alias("gained"), F.sum(1 - col("is_gain")).alias("lost"))
    )
    levels = (
        level_last_seen.select("level")
        .distinct()
        .withColumn("days", level_last_seen.agg(_date_spine()).scalar())
    )
    date_spine = levels.select(explode("days").alias("day"), "level")
    user_count = F.sum(col("gained") - col("lost")).over(
        Window.partitionBy("level").orderBy("day")
    )
    zero_filled = date_spine.join(daily_changes, ["day", "level"], "left").fillna(0)
    return zero_filled.select(
        col("day").alias("snapshot_date"),
        "level",
        user_count.alias("user_count"),
        "gained",
        "lost",
    )


def _date_spine() -> Column:
    """Return an aggregate that builds an array of all dates from the earliest ``day`` to the latest."""
    epoch_days = sequence(unix_date(F.min("day")), unix_date(F.max("day")))
    return transform(epoch_days, date_from_unix_date)


def weekly_retention(logs: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort with a play 0, 1, 2, ... weeks later."""
    user_weeks = materialize(
        logs.filter(all_not_null("user_id"))
        .groupBy("user_id", when(is_play(), week_start("ts")).alias("active_week"))
        .agg(F.min("registration").alias("registration"))
    )
    cohort_week = week_start(F.min("registration")).alias("cohort_week")
    user_cohorts = (
        user_weeks.filter(all_not_null("registration"))
        .groupBy("user_id")
        .agg(cohort_week)
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        count("*").alias("cohort_size")
    )
    active_counts = (
        user_weeks.join(user_cohorts, "user_id")
        .filter(col("active_week") >= col("cohort_week"))
        .groupBy(
            "cohort_week",
            (datediff("active_week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_users"))
    )
    retention = (col("active_users") / col("cohort_size")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "week_no", "cohort_size", "active_users", retention
    )


def weekly_upgrade_funnel(
    logs: DataFrame, conversion_window_ms: int = FUNNEL_WINDOW_MS
) -> DataFrame:
    """Count users at each funnel stage (Plans, Checkout, Upgrade) by the week of their first Plans view.

    Stages must occur in order and within ``conversion_window_ms`` of that first view.
    """
    events = logs.filter(all_not_null("user_id", "ts"))
    funnel = (
        events.filter(col("page") == "Plans")
        .groupBy("user_id")
        .agg(F.min("ts").alias("viewed"))
    )
    for page, previous_stage, stage in (
        ("Checkout", "viewed", "checked_out"),
        ("Upgrade", "checked_out", "upgraded"),
    ):
        funnel = materialize(funnel)
        page_views = events.filter(col("page") == page).select("user_id", "ts")
        deadline = col("viewed") + conversion_window_ms
        conversions = skew_join(page_views, funnel, ["user_id"]).filter(
            col("ts").between(col(previous_stage), deadline)
        )
        funnel = funnel.join(
            conversions.groupBy("user_id").agg(F.min("ts").alias(stage)),
            "user_id",
            "left",
        )
    return funnel.groupBy(week_start("viewed").alias("week_start")).agg(
        *(count(stage).alias(stage) for stage in ("viewed", "checked_out", "upgraded")),
        (avg(col("upgraded") - col("viewed")) / HOUR_MS).alias("mean_hours"),
    )
