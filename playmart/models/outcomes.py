"""Predict churn and upgrades over the next four weeks for recently active users.

To prevent data leakage, models are trained on earlier cutoffs whose labels were already known at the prediction
cutoff. Events on or after that cutoff only populate the actual outcome returned alongside each probability.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, log, log1p, when

from playmart.functions.events import is_paid, all_not_null
from playmart.functions.timeparts import DAY_MS, floor_div, midnight_ms
from playmart.models.logistic import fit_logistic
from playmart.scratch import materialize

PERIOD_DAYS = 28
# Views of the Plans page are a rare but persistent signal, so they use a longer lookback window.
_INTENT_LOOKBACK_DAYS = 84
# Days from each training cutoff to the prediction cutoff. Each must be at least PERIOD_DAYS.
_TRAINING_LAGS = (28, 42, 56)
_PAGES = {
    "likes": "Like",
    "dislikes": "Dislike",
    "plans": "Plans",
    "checkouts": "Checkout",
    "closings": "Close Account",
}


def churn_probabilities(logs: DataFrame, cut: date) -> DataFrame:
    """Predict the ``probability`` that each user active in the period before ``cut`` has no events in the next."""
    features = _engagement_features() | {
        "like_rate": _smoothed_log_rate("likes"),
        "dislike_rate": _smoothed_log_rate("dislikes"),
    }
    return _predict(_build_snapshots(logs, cut), features, "churned")


def upgrade_probabilities(logs: DataFrame, cut: date) -> DataFrame:
    """Predict the ``probability`` that each free-only user in the period before ``cut`` pays in the next."""
    free_users = _build_snapshots(logs, cut).filter(
        (col("free") > 0) & (col("paid") == 0)
    )
    interest = _smoothed_log_rate("long_term_plans", among="long_term_free")
    features = _engagement_features() | {
        "interest": interest,
        "checked_out": log1p("checkouts"),
    }
    return _predict(free_users, features, "upgraded")


def _build_snapshots(logs: DataFrame, cut: date) -> DataFrame:
    """Build prior-period counts and next-period labels per user and cutoff. ``lag`` 0 is the prediction cutoff."""
    cutoff_ms = midnight_ms(cut)
    start_ms = cutoff_ms - (max(_TRAINING_LAGS) + _INTENT_LOOKBACK_DAYS) * DAY_MS
    in_range = col("ts").between(start_ms, cutoff_ms + PERIOD_DAYS * DAY_MS - 1)
    count_conditions = {
        "events": lit(True),
        "free": col("level") == "free",
        "paid": is_paid(),
    }
    count_conditions |= {name: col("page") == page for name, page in _PAGES.items()}
    daily = (
        logs.filter(all_not_null("user_id") & in_range)
        .groupBy("user_id", floor_div(col("ts") - cutoff_ms, DAY_MS).alias("day"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    day_offset = col("day") + col("lag")
    per_cutoff = daily.withColumn("lag", explode(lit([0, *_TRAINING_LAGS])))
    windowed = per_cutoff.filter(
        day_offset.between(-_INTENT_LOOKBACK_DAYS, PERIOD_DAYS - 1)
    )
    is_recent = day_offset.between(-PERIOD_DAYS, -1)
    snapshots = windowed.groupBy("user_id", "lag").agg(
        *(F.sum(when(is_recent, col(name))).alias(name) for name in count_conditions),
        *(
            F.sum(when(day_offset < 0, col(name))).alias(f"long_term_{name}")
            for name in ("plans", "free")
        ),
        count_if(is_recent).alias("active_days"),
        F.min(when(is_recent, -day_offset)).alias("days_since"),
        (F.max(day_offset) < 0).alias("churned"),
        bool_or((day_offset >= 0) & (col("paid") > 0)).alias("upgraded"),
    )
    return snapshots.filter(col("active_days") > 0)


def _engagement_features() -> dict[str, Column]:
    return {
        "volume": log("events"),
        "regularity": log("active_days"),
        "absence": log("days_since"),
        "closed": (col("closings") > 0).cast("double"),
    }


def _smoothed_log_rate(count_col: str, among: str = "events") -> Column:
    """Return the log of a page's share of the user's events, smoothed toward a prior of 1/50 for low counts."""
    return log((col(count_col) + 1) / (col(among) + 50))


def _predict(
    snapshots: DataFrame, features: Mapping[str, Column], label: str
) -> DataFrame:
    examples = materialize(
        snapshots.withColumns(dict(features)).select("user_id", "lag", label, *features)
    )
    model = fit_logistic(examples.filter(col("lag") > 0), list(features), label)
    return examples.filter(col("lag") == 0).select(
        "user_id", model.probability().alias("probability"), label
    )
