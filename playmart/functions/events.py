"""Keys, predicates and derived columns for app events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Session ids are not unique across users, so sessions need a composite key.
SESSION_KEY = ("user_id", "session_id")
# Identifies a song as reported by the player, whether or not it is in the catalog.
SONG_KEY = ("artist", "song")


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null, in a form that is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def is_play() -> Column:
    """Match play events: those with a non-null artist, regardless of page."""
    return all_not_null("artist")


def is_complete_play() -> Column:
    """Match plays that have the timestamp and user id required by the fact table."""
    return all_not_null("artist", "ts", "user_id")


def is_paid() -> Column:
    return col("level") == "paid"


def is_error() -> Column:
    return col("status") >= 400


def track_seconds() -> Column:
    """Return a played track's length, or 0 for non-play events and null or non-positive lengths."""
    return when(is_play() & (col("length") > 0), col("length")).otherwise(0.0)
