"""Entry points that run each report on the historical data in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import star
from playmart.reports import (
    audience,
    calendar,
    catalog,
    charts,
    sequences,
    sessions,
    standard,
)
from playmart.sources.data_folder import DataFolder
from playmart.warehouse import Warehouse


def top_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs in the star schema, ordered by rank."""
    data = DataFolder(spark, data_dir)
    play_counts = standard.expected_rows_per_song(data.logs, data.catalog)
    return standard.top_songs(
        play_counts, star.songs(data.catalog), star.artists(data.catalog)
    )


def users_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who have held each subscription level, ordered by count descending."""
    return standard.level_counts(star.users(DataFolder(spark, data_dir).logs))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up listening activity by day, month, year and overall, per level and across levels."""
    return calendar.period_rollup(DataFolder(spark, data_dir).logs)


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact table rows and listeners by weekday and hour."""
    data = DataFolder(spark, data_dir)
    return calendar.weekday_hour_activity(star.songplays(data.logs, data.catalog))


def device_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly usage and failed requests per device type."""
    return calendar.weekly_device_errors(DataFolder(spark, data_dir).logs)


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top twenty songs with their current and previous positions."""
    return charts.weekly_chart(DataFolder(spark, data_dir).logs)


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three artists by listener count in each location."""
    return charts.local_favourites(DataFolder(spark, data_dir).logs)


def artist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song, play and listener counts for every artist."""
    data = DataFolder(spark, data_dir)
    return catalog.artist_scorecards(data.logs, data.catalog)


def catalog_coverage_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog coverage and play concentration per release decade."""
    data = DataFolder(spark, data_dir)
    return catalog.decade_coverage(data.logs, data.catalog)


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by artist location on a five-degree grid."""
    data = DataFolder(spark, data_dir)
    return catalog.origin_map(data.logs, data.catalog)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each song is skipped within thirty seconds."""
    return sequences.skip_rates(DataFolder(spark, data_dir).logs)


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and dislikes, attributing each to the most recently played song."""
    return sequences.feedback_by_song(DataFolder(spark, data_dir).logs)


def next_song_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs most often played after each song."""
    return sequences.next_songs(DataFolder(spark, data_dir).logs)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per session to a temporary warehouse: time range, plays, entry and exit page."""
    return Warehouse.temporary(spark).store(
        "sessions", sessions.summarize_sessions(DataFolder(spark, data_dir).logs)
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day."""
    return sessions.daily_peak_concurrency(DataFolder(spark, data_dir).logs)


def shared_account_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent listening sessions in different locations."""
    return sessions.account_overlaps(DataFolder(spark, data_dir).logs)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's play volume, favourite artist, longest streak and ranking."""
    return audience.listening_profiles(DataFolder(spark, data_dir).logs)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users for each day."""
    return audience.active_users(DataFolder(spark, data_dir).logs)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly sign-up cohort still listening in later weeks."""
    return audience.weekly_retention(DataFolder(spark, data_dir).logs)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly conversion funnel from the plans page through checkout to upgrade."""
    return audience.weekly_upgrade_funnel(DataFolder(spark, data_dir).logs)


def daily_users_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user counts, gains and losses per subscription level."""
    return audience.daily_level_counts(DataFolder(spark, data_dir).logs)
