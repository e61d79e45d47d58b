"""Queries that run each streaming job to completion by replaying a data directory into a temporary warehouse."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.schemas import SONGPLAYS, STAGING_LOGS
from playmart.sources.data_folder import DataFolder
from playmart.sources.files import LINE_SCHEMA, read_lines
from playmart.sources.path_lists import read_path_list
from playmart.streaming import (
    activity,
    attribution,
    charts,
    fact,
    ingest,
    levels,
    visits,
)
from playmart.streaming.runner import StreamRun, replay
from playmart.warehouse import Warehouse


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw logs into staging in micro-batches and return per-file statistics."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    paths = read_path_list(spark, data.log_paths, STAGING_LOGS)
    run = StreamRun.temporary(read_lines(spark, data.log_files))
    ingest.start_log_ingest(
        warehouse, replay(spark, data.log_files, LINE_SCHEMA), paths, run
    ).awaitTermination()
    return ingest.ingested_files(warehouse)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table in micro-batches, dropping duplicate events, and return its contents."""
    start_query = partial(
        fact.start_songplays, catalog=DataFolder(spark, data_dir).catalog
    )
    return _replay_history(spark, data_dir, start_query).read(SONGPLAYS)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, plays, errors and listeners in one-hour windows that slide every 15 minutes."""
    return _replay_history(spark, data_dir, activity.start_hourly_activity).read(
        activity.HOURLY_ACTIVITY
    )


def stream_users_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time and current user counts for each subscription level."""
    return levels.live_level_counts(
        _replay_history(spark, data_dir, levels.start_users)
    )


def stream_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most played songs, including late-arriving plays."""
    return _replay_history(spark, data_dir, charts.start_daily_charts).read(
        charts.DAILY_CHARTS
    )


def stream_listening_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, splitting on inactivity gaps longer than 30 minutes."""
    return _replay_history(spark, data_dir, visits.start_visits).read(visits.VISITS)


def stream_advert_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upgrade with the adverts from the preceding 30 minutes."""
    return attribution.attributed_upgrades(
        _replay_history(spark, data_dir, attribution.start_attribution)
    )


def _replay_history(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> Warehouse:
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    events = replay(spark, data.log_history, STAGING_LOGS.ddl)
    start_query(
        warehouse, events, run=StreamRun.temporary(data.logs)
    ).awaitTermination()
    return warehouse
