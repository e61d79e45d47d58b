"""Entry points that run the data quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import builds, loads, star
from playmart.quality import diff, gaps, keys, lateness, lookups, profile, reconcile
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_LOGS,
    STAGING_SONGS,
    USERS,
)
from playmart.scratch import materialize
from playmart.sources.data_folder import DataFolder
from playmart.sources.files import read_lines
from playmart.sources.path_lists import read_path_list
from playmart.sources.records import select_valid_rows
from playmart.warehouse import Warehouse


def reconcile_fact_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and reconcile its daily row counts against the source events."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    builds.write_songplays(warehouse, data.logs, data.catalog)
    return reconcile.reconcile_fact(warehouse, data.logs, data.catalog)


def diff_fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the historical fact table against a rebuild that includes the incoming batch, ignoring surrogate keys."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    rebuilt_table = SONGPLAYS.named("rebuilt_songplays")
    incoming_logs = select_valid_rows(
        loads.parse_logs(spark, data.log_files, data.log_paths, store=True),
        STAGING_LOGS,
    )
    incoming_songs = select_valid_rows(
        loads.parse_songs(spark, data.song_files, store=True), STAGING_SONGS
    )
    inputs = {
        SONGPLAYS: (data.logs, data.catalog),
        rebuilt_table: (
            data.logs.union(incoming_logs),
            data.catalog.union(incoming_songs),
        ),
    }
    warehouse.replace_all(
        {
            table.as_arranged(): star.arranged_songplays(*sources)
            for table, sources in inputs.items()
        }
    )
    return diff.diff_tables(warehouse, SONGPLAYS, rebuilt_table, ignore=[SONGPLAYS.key])


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user, song and artist IDs in the dimensions, and list their conflicting columns."""
    data = DataFolder(spark, data_dir)
    return keys.find_key_violations(
        {
            USERS: star.users(data.logs),
            SONGS: star.songs(data.catalog),
            ARTISTS: star.artists(data.catalog),
        }
    )


def foreign_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how incoming fact rows would join to the historical dimensions before those are updated."""
    data = DataFolder(spark, data_dir)
    incoming_logs = materialize(
        select_valid_rows(
            loads.parse_logs(spark, data.log_files, data.log_paths), STAGING_LOGS
        )
    )
    fact = materialize(star.songplays(incoming_logs, data.catalog))
    return keys.key_coverage(fact, star.build_dimensions(data.logs, data.catalog))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days late the incoming events were, by arrival date."""
    data = DataFolder(spark, data_dir)
    return lateness.lateness_by_day(
        loads.parse_logs(spark, data.log_files, data.log_paths)
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the historical events and song catalog."""
    data = DataFolder(spark, data_dir)
    return profile.profile_columns("app_logs", data.logs).union(
        profile.profile_columns("song_catalog", data.catalog)
    )


def session_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of sequence numbers missing from each session."""
    return gaps.find_sequence_gaps(DataFolder(spark, data_dir).logs)


def unmatched_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report played songs that have no catalog match, with the likely cause."""
    data = DataFolder(spark, data_dir)
    return lookups.find_unmatched_plays(data.logs, data.catalog)


def top_songs_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with more plays in the most-played report than in the logs."""
    data = DataFolder(spark, data_dir)
    return lookups.find_overcounted_songs(data.logs, data.catalog)
