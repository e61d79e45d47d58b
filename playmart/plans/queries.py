"""Entry points for the build jobs. Each reads a data folder and writes to a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import builds, exports, lifecycle, loads, star
from playmart.plans.refresh import (
    build_from_history,
    describe_tables,
    refresh_warehouse,
)
from playmart.reports.standard import standard_reports
from playmart.schemas import ARTISTS, SONGS, STAGING_LOGS, STAGING_SONGS, USERS
from playmart.scratch import materialize
from playmart.sources.data_folder import DataFolder
from playmart.warehouse import Warehouse


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all seven tables from the raw JSON files and return their row and key counts."""
    data = DataFolder(spark, data_dir)
    return refresh_warehouse(
        Warehouse.temporary(spark), data.song_files, data.log_files, data.log_paths
    )


def sample_reports_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the raw JSON files, then run the two standard reports on it."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    refresh_warehouse(warehouse, data.song_files, data.log_files, data.log_paths)
    return standard_reports(warehouse)


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from historical data, reopen it by location and return each table's counts and keys."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_from_history(warehouse, data.logs, data.catalog)
    # Open the location as a separate database so that no catalog entries from the build are reused.
    return describe_tables(Warehouse.open(spark, warehouse.location))


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw song files, matching JSON keys to column names."""
    return loads.load_songs(
        Warehouse.temporary(spark), DataFolder(spark, data_dir).song_files
    )


def load_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw event logs using their JSON path list."""
    data = DataFolder(spark, data_dir)
    return loads.load_logs(Warehouse.temporary(spark), data.log_files, data.log_paths)


def load_nested_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested mobile logs into the same staging schema using a separate JSON path list."""
    data = DataFolder(spark, data_dir)
    return loads.load_logs(
        Warehouse.temporary(spark), data.mobile_log_files, data.mobile_paths
    )


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source record that cannot be loaded, with its file, line, column and reason."""
    data = DataFolder(spark, data_dir)
    parsed_by_source = {
        "log_lines": loads.parse_logs(spark, data.log_files, data.log_paths),
        "mobile_log_lines": loads.parse_logs(
            spark, data.mobile_log_files, data.mobile_paths
        ),
        "song_files": loads.parse_songs(spark, data.song_files),
    }
    return loads.store_load_errors(Warehouse.temporary(spark), parsed_by_source).drop(
        "body"
    )


def strict_load_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each log folder atomically and return one audit row per folder."""
    data = DataFolder(spark, data_dir)
    return loads.load_valid_folders(
        Warehouse.temporary(spark), data.log_files, data.log_paths
    )


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users dimension, sorted by user id."""
    return Warehouse.temporary(spark).replace(
        USERS, star.users(DataFolder(spark, data_dir).logs)
    )


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songs dimension, sorted by song id."""
    return Warehouse.temporary(spark).replace(
        SONGS, star.songs(DataFolder(spark, data_dir).catalog)
    )


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artists dimension, sorted by artist id."""
    return Warehouse.temporary(spark).replace(
        ARTISTS, star.artists(DataFolder(spark, data_dir).catalog)
    )


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension, sorted by second, and log how many plays lack a timestamp."""
    return builds.write_time_dimension(
        Warehouse.temporary(spark), DataFolder(spark, data_dir).logs
    ).rows


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the songplays fact table, sorted by time, with catalog ids and a surrogate key."""
    data = DataFolder(spark, data_dir)
    return builds.write_songplays(Warehouse.temporary(spark), data.logs, data.catalog)


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of three tables after each create, insert and drop step."""
    data = DataFolder(spark, data_dir)
    staging = {
        STAGING_LOGS.as_arranged(): data.logs,
        STAGING_SONGS.as_arranged(): data.catalog,
    }
    return lifecycle.trace_lifecycles(staging | {USERS: star.users(data.logs)})


def guarded_fact_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the months in which every play has a timestamp and user, and return one audit row per month."""
    data = DataFolder(spark, data_dir)
    return builds.insert_valid_months(
        Warehouse.temporary(spark), data.logs, data.catalog
    ).drop("refused_for")


def write_sorted_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table in balanced, disjoint time ranges and return the file range covering each day."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    builds.write_fact_in_time_ranges(warehouse, data.logs, data.catalog)
    return builds.fact_files_by_day(warehouse)


def export_wide_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table denormalized with its dimension attributes, one row per fact row."""
    data = DataFolder(spark, data_dir)
    fact = materialize(
        star.songplays(data.logs, data.catalog).drop(
            "location", "user_agent", *star.UNMATCHED_COLUMNS
        )
    )
    dimensions = (
        star.users(data.logs),
        star.songs(data.catalog),
        star.artists(data.catalog),
    )
    return exports.write_wide_plays(Warehouse.temporary(spark), fact, *dimensions)
