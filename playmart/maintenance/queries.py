"""Maintenance jobs for a data folder. Each loads the history into a temporary warehouse, then modifies it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from playmart.functions.events import is_play
from playmart.functions.text import parent_directory
from playmart.maintenance import (
    appends,
    dedupe,
    erasure,
    history,
    masters,
    merges,
    rematch,
    restate,
    upserts,
)
from playmart.maintenance.compaction import compact_fact, fact_with_file_numbers
from playmart.maintenance.delivery import apply_delivery, run_upkeep
from playmart.maintenance.retraction import retract_and_report
from playmart.operators.joins import skew_join
from playmart.plans import builds, loads, star
from playmart.plans.refresh import build_from_history
from playmart.schemas import SONGPLAYS, STAGING_LOGS, STAGING_SONGS, USERS
from playmart.scratch import materialize
from playmart.sources.data_folder import DataFolder
from playmart.sources.records import select_valid_rows
from playmart.warehouse import Warehouse

WRONG_DELIVERY = "log_data/2020/03/"


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full warehouse from the history, apply the JSON delivery and report the rows added per table."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_from_history(warehouse, data.logs, data.catalog)
    return apply_delivery(warehouse, data.song_files, data.log_files, data.log_paths)


def maintain_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full maintenance cycle and return the fact table.

    Erases closed accounts, ingests the delivery plus a redelivery of all plays, repairs unmatched plays,
    then runs the erasure again.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_from_history(warehouse, data.logs, data.catalog)
    run_upkeep(
        warehouse,
        data.song_files,
        data.log_files,
        data.log_paths,
        more_events=data.logs.filter(is_play()),
    )
    return warehouse.read(SONGPLAYS)


def compact_fact_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and each delivered folder separately, then return the compacted fact table with file numbers."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    builds.write_songplays(warehouse, data.logs, data.catalog)
    valid_logs = (
        _parse_log_delivery(data)
        .filter(col("reason").isNull())
        .withColumn("folder", parent_directory("file_path"))
    )
    # The unpartitioned window has only one row per folder. A single insert then writes each load to separate files.
    load_no = 1 + row_number().over(Window.orderBy("folder"))
    load_numbers = valid_logs.select("folder").distinct().withColumn("load_no", load_no)
    plays = star.select_fact_plays(
        skew_join(valid_logs, materialize(load_numbers), ["folder"]), keep=["load_no"]
    )
    warehouse.insert(SONGPLAYS, star.with_catalog_ids(plays, data.catalog))
    compact_fact(warehouse)
    return fact_with_file_numbers(warehouse)


def retract_delivery(
    spark: SparkSession, data_dir: str, folder_to_retract: str = WRONG_DELIVERY
) -> DataFrame:
    """Retract one delivered folder and report the rows removed per table.

    Loads the history, ``folder_to_retract`` and the remaining folders in that order, then retracts the second load.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_from_history(warehouse, data.logs, data.catalog)
    parsed = _parse_log_delivery(data)
    should_retract = col("file_path").startswith(folder_to_retract)
    load_numbers = []
    for logs in (
        select_valid_rows(parsed.filter(condition), STAGING_LOGS)
        for condition in (should_retract, ~should_retract)
    ):
        merges.insert_dimension_rows(warehouse, logs)
        load_numbers.append(
            appends.append_events(warehouse, logs, data.catalog, keep_repeats=True)
        )
    return retract_and_report(warehouse, load_numbers[0])


def merge_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the JSON delivery into the four dimension tables and report the rows added to each."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_all(star.build_dimensions(data.logs, data.catalog))
    return merges.merge_into_dimensions(
        warehouse,
        _receive_log_delivery(warehouse, data),
        _receive_song_delivery(warehouse, data),
    )


def append_new_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery's new plays to the fact table and return the full table with load numbers."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    appends.append_events(warehouse, data.logs, data.catalog)
    appends.append_events(
        warehouse, _receive_log_delivery(warehouse, data), data.catalog
    )
    fact = warehouse.read_numbered(SONGPLAYS)
    return fact.select(
        "songplay_id",
        "load_no",
        "start_time",
        "user_id",
        "session_id",
        "song_id",
        "artist_id",
    )


def upsert_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log delivery and return each user's current row with the action applied to it."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    upserts.upsert_users(warehouse, data.logs)
    return upserts.upsert_users(warehouse, _receive_log_delivery(warehouse, data))


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the song delivery and return one row per song id with the action applied to it."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    upserts.upsert_song_records(warehouse, data.catalog)
    return upserts.upsert_song_records(
        warehouse, _receive_song_delivery(warehouse, data)
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the periods in which each user held each subscription level."""
    versions = history.build_level_history(DataFolder(spark, data_dir).logs)
    return Warehouse.temporary(spark).store(
        "user_level_history", versions, sort_key="user_id"
    )


def artist_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one master record per artist, by majority vote of their catalog records."""
    records = masters.artist_masters(DataFolder(spark, data_dir).catalog)
    return Warehouse.temporary(spark).store(
        "artist_masters", records, sort_key="artist_id"
    )


def rematch_late_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the fact table's unmatched plays against the song delivery and return the repaired rows."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    builds.write_songplays(warehouse, data.logs, data.catalog)
    repaired = rematch.repair_unmatched(
        warehouse, _receive_song_delivery(warehouse, data)
    )
    return repaired.select(
        "start_time", "user_id", "session_id", "artist", "song", "song_id", "artist_id"
    )


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the daily summary with the log delivery and return each day's counts before and after."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    restate.write_daily_plays(warehouse, data.logs)
    return restate.restate_days(
        warehouse, data.logs, _receive_log_delivery(warehouse, data)
    )


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete closed accounts from the event, user and fact tables and report the rows removed from each."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    users = star.users(data.logs)
    fact = star.arranged_songplays(data.logs, data.catalog)
    warehouse.replace_all(
        {
            STAGING_LOGS.as_arranged(): data.logs,
            USERS: users,
            SONGPLAYS.as_arranged(): fact,
        }
    )
    return erasure.erase_closed_users(warehouse)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events with duplicates and retries removed."""
    return Warehouse.temporary(spark).store(
        "clean_logs", dedupe.deduplicate_events(DataFolder(spark, data_dir).logs)
    )


def _parse_log_delivery(data: DataFolder) -> DataFrame:
    return loads.parse_logs(data.spark, data.log_files, data.log_paths, store=True)


def _receive_log_delivery(warehouse: Warehouse, data: DataFolder) -> DataFrame:
    return loads.quarantine_and_get_valid_rows(
        warehouse, _parse_log_delivery(data), STAGING_LOGS
    )


def _receive_song_delivery(warehouse: Warehouse, data: DataFolder) -> DataFrame:
    return loads.quarantine_and_get_valid_rows(
        warehouse,
        loads.parse_songs(data.spark, data.song_files, store=True),
        STAGING_SONGS,
    )
