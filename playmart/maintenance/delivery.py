"""The daily incremental load of a JSON delivery into an existing warehouse, and the full maintenance job."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, map_from_arrays

from playmart.maintenance.appends import append_events
from playmart.maintenance.erasure import erase_closed_users
from playmart.maintenance.merges import insert_dimension_rows
from playmart.maintenance.rematch import repair_unmatched
from playmart.plans.loads import parse_logs, parse_songs, quarantine_and_get_valid_rows
from playmart.schemas import SONGPLAYS, STAGING_LOGS, STAGING_SONGS
from playmart.scratch import scratch_scope
from playmart.warehouse import Warehouse


def apply_delivery(
    warehouse: Warehouse,
    song_folder: str,
    log_folder: str,
    path_file: str,
    more_events: DataFrame | None = None,
) -> DataFrame:
    """Load a delivery's new rows into all seven tables, and return each ``table_name`` with its ``rows_added``.

    Existing events and time dimension rows are read only for the delivery's days. Songs are staged before plays
    are looked up, and dimensions are loaded before the fact table, so readers never see an orphaned foreign key.
    Every step inserts only missing rows, so the job is idempotent: rerunning it after a failure or by mistake is safe.
    User and time rows are derived from newly staged events only, since those of redelivered events already exist.

    Args:
        more_events: Additional, already typed events to load with the delivery, such as a replay from a backup.
    """
    spark = warehouse.spark
    with scratch_scope(spark):
        logs = quarantine_and_get_valid_rows(
            warehouse,
            parse_logs(spark, log_folder, path_file, store=True),
            STAGING_LOGS,
        )
        logs = warehouse.without_erased(
            logs if more_events is None else logs.unionByName(more_events)
        )
        songs = quarantine_and_get_valid_rows(
            warehouse, parse_songs(spark, song_folder, store=True), STAGING_SONGS
        )
        rows_added = Counter(
            {STAGING_SONGS.name: warehouse.insert_missing(STAGING_SONGS, songs)}
        )

        def load_dimensions(events: DataFrame, days: set[int | None] | None) -> None:
            rows_added.update(insert_dimension_rows(warehouse, events, songs, days))

        load_no = append_events(
            warehouse, logs, warehouse.read(STAGING_SONGS), on_staged=load_dimensions
        )
    rows_added.update(
        {
            table.name: warehouse.read_part(table, load_no).count()
            for table in (STAGING_LOGS, SONGPLAYS)
        }
    )
    counts = map_from_arrays(
        lit(list(rows_added)), lit(list(rows_added.values())).cast("array<bigint>")
    )
    return spark.range(1).select(explode(counts).alias("table_name", "rows_added"))


def run_upkeep(
    warehouse: Warehouse,
    song_folder: str,
    log_folder: str,
    path_file: str,
    more_events: DataFrame | None = None,
) -> DataFrame:
    """Erase closed accounts, run ``apply_delivery``, repair unmatched plays and erase again; return added row counts.

    Unlike the daily job, this scans the full history and rewrites any table that has rows to erase or repair.
    Rerunning it with the same delivery changes no rows.
    """
    with scratch_scope(warehouse.spark):
        erase_closed_users(warehouse)
        rows_added = apply_delivery(
            warehouse, song_folder, log_folder, path_file, more_events
        )
        repair_unmatched(warehouse, warehouse.read(STAGING_SONGS))
        erase_closed_users(warehouse)
    return rows_added
