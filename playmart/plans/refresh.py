"""Full refresh that rebuilds and publishes all seven warehouse tables from raw JSON."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from playmart.concurrency import run_concurrently
from playmart.operators.joins import union_all
from playmart.plans import star
from playmart.plans.loads import parse_logs, parse_songs, split_staging_and_quarantine
from playmart.schemas import (
    LOG_LOADS,
    REJECTED_PLAYS,
    STAGING_LOGS,
    STAGING_SONGS,
    WAREHOUSE_TABLES,
    Table,
    quarantine_of,
)
from playmart.scratch import scratch_scope
from playmart.warehouse import Warehouse, get_draft_table

REFRESHED_TABLES = (
    *WAREHOUSE_TABLES,
    *map(quarantine_of, (STAGING_SONGS, STAGING_LOGS)),
    REJECTED_PLAYS,
    LOG_LOADS,
)


def refresh_warehouse(
    warehouse: Warehouse,
    song_dir: str,
    log_dir: str,
    path_list_file: str,
    strict: bool = False,
) -> DataFrame:
    """Rebuild both staging tables, the four dimensions and the fact table, and return their ``table_counts``.

    The JSON is parsed once, and the star schema is built from the stored staging tables. All tables are
    written as drafts and published only after every write succeeds. A failed run raises its error and
    leaves the previous tables readable, and a rerun does not accumulate duplicate data.

    Args:
        warehouse: The target database.
        song_dir: A directory tree or archive of files with one song record each.
        log_dir: A directory tree or archive of files with one event per line.
        path_list_file: The path list that maps event fields to the columns of ``staging_logs``.
        strict: Fail on an invalid record or a play with no timestamp or user, instead of quarantining it.
    """
    spark = warehouse.spark
    with scratch_scope(spark), warehouse.drafting(REFRESHED_TABLES):
        staging_tasks = [
            partial(
                _stage,
                warehouse,
                partial(parse_logs, spark, log_dir, path_list_file),
                STAGING_LOGS,
                strict,
            ),
            partial(
                _stage,
                warehouse,
                partial(parse_songs, spark, song_dir),
                STAGING_SONGS,
                strict,
            ),
        ]
        logs, catalog = run_concurrently(spark, staging_tasks)
        warehouse.write_drafts(star.build_derived_tables(logs, catalog, strict))
    return table_counts(warehouse)


def build_from_history(
    warehouse: Warehouse, logs: DataFrame, catalog: DataFrame
) -> None:
    """Atomically replace all seven tables using already typed events and song records."""
    logs = warehouse.without_erased(logs)
    staging_tables = {
        STAGING_LOGS.as_arranged(): logs,
        STAGING_SONGS.as_arranged(): catalog,
    }
    warehouse.replace_all(staging_tables | star.build_derived_tables(logs, catalog))


def _stage(
    warehouse: Warehouse, parse: Callable[..., DataFrame], table: Table, strict: bool
) -> DataFrame:
    warehouse.write_drafts(
        split_staging_and_quarantine(parse(store=True), table, strict)
    )
    return warehouse.read(get_draft_table(table))


def table_counts(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return each table's ``row_count`` and distinct ``key_count`` (null if it declares no key)."""
    return union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (
                count_distinct(table.key) if table.key else lit(None).cast("bigint")
            ).alias("key_count"),
        )
        for table in tables
    )


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return ``table_counts`` plus ``primary_key`` and ``sort_key``, using the stored table definitions."""
    table_names = {table.name for table in WAREHOUSE_TABLES}
    return union_all(
        table_counts(warehouse, [table]).select(
            "table_name",
            "row_count",
            lit(table.key).cast("string").alias("primary_key"),
            lit(table.sort_key).cast("string").alias("sort_key"),
            "key_count",
        )
        for table in warehouse.tables()
        if table.name in table_names and warehouse.exists(table)
    )
