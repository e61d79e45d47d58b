"""Resumable star schema build that commits one table at a time, so a restart skips completed tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.errors import StepFailedError
from playmart.plans import star
from playmart.plans.refresh import table_counts
from playmart.schemas import SONGPLAYS, Table
from playmart.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
RETRY_PAUSE_SECONDS = 5.0

# One row per committed table. Each run is numbered one above the highest run recorded for its build.
BUILD_LEDGER = Table(
    "build_ledger",
    {"build_id": "string", "table_name": "string", "committed_in_run": "int"},
)


def plan_star_schema_steps(
    logs: DataFrame, catalog: DataFrame
) -> dict[Table, DataFrame]:
    """Return the five star schema tables in commit order."""
    return star.build_dimensions(logs, catalog) | {
        SONGPLAYS: star.songplays(logs, catalog)
    }


def run_build(
    warehouse: Warehouse,
    build_id: str,
    steps: Mapping[Table, DataFrame],
    pause_seconds: float = RETRY_PAUSE_SECONDS,
) -> DataFrame:
    """Write the tables not yet committed for ``build_id``, and return every table's run number and row count.

    Each table is published atomically and then recorded in the ledger. An interruption before publishing
    leaves only a draft, which the next run discards. After an interruption between the two, the next run
    overwrites the table rather than appending to it. A step that fails ``MAX_ATTEMPTS`` times raises
    ``StepFailedError``. A new ``build_id`` rebuilds every table.
    """
    warehouse.create(BUILD_LEDGER)
    committed_runs = dict(_read_ledger(warehouse, build_id).collect())
    run_number = max(committed_runs.values(), default=0) + 1
    for table, df in steps.items():
        if table.name in committed_runs:
            log.info(
                "Skipping %s, committed in run %d",
                table.name,
                committed_runs[table.name],
            )
            continue
        _replace_with_retries(warehouse, table, df, pause_seconds)
        ledger_entry = warehouse.spark.sql(
            "SELECT ? AS build_id, ? AS table_name, ? AS committed_in_run",
            args=[build_id, table.name, run_number],
        )
        warehouse.insert(BUILD_LEDGER, ledger_entry)
    row_counts = table_counts(warehouse, list(steps)).drop("key_count")
    return _read_ledger(warehouse, build_id).join(row_counts, "table_name")


def _read_ledger(warehouse: Warehouse, build_id: str) -> DataFrame:
    return (
        warehouse.read(BUILD_LEDGER)
        .filter(col("build_id") == build_id)
        .drop("build_id")
    )


def _replace_with_retries(
    warehouse: Warehouse, table: Table, df: DataFrame, pause_seconds: float
) -> None:
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            warehouse.replace_all({table: df})
            return
        except Exception as error:
            if attempt == MAX_ATTEMPTS:
                raise StepFailedError(
                    f"Could not build {table.name} in {MAX_ATTEMPTS} attempts."
                ) from error
            log.warning("Attempt %d at %s failed: %s", attempt, table.name, error)
            time.sleep(pause_seconds)
