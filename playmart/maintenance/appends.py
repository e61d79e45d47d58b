"""Append incremental loads to the staging and fact tables without loading any event twice."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playmart.concurrency import run_concurrently
from playmart.functions.events import SESSION_KEY
from playmart.functions.timeparts import epoch_day
from playmart.operators.joins import find_new_rows
from playmart.operators.pruning import collect_epoch_days, build_day_filter
from playmart.plans import star
from playmart.schemas import LOG_LOADS, REJECTED_PLAYS, SONGPLAYS, STAGING_LOGS
from playmart.warehouse import Warehouse


def append_events(
    warehouse: Warehouse,
    logs: DataFrame,
    catalog: DataFrame,
    keep_repeats: bool | None = None,
    on_staged: Callable[..., object] | None = None,
) -> int:
    """Append a delivery's events to ``staging_logs`` and its plays to the fact table, and return the load number.

    Earlier loads and their keys are never modified. As the last step, the load is recorded in ``log_loads``, even
    if it is empty. If the job fails before then, the next call first completes that load from its staged events.

    Args:
        keep_repeats: Load the events as is. Otherwise deduplicate them and drop any that match a staged event on
            all columns, so that a redelivery adds nothing. By default only the first load keeps duplicates.
        on_staged: Called before the fact table is written, with the load's staged events and ``days``, a set
            covering all their days, or None if unknown. It is called again when an interrupted load is recovered.
    """
    load_no = recover_pending_load(warehouse, catalog, on_staged) + 1
    days = None
    if not (load_no == 1 if keep_repeats is None else keep_repeats):
        days = collect_epoch_days(logs, "ts")
        logs = find_new_rows(
            logs, read_staged_events_for_days(warehouse, days), together=SESSION_KEY
        )
    # Partition by day so that later loads can prune this one, even if it contains a few very late events.
    logs_by_day = logs.withColumn("event_day", epoch_day("ts")).hint(
        "rebalance", "event_day"
    )
    warehouse.write_part(STAGING_LOGS.as_arranged(), load_no, logs_by_day)
    if on_staged:
        on_staged(warehouse.read_part(STAGING_LOGS, load_no), days=days)
    _finalize_load(warehouse, load_no, catalog)
    return load_no


def recover_pending_load(
    warehouse: Warehouse,
    catalog: DataFrame,
    on_staged: Callable[..., object] | None = None,
) -> int:
    """Complete any load left by an interrupted job, and return the latest load number, or 0 if there is none."""
    warehouse.create(STAGING_LOGS)
    last_staged, last_committed, last_in_fact = (
        max(warehouse.part_numbers(table), default=0)
        for table in (STAGING_LOGS, LOG_LOADS, SONGPLAYS)
    )
    if last_staged > last_committed:
        if on_staged:
            on_staged(warehouse.read_part(STAGING_LOGS, last_staged), days=None)
        load_filter = (col("load_no") == last_staged) | (
            col("moved_from_load") == last_staged
        )
        has_fact_rows = (
            last_in_fact > 0
            and not warehouse.read_numbered(SONGPLAYS).filter(load_filter).isEmpty()
        )
        _finalize_load(warehouse, last_staged, catalog, has_fact_rows)
    return max(last_staged, last_committed, last_in_fact)


def read_staged_events_for_days(
    warehouse: Warehouse, days: set[int | None]
) -> DataFrame:
    """Read staged events and their load numbers for at least the given days. None selects null timestamps.

    Appended loads are pruned by day partition, and files written by a refresh by their min/max timestamps.
    """
    partition_filter = (
        col("event_day").isin(list(days - {None})) | col("event_day").isNull()
    )
    return warehouse.read_numbered(STAGING_LOGS).filter(
        partition_filter & build_day_filter(days, "ts")
    )


def _finalize_load(
    warehouse: Warehouse, load_no: int, catalog: DataFrame, has_fact_rows: bool = False
) -> None:
    events = warehouse.read_part(STAGING_LOGS, load_no)
    summary = star.summarize_load(events).first()
    writes = [
        partial(
            warehouse.write_part, REJECTED_PLAYS, load_no, star.rejected_plays(events)
        )
    ]
    if not has_fact_rows:
        fact = star.arranged_songplays(events, catalog, events=summary.events)
        writes.append(
            partial(warehouse.write_part, SONGPLAYS.as_arranged(), load_no, fact)
        )
    run_concurrently(warehouse.spark, writes)
    summary_columns = [
        lit(summary[name]).cast(dtype).alias(name)
        for name, dtype in LOG_LOADS.columns.items()
    ]
    warehouse.write_part(
        LOG_LOADS,
        load_no,
        warehouse.spark.range(1, numPartitions=1).select(summary_columns),
    )
