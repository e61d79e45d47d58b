"""Roll back a bad log delivery using only the data stored in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from playmart.errors import UnknownLoadError
from playmart.functions.timeparts import SECOND_MS
from playmart.maintenance.appends import read_staged_events_for_days
from playmart.operators.joins import find_new_rows, union_all
from playmart.operators.pruning import collect_epoch_days
from playmart.plans import star
from playmart.schemas import (
    LOG_LOADS,
    REJECTED_PLAYS,
    SONGPLAYS,
    STAGING_LOGS,
    TIME,
    USERS,
)
from playmart.scratch import materialize, scratch_scope
from playmart.warehouse import Warehouse


def retract_load(warehouse: Warehouse, load_no: int) -> None:
    """Delete a load's events, its fact rows, and any ``users`` and ``time`` rows derived only from that load.

    Identical events in other loads are retained. Other fact rows keep their keys, and their files are rewritten only
    if compaction has merged the loads. Events that a later load skipped as duplicates are removed with this load.
    Staged events are dropped last so that a failed retraction can be retried. Rerunning a completed one is a no-op.
    """
    staged_loads = warehouse.part_numbers(STAGING_LOGS)
    if not 1 <= load_no <= max([0, *staged_loads, *warehouse.part_numbers(LOG_LOADS)]):
        raise UnknownLoadError(
            f"Warehouse {warehouse.database} has never had a load {load_no}."
        )
    if load_no not in staged_loads:
        return
    _retract_fact_rows(warehouse, load_no)
    load_events = warehouse.read_part(STAGING_LOGS, load_no)
    # The margin is needed because timestamps on both sides of midnight, 1970-01-01, truncate to epoch second 0.
    same_day_events = read_staged_events_for_days(
        warehouse, collect_epoch_days(load_events, "ts", margin_ms=SECOND_MS)
    )
    all_events = warehouse.read_numbered(STAGING_LOGS)
    with scratch_scope(warehouse.spark):
        for table, build_dimension, events in (
            (USERS, star.users, all_events),
            (TIME, star.time, same_day_events),
        ):
            orphaned = materialize(
                find_new_rows(
                    build_dimension(load_events),
                    build_dimension(events.filter(col("load_no") != load_no)),
                )
            )
            if warehouse.exists(table) and not orphaned.isEmpty():
                warehouse.replace(table, find_new_rows(warehouse.read(table), orphaned))
    for table in (REJECTED_PLAYS, STAGING_LOGS):
        warehouse.drop_part(table, load_no)


def retract_and_report(warehouse: Warehouse, load_no: int) -> DataFrame:
    """Run ``retract_load`` and report the rows and distinct users removed per table, from before and after counts."""
    before = materialize(
        _count_rows_and_users(warehouse).toDF(
            "table_name", "rows_before", "users_before"
        )
    )
    retract_load(warehouse, load_no)
    return before.join(
        materialize(_count_rows_and_users(warehouse)), "table_name"
    ).select(
        "table_name",
        "rows_before",
        (col("rows_before") - col("rows")).alias("rows_removed"),
        col("rows").alias("rows_after"),
        (col("users_before") - col("users")).alias("users_removed"),
    )


def _retract_fact_rows(warehouse: Warehouse, load_no: int) -> None:
    fact = warehouse.read_numbered(SONGPLAYS)
    if fact.filter(col("moved_from_load") >= load_no).isEmpty():
        warehouse.drop_part(SONGPLAYS, load_no)
    else:
        warehouse.replace(
            SONGPLAYS, fact.filter(coalesce("moved_from_load", "load_no") != load_no)
        )


def _count_rows_and_users(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("rows"),
            (
                count_distinct("user_id")
                if "user_id" in table.columns
                else lit(None).cast("bigint")
            ).alias("users"),
        )
        for table in (STAGING_LOGS, USERS, TIME, SONGPLAYS)
    )
