"""Smoke test of create, insert and drop, verifying that a catalog handles table data as the jobs expect."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from playmart.concurrency import run_concurrently
from playmart.functions.digests import row_hash_keys
from playmart.operators.joins import union_all
from playmart.operators.layout import ensure_parallelism
from playmart.schemas import Table
from playmart.scratch import materialize
from playmart.warehouse import Warehouse


def trace_lifecycles(sources: Mapping[Table, DataFrame]) -> DataFrame:
    """Run five lifecycle steps on each table in a temporary warehouse and return the row counts after each.

    1. Drop if it exists, then create.
    2. Insert the source.
    3. Create if it does not exist, which preserves existing rows.
    4. Insert the source with its columns reversed; columns are resolved by name.
    5. Drop twice, then create.
    """
    warehouse = Warehouse.temporary(next(iter(sources.values())).sparkSession)
    jobs = [
        partial(_trace_lifecycle, warehouse, table, ensure_parallelism(df))
        for table, df in sources.items()
    ]
    return union_all(run_concurrently(warehouse.spark, jobs))


def _trace_lifecycle(
    warehouse: Warehouse, table: Table, source: DataFrame
) -> DataFrame:
    drop = partial(warehouse.drop, table)
    create = partial(warehouse.create, table)
    steps = [
        [drop, create],
        [partial(warehouse.insert, table, source)],
        [create],
        [partial(warehouse.insert, table, source.select(*reversed(source.columns)))],
        [drop, drop, create],
    ]
    counts = []
    for step, actions in enumerate(steps, start=1):
        for action in actions:
            action()
        counts.append(materialize(_row_counts(warehouse, table, step)))
    return union_all(counts)


def _row_counts(warehouse: Warehouse, table: Table, step: int) -> DataFrame:
    counts_by_hash = (
        warehouse.read(table).groupBy(*row_hash_keys(table.columns)).count()
    )
    return counts_by_hash.agg(
        lit(table.name).alias("table_name"),
        lit(step).alias("step"),
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        count("*").alias("distinct_rows"),
    )
