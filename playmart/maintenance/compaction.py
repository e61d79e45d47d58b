"""Compact the fact table's many small loads into large files sorted by time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, xxhash64

from playmart.errors import UnbalancedLoadError
from playmart.operators.joins import skew_join
from playmart.operators.ranges import disjoint_time_ranges
from playmart.schemas import SONGPLAYS
from playmart.scratch import materialize, scratch_scope
from playmart.warehouse import Warehouse, get_draft_table

ROWS_PER_FILE = 4_000_000


def compact_fact(
    warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE, min_files: int = 4
) -> None:
    """Rewrite the fact table as sorted files with non-overlapping time ranges, preserving all rows and keys.

    The target size is ``rows_per_file``, reduced if needed to fill ``min_files``. A second is never split across
    files, so a file can exceed the target by less than the row count of its last second. All rows move to the first
    load's partition, with their original load number in ``moved_from_load``. The old files are replaced only after
    the new ones are verified to have the same row count and checksum.
    """
    fact = warehouse.read_numbered(SONGPLAYS)
    row_count, checksum = _compute_checksum(warehouse.read(SONGPLAYS))
    if not row_count:
        return
    lineage_columns = {"moved_from_load": coalesce("moved_from_load", "load_no")}
    reassigned = fact.withColumns(lineage_columns).withColumn(
        "load_no", lit(warehouse.part_numbers(SONGPLAYS)[0])
    )
    with scratch_scope(warehouse.spark), warehouse.drafting([SONGPLAYS]):
        partitioned = disjoint_time_ranges(
            reassigned,
            SONGPLAYS.sort_key,
            min(rows_per_file, math.ceil(row_count / min_files)),
        )
        warehouse.insert(get_draft_table(SONGPLAYS).as_arranged(), partitioned)
        if _compute_checksum(warehouse.read(get_draft_table(SONGPLAYS))) != (
            row_count,
            checksum,
        ):
            raise UnbalancedLoadError(
                "The compacted fact differs from the stored one, which was kept."
            )


def fact_with_file_numbers(warehouse: Warehouse) -> DataFrame:
    """Return the fact table with each row's ``file_no``, numbering the files from 1 in time order."""
    fact = warehouse.read(SONGPLAYS).withColumn("file", col("_metadata.file_path"))
    files = fact.groupBy("file").agg(F.min("start_time").alias("first"))
    # The unpartitioned window is safe because it processes only one row per file.
    file_numbers = files.select(
        "file", row_number().over(Window.orderBy("first", "file")).alias("file_no")
    )
    return skew_join(fact, materialize(file_numbers), ["file"]).drop("file")


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum. ``xxhash64`` skips nulls, so null flags are hashed too."""
    row_hash = xxhash64(*df.columns, *(col(name).isNull() for name in df.columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())
