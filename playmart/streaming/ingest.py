"""Load JSON log files into staging as they arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from playmart.concurrency import run_concurrently
from playmart.functions.events import is_play
from playmart.plans.loads import split_staging_and_quarantine
from playmart.schemas import STAGING_LOGS, Table, quarantine_of
from playmart.sources.files import with_file_metadata
from playmart.sources.path_lists import JsonPath
from playmart.sources.records import parse_lines
from playmart.streaming.runner import StreamRun
from playmart.streaming.tables import AppendTable
from playmart.warehouse import Warehouse

LIVE_LOGS = Table(
    "live_staging_logs", {**STAGING_LOGS.columns, "file_path": "string"}, even=True
)


def watch_folder(
    spark: SparkSession, log_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from files that arrive under ``log_dir``, recursively. Move files there only once fully written."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return with_file_metadata(
        reader.text(log_dir, lineSep="\n", recursiveFileLookup=True)
    )


def start_log_ingest(
    warehouse: Warehouse, lines_df: DataFrame, paths: Sequence[JsonPath], run: StreamRun
) -> StreamingQuery:
    """Append each line exactly once to ``live_staging_logs``, or to its quarantine table with a rejection reason.

    ``lines_df`` comes from ``watch_folder``, or is a stream of an archive's rows.
    """
    sinks = {
        table.name: AppendTable(warehouse, table)
        for table in (LIVE_LOGS, quarantine_of(LIVE_LOGS))
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dfs_by_table = split_staging_and_quarantine(
            parse_lines(batch_df, STAGING_LOGS, paths, store=True), LIVE_LOGS
        )
        write_tasks = [
            partial(sinks[table.name].write, df, batch_id)
            for table, df in dfs_by_table.items()
        ]
        run_concurrently(warehouse.spark, write_tasks)

    return run.start(lines_df, process_batch)


def ingested_files(warehouse: Warehouse) -> DataFrame:
    """Return per-file statistics for loaded and quarantined records."""
    loaded_df = (
        warehouse.read(LIVE_LOGS)
        .groupBy("file_path")
        .agg(
            count("*").alias("loaded"),
            count_if(is_play()).alias("plays"),
            count_distinct("user_id").alias("users"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    rejected_df = (
        warehouse.read(quarantine_of(LIVE_LOGS))
        .groupBy("file_path")
        .agg(count("*").alias("rejected"))
    )
    count_cols = ["loaded", "rejected", "plays", "users"]
    file_stats_df = loaded_df.join(rejected_df, "file_path", "full").fillna(
        0, count_cols
    )
    return file_stats_df.select("file_path", *count_cols, "first_ts", "last_ts")
