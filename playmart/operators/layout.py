"""Partitioning helpers that control how rows are distributed across tasks and output files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

# Spark's minimum file split size.
_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_TASK_BYTES = 128 * 1024
# Files can only be split at row group boundaries, and a row group can take up to 20 times this size in a sort.
ROW_GROUP_BYTES = 8 * 1024 * 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions in this session."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(int(initial or 0), int(spark.conf.get("spark.sql.shuffle.partitions")))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate. It is based on file sizes, runs no job and overestimates joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def even(rows: DataFrame) -> DataFrame:
    """Rebalance into as many roughly equal-sized partitions as the data needs."""
    return rows.hint("rebalance")


def estimate_parallelism(rows: DataFrame) -> int:
    """Estimate how many of the cluster's cores the input is large enough to use."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(cores, estimate_size_bytes(rows) // _MIN_TASK_BYTES + 1)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to use the whole cluster, ahead of expensive per-row work.

    An input that already has a file split for every core is returned unchanged.
    """
    num_partitions = estimate_parallelism(rows)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1
        and estimate_size_bytes(rows) < num_partitions * _SPLIT_BYTES
        else rows
    )


def ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition ``rows`` into roughly equal-sized partitions. Sampling the boundaries costs an extra scan.

    Ties are broken by source partition ID, so a very frequent value spans several adjacent
    partitions instead of skewing one.
    """
    return (
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .drop("_origin")
    )


def small_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each task to a few row groups of one file, so it can sort in memory and never mixes files."""
    split_bytes = str(2 * ROW_GROUP_BYTES)
    return temporarily(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": split_bytes,
        },
    )


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration within a ``with`` block and restore it on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
