"""Read raw input text as rows of ``file_path``, ``line_no`` and ``body``.

The input is a nested directory of text files on any Hadoop file system. Since millions of small files
are slow to list and open, a directory may also be packed into an *archive*: a Parquet table with those
columns whose name ends in ``.parquet``. An archive can be used in place of its directory, and a file
inside it is addressed as ``archive.parquet/file_path``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playmart.operators.joins import skew_join
from playmart.operators.layout import ensure_parallelism
from playmart.scratch import materialize

ARCHIVE_SUFFIX = ".parquet"
LINE_SCHEMA = "file_path string, line_no bigint, body string"
_FILE_SCHEMA = "file_path string, body string"


def read_whole_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``directory`` recursively, returning one row per file with ``line_no`` set to 1."""
    if _is_archive(directory):
        files_df = ensure_parallelism(
            spark.read.schema(_FILE_SCHEMA).parquet(directory)
        )
    else:
        text_df = spark.read.text(directory, wholetext=True, recursiveFileLookup=True)
        files_df = text_df.select("_metadata.file_path", col("value").alias("body"))
    return files_df.select("file_path", lit(1).cast("bigint").alias("line_no"), "body")


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``directory`` recursively, returning one row per line. Only archives provide ``line_no``."""
    if _is_archive(directory):
        return ensure_parallelism(spark.read.schema(LINE_SCHEMA).parquet(directory))
    return with_file_metadata(
        spark.read.text(directory, lineSep="\n", recursiveFileLookup=True)
    )


def read_one_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small configuration file, or None if it is empty or missing from its archive."""
    archive, separator, member = path.rpartition(f"{ARCHIVE_SUFFIX}/")
    if separator:
        files_df = (
            spark.read.schema(_FILE_SCHEMA)
            .parquet(archive + ARCHIVE_SUFFIX)
            .filter(col("file_path") == member)
        )
    else:
        files_df = read_whole_files(spark, path)
    row = files_df.first()
    return row.body if row else None


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and input split offset."""
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").alias("body")
    )


def add_line_numbers(subset_df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to ``subset_df`` without processing a whole file in a single task.

    Both inputs need the ``with_file_metadata`` columns and a ``counter`` that increments with each line read.
    A task reads a split in order, so the line counts of a file's earlier splits convert counters to line numbers.
    """
    split_keys = ["file_path", "file_block_start"]
    splits_df = all_lines_df.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("counter").alias("last")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = materialize(
        splits_df.select(*split_keys, (last_line_no - col("last")).alias("offset"))
    )
    return (
        skew_join(subset_df, offsets_df, split_keys)
        .withColumn("line_no", col("counter") + col("offset"))
        .drop("offset")
    )


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(ARCHIVE_SUFFIX)
