"""Load raw JSON files into typed staging tables and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from playmart.errors import BadRecordError
from playmart.functions.text import parent_directory
from playmart.operators.joins import skew_join, union_all
from playmart.schemas import STAGING_LOGS, STAGING_SONGS, Table, quarantine_of
from playmart.scratch import materialize, scratch_scope
from playmart.sources.files import read_lines, read_whole_files
from playmart.sources.path_lists import paths_from_column_names, read_path_list
from playmart.sources.records import select_valid_rows, parse_lines, rejected
from playmart.warehouse import Warehouse

LOGS_BY_FOLDER = Table(
    "staging_logs_by_folder", {**STAGING_LOGS.columns, "folder": "string"}, even=True
)


def parse_songs(
    spark: SparkSession, song_folder: str, store: bool = False
) -> DataFrame:
    """Parse one JSON object per file, matching keys to column names. Set ``store`` if the result is reused."""
    return parse_lines(
        read_whole_files(spark, song_folder),
        STAGING_SONGS,
        paths_from_column_names(STAGING_SONGS),
        store,
    )


def parse_logs(
    spark: SparkSession, log_folder: str, path_file: str, store: bool = False
) -> DataFrame:
    """Parse one JSON object per line using a JSON path list, which is validated before any logs are read."""
    json_paths = read_path_list(spark, path_file, STAGING_LOGS)
    return parse_lines(read_lines(spark, log_folder), STAGING_LOGS, json_paths, store)


def split_staging_and_quarantine(
    parsed: DataFrame, table: Table, strict: bool = False
) -> dict[Table, DataFrame]:
    """Split parsed, materialized records between a staging table and its quarantine table.

    If ``strict``, any bad record raises ``BadRecordError`` instead.
    """
    if strict and (
        bad_row := rejected(parsed).drop("body").orderBy("file_path", "line_no").first()
    ):
        column_detail = (
            f" in column {bad_row.column_name}" if bad_row.column_name else ""
        )
        raise BadRecordError(
            f"{bad_row.file_path}, line {bad_row.line_no}: {bad_row.reason}{column_detail}; nothing was loaded."
        )
    return {
        table: select_valid_rows(parsed, table),
        quarantine_of(table): rejected(parsed),
    }


def load_songs(
    warehouse: Warehouse, song_folder: str, strict: bool = False
) -> DataFrame:
    """Overwrite ``staging_songs`` and its quarantine table with a folder's records and return the staged rows."""
    with scratch_scope(warehouse.spark):
        parsed = parse_songs(warehouse.spark, song_folder, store=True)
        warehouse.replace_all(
            split_staging_and_quarantine(parsed, STAGING_SONGS, strict)
        )
    return warehouse.read(STAGING_SONGS)


def load_logs(
    warehouse: Warehouse, log_folder: str, path_file: str, strict: bool = False
) -> DataFrame:
    """Overwrite ``staging_logs`` and its quarantine table with a folder's records and return the staged rows."""
    with scratch_scope(warehouse.spark):
        parsed = parse_logs(warehouse.spark, log_folder, path_file, store=True)
        warehouse.replace_all(
            split_staging_and_quarantine(parsed, STAGING_LOGS, strict)
        )
    return warehouse.read(STAGING_LOGS)


def quarantine_and_get_valid_rows(
    warehouse: Warehouse, parsed: DataFrame, table: Table
) -> DataFrame:
    """Return the valid rows of a parsed, materialized batch and quarantine any bad records not already there."""
    warehouse.insert_missing(quarantine_of(table), rejected(parsed))
    return select_valid_rows(parsed, table)


def store_load_errors(
    warehouse: Warehouse, parsed_by_source: Mapping[str, DataFrame]
) -> DataFrame:
    """Write each source's bad records to ``load_errors``, with the source name and raw text."""
    errors = [
        rejected(parsed).select(lit(name).alias("source"), "*")
        for name, parsed in parsed_by_source.items()
    ]
    return warehouse.store("load_errors", union_all(errors))


def load_valid_folders(
    warehouse: Warehouse, log_folder: str, path_file: str
) -> DataFrame:
    """Append each subfolder's records atomically and return one audit row per subfolder.

    A bad record rejects only its own folder. All folders are validated in one pass, and the valid
    ones are appended in a single write. Folders already in the table are skipped, so the job can be
    rerun safely once the rejected folders are fixed.
    """
    json_paths = read_path_list(warehouse.spark, path_file, STAGING_LOGS)
    lines = read_lines(warehouse.spark, log_folder)
    parsed = parse_lines(lines, STAGING_LOGS, json_paths, store=True).withColumn(
        "folder", parent_directory("file_path")
    )
    audit = materialize(_validate_folders(lines, parsed))
    warehouse.insert_missing(quarantine_of(LOGS_BY_FOLDER), rejected(parsed))

    folders_to_load = audit.filter("accepted").select("folder")
    if warehouse.exists(LOGS_BY_FOLDER):
        folders_to_load = folders_to_load.join(
            warehouse.read(LOGS_BY_FOLDER).select("folder").distinct(),
            "folder",
            "left_anti",
        )
    warehouse.insert(
        LOGS_BY_FOLDER,
        skew_join(
            select_valid_rows(parsed, LOGS_BY_FOLDER),
            folders_to_load,
            ["folder"],
            "left_semi",
        ),
    )

    loaded_counts = (
        warehouse.read(LOGS_BY_FOLDER)
        .groupBy("folder")
        .agg(count("*").alias("loaded_rows"))
    )
    return audit.join(loaded_counts, "folder", "left").fillna(0, ["loaded_rows"])


def _validate_folders(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return one validation result per folder. Raw lines are included so files with only blank lines are counted."""
    bad_line = when(col("reason").isNotNull(), col("line_no"))
    records = parsed.select("file_path", "line_no", "reason", lit(1).alias("record"))
    file_stats = (
        union_all([records, lines.select("file_path")])
        .groupBy("file_path")
        .agg(
            count("record").alias("records"),
            count("reason").alias("bad"),
            F.min(bad_line).alias("bad_line"),
        )
    )
    first_error = F.min(when(col("bad") > 0, struct("file_path", "bad_line")))
    return file_stats.groupBy(parent_directory("file_path").alias("folder")).agg(
        count("*").alias("files"),
        F.sum("records").alias("records"),
        F.sum("bad").alias("bad_records"),
        (F.sum("bad") == 0).alias("accepted"),
        first_error["file_path"].alias("first_bad_file"),
        first_error["bad_line"].alias("first_bad_line"),
    )
