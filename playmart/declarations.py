"""Persist each table's metadata in its own directory, so the warehouse can be restored without its catalog.

The metadata file moves when the table is renamed and is deleted when it is dropped, so a new process can
re-register the tables from storage alone. Spark's readers skip files whose names start with an underscore.
"""

from __future__ import annotations

import dataclasses
import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

from playmart.functions.text import sql_string
from playmart.operators.layout import ROW_GROUP_BYTES
from playmart.schemas import Table
from playmart.scratch import scratch_path, scratch_scope
from playmart.stored_files import StoredPath

_TABLE_FILE = "_table.json"
_VIEW_FILE = re.compile(r"_(\w+)\.view\.sql")
# Replaces the database name in stored view definitions, because that name may change.
_DATABASE_PLACEHOLDER = "${database}."
_TABLE_OPTIONS = f"partitionOverwriteMode 'dynamic', compression 'zstd', 'parquet.block.size' '{ROW_GROUP_BYTES}'"


def get_base_table_name(name: str) -> str:
    """Return the table name without its ``__draft`` or ``__previous`` suffix."""
    return re.sub("__(draft|previous)$", "", name)


def build_table_ddl(table: Table) -> str:
    """Build the part of the ``CREATE TABLE`` statement that follows the table name."""
    columns = ", ".join(
        f"`{name}` {data_type}" for name, data_type in table.stored_columns.items()
    )
    partitioned_by = f" PARTITIONED BY ({', '.join(table.folders)})"
    return f"({columns}) USING parquet{partitioned_by if table.folders else ''} OPTIONS ({_TABLE_OPTIONS})"


def write_table_metadata(folder: StoredPath, table: Table) -> None:
    metadata = dataclasses.asdict(dataclasses.replace(table, arranged=False))
    (folder / f"{table.name}/{_TABLE_FILE}").write_text(json.dumps(metadata, indent=2))


def write_view_definition(
    folder: StoredPath, database: str, name: str, query: str
) -> None:
    (folder / f"_{name}.view.sql").write_text(
        query.replace(f"`{database}`.", _DATABASE_PLACEHOLDER)
    )


def read_table_metadata(folder: StoredPath) -> list[Table]:
    """Read the table definitions in a directory, including drafts and other versions under their own names.

    A draft or previous version that a killed job left without metadata falls back to its base table's, so that it
    can be dropped. Any other directory without metadata does not belong to the warehouse and is ignored.
    """
    metadata = {
        name: (folder / f"{name}/{_TABLE_FILE}").read_text()
        for name in folder.names()
        if "." not in name
    }
    metadata = {
        name: text or metadata.get(get_base_table_name(name))
        for name, text in metadata.items()
    }
    return [
        _table(json.loads(text)).named(name) for name, text in metadata.items() if text
    ]


def register_in_catalog(
    spark: SparkSession, database: str, folder: StoredPath, tables: list[Table]
) -> None:
    """Register a directory's tables (as managed tables) and views in the catalog without modifying any files."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_string(str(folder))}"
    )
    for table in tables:
        table_name = f"`{database}`.`{table.name}`"
        if not spark.catalog.tableExists(table_name):
            with _temporary_database_location(spark, database, folder):
                spark.sql(f"CREATE TABLE {table_name} {build_table_ddl(table)}")
                spark.sql(
                    f"ALTER TABLE {table_name} SET LOCATION {sql_string(str(folder / table.name))}"
                )
        if table.folders:
            stored_partitions = (folder / table.name).matching(
                "/".join(f"{column}=*" for column in table.folders)
            )
            _sync_partitions(spark, table_name, set(stored_partitions))
    for view_match in filter(None, map(_VIEW_FILE.fullmatch, folder.names())):
        query = (
            (folder / view_match.string)
            .read_text()
            .replace(_DATABASE_PLACEHOLDER, f"`{database}`.")
        )
        if set(re.findall(rf"`{database}`\.`(\w+)`", query)) <= {
            table.name for table in tables
        }:
            spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.`{view_match[1]}` AS {query}"
            )


@contextmanager
def _temporary_database_location(
    spark: SparkSession, database: str, folder: StoredPath
) -> Iterator[None]:
    """Temporarily point the database at an empty path, as Spark won't create a managed table over existing files."""
    with scratch_scope(spark):
        spark.sql(
            f"ALTER DATABASE `{database}` SET LOCATION {sql_string(scratch_path(spark, 'empty'))}"
        )
        try:
            yield
        finally:
            spark.sql(
                f"ALTER DATABASE `{database}` SET LOCATION {sql_string(str(folder))}"
            )


def _sync_partitions(
    spark: SparkSession, table_name: str, stored_partitions: set[str]
) -> None:
    """Add and drop catalog partitions to match those in storage.

    ``REPAIR TABLE`` is unsafe here: it registers local partitions with URIs that the default catalog fails to update
    on rename, so dropping the previous version of a table would delete the new version's files.
    """
    catalog_partitions = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    }
    if stored_partitions - catalog_partitions:
        spark.sql(
            f"ALTER TABLE {table_name} ADD {' '.join(map(_partition_clause, stored_partitions - catalog_partitions))}"
        )
    if catalog_partitions - stored_partitions:
        spark.sql(
            f"ALTER TABLE {table_name} DROP {', '.join(map(_partition_clause, catalog_partitions - stored_partitions))}"
        )


def _partition_clause(path: str) -> str:
    segments = (segment.split("=") for segment in path.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {sql_string(unquote(value))}' for column, value in segments)})"


def _table(fields: Mapping[str, object]) -> Table:
    return Table(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields.items()
        }
    )
