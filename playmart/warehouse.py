"""A database of managed Parquet tables in the Spark catalog.

Parquet tables enforce no constraints and cannot be overwritten safely, so every write validates
required columns, and a table is replaced by writing a draft table and renaming it. Each table assumes
a single writer. Files are only ever removed by Spark, when a table or partition is replaced or dropped.

The warehouse directory is the source of truth: tables missing from the catalog are restored from it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, monotonically_increasing_id

from playmart import declarations
from playmart.concurrency import run_concurrently
from playmart.errors import MissingTableError, NoWarehouseError, RequiredValueError
from playmart.functions.text import sql_string
from playmart.operators import layout
from playmart.operators.joins import fits_broadcast, find_new_rows, skew_join
from playmart.schemas import ERASED_USERS, Table
from playmart.scratch import materialize, scratch_path, scratch_scope
from playmart.stored_files import StoredPath

# Per-table file holding a watermark above all its keys, saved by writes that may leave keys out of load order.
_KEY_WATERMARK_FILE = "_key_floor"
# If a path contains any of these characters, Spark's default catalog loses the partitions of a renamed table.
_ESCAPED_IN_URIS = r"""[\s"#%<>?\[\\\]^`{|}]"""
_NULL_ERROR_MESSAGE = "Required column {} is null"
_NULL_ERROR_PATTERN = re.compile(_NULL_ERROR_MESSAGE.format(r"\w+"))

# The data for each table. Pass a callable if building a DataFrame runs Spark jobs, so it does not block the others.
TableContents = Mapping[Table, DataFrame | Callable[[], DataFrame]]


def get_draft_table(table: Table) -> Table:
    """Return the table definition under the draft name used until it is published."""
    return table.named(f"{table.name}__draft")


def _get_backup_table(table: Table) -> Table:
    """Return the table definition under the backup name used while its replacement is published."""
    return table.named(f"{table.name}__previous")


class Warehouse:
    """Manages the tables of one catalog database, created on the first write (at ``location``, if given).

    If the database is missing from the catalog but its directory contains tables, they are re-registered.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"A database name has only letters, digits and underscores: {database!r}"
            )
        self.spark = spark
        self.database = database
        self.location = location
        if re.search(_ESCAPED_IN_URIS, str(self.folder)):
            raise ValueError(
                f"A warehouse's folder may not have spaces or signs that a URI escapes: {self.folder}"
            )
        if not spark.catalog.databaseExists(f"`{database}`") and (
            stored_tables := declarations.read_table_metadata(self.folder)
        ):
            declarations.register_in_catalog(
                spark, database, self.folder, stored_tables
            )
        if location and str(self.folder) != str(StoredPath(spark, location)):
            raise NoWarehouseError(
                f"Database {database} lies in {self.folder}; choose another name for {location}."
            )

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, database: str | None = None
    ) -> Warehouse:
        """Open the existing warehouse in ``folder``. The database name defaults to the directory name."""
        stored_tables = declarations.read_table_metadata(StoredPath(spark, folder))
        if not stored_tables:
            raise NoWarehouseError(f"{folder} holds no warehouse.")
        default_name = re.sub(
            r"\W",
            "_",
            folder.rstrip("/").rpartition("/")[2].removesuffix(".db"),
            flags=re.ASCII,
        )
        was_registered = spark.catalog.databaseExists(f"`{database or default_name}`")
        warehouse = cls(spark, database or default_name, folder)
        if was_registered:
            declarations.register_in_catalog(
                spark, warehouse.database, warehouse.folder, stored_tables
            )
        return warehouse

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory. Its files last as long as the application."""
        return cls(
            spark, f"playmart_{uuid.uuid4().hex}", scratch_path(spark, "warehouse")
        )

    @cached_property
    def folder(self) -> StoredPath:
        if self.spark.catalog.databaseExists(f"`{self.database}`"):
            database_info = dict(
                self.spark.sql(f"DESCRIBE DATABASE `{self.database}`").collect()
            )
            return StoredPath(self.spark, database_info["Location"])
        default_location = f"{self.spark.conf.get('spark.sql.warehouse.dir')}/{self.database.lower()}.db"
        return StoredPath(self.spark, self.location or default_location)

    def full_name(self, table: Table) -> str:
        return f"`{self.database}`.`{table.name}`"

    def exists(self, table: Table) -> bool:
        return self._readable_name(table) is not None

    def tables(self) -> list[Table]:
        """Return the definitions of all tables this library has created here, including draft-only tables."""
        versions = reversed(declarations.read_table_metadata(self.folder))
        tables_by_name = {
            declarations.get_base_table_name(version.name): version
            for version in versions
        }
        return [version.named(name) for name, version in sorted(tables_by_name.items())]

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows, with the declared columns in schema order."""
        return self._read(table, list(table.columns))

    def read_numbered(self, table: Table) -> DataFrame:
        """Read the table including its hidden columns and each row's load or batch number, if any."""
        return self._read(table, list(table.stored_columns))

    def read_part(self, table: Table, part_number: int) -> DataFrame:
        """Read the rows of one load or batch."""
        return (
            self.read_numbered(table)
            .filter(col(table.numbered_by) == part_number)
            .select(*table.columns)
        )

    def part_numbers(self, table: Table) -> list[int]:
        """Return the load or batch numbers present in the table, in ascending order. Reads only the catalog."""
        return (
            sorted({values[0] for values in self.partitions(table)})
            if table.numbered_by
            else []
        )

    def partitions(self, table: Table) -> list[tuple[int | None, ...]]:
        """Return each partition's column values, which must be integers. Reads only the catalog."""
        if not (name := self._readable_name(table)):
            return []
        partition_values = (
            re.findall(r"=(-?\d+)?", row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        )
        return [
            tuple(int(value) if value else None for value in values)
            for values in partition_values
        ]

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Filter out erased users if ``df`` has a ``user_id`` column. Applied on every write."""
        if "user_id" not in df.columns or not self.exists(ERASED_USERS):
            return df
        return skew_join(
            df, self.read(ERASED_USERS).toDF("user_id"), ["user_id"], "left_anti"
        ).select(*df.columns)

    def as_rewritten(self, table: Table) -> Table:
        """Return the table definition to use when rewriting its own rows with ``small_file_splits``.

        The write skips repartitioning, unless the table has a sort key and ``without_erased`` shuffles.
        """
        preserves_order = not self.exists(ERASED_USERS) or fits_broadcast(
            self.read(ERASED_USERS)
        )
        return table.as_arranged() if preserves_order or not table.sort_key else table

    def create(self, table: Table) -> None:
        """Create the table if it does not exist. An existing table keeps its rows."""
        name = self._readable_name(table)
        if name is None:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {sql_string(str(self.folder))}"
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.full_name(table)} {declarations.build_table_ddl(table)}"
            )
            declarations.write_table_metadata(self.folder, table)
        elif name != self.full_name(table):
            self._rename(_get_backup_table(table), table)

    def define_view(self, table: Table, query: str) -> None:
        """Create or replace ``table`` as a view over other tables in this database."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(table)} AS {query}")
        declarations.write_view_definition(
            self.folder, self.database, table.name, query
        )

    def drop(self, table: Table) -> None:
        """Drop the table and its data if it exists, along with any draft or backup left by a killed job."""
        for version in (get_draft_table(table), _get_backup_table(table), table):
            self._drop(version)

    def drop_leftovers(self, table: Table) -> None:
        """Drop any draft or backup left by a killed job, keeping the backup if it is the only copy of the data."""
        self._drop(get_draft_table(table))
        if self._listed(table):
            self._drop(_get_backup_table(table))

    def drop_part(self, table: Table, part_number: int) -> None:
        """Drop the partitions of one load or batch, if any."""
        self.drop_partitions(
            table,
            [values for values in self.partitions(table) if values[0] == part_number],
        )

    def drop_partitions(
        self, table: Table, partitions: Iterable[tuple[int | None, ...]]
    ) -> None:
        """Drop the given ``partitions`` in order."""
        for values in partitions:
            literals = ("NULL" if value is None else value for value in values)
            spec = ", ".join(
                f"{name} = {literal}" for name, literal in zip(table.folders, literals)
            )
            self.spark.sql(
                f"ALTER TABLE {self._readable_name(table)} DROP PARTITION ({spec})"
            )

    def insert(self, table: Table, df: DataFrame) -> None:
        """Append rows atomically. Columns are matched by name; missing columns are null.

        Rows without a load number are added to the latest load. Generated keys start above the highest stored key.
        """
        latest_part = max(self.part_numbers(table), default=None)
        has_part_column = table.numbered_by in df.columns
        if table.numbered_by and not has_part_column:
            df = df.withColumn(
                table.numbered_by, lit(1 if latest_part is None else latest_part)
            )
        self._write(table, df, self._next_key(table, latest_part))
        if table.generated_key and has_part_column:
            (self.folder / f"{table.name}/{_KEY_WATERMARK_FILE}").write_text(
                str(self._next_key(table))
            )

    def insert_missing(
        self,
        table: Table,
        df: DataFrame,
        pruning_filter: Column | None = None,
        **hidden_columns: Column,
    ) -> int:
        """Append the distinct rows not yet in the table, adding ``hidden_columns``, and return their count.

        ``pruning_filter`` avoids a full table scan. It must be true for every stored row that could match ``df``.
        """
        self.create(table)
        existing_df = self.read_numbered(table).filter(
            lit(True) if pruning_filter is None else pruning_filter
        )
        with scratch_scope(self.spark):
            new_df = materialize(find_new_rows(df, existing_df))
            if count := new_df.count():
                self.insert(table, new_df.withColumns(hidden_columns))
        return count

    def write_part(self, table: Table, part_number: int, df: DataFrame) -> None:
        """Overwrite one load or batch with ``df``, so that retries are idempotent.

        ``df`` may read the table's other parts. Generated keys start above those of earlier parts.
        """
        self.drop_part(table, part_number)
        earlier_parts = (
            [part for part in self.part_numbers(table) if part < part_number]
            if table.generated_key
            else []
        )
        first_key = self._next_key(table, earlier_parts[-1]) if earlier_parts else 0
        self._write(
            table,
            df.withColumn(table.numbered_by, lit(part_number)),
            first_key,
            overwrite=True,
        )

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the files of all other partitions untouched."""
        self._write(table, df, self._next_key(table), overwrite=True)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table with ``df``, which may read from it, and return the stored result."""
        self.replace_all({table: df})
        return self.read(table)

    def replace_all(self, contents: TableContents) -> None:
        """Replace several tables. No table changes unless every write succeeds."""
        with self.drafting(list(contents)):
            self.write_drafts(contents)

    def store(self, name: str, df: DataFrame, sort_key: str | None = None) -> DataFrame:
        """Create or replace a table using the schema and rows of ``df``, and return the stored result."""
        return self.replace(Table(name, dict(df.dtypes), sort_key=sort_key), df)

    @contextmanager
    def drafting(self, tables: Sequence[Table]) -> Iterator[None]:
        """Publish the drafts of ``tables`` in order when the block succeeds, or discard them if it fails."""
        self._drop_drafts(tables)
        try:
            yield
            self._publish(tables)
        except Exception:
            self._drop_drafts(tables)
            raise

    def write_drafts(self, contents: TableContents) -> None:
        """Write several draft tables concurrently. Call this inside a ``drafting`` block."""

        def write_draft(
            table: Table, source: DataFrame | Callable[[], DataFrame]
        ) -> None:
            self.insert(
                get_draft_table(table), source() if callable(source) else source
            )

        run_concurrently(
            self.spark,
            [partial(write_draft, table, source) for table, source in contents.items()],
        )

    def _listed(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def _readable_name(self, table: Table) -> str | None:
        """Resolve the name to read from, falling back to the backup if a table swap is in progress or was interrupted."""
        return next(
            (
                self.full_name(version)
                for version in (table, _get_backup_table(table))
                if self._listed(version)
            ),
            None,
        )

    def _read(self, table: Table, columns: Sequence[str]) -> DataFrame:
        if not (name := self._readable_name(table)):
            raise MissingTableError(
                f"Table {self.database}.{table.name} has not been built yet."
            )
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name).selectExpr(*(f"`{column}`" for column in columns))

    def _write(
        self, table: Table, df: DataFrame, first_key: int, overwrite: bool = False
    ) -> None:
        prepared_df = _prepare_for_write(table, self.without_erased(df), first_key)
        self.create(table)
        with _translate_null_errors():
            prepared_df.write.insertInto(self.full_name(table), overwrite)
        if prepared_df.sparkSession is not self.spark:
            # Streaming micro-batches use a separate session, so this session needs a refresh to see their writes.
            self.spark.catalog.refreshTable(self.full_name(table))

    def _next_key(self, table: Table, latest_part: int | None = None) -> int:
        """Return the next surrogate key.

        Keys above the watermark increase with each load, so scanning the latest load is enough to find the maximum.
        """
        if not table.generated_key or not self.exists(table):
            return 0
        self.create(table)
        watermark = int(
            (self.folder / f"{table.name}/{_KEY_WATERMARK_FILE}").read_text() or 0
        )
        existing_df = (
            self.read(table)
            if latest_part is None
            else self.read_part(table, latest_part)
        )
        # Keys below the watermark cannot affect the result, and predicate pushdown skips row groups with only such keys.
        above_watermark_df = existing_df.filter(col(table.key) >= watermark)
        return above_watermark_df.agg(
            greatest(F.max(table.key) + 1, lit(watermark))
        ).first()[0]

    def _publish(self, tables: Sequence[Table]) -> None:
        with ExitStack() as rollback:
            for table in tables:
                if self._listed(table):
                    self._drop(_get_backup_table(table))
                    self._rename(table, _get_backup_table(table))
                    rollback.callback(self._rename, _get_backup_table(table), table)
                self._rename(get_draft_table(table), table)
                rollback.callback(self._rename, table, get_draft_table(table))
            rollback.pop_all()
        for table in tables:
            self._drop(_get_backup_table(table))

    def _drop_drafts(self, tables: Sequence[Table]) -> None:
        for table in tables:
            self._drop(get_draft_table(table))

    def _drop(self, table: Table) -> None:
        if self._listed(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)} PURGE")

    def _rename(self, source: Table, target: Table) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.full_name(source)} RENAME TO {self.full_name(target)}"
        )


def _prepare_for_write(table: Table, df: DataFrame, first_key: int) -> DataFrame:
    """Apply the table's validation, partitioning, sorting and surrogate key, and return columns in catalog order."""
    input_columns = df.columns
    if unknown_columns := [
        name for name in input_columns if name not in table.stored_columns
    ]:
        raise ValueError(f"Table {table.name} has no columns {unknown_columns}.")
    surrogate_key = (
        table.key if table.generated_key and table.key not in input_columns else None
    )
    data_columns = [name for name in table.stored_columns if name != surrogate_key]
    df = df.selectExpr(
        *(
            _validated_column_sql(table, name, name in input_columns)
            for name in data_columns
        )
    )
    if table.sort_key:
        sort_columns = [*table.folders, table.sort_key]
        df = (
            df if table.arranged else layout.ranges(df, sort_columns)
        ).sortWithinPartitions(*sort_columns)
    elif table.even and not table.arranged:
        df = layout.ranges(df, [table.even_by]) if table.even_by else layout.even(df)
    if surrogate_key:
        # Assign keys after the last shuffle, so a retried task only renumbers rows that it also rewrites.
        df = df.withColumn(surrogate_key, monotonically_increasing_id() + first_key)
    return df.selectExpr(*(f"`{name}`" for name in table.stored_columns))


def _validated_column_sql(table: Table, name: str, is_present: bool) -> str:
    expr = f"`{name}`" if is_present else "NULL"
    if name == table.key or name in table.required:
        expr = f"coalesce({expr}, raise_error('{_NULL_ERROR_MESSAGE.format(name)}'))"
    return f"{expr} AS `{name}`"


@contextmanager
def _translate_null_errors() -> Iterator[None]:
    """Re-raise a task failure caused by a null in a required column as ``RequiredValueError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        message = str(error)
        if "USER_RAISED_EXCEPTION" in message and (
            match := _NULL_ERROR_PATTERN.search(message)
        ):
            raise RequiredValueError(
                f"{match.group()}; nothing was written."
            ) from error
        raise
