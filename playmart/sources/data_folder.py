"""The standard input directory layout used by all built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STAGING_LOGS, STAGING_SONGS, Table


class DataFolder:
    """Historical data in the two staging schemas, plus raw JSON archives for the next load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log_history = f"{path}/app_logs.parquet"
        self.song_history = f"{path}/song_catalog.parquet"
        self.song_files = f"{path}/song_files.parquet"
        self.log_files = f"{path}/log_lines.parquet"
        self.mobile_log_files = f"{path}/mobile_log_lines.parquet"
        self.log_paths = f"{path}/path_files.parquet/log_paths.json"
        self.mobile_paths = f"{path}/path_files.parquet/mobile_paths.json"

    @property
    def logs(self) -> DataFrame:
        """All app events received so far."""
        return self._typed(self.log_history, STAGING_LOGS)

    @property
    def catalog(self) -> DataFrame:
        """All song records received so far."""
        return self._typed(self.song_history, STAGING_SONGS)

    def _typed(self, path: str, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(path)
