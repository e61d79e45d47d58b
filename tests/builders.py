"""Builders for small test inputs. Columns omitted from a row are null."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STAGING_LOGS, STAGING_SONGS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_FILE_COLUMNS = {"file_path": "string", "body": "string"}
_LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "body": "string"}
_INPUT_SCHEMAS = {
    "app_logs": STAGING_LOGS.columns,
    "song_catalog": STAGING_SONGS.columns,
    "log_lines": _LINE_COLUMNS,
    "mobile_log_lines": _LINE_COLUMNS,
    "song_files": _FILE_COLUMNS,
    "path_files": _FILE_COLUMNS,
}

# Test events use the column names as keys; mobile events are nested under ["app.events"][0].
LOG_PATHS = json.dumps({"jsonpaths": [f"$['{name}']" for name in STAGING_LOGS.columns]})
MOBILE_PATHS = json.dumps(
    {"jsonpaths": [f'$["app.events"][0].{name}' for name in STAGING_LOGS.columns]}
)


def play(
    ts: int | None,
    user_id: int | None = 1,
    artist: str = "Ada",
    song: str | None = "Echo",
    **more,
) -> dict:
    return {
        "ts": ts,
        "user_id": user_id,
        "artist": artist,
        "song": song,
        "session_id": 1,
        **more,
    }


def record(
    song_id: str | None, artist_name: str = "Ada", title: str = "Echo", **more
) -> dict:
    return {
        "song_id": song_id,
        "artist_name": artist_name,
        "title": title,
        "artist_id": "AR1",
        **more,
    }


def make_logs_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, STAGING_LOGS.columns))


def make_catalog_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, STAGING_SONGS.columns))


def make_arrow_table(rows: Iterable[dict], columns: Mapping[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a data directory with the given tables and both JSONPaths files. All other input tables are empty."""
    jsonpaths_files = {"log_paths.json": LOG_PATHS, "mobile_paths.json": MOBILE_PATHS}
    tables["path_files"] = [
        {"file_path": name, "body": body} for name, body in jsonpaths_files.items()
    ]
    for name, columns in _INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), columns), folder / f"{name}.parquet"
        )
    return str(folder)


@cache
def rows_in(data_dir: str, table: str) -> tuple[dict, ...]:
    return tuple(pq.read_table(f"{data_dir}/{table}.parquet").to_pylist())


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_delivery(
    folder: Path, songs: Iterable[dict | str], events: Iterable[dict | str]
) -> tuple[str, str, str]:
    """Write nested song and log directories and a JSONPaths file. String rows are written verbatim."""
    songs, events = (
        [row if isinstance(row, str) else json.dumps(row) for row in rows]
        for rows in (songs, events)
    )
    return (
        write_files(
            folder / "songs",
            {f"{n % 2}/{n % 3}/{n}.json": body for n, body in enumerate(songs)},
        ),
        write_files(folder / "logs", {"2020/01/events.json": "\n".join(events)}),
        write_files(folder, {"paths.json": LOG_PATHS}) + "/paths.json",
    )


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def list_input_files(df: DataFrame) -> list[Path]:
    return sorted(map(local_path, df.inputFiles()))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def bytes_read(spark: SparkSession) -> int:
    """Return the total bytes this JVM has read from files, which covers the whole session in local mode."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )
