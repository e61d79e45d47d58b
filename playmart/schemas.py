"""Definitions of the staging, star schema and quarantine tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Widths of string columns in UTF-8 bytes, enforced when JSON is loaded.
DEFAULT_COLUMN_WIDTH = 256
COLUMN_WIDTHS = {"gender": 1}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns, constraints and file layout.

    Attributes:
        columns: Ordered mapping of column name to Spark SQL type.
        key: The declared primary key. It must not be null, but uniqueness is not enforced.
        required: Additional non-nullable columns.
        generated_key: Assign unique surrogate keys, from 0 and with gaps, to rows written without a ``key``.
        sort_key: Files hold consecutive ranges of this column, which enables data skipping.
        even: Distribute rows evenly across files when there is no sort key.
        even_by: Distribute rows by ranges of this column, which enables data skipping.
        numbered_by: An extra partition column holding the number of the load or batch that wrote each row.
        partition_by: Partition columns, nested under the load partitions.
        hidden: Additional stored columns used for table maintenance and excluded from default reads.
        arranged: The input to a write is already partitioned as required, so no shuffle is needed.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    generated_key: bool = False
    sort_key: str | None = None
    even: bool = False
    even_by: str | None = None
    numbered_by: str | None = None
    partition_by: tuple[str, ...] = ()
    hidden: Mapping[str, str] = field(default_factory=dict)
    arranged: bool = False

    @property
    def folders(self) -> tuple[str, ...]:
        return (
            (self.numbered_by, *self.partition_by)
            if self.numbered_by
            else self.partition_by
        )

    @property
    def stored_columns(self) -> dict[str, str]:
        """All columns in Spark catalog order, with partition columns last."""
        columns = {**self.columns, **self.hidden}
        data_columns = {
            name: data_type
            for name, data_type in columns.items()
            if name not in self.folders
        }
        return data_columns | {name: columns.get(name, "int") for name in self.folders}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def named(self, name: str) -> Table:
        return replace(self, name=name)

    def with_columns(self, **columns: str) -> Table:
        return replace(self, columns={**self.columns, **columns})

    def as_arranged(self) -> Table:
        return replace(self, arranged=True)

    def numbered(self, column: str) -> Table:
        return replace(self, numbered_by=column)

    def partitioned(self, **columns: str) -> Table:
        return replace(self.with_columns(**columns), partition_by=tuple(columns))


STAGING_SONGS = Table(
    "staging_songs",
    {
        "num_songs": "int",
        "artist_id": "string",
        "artist_latitude": "double",
        "artist_longitude": "double",
        "artist_location": "string",
        "artist_name": "string",
        "song_id": "string",
        "title": "string",
        "duration": "double",
        "year": "int",
    },
    even=True,
)

# Column order matters: the entries of a JSON path list map to columns by position.
STAGING_LOGS = Table(
    "staging_logs",
    {
        "artist": "string",
        "auth": "string",
        "first_name": "string",
        "gender": "string",
        "item_in_session": "int",
        "last_name": "string",
        "length": "double",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "bigint",
        "session_id": "bigint",
        "song": "string",
        "status": "int",
        "ts": "bigint",
        "user_agent": "string",
        "user_id": "bigint",
    },
    even=True,
    even_by="ts",
    numbered_by="load_no",
    # The UTC epoch day for appended events. Null for a full refresh, whose files are split by size.
    partition_by=("event_day",),
    hidden={"event_day": "int"},
)

USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key="user_id",
    sort_key="user_id",
)

SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    key="song_id",
    sort_key="song_id",
)

ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key="artist_id",
    sort_key="artist_id",
)

TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key="start_time",
    sort_key="start_time",
    partition_by=STAGING_LOGS.partition_by,
    hidden=STAGING_LOGS.hidden,
)

SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    key="songplay_id",
    required=("start_time", "user_id"),
    generated_key=True,
    sort_key="start_time",
    numbered_by="load_no",
    # Retain a play's artist and title until it matches a catalog record, and its original load number after compaction.
    hidden={
        "unmatched_artist": "string",
        "unmatched_song": "string",
        "moved_from_load": "int",
    },
)

DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
WAREHOUSE_TABLES = (STAGING_SONGS, STAGING_LOGS, *DIMENSIONS, SONGPLAYS)

REJECTED_PLAYS = Table(
    "rejected_plays",
    {**STAGING_LOGS.columns, "reason": "string"},
    numbered_by="load_no",
)

# One row per completed event load, with its statistics at staging time.
LOG_LOADS = Table(
    "log_loads", dict.fromkeys(("events", "plays", "first_ts", "last_ts"), "bigint")
).numbered("load_no")

# Suppression list of erased users, whose data must never be stored again.
ERASED_USERS = Table("erased_users", {"erased_user_id": "bigint"}, key="erased_user_id")

REJECT_COLUMNS = {
    "file_path": "string",
    "line_no": "bigint",
    "column_name": "string",
    "reason": "string",
    "body": "string",
}


def quarantine_of(staging: Table) -> Table:
    """Return the quarantine table that stores the raw text of records that failed to load into ``staging``."""
    return Table(f"{staging.name}_rejects", REJECT_COLUMNS)
