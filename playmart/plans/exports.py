"""Denormalized export of plays for reporting tools that do not support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.functions.timeparts import calendar_parts
from playmart.operators.joins import SkewedKeys
from playmart.operators.ranking import min_row_per_key
from playmart.schemas import Table
from playmart.warehouse import Warehouse

WIDE_PLAYS = Table(
    "wide_plays",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "weekday": "int",
        "user_id": "bigint",
        "session_id": "bigint",
        "level": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "song_id": "string",
        "title": "string",
        "release_year": "int",
        "artist_id": "string",
        "artist_name": "string",
        "artist_location": "string",
    },
    sort_key="start_time",
).partitioned(year="int", month="int")


def wide_plays(
    fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return exactly one row per fact row, enriched with attributes from all four dimensions.

    Dimension keys are not unique, so each dimension is first deduplicated to its minimum row per key.
    The time dimension is a function of ``start_time``, so its columns are derived rather than joined.
    """
    artists = artists.withColumnsRenamed(
        {"name": "artist_name", "location": "artist_location"}
    )
    dimensions = {
        "user_id": min_row_per_key(
            users, ["user_id"], ["first_name", "last_name", "gender"]
        ),
        "song_id": min_row_per_key(
            songs, ["song_id"], ["title", "year"]
        ).withColumnRenamed("year", "release_year"),
        "artist_id": min_row_per_key(
            artists, ["artist_id"], ["artist_name", "artist_location"]
        ),
    }
    fact = fact.select("start_time", "session_id", "level", *dimensions)
    wide_df = fact
    for join_key, dimension in dimensions.items():
        wide_df = SkewedKeys(fact, [join_key]).join(wide_df, dimension, "left")
    return wide_df.withColumns(calendar_parts("start_time")).select(*WIDE_PLAYS.columns)


def write_wide_plays(
    warehouse: Warehouse,
    fact: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
) -> DataFrame:
    """Overwrite the export, partitioned by year and month, and return its rows."""
    return warehouse.replace(WIDE_PLAYS, wide_plays(fact, users, songs, artists)).drop(
        *WIDE_PLAYS.partition_by
    )
