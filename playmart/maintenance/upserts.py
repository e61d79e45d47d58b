"""Current-state tables with one row per user or song, and the upserts that maintain them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from playmart.functions.events import all_not_null
from playmart.operators.ranking import max_row_per_key
from playmart.schemas import SONGS, USERS, Table
from playmart.warehouse import Warehouse

# ``action`` records the result of the latest upsert for the row: inserted, updated or unchanged.
CURRENT_USERS = USERS.named("current_users").with_columns(
    last_ts="bigint", action="string"
)
CURRENT_SONGS = SONGS.named("current_songs").with_columns(action="string")

# Ordering columns used to select one row per key, highest priority first.
_USER_PRECEDENCE = ("last_ts", "level", "last_name", "first_name", "gender")
_SONG_PRECEDENCE = ("year", "duration", "title", "artist_id")


def upsert_users(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    """Upsert users from ``logs`` into ``current_users``, creating the table if needed, and return it.

    Each user's row comes from their latest event, existing or incoming, so a late-arriving event never overwrites
    a newer one. A row counts as unchanged if only ``last_ts`` differs.
    """
    events = logs.filter(all_not_null("user_id", "ts")).withColumnRenamed(
        "ts", "last_ts"
    )
    latest = max_row_per_key(events, ["user_id"], _USER_PRECEDENCE)
    return _upsert(
        warehouse,
        CURRENT_USERS,
        latest,
        greatest("stored", "delivered"),
        _USER_PRECEDENCE[1:],
    )


def upsert_song_records(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Upsert song records into ``current_songs``, creating the table if needed, and return it.

    An incoming record is treated as a correction: it replaces the entire existing row, nulls included.
    """
    records = max_row_per_key(
        catalog.filter(all_not_null("song_id")), ["song_id"], _SONG_PRECEDENCE
    )
    return _upsert(
        warehouse,
        CURRENT_SONGS,
        records,
        coalesce("delivered", "stored"),
        _SONG_PRECEDENCE,
    )


def _upsert(
    warehouse: Warehouse,
    table: Table,
    incoming: DataFrame,
    merge_expr: Column,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Merge one row per key into a table. ``merge_expr`` chooses between the ``stored`` and ``delivered`` structs."""
    if not warehouse.exists(table):
        return warehouse.replace(table, incoming.withColumn("action", lit("inserted")))
    fields = struct(*incoming.drop(table.key).columns)
    existing = warehouse.read(table).select(table.key, fields.alias("stored"))
    joined = existing.join(
        incoming.select(table.key, fields.alias("delivered")), table.key, "full"
    )
    before, after = (
        struct(*(f"{side}.{name}" for name in tracked_columns))
        for side in ("stored", "winner")
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(before != after, "updated")
        .otherwise("unchanged")
    )
    merged = joined.withColumn("winner", merge_expr).select(
        table.key, "winner.*", action.alias("action")
    )
    return warehouse.replace(table, merged)
