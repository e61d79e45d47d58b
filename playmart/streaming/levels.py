"""Streaming updates for the users dimension and the subscription level report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import all_not_null
from playmart.operators.joins import union_all
from playmart.operators.ranking import max_row_per_key
from playmart.schemas import USERS, Table
from playmart.streaming.runner import StreamRun
from playmart.streaming.tables import UpsertTable
from playmart.warehouse import Warehouse

LIVE_USERS = Table("live_users", {**USERS.columns, "last_ts": "bigint"})


def start_users(
    warehouse: Warehouse, events: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Maintain ``live_users``: the users dimension with a last-seen timestamp for each row.

    The state store holds one entry per dimension row, not per event, and each batch upserts only the affected rows.
    """
    users_df = (
        events.filter(all_not_null("user_id"))
        .groupBy(*USERS.columns)
        .agg(F.max("ts").alias("last_ts"))
    )
    return run.start(
        users_df,
        UpsertTable(warehouse, LIVE_USERS, list(USERS.columns)).write,
        mode="update",
    )


def live_level_counts(warehouse: Warehouse) -> DataFrame:
    """Count users per level, both all-time (``user_count``) and by their latest event (``current_count``)."""
    users_df = warehouse.read(LIVE_USERS)
    all_time_df = (
        users_df.select("user_id", "level")
        .distinct()
        .withColumn("is_current", lit(False))
    )
    current_df = max_row_per_key(
        users_df.filter(all_not_null("last_ts")), ["user_id"], ["last_ts", "level"]
    )
    return (
        union_all([all_time_df, current_df.withColumn("is_current", lit(True))])
        .groupBy("level")
        .agg(
            count_if(~col("is_current")).alias("user_count"),
            count_if("is_current").alias("current_count"),
        )
    )
