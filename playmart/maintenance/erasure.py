"""Delete everything stored about users who closed their account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playmart.functions.events import all_not_null
from playmart.operators.joins import union_all
from playmart.operators.layout import small_file_splits
from playmart.schemas import ERASED_USERS, STAGING_LOGS, Table
from playmart.scratch import materialize
from playmart.warehouse import Warehouse

CLOSE_ACCOUNT_PAGE = "Close Account"


def get_closed_users(logs: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` of every user who has ever closed their account."""
    return (
        logs.filter(all_not_null("user_id") & (col("page") == CLOSE_ACCOUNT_PAGE))
        .select("user_id")
        .distinct()
    )


def erase_closed_users(warehouse: Warehouse) -> DataFrame:
    """Delete closed users' rows by rewriting each affected table and dropping its old files.

    The users are first recorded in ``erased_users``, which filters all later writes, so neither a redelivery nor a
    refresh restores them. Rows with a null ``user_id`` are retained, and fact rows keep their keys. Raw text in the
    load quarantines and state in streaming checkpoints are not searched. Returns each table's ``rows_before``,
    ``rows_deleted``, ``users_deleted`` and ``rows_after``.
    """
    warehouse.insert_missing(
        ERASED_USERS,
        get_closed_users(warehouse.read(STAGING_LOGS)).toDF(ERASED_USERS.key),
    )
    closed_users = warehouse.read(ERASED_USERS).toDF("user_id")
    table_dfs = {}
    for table in (table for table in warehouse.tables() if "user_id" in table.columns):
        warehouse.drop_leftovers(table)
        if warehouse.exists(table):
            table_dfs[warehouse.as_rewritten(table)] = warehouse.read_numbered(table)
    deletion_counts = materialize(
        union_all(
            _count_deletions(table, df, closed_users) for table, df in table_dfs.items()
        )
    )
    affected_tables = {
        row.table_name
        for row in deletion_counts.filter(col("rows_deleted") > 0).collect()
    }
    with small_file_splits(warehouse.spark):
        warehouse.replace_all(
            {
                table: df
                for table, df in table_dfs.items()
                if table.name in affected_tables
            }
        )
    remaining_counts = union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("rows_after")
        )
        for table in table_dfs
    )
    return deletion_counts.join(remaining_counts, "table_name")


def _count_deletions(table: Table, df: DataFrame, closed_users: DataFrame) -> DataFrame:
    user_counts = (
        df.groupBy("user_id")
        .count()
        .join(closed_users.withColumn("closed", lit(1)), "user_id", "left")
    )
    return user_counts.agg(
        lit(table.name).alias("table_name"),
        F.sum("count").alias("rows_before"),
        F.sum(col("count") * col("closed")).alias("rows_deleted"),
        count("closed").alias("users_deleted"),
    ).fillna(0)
