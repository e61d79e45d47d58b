"""Deduplicate events, including retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from playmart.functions.events import SESSION_KEY, all_not_null
from playmart.operators.joins import spread_grouping
from playmart.schemas import STAGING_LOGS


def deduplicate_events(logs: DataFrame) -> DataFrame:
    """Return one row per event, with its earliest ``ts`` and the number of ``copies`` received.

    Retries have a later timestamp, so rows with both ``session_id`` and ``item_in_session`` are duplicates when
    they match on every column except ``ts``. Other rows must also match on ``ts``.
    """
    return spread_grouping(logs, SESSION_KEY, _aggregate_duplicates)


def _aggregate_duplicates(logs: DataFrame) -> DataFrame:
    key_columns = [name for name in STAGING_LOGS.columns if name != "ts"]
    ts_key = when(~all_not_null("session_id", "item_in_session"), col("ts")).alias(
        "deciding_time"
    )
    events = logs.groupBy(*key_columns, ts_key).agg(
        F.min("ts").alias("ts"), count("*").alias("copies")
    )
    return events.select(*STAGING_LOGS.columns, "copies")
