"""Reconcile daily row counts between staged events and the stored fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from playmart.errors import UnbalancedLoadError
from playmart.functions.events import SONG_KEY, is_complete_play, is_play
from playmart.functions.timeparts import to_utc_timestamp_ntz
from playmart.operators.joins import union_all
from playmart.plans.star import count_catalog_matches
from playmart.schemas import SONGPLAYS
from playmart.warehouse import Warehouse


def reconcile_fact(
    warehouse: Warehouse, logs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Store and return the ``daily_reconciliation`` of the stored fact table.

    Raises ``UnbalancedLoadError`` if ``fact_rows`` differs from ``plays - rejected + extra_rows`` on any
    day. The results remain in ``fact_reconciliation`` for debugging.
    """
    reconciliation = warehouse.store(
        "fact_reconciliation",
        daily_reconciliation(logs, catalog, warehouse.read(SONGPLAYS)),
    )
    with_expected = reconciliation.withColumn(
        "expected", col("plays") - col("rejected") + col("extra_rows")
    )
    if (
        mismatch := with_expected.filter(col("fact_rows") != col("expected"))
        .orderBy("event_date")
        .first()
    ):
        raise UnbalancedLoadError(
            f"The fact has {mismatch.fact_rows} rows on {mismatch.event_date}, but staging accounts for {mismatch.expected}."
        )
    return reconciliation


def daily_reconciliation(
    logs: DataFrame, catalog: DataFrame, fact: DataFrame
) -> DataFrame:
    """Count events, plays and fact rows per day, along with rejected, unmatched and ambiguously matched plays.

    Events with no timestamp are grouped under a null date. Events are pre-aggregated by day and song before
    the catalog join, so each song contributes at most one row per day to the join.
    """
    daily_song_counts = logs.groupBy(
        to_utc_timestamp_ntz("ts").cast("date").alias("event_date"), *SONG_KEY
    ).agg(
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
        count_if(is_complete_play()).alias("accepted"),
    )
    staging_counts = daily_song_counts.join(
        count_catalog_matches(catalog), list(SONG_KEY), "left"
    )
    fact_counts = fact.groupBy(col("start_time").cast("date").alias("event_date")).agg(
        count("*").alias("fact_rows")
    )
    accepted = col("accepted")
    matches = col("matches")
    return (
        union_all([staging_counts, fact_counts])
        .groupBy("event_date")
        .agg(
            _sum_or_zero(col("events")).alias("events"),
            _sum_or_zero(col("plays")).alias("plays"),
            _sum_or_zero(col("plays") - accepted).alias("rejected"),
            _sum_or_zero(when(matches.isNull(), accepted)).alias("unmatched"),
            _sum_or_zero(when(matches > 1, accepted)).alias("ambiguous"),
            _sum_or_zero(accepted * (matches - 1)).alias("extra_rows"),
            _sum_or_zero(col("fact_rows")).alias("fact_rows"),
        )
    )


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
