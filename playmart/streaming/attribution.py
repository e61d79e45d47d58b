"""Attribute upgrades to the adverts that preceded them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import all_not_null
from playmart.functions.timeparts import MINUTE_MS, epoch_day, floor_div
from playmart.operators.joins import find_new_rows, skew_join, union_all
from playmart.operators.pruning import collect_epoch_days
from playmart.schemas import Table
from playmart.scratch import materialize
from playmart.streaming.runner import StreamRun
from playmart.streaming.tables import AppendTable
from playmart.warehouse import Warehouse

LOOKBACK_MS = 30 * MINUTE_MS

# One row per upgrade with a null advert_ts, plus one row for each advert attributed to it.
UPGRADE_ADVERTS = Table(
    "upgrade_adverts", dict.fromkeys(("user_id", "upgrade_ts", "advert_ts"), "bigint")
)
# Deduplicated history of advert and upgrade events.
_ATTRIBUTION_EVENTS = Table(
    "advert_moments", {"user_id": "bigint", "ts": "bigint", "page": "string"}
).partitioned(day="int")


def start_attribution(
    warehouse: Warehouse, events: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Join each upgrade to the same user's adverts from the preceding 30 minutes, regardless of arrival order.

    Events can be arbitrarily late, so a stream-stream join could never evict its state. Events are instead stored
    in a table partitioned by day. Each batch appends its new events, combining duplicates before the shuffle,
    and joins them against the relevant day partitions.
    """
    events_table = AppendTable(warehouse, _ATTRIBUTION_EVENTS)
    attribution_table = AppendTable(warehouse, UPGRADE_ADVERTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = events_table.before(
            batch_id, collect_epoch_days(batch_df, "ts", margin_ms=LOOKBACK_MS)
        )
        new_df = materialize(find_new_rows(batch_df, existing_df))
        events_table.write(new_df, batch_id)
        matched_dfs = _join_upgrades_to_adverts(
            upgrades=new_df, adverts=new_df.unionByName(existing_df)
        ), _join_upgrades_to_adverts(upgrades=existing_df, adverts=new_df)
        attribution_table.write(
            union_all(
                [*matched_dfs, _select_page_events(new_df, "Upgrade", "upgrade_ts")]
            ),
            batch_id,
        )

    filtered_df = events.filter(
        all_not_null("user_id", "ts") & col("page").isin("Advert", "Upgrade")
    )
    return run.start(
        filtered_df.select("user_id", "ts", "page", epoch_day("ts").alias("day")),
        process_batch,
    )


def attributed_upgrades(warehouse: Warehouse) -> DataFrame:
    """Return upgrade-advert pairs with ``lag_ms``, plus one row with null advert columns per unattributed upgrade."""
    stored_df = warehouse.read(UPGRADE_ADVERTS)
    upgrades_df = stored_df.groupBy("user_id", "upgrade_ts").agg(
        F.max("advert_ts").alias("advert_ts")
    )
    result_df = stored_df.filter(all_not_null("advert_ts")).unionByName(
        upgrades_df.filter(~all_not_null("advert_ts"))
    )
    return result_df.withColumn("lag_ms", col("upgrade_ts") - col("advert_ts"))


def _join_upgrades_to_adverts(upgrades: DataFrame, adverts: DataFrame) -> DataFrame:
    """Range join on user and 30-minute bucket, so each upgrade is compared with at most one hour of adverts."""
    adverts = _select_page_events(adverts, "Advert", "advert_ts").withColumn(
        "cell", floor_div("advert_ts", LOOKBACK_MS)
    )
    upgrade_bucket = floor_div("upgrade_ts", LOOKBACK_MS)
    candidate_buckets = explode(array(upgrade_bucket - 1, upgrade_bucket))
    upgrades = _select_page_events(upgrades, "Upgrade", "upgrade_ts").withColumn(
        "cell", candidate_buckets
    )
    candidates_df = skew_join(adverts, upgrades, ["user_id", "cell"]).drop("cell")
    return candidates_df.filter(
        (col("upgrade_ts") - col("advert_ts")).between(0, LOOKBACK_MS)
    )


def _select_page_events(events: DataFrame, page: str, ts_alias: str) -> DataFrame:
    return events.filter(col("page") == page).select(
        "user_id", col("ts").alias(ts_alias)
    )
