"""Heavy-hitter song detection without counting the long tail of titles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    from_json,
    inline,
    lit,
    to_json,
    trunc,
)

from playmart.functions.events import SONG_KEY, all_not_null
from playmart.functions.timeparts import utc_date


def monthly_heavy_hitters(logs: DataFrame, min_share: float = 1 / 500) -> DataFrame:
    """Return every song with at least ``min_share`` of a month's plays, and none with less than half that share.

    Each task keeps one frequent-items sketch per month, and only sketches are shuffled. A sketch of k
    counters overestimates by at most 3.5 / k of the plays; here that is under a quarter of ``min_share``.
    """
    num_counters = math.ceil(16 / min_share)
    top_n = math.ceil(2 / min_share)
    frequent_items = call_function(
        "approx_top_k", to_json(array(*SONG_KEY)), lit(top_n), lit(num_counters)
    )
    by_month = logs.filter(all_not_null(*SONG_KEY, "ts")).groupBy(
        trunc(utc_date("ts"), "month").alias("month_start")
    )
    songs = by_month.agg(
        count("*").alias("month_plays"), frequent_items.alias("frequent")
    ).select("*", inline("frequent"))
    parsed_key = from_json("item", "array<string>")
    return songs.filter(col("count") >= 0.75 * min_share * col("month_plays")).select(
        "month_start",
        parsed_key[0].alias("artist"),
        parsed_key[1].alias("song"),
        col("count").alias("estimated_plays"),
        "month_plays",
    )
