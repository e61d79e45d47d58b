"""Approximate distinct listener and song counts for any period, from fixed-size daily sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    xxhash64,
)

from playmart.functions.events import SONG_KEY, all_not_null
from playmart.functions.timeparts import utc_date
from playmart.schemas import Table
from playmart.warehouse import Warehouse

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%, so a 5% bound is six standard errors.
_REGISTER_BITS = 14

DAILY_SKETCHES = Table(
    "daily_sketches",
    {
        "day": "date",
        "level": "string",
        "plays": "bigint",
        "listeners": "binary",
        "songs": "binary",
    },
)


def write_daily_sketches(warehouse: Warehouse, logs: DataFrame) -> None:
    """Write exact play counts and HyperLogLog sketches of listeners and songs per UTC day and level."""
    by_day_and_level = logs.filter(all_not_null(*SONG_KEY, "user_id", "ts")).groupBy(
        utc_date("ts").alias("day"), "level"
    )
    sketches = by_day_and_level.agg(
        count("*").alias("plays"),
        hll_sketch_agg("user_id", _REGISTER_BITS).alias("listeners"),
        hll_sketch_agg(xxhash64(*SONG_KEY), _REGISTER_BITS).alias("songs"),
    )
    warehouse.replace_all({DAILY_SKETCHES: sketches})


def period_estimates(warehouse: Warehouse) -> DataFrame:
    """Return play counts and estimated distinct listeners and songs per level, by day, week, month and overall."""
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
        "all": lit(None),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    sketches = warehouse.read(DAILY_SKETCHES).select("*", inline(array(*periods)))
    return sketches.groupBy("grain", "period_start", "level").agg(
        *_merged_sketch_aggregates()
    )


def range_estimates(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Return play counts and estimated distinct listeners and songs per level for an inclusive date range."""
    return (
        warehouse.read(DAILY_SKETCHES)
        .filter(col("day").between(start_date, end_date))
        .groupBy("level")
        .agg(*_merged_sketch_aggregates())
    )


def _merged_sketch_aggregates() -> list[Column]:
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("listeners", "songs")
    ]
    return [F.sum("plays").alias("plays"), *estimates]
