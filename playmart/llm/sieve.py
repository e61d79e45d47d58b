"""A fixed-size, single-hash Bloom filter for pre-filtering a large table before a shuffle join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    xxhash64,
)

# 2**20 cells of 64 bits cap the broadcast at 16 MB, regardless of the number of keys.
_BLOOM_FILTER_CELLS = 2**20


def with_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Add a ``passes`` column that is true for every row whose ``key`` is in ``keys_df``. False positives can occur."""
    key_hash = xxhash64(key)
    cell = shiftright(key_hash, 6).bitwiseAND(_BLOOM_FILTER_CELLS - 1)
    bloom_filter = keys_df.groupBy(cell.alias("_cell")).agg(
        bit_or(_bit_mask(key_hash)).alias("_bits")
    )
    might_contain = coalesce(
        col("_bits").bitwiseAND(_bit_mask(key_hash)) != 0, lit(False)
    )
    joined = df.join(broadcast(bloom_filter), cell == col("_cell"), "left")
    return joined.withColumn("passes", might_contain).drop("_cell", "_bits")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Anti join ``df`` with ``keys_df``, scanning ``df`` twice but shuffling only rows that pass the Bloom filter."""
    flagged = with_bloom_filter(df, keys_df, key)
    false_positives = flagged.filter("passes").join(
        keys_df.select(key), key, "left_anti"
    )
    return flagged.filter(~col("passes")).unionByName(false_positives).drop("passes")


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
