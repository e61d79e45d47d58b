"""Find pairs of accounts that play nearly the same artists, a sign of duplicate accounts or streaming farms."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from playmart.functions.events import all_not_null
from playmart.operators.joins import SkewedKeys, skew_join
from playmart.operators.layout import get_shuffle_partitions
from playmart.operators.pairs import Baskets
from playmart.scratch import materialize

# False negative rate for a pair exactly at the threshold. The rate is lower for more similar pairs.
MISS_RATE = 0.01
_ARTISTS_PER_TASK = 4096


def similar_listeners(
    logs: DataFrame, threshold: float = 0.5, min_artists: int = 20, band_width: int = 4
) -> DataFrame:
    """Return pairs of users whose artist sets have a Jaccard ``similarity`` of at least ``threshold``.

    MinHash LSH generates candidate pairs, which are then verified against the full sets, so every row is
    exact and only a small share of pairs can be missed. Whether a pair is found depends only on its two users.

    Args:
        band_width: Hashes per band. Each additional hash makes false positive candidates several times rarer,
            and divides the number of bands required to meet ``MISS_RATE`` by ``threshold``.
    """
    user_artists = materialize(
        logs.filter(all_not_null("user_id", "artist"))
        .select("user_id", "artist")
        .distinct()
    )
    set_sizes = materialize(
        user_artists.groupBy("user_id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_artists)
    )
    skewed_users = SkewedKeys(user_artists, ["user_id"])
    num_bands = math.ceil(-math.log(MISS_RATE) / threshold**band_width)
    buckets = materialize(
        _assign_lsh_buckets(
            skewed_users.join(user_artists, set_sizes), band_width, num_bands
        )
    )

    size_a, size_b = col("a.size"), col("b.size")
    candidate_pairs = materialize(
        Baskets(materialize(_select_candidate_buckets(buckets)), ["bucket"], "user")
        .meetings()
        .filter(least(size_a, size_b) >= threshold * greatest(size_a, size_b))
        .selectExpr("a.user_id", "b.user_id AS user_b", "a.size + b.size AS sizes")
        .distinct()
    )
    user_a_artists = skewed_users.join(user_artists, candidate_pairs).withColumnRenamed(
        "user_id", "user_a"
    )
    shared_artists = user_a_artists.join(
        user_artists.withColumnRenamed("user_id", "user_b"),
        ["user_b", "artist"],
        "left_semi",
    )
    pairs = shared_artists.groupBy("user_a", "user_b", "sizes").agg(
        count("*").alias("shared_artists")
    )
    similarity = col("shared_artists") / (col("sizes") - col("shared_artists"))
    return (
        pairs.withColumn("similarity", similarity)
        .filter(col("similarity") >= threshold)
        .drop("sizes")
    )


def _assign_lsh_buckets(
    user_artists: DataFrame, band_width: int, num_bands: int
) -> DataFrame:
    """Assign each user one LSH bucket per band. Rows are repartitioned by salted user id before exploding by band."""
    salt = pmod(xxhash64("artist"), ceil(col("size") / _ARTISTS_PER_TASK))
    repartitioned = user_artists.repartition(
        get_shuffle_partitions(user_artists.sparkSession), "user_id", salt
    )
    hashed = repartitioned.withColumn("code", xxhash64("artist"))
    banded = hashed.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
    min_hashes = [
        F.min(xxhash64("code", col("band") * band_width + i)) for i in range(band_width)
    ]
    buckets = banded.groupBy("user_id", "size", "band").agg(
        xxhash64(*min_hashes).alias("bucket")
    )
    return buckets.select("bucket", struct("user_id", "size").alias("user"))


def _select_candidate_buckets(buckets: DataFrame) -> DataFrame:
    """Keep one bucket per distinct set of two or more users.

    Identical accounts collide in every band, so deduplicating buckets avoids pairing them repeatedly.
    """
    bucket_stats = buckets.groupBy("bucket").agg(
        count("*").alias("users"), bit_xor(xxhash64("user")).alias("who")
    )
    distinct_buckets = (
        bucket_stats.filter(col("users") > 1)
        .groupBy("users", "who")
        .agg(F.min("bucket").alias("bucket"))
    )
    return skew_join(buckets, materialize(distinct_buckets), ["bucket"], "left_semi")
