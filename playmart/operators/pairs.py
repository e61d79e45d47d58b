"""Item co-occurrence for baskets that may contain nearly every item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playmart.operators.joins import SkewedKeys, skew_join
from playmart.scratch import materialize

BLOCK_SIZE = 256


class Baskets:
    """Distinct basket-item memberships, such as the artists played in each session.

    Baskets of up to ``block_size`` items are processed whole. Larger ones are hash-partitioned into blocks
    of about that size and processed one pair of blocks at a time. No item or basket is dropped.

    Args:
        memberships: One row per basket and item, without nulls. It is read several times, so materialize it first.
    """

    def __init__(
        self,
        memberships: DataFrame,
        basket_keys: Sequence[str],
        item: str,
        block_size: int = BLOCK_SIZE,
    ):
        self._basket = list(basket_keys)
        self._block_size = block_size
        memberships = memberships.select(*basket_keys, col(item).alias("item"))
        sizes = memberships.groupBy(*basket_keys).agg(count("*").alias("size"))
        large_sizes = materialize(sizes.filter(col("size") > block_size))
        if large_sizes.isEmpty():
            self._small, self._large = memberships, None
        else:
            skewed_keys = SkewedKeys(memberships, basket_keys)
            self._small = skewed_keys.join(memberships, large_sizes, "left_anti")
            self._large = materialize(skewed_keys.join(memberships, large_sizes))

    def meetings(self) -> DataFrame:
        """Return one row ``(a, b)``, with ``a < b``, for each basket in which two items co-occur."""
        small_pairs = self._small_meetings()
        return (
            small_pairs
            if self._large is None
            else small_pairs.union(self._large_meetings(self._large))
        )

    def shared_counts(self, min_support: int) -> DataFrame:
        """Return pairs ``a < b`` that co-occur in at least ``min_support`` baskets, with the exact count in ``shared``.

        ``min_support`` must be at least 2. The smaller of two shared baskets is neither item's largest, so
        each item can be excluded from its largest basket during candidate generation. That basket is then
        checked only for the candidate pairs, so a basket much larger than all others generates no pairs.
        """
        if min_support < 2:
            raise ValueError("Pairs must share at least two baskets.")
        pairs = self._small_meetings()
        if self._large is None:
            counts = pairs.groupBy("a", "b").agg(count("*").alias("shared"))
        else:
            large = self._large.withColumn("basket", struct("size", *self._basket))
            largest_baskets = materialize(
                large.groupBy("item").agg(F.max("basket").alias("basket"))
            )
            pairs = pairs.union(
                self._large_meetings(
                    large.join(largest_baskets, ["item", "basket"], "left_anti")
                )
            )
            candidates = (
                pairs.groupBy("a", "b")
                .agg(count("*").alias("shared"))
                .filter(col("shared") >= min_support - 1)
            )
            counts = _with_largest_baskets(
                materialize(candidates), largest_baskets, large
            )
        return counts.filter(col("shared") >= min_support)

    def partners(self, candidates: DataFrame) -> DataFrame:
        """For each basket and ``item`` in it, return ``partners``: the item's candidates found in that basket.

        ``candidates`` holds an item and a sorted array of other items. Rows with no match are dropped.
        """
        candidates = candidates.toDF("item", "wanted")
        small_joined = skew_join(
            self._small_baskets().withColumn("item", explode("items")),
            candidates,
            ["item"],
        )
        matches = small_joined.select(
            "item", array_intersect("wanted", "items").alias("partners")
        )
        if self._large is not None:
            large_joined = skew_join(
                self._large, candidates, ["item"]
            ).withColumnRenamed("item", "asker")
            exploded = large_joined.select(
                *self._basket, "asker", explode("wanted").alias("item")
            )
            grouped = exploded.join(
                self._large, [*self._basket, "item"], "left_semi"
            ).groupBy(*self._basket, "asker")
            matches = matches.union(
                grouped.agg(sort_array(collect_list("item"))).drop(*self._basket)
            )
        return matches.filter(size("partners") > 0)

    def _small_baskets(self) -> DataFrame:
        return self._small.groupBy(*self._basket).agg(
            sort_array(collect_list("item")).alias("items")
        )

    def _small_meetings(self) -> DataFrame:
        exploded = self._small_baskets().select(
            "items", posexplode("items").alias("index", "a")
        )
        return exploded.select(
            "a", explode(F.slice("items", col("index") + 2, size("items"))).alias("b")
        )

    def _large_meetings(self, memberships: DataFrame) -> DataFrame:
        num_blocks = ceil(col("size") / self._block_size)
        replicated = memberships.withColumn("own", pmod(xxhash64("item"), num_blocks))
        replicated = replicated.withColumn(
            "other", explode(sequence(lit(0), num_blocks - 1))
        )
        block, other_block = col("own"), col("other")
        replicated = replicated.withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
        block_pairs = replicated.groupBy(*self._basket, "low", "high").agg(
            collect_list(when(block <= other_block, col("item"))).alias("lefts"),
            collect_list(when(block >= other_block, col("item"))).alias("rights"),
        )
        pairs = block_pairs.withColumn("left", explode("lefts")).withColumn(
            "right", explode("rights")
        )
        deduplicated = pairs.filter(
            (col("low") < col("high")) | (col("left") < col("right"))
        )
        return deduplicated.select(
            least("left", "right").alias("a"), greatest("left", "right").alias("b")
        )


def _with_largest_baskets(
    counts: DataFrame, largest_baskets: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Count the only shared basket candidate generation can miss: the smaller of the two items' largest baskets."""
    pairs = counts
    for side in ("a", "b"):
        pairs = SkewedKeys(counts, [side]).join(
            pairs, largest_baskets.toDF(side, f"largest_{side}")
        )
    lookup_item = when(col("largest_a") < col("largest_b"), col("b")).otherwise(
        col("a")
    )
    lookups = pairs.select(
        "a",
        "b",
        lookup_item.alias("item"),
        least("largest_a", "largest_b").alias("basket"),
    )
    uncounted = skew_join(
        lookups, memberships.select("item", "basket"), ["item", "basket"], "left_semi"
    )
    return (
        counts.union(uncounted.select("a", "b", lit(1)))
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each pair ``(a, b)`` in both directions under the given column names, preserving other columns."""
    directions = [
        struct(col(a).alias(left_col), col(b).alias(right_col)) for a, b in ("ab", "ba")
    ]
    return pairs.select(inline(array(*directions)), *pairs.drop("a", "b").columns)
