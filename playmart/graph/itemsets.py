"""Frequent itemset mining for artists played in the same session.

Itemsets grow one artist at a time through joins and aggregations, which spill to disk and split hot keys.
MLlib's FP-growth would hold each popular artist's entire conditional FP-tree in one task's memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    concat,
    explode,
    lit,
    lpad,
    posexplode,
    size,
    sort_array,
    substr,
    transform,
)

from playmart.functions.events import SESSION_KEY
from playmart.graph.together import get_session_artists
from playmart.operators.joins import skew_join, union_all
from playmart.operators.layout import ensure_parallelism
from playmart.operators.pairs import Baskets
from playmart.scratch import materialize

_COUNT_DIGITS = 12


def find_frequent_itemsets(
    logs: DataFrame, least_sessions: int = 15, one_in: int = 10_000
) -> DataFrame:
    """Find all sets of two or more artists with at least ``least_sessions`` sessions and support >= ``1 / one_in``.

    The search tracks *branches*: a frequent itemset (``prefix``), its candidate extensions (``rest``), and the
    number of ``sessions`` containing both. Large sessions are never collected into an array.
    """
    session_items = get_session_artists(logs)
    session_count = session_items.select(*SESSION_KEY).distinct().count()
    min_count = max(least_sessions, math.ceil(session_count / one_in))
    session_items = materialize(_find_frequent_items(session_items, min_count))

    baskets = Baskets(session_items, SESSION_KEY, "item")
    pairs = baskets.shared_counts(min_count)
    levels = [
        materialize(
            pairs.selectExpr("array(a) AS prefix", "b AS last", "shared AS sessions")
        )
    ]
    branches = None
    while not (extensions := _find_extensions(levels[-1])).isEmpty():
        active_branches = (
            _build_initial_branches(baskets, extensions)
            if branches is None
            else _prune_branches(branches, extensions)
        )
        branches = ensure_parallelism(materialize(_expand_branches(active_branches)))
        candidates = branches.withColumn("last", explode("rest")).groupBy(
            "prefix", "last"
        )
        counts = candidates.agg(F.sum("sessions").alias("sessions"))
        levels.append(materialize(counts.filter(col("sessions") >= min_count)))

    items = array_append("prefix", col("last"))
    artists = sort_array(
        transform(items, lambda item: substr(item, lit(_COUNT_DIGITS + 1)))
    )
    support = (col("sessions") / max(session_count, 1)).alias("support")
    return union_all(levels).select(
        artists.alias("artists"), size(items).alias("set_size"), "sessions", support
    )


def _find_frequent_items(session_artists: DataFrame, min_count: int) -> DataFrame:
    """Keep frequent artists and encode each as an ``item``: the zero-padded session count followed by the name.

    Itemsets then grow from rare artists toward popular ones, so popular artists have few extensions.
    """
    item = concat(
        lpad(col("count").cast("string"), _COUNT_DIGITS, "0"), "artist"
    ).alias("item")
    items = (
        session_artists.groupBy("artist")
        .count()
        .filter(col("count") >= min_count)
        .select("artist", item)
    )
    return skew_join(session_artists, materialize(items), ["artist"]).drop("artist")


def _build_initial_branches(baskets: Baskets, extensions: DataFrame) -> DataFrame:
    cooccurring_items = baskets.partners(extensions.select(col("prefix")[0], "allowed"))
    return cooccurring_items.selectExpr(
        "array(item) AS prefix", "partners AS rest", "1 AS sessions"
    )


def _find_extensions(itemsets: DataFrame) -> DataFrame:
    """Return each prefix's sorted frequent extensions, if it has the two or more needed for a larger itemset."""
    prefixes = itemsets.groupBy("prefix").agg(
        sort_array(collect_list("last")).alias("allowed")
    )
    return prefixes.filter(size("allowed") > 1)


def _prune_branches(branches: DataFrame, extensions: DataFrame) -> DataFrame:
    return skew_join(branches, extensions, ["prefix"]).withColumn(
        "rest", array_intersect("allowed", "rest")
    )


def _expand_branches(branches: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each item in ``rest``, keep the remaining suffix, and merge identical branches."""
    exploded = branches.select(
        "prefix", "rest", "sessions", posexplode("rest").alias("index", "item")
    )
    suffix = F.slice("rest", col("index") + 2, size("rest"))
    return (
        exploded.filter(col("index") + 1 < size("rest"))
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"), suffix.alias("rest")
        )
        .agg(F.sum("sessions").alias("sessions"))
    )
