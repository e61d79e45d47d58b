"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the path length, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from playmart.operators.joins import skew_join
from playmart.scratch import LoopState, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    ``edges`` has two columns, the endpoints of each edge in either order.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    state = LoopState(edges.sparkSession)
    edges = state.advance(edges.filter(col("high") != col("low")).distinct)
    while not _is_star_forest(edges):
        edges = state.advance(
            lambda prev_edges: _small_star(materialize(_large_star(prev_edges))), edges
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return (
        skew_join(edges, min_neighbours, ["low"], "left")
        .select("high", coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    reconnected = (
        skew_join(edges, min_neighbours, ["high"])
        .filter(col("low") != col("least"))
        .select("low", "least")
    )
    return min_neighbours.union(reconnected).toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lesser"), count("*").alias("neighbours")
    )
    return nodes.filter((col("has_lesser") == 1) & (col("neighbours") > 1)).isEmpty()
