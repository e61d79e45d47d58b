"""Weighted PageRank over artist transitions between consecutive plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from playmart.functions.events import all_not_null
from playmart.operators.joins import SkewedKeys, skew_join
from playmart.reports.sequences import plays_with_next
from playmart.scratch import LoopState, materialize

DAMPING = 0.85
STEPS = 20
_CHECKPOINT_INTERVAL = 5
# Virtual node holding the teleport and dangling-node mass that each artist receives in the next iteration.
_DANGLING_POOL_NODE = -1


def compute_pagerank(
    logs: DataFrame, steps: int = STEPS, damping: float = DAMPING
) -> DataFrame:
    """Return each artist's PageRank ``score`` after ``steps`` iterations and weighted in-degree, ``in_weight``.

    An edge's weight is the number of times one artist was directly followed by another. Dangling nodes
    (artists without outgoing edges) distribute their score evenly across all artists. Scores sum to 1.
    """
    next_artist = when(col("next_artist") != col("artist"), col("next_artist")).alias(
        "next_artist"
    )
    transitions = (
        plays_with_next(logs)
        .select("artist", next_artist)
        .groupBy("artist", "next_artist")
    )
    transitions = materialize(transitions.agg(count("next_artist").alias("weight")))
    artists = materialize(_build_artist_nodes(transitions))
    node_count, dangling_count = artists.agg(
        greatest(count("*"), lit(1)), count_if(col("out_weight") == 0)
    ).first()
    edges = materialize(_build_edges(transitions, artists, node_count, damping))
    skewed_keys = SkewedKeys(edges, ["node"])

    pool_score = (1 - damping + damping * dangling_count / node_count) / node_count
    scores = edges.select("node").distinct()
    scores = scores.withColumn(
        "score",
        when(col("node") == _DANGLING_POOL_NODE, pool_score).otherwise(1 / node_count),
    )
    state = LoopState(logs.sparkSession)
    for step in range(1, steps + 1):
        contributions = skewed_keys.join(edges, scores).groupBy(
            col("target").alias("node")
        )
        scores = contributions.agg(F.sum(col("score") * col("factor")).alias("score"))
        if step % _CHECKPOINT_INTERVAL == 0:
            scores = state.advance(scores.select, "node", "score")
    return artists.join(scores, "node").select("artist", "score", "in_weight")


def _build_artist_nodes(transitions: DataFrame) -> DataFrame:
    endpoints = transitions.select(
        "weight", posexplode(array("artist", "next_artist")).alias("incoming", "artist")
    )
    weights = (
        endpoints.filter(all_not_null("artist"))
        .groupBy("artist")
        .agg(
            F.sum(col("weight") * col("incoming")).alias("in_weight"),
            F.sum(col("weight") * (1 - col("incoming"))).alias("out_weight"),
        )
    )
    return weights.withColumn("node", monotonically_increasing_id())


def _build_edges(
    transitions: DataFrame, artists: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build edges whose ``factor`` is the fraction of the source's score added to the target's next score.

    The pool node is computed one iteration ahead, from the contributions to dangling nodes. Each iteration
    is therefore a single join and sum, with no global aggregation in between.
    """
    targets = artists.selectExpr(
        "artist AS next_artist", "node AS target", "out_weight = 0 AS dead_end"
    )
    edges = SkewedKeys(transitions, ["artist"]).join(
        skew_join(transitions, targets, ["next_artist"]), artists
    )
    factor = (damping * col("weight") / col("out_weight")).alias("factor")
    transition_edges = edges.select("node", "target", "dead_end", factor)
    from_pool = targets.select(
        lit(_DANGLING_POOL_NODE).alias("node"),
        "target",
        "dead_end",
        lit(1.0).alias("factor"),
    )

    to_target = struct("target", "factor")
    to_pool = struct(
        lit(_DANGLING_POOL_NODE).alias("target"),
        (col("factor") * damping / node_count).alias("factor"),
    )
    out_edges = inline(
        when(col("dead_end"), array(to_target, to_pool)).otherwise(array(to_target))
    )
    teleport_edges = artists.select(
        "node",
        lit(_DANGLING_POOL_NODE).alias("target"),
        lit((1 - damping) / node_count).alias("factor"),
    )
    return (
        transition_edges.union(from_pool)
        .select("node", out_edges)
        .union(teleport_edges)
    )
