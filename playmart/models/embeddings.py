"""Song embeddings in which songs played close together have similar vectors.

Vectors are initialised randomly and iteratively replaced by the normalised, weighted sum of their neighbours'
(Rychalska et al., "Cleora", 2021). This needs only joins and aggregations, so unlike MLlib's Word2Vec it never
holds all song vectors on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sqrt,
    transform,
    zip_with,
)

from playmart.functions.events import SONG_KEY
from playmart.operators.joins import SkewedKeys
from playmart.operators.layout import ensure_parallelism, estimate_parallelism
from playmart.operators.pairs import symmetrize_pairs
from playmart.reports.sequences import song_transitions
from playmart.scratch import LoopState, materialize

# Self-loops stop two songs that are connected only to each other from swapping vectors on every iteration.
_SELF_LOOP_WEIGHT = 1.0
# Target edges per task, and the in-degree above which a song's vectors are pre-aggregated before the shuffle.
_LINKS_PER_TASK = 2_000_000
HUB_LINKS = 50_000


def train_song_embeddings(
    logs: DataFrame, dimensions: int = 32, steps: int = 6
) -> DataFrame:
    """Learn a unit ``vector`` for every song that was played directly before or after another in a session.

    The dot product of two vectors is the songs' cosine similarity. ``neighbours`` counts the adjacent plays
    that a vector was trained on, which indicates how reliable it is.
    """
    transitions = song_transitions(logs).withColumns(
        {"a": array(*SONG_KEY), "b": array("next_artist", "next_song")}
    )
    pairs = transitions.groupBy(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    pairs = materialize(pairs.agg(F.sum("transitions").alias("together")))
    songs = (
        symmetrize_pairs(pairs, "track", "other")
        .groupBy("track")
        .agg(F.sum("together").alias("neighbours"))
    )
    songs = materialize(songs.withColumn("node", monotonically_increasing_id()))
    edges = materialize(_build_edges(pairs, songs))
    source_keys = SkewedKeys(edges, ["node"])
    hubs = materialize(
        edges.groupBy("target")
        .count()
        .filter(col("count") > HUB_LINKS)
        .select("target")
    )
    hub_edges, non_hub_edges = (
        edges.join(broadcast(hubs), "target", how) for how in ("left_semi", "left_anti")
    )
    num_partitions = max(
        edges.count() // _LINKS_PER_TASK + 1, estimate_parallelism(edges)
    )
    has_hubs = not hubs.isEmpty()

    state = LoopState(logs.sparkSession)
    initial_vector = _build_vector(
        dimensions, "float(pmod(xxhash64(track, {n}), 2) * 2 - 1)"
    )
    vectors = state.advance(songs.select, "node", initial_vector.alias("vector"))
    for _ in range(steps):
        # Skip map-side aggregation: most songs have about one edge per task, and a partial sum is twice a vector's size.
        sums = _sum_weighted_vectors(
            source_keys.join(non_hub_edges, vectors)
            .drop("node")
            .repartition(num_partitions, "target"),
            dimensions,
        )
        if has_hubs:
            sums = sums.union(
                _sum_weighted_vectors(source_keys.join(hub_edges, vectors), dimensions)
            )
        vectors = state.advance(
            sums.select, "node", _l2_normalize("vector").alias("vector")
        )
    key_columns = [
        col("track")[index].alias(name) for index, name in enumerate(SONG_KEY)
    ]
    return songs.join(vectors, "node").select(*key_columns, "neighbours", "vector")


def find_similar_songs(
    vectors: DataFrame, artist: str, song: str, count: int = 10
) -> DataFrame:
    """Return a song's nearest neighbours in ``train_song_embeddings`` output, best first; empty if it has no vector."""
    is_seed = (col("artist") == artist) & (col("song") == song)
    candidates = vectors.filter(~is_seed).withColumn(
        "seed", vectors.filter(is_seed).select("vector").scalar()
    )
    scored = candidates.filter(col("seed").isNotNull()).select(
        *SONG_KEY, _dot("vector", "seed").alias("similarity")
    )
    return scored.orderBy(desc("similarity"), *SONG_KEY).limit(count)


def _build_edges(pairs: DataFrame, songs: DataFrame) -> DataFrame:
    """Build edges weighted by count times pointwise mutual information, which downweights globally popular songs."""
    pair_counts = ensure_parallelism(pairs)
    for side in ("a", "b"):
        pair_counts = SkewedKeys(pairs, [side]).join(
            pair_counts, songs.toDF(side, f"neighbours_{side}", f"node_{side}")
        )
    expected_count = (
        col("neighbours_a")
        / songs.agg(F.sum("neighbours")).scalar()
        * col("neighbours_b")
    )
    weight = col("together") * log(col("together") / expected_count)
    edges = (
        pair_counts.select("node_a", "node_b", weight)
        .toDF("a", "b", "weight")
        .filter(col("weight") > 0)
    )
    return symmetrize_pairs(edges, "node", "target").union(
        songs.select("node", "node", lit(_SELF_LOOP_WEIGHT))
    )


def _sum_weighted_vectors(links: DataFrame, dimensions: int) -> DataFrame:
    return (
        links.groupBy("target")
        .agg(_build_vector(dimensions, "sum(weight * vector[{n}])"))
        .toDF("node", "vector")
    )


def _build_vector(dimensions: int, element_template: str) -> Column:
    return expr(
        f"array({', '.join(element_template.format(n=n) for n in range(dimensions))})"
    )


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: str) -> Column:
    def divide_by_norm(squared_norm: Column) -> Column:
        return transform(
            vector,
            lambda x: (x / sqrt(greatest(squared_norm, lit(1e-30)))).cast("float"),
        )

    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)
