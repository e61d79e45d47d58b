"""Recommend artists that a user has not played yet and is likely to play.

Artists are grouped into communities (*scenes*) by label propagation: users and artists alternately take the label
that most increases the modularity of their bipartite graph (Barber, "Modularity and community detection in bipartite
networks", 2007). This uses every play, needs no preset number of communities, and costs a few joins on the observed
user-artist pairs. It never generates artist pairs or scores a user against all artists.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playmart.functions.events import is_complete_play
from playmart.functions.timeparts import midnight_ms
from playmart.operators.joins import SkewedKeys, skew_join
from playmart.operators.ordered import SlicedWindow
from playmart.operators.ranking import top_per_group
from playmart.scratch import LoopState, materialize

_PROPAGATION_ITERATIONS = 3
# Affinities are scaled to integers so that their sums, and therefore ties, do not depend on row order.
_AFFINITY_SCALE = 1000
# Added to each community's listener count so that the only artist in a tiny community does not get an inflated score.
_SHRINKAGE = 20
# Every user's weight for the global community, an extra one that has a null label and contains all artists.
_GLOBAL_POPULARITY_WEIGHT = 0.5
_RANKS_PER_ROW = 4096


def artist_recommendations(logs: DataFrame, cut: date, count: int = 10) -> DataFrame:
    """Recommend ``count`` unplayed artists per user, or all available if fewer, based on plays before ``cut``.

    An artist's ``score`` is its community's share of the user's affinity, times its share of that community's
    listeners, or the equivalent global popularity score if higher. If a user has played n artists in a community,
    the best unplayed ones are within its top n + ``count``, so pruning to those still gives the exact top scores.
    """
    plays = logs.filter(is_complete_play() & (col("ts") < midnight_ms(cut)))
    affinity = ceil(log1p(F.count("*")) * _AFFINITY_SCALE).alias("liking")
    interactions = materialize(plays.groupBy("user_id", "artist").agg(affinity))
    artist_keys = SkewedKeys(interactions, ["artist"])
    user_keys = SkewedKeys(interactions, ["user_id"])
    own_and_global = explode(
        array(struct("label"), struct(lit(None).cast("string").alias("label")))
    )
    labelled = materialize(
        artist_keys.join(
            interactions, _detect_communities(interactions, artist_keys, user_keys)
        ).withColumn("scene", own_and_global)
    )

    preferences = labelled.groupBy("user_id", "scene").agg(
        F.sum("liking").alias("own"), (F.count("*") + count).alias("depth")
    )
    preferences = user_keys.join(
        preferences, interactions.groupBy("user_id").agg(F.sum("liking").alias("all"))
    )
    share = when(col("scene.label").isNull(), _GLOBAL_POPULARITY_WEIGHT).otherwise(
        col("own") / col("all")
    )
    candidate_ranks = materialize(
        _explode_ranks(
            preferences.select("user_id", "scene", "depth", share.alias("share"))
        )
    )

    candidates = skew_join(
        candidate_ranks,
        materialize(_rank_community_artists(labelled)),
        ["scene", "rank"],
    )
    scored = candidates.groupBy("user_id", "artist").agg(
        F.max(col("share") * col("standing")).alias("score")
    )
    unplayed = scored.join(interactions, ["user_id", "artist"], "left_anti")
    top_artists = top_per_group(unplayed, ["user_id"], [desc("score"), "artist"], count)
    return top_artists.select("user_id", "position", "artist", "score")


def _detect_communities(
    interactions: DataFrame, artist_keys: SkewedKeys, user_keys: SkewedKeys
) -> DataFrame:
    """Assign each ``artist`` a community ``label`` by label propagation, starting with one community per artist."""
    total = interactions.agg(F.sum("liking")).first()[0] or 1
    state = LoopState(interactions.sparkSession)
    edges = interactions.withColumn("label", col("artist"))
    for _ in range(_PROPAGATION_ITERATIONS):
        user_labels = state.advance(_select_best_labels, edges, "user_id", total)
        artist_labels = state.advance(
            _select_best_labels,
            user_keys.join(interactions, user_labels),
            "artist",
            total,
        )
        edges = artist_keys.join(interactions, artist_labels)
    return artist_labels


def _select_best_labels(links: DataFrame, member: str, total: int) -> DataFrame:
    """Select each member's neighbouring label with the highest modularity gain (observed minus expected affinity)."""
    label_weights = materialize(
        links.groupBy(member, "label").agg(F.sum("liking").alias("pull"))
    )
    candidates = label_weights
    for key, name in ((member, "strength"), ("label", "volume")):
        candidates = SkewedKeys(label_weights, [key]).join(
            candidates, label_weights.groupBy(key).agg(F.sum("pull").alias(name))
        )
    gain = col("pull") - col("strength") * (col("volume") / total)
    return candidates.groupBy(member).agg(
        F.max(struct(gain, "label"))["label"].alias("label")
    )


def _rank_community_artists(labelled: DataFrame) -> DataFrame:
    """Rank each community's artists by listener share (``standing``). Ties are common and are broken by hash."""
    artists = materialize(
        labelled.groupBy("scene", "artist").agg(F.count("*").alias("listeners"))
    )
    sizes = artists.groupBy("scene").agg(
        (F.sum("listeners") + _SHRINKAGE).alias("size")
    )
    sort_keys = {"tier": -col("listeners"), "lot": pmod(xxhash64("artist"), lit(64))}
    window = SlicedWindow(["scene"], [*sort_keys, "artist"], struct(*sort_keys))
    ranked = window.with_running_sums(
        skew_join(artists, sizes, ["scene"]).withColumns(sort_keys), rank=lit(1)
    )
    return ranked.select(
        "scene", "rank", "artist", (col("listeners") / col("size")).alias("standing")
    )


def _explode_ranks(preferences: DataFrame) -> DataFrame:
    """Explode to one row per ``rank`` from 1 to ``depth``, in chunks to avoid skew from heavy users such as venues."""
    chunk_starts = explode(sequence(lit(1), "depth", lit(_RANKS_PER_ROW)))
    chunks = preferences.withColumn("first", chunk_starts).repartition(
        "user_id", "scene", "first"
    )
    ranks = explode(
        sequence("first", least("depth", col("first") + _RANKS_PER_ROW - 1))
    )
    return chunks.withColumn("rank", ranks).drop("first", "depth")
