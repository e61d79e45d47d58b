"""Community detection on the artist co-occurrence graph.

Implements the local moving phase of the Louvain method (Blondel et al., "Fast unfolding of communities in
large networks", 2008), with synchronous label updates in each sweep.
"""

from __future__ import annotations

import logging
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, pmod, struct, when, xxhash64

from playmart.graph.together import build_cooccurrence_edges, get_session_artists
from playmart.operators.joins import SkewedKeys, skew_join
from playmart.scratch import LoopState, materialize

log = logging.getLogger(__name__)

# Fully synchronous updates can oscillate forever, so one in this many artists is skipped in each sweep.
_SKIP_MOVE_ONE_IN = 4


def detect_artist_communities(logs: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return each linked artist's ``strength``, ``community`` (its minimum artist name) and ``community_size``.

    Edges are weighted by shared sessions. Each artist moves to the neighbouring community with the highest
    modularity gain, until a sweep gains less than ``tolerance``. The best assignment found is returned.
    """
    edges = build_cooccurrence_edges(get_session_artists(logs))
    artists = materialize(
        edges.groupBy("artist").agg(F.sum("shared").alias("strength"))
    )
    total_strength = float(artists.agg(F.sum("strength")).first()[0] or 1)
    # A zero-weight self-loop lets an artist stay in a community where it has no neighbour.
    self_loops = artists.withColumns({"other_artist": col("artist"), "shared": lit(0)})
    edges = materialize(skew_join(edges, artists, ["artist"]).unionByName(self_loops))
    skewed_keys = SkewedKeys(edges, ["other_artist"])

    best_labels = current_labels = artists.withColumn("label", col("artist"))
    best_modularity = -1.0
    # Each sweep scores the previous assignment, so the best one may be two sweeps old.
    volume_state, *label_states = (LoopState(logs.sparkSession) for _ in range(4))
    for sweep, label_state in enumerate(cycle(label_states)):
        candidates = _get_candidate_communities(
            edges,
            skewed_keys,
            volume_state.advance(_with_community_volumes, current_labels),
        )
        next_labels = label_state.advance(
            _update_labels, candidates, total_strength, sweep
        )
        modularity = (
            next_labels.agg(F.sum("worth_before")).first()[0] or 0.0
        ) / total_strength
        log.info("Modularity after %d sweeps: %.4f", sweep, modularity)
        gain = modularity - best_modularity
        if gain > 0:
            best_labels = current_labels
            best_modularity = modularity
        if gain < tolerance:
            break
        current_labels = next_labels

    communities = best_labels.groupBy("label").agg(
        F.min("artist").alias("community"), count("*").alias("community_size")
    )
    return skew_join(best_labels, communities, ["label"]).select(
        "artist", "strength", "community", "community_size"
    )


def _with_community_volumes(artists: DataFrame) -> DataFrame:
    volumes = artists.groupBy("label").agg(F.sum("strength").alias("volume"))
    return skew_join(artists, volumes, ["label"]).select(
        col("artist").alias("other_artist"), "label", "volume"
    )


def _get_candidate_communities(
    edges: DataFrame, skewed_keys: SkewedKeys, labels: DataFrame
) -> DataFrame:
    """Return each artist's total edge weight to each adjacent community, with that community's ``volume``."""
    return (
        skewed_keys.join(edges, labels)
        .groupBy("artist", "strength", "label", "volume")
        .agg(
            F.sum("shared").alias("pull"),
            bool_or(col("artist") == col("other_artist")).alias("is_own"),
        )
    )


def _update_labels(options: DataFrame, total: float, sweep: int) -> DataFrame:
    """Return each artist's next ``label`` and ``worth_before``, its modularity contribution before the sweep."""
    strength = col("strength")
    volume = col("volume")
    is_own = col("is_own")
    contribution = col("pull") - strength * (volume / total)
    gain = when(is_own, contribution + strength * (strength / total)).otherwise(
        contribution
    )
    if sweep == 0:
        # All communities start as singletons. Moving only toward higher-strength artists prevents label swaps.
        can_move = struct(volume, "label") > struct(
            strength.alias("volume"), col("artist").alias("label")
        )
    else:
        can_move = pmod(xxhash64("artist", lit(sweep)), lit(_SKIP_MOVE_ONE_IN)) != 0
    return (
        options.filter(is_own | can_move)
        .groupBy("artist", "strength")
        .agg(
            F.max(struct(gain, is_own, "label"))["label"].alias("label"),
            F.sum(when(is_own, contribution)).alias("worth_before"),
        )
    )
