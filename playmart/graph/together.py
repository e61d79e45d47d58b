"""Artist co-occurrence and similarity based on shared sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, sqrt

from playmart.functions.events import SESSION_KEY, all_not_null
from playmart.functions.timeparts import truncated_div
from playmart.operators.joins import SkewedKeys
from playmart.operators.pairs import Baskets, symmetrize_pairs
from playmart.operators.ranking import top_per_group
from playmart.scratch import materialize

MIN_SHARED_SESSIONS = 2


def get_session_artists(logs: DataFrame) -> DataFrame:
    """Return the distinct artists in each session, materialized for reuse."""
    return materialize(
        logs.filter(all_not_null(*SESSION_KEY, "artist"))
        .select(*SESSION_KEY, "artist")
        .distinct()
    )


def build_cooccurrence_edges(session_artists: DataFrame) -> DataFrame:
    """Build symmetric edges between ``artist`` and ``other_artist`` for pairs with at least two ``shared`` sessions."""
    pairs = Baskets(session_artists, SESSION_KEY, "artist").shared_counts(
        MIN_SHARED_SESSIONS
    )
    return symmetrize_pairs(materialize(pairs), "artist", "other_artist")


def build_edges_with_session_counts(session_artists: DataFrame) -> DataFrame:
    """Build co-occurrence edges with each endpoint's total: ``artist_sessions`` and ``other_artist_sessions``."""
    edges = edges_with_counts = build_cooccurrence_edges(session_artists)
    session_counts = materialize(session_artists.groupBy("artist").count())
    for endpoint in ("artist", "other_artist"):
        edges_with_counts = SkewedKeys(edges, [endpoint]).join(
            edges_with_counts, session_counts.toDF(endpoint, f"{endpoint}_sessions")
        )
    return edges_with_counts


def find_similar_artists(logs: DataFrame, top_n: int = 5) -> DataFrame:
    """Find each artist's nearest neighbours by cosine similarity of session sets, which corrects for popularity."""
    edges = build_edges_with_session_counts(get_session_artists(logs))
    artist_sessions = col("artist_sessions")
    other_sessions = col("other_artist_sessions")
    # Per artist, shared^2 / other_sessions ranks the same as cosine. Avoiding the square root keeps ties exact.
    shared_squared = col("shared").cast("decimal(18, 0)") * col("shared").cast(
        "decimal(18, 0)"
    )
    quotient = truncated_div(shared_squared, other_sessions)
    fraction = (shared_squared % other_sessions).cast("bigint") / other_sessions
    edges = edges.withColumns({"whole": quotient, "rest": fraction})
    top_edges = top_per_group(
        edges, ["artist"], [desc("whole"), desc("rest"), "other_artist"], top_n
    )
    similarity = (
        col("shared") / sqrt(artist_sessions.cast("double") * other_sessions)
    ).alias("similarity")
    return top_edges.select(
        "artist",
        "position",
        "other_artist",
        col("shared").alias("shared_sessions"),
        similarity,
    )
