"""Graph queries that run on the historical data in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.graph import communities, identity, itemsets, pagerank, together
from playmart.sources.data_folder import DataFolder


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's five most similar artists by session co-occurrence, normalized for popularity."""
    return together.find_similar_artists(DataFolder(spark, data_dir).logs)


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids linked transitively by shared names, as candidates for merging."""
    return identity.cluster_artist_ids(DataFolder(spark, data_dir).catalog)


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over transitions between consecutive plays."""
    return pagerank.compute_pagerank(DataFolder(spark, data_dir).logs)


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of artists frequently played in the same session, as playlist seeds."""
    return itemsets.find_frequent_itemsets(DataFolder(spark, data_dir).logs)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into communities as a proxy for genres, which the catalog lacks."""
    return communities.detect_artist_communities(DataFolder(spark, data_dir).logs)
