"""Cluster near-duplicate texts with a MinHash LSH forest, verifying every link against the full shingle sets.

1. Texts with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. Each node is compared with two candidates from the forest: its longest-common-prefix neighbour, and the centre of
   its regions (the node with the greatest total leaf depth). This connects a cluster of any size at linear cost.
3. If a region still spans several components, the nodes outside its largest component are compared exactly with all
   other nodes in the region, in tiles of bounded size. Large regions are first pruned of nodes with too many shingles
   exclusive to their component, as happens when unrelated texts share one long passage. Each tile emits only spanning
   links rather than all similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playmart.llm.arrays import merge_components
from playmart.llm.columns import (
    document_key,
    packed,
    sanitize_text,
    unpack_with_results,
)
from playmart.llm.forest import LshForest
from playmart.llm.shingles import (
    count_exclusive_shingles,
    iter_shingle_sets,
    find_similar_pairs,
)
from playmart.llm.sieve import with_bloom_filter, bloom_anti_join
from playmart.operators.components import find_connected_components
from playmart.operators.joins import skew_join
from playmart.scratch import materialize, materialize_steps

# Approximate size limits for a chunk. A tile contains at most two chunks.
_PIECE_NODES = 256
_SHINGLES_PER_CHUNK = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``threshold``. Pairs below the threshold are never linked. A pair exactly at the threshold is missed with
    probability ``miss_probability``, and more similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (its connected component's minimum id) and ``kept``.

    Texts are split on ASCII whitespace, are case-insensitive for A to Z, and are never truncated. A text shorter than
    one shingle is treated as a single shingle. Null texts and texts with no words are never linked. In each component,
    the row with the smallest id is kept, with null ids sorted last and ties broken by text hash. Rows with the same id
    and text get the same result. Other columns are ignored, and empty input produces empty output.
    """
    return _find_representatives(docs, similarity, id_column, text_column).select(
        col("key.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("keeper.id").alias("component_id"),
        (col("key") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns, deduplicated by id and text."""
    keys = (
        _find_representatives(docs, similarity, id_column, text_column)
        .groupBy("key", "keeper")
        .count()
    )
    kept_keys = keys.filter(col("key") == col("keeper")).select("key")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    packed_docs = packed(
        docs, key=document_key(docs, id_column, text_column)
    ).withColumn("repeat", row_number)
    return unpack_with_results(
        packed_docs.filter(col("repeat") == 1).join(kept_keys, "key", "left_semi")
    )


def _find_representatives(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key``, ``size`` and ``keeper`` (the minimum key in its component)."""
    key = document_key(docs, id_column, text_column)
    texts = docs.select(key.alias("key"), sanitize_text(text_column).alias("text"))
    forest = LshForest(
        similarity.threshold, similarity.miss_probability, similarity.seed
    )

    def compute_representatives() -> DataFrame:
        sketches = materialize(
            _compute_sketches(texts, forest, similarity).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        first = F.min(struct("key", "node")).alias("first")
        nodes = materialize(
            sketches.filter(col("size") > 0)
            .groupBy("digest")
            .agg(first)
            .select("digest", "first.*")
        )
        excluded_nodes = materialize(
            sketches.select("node").join(nodes, "node", "left_anti")
        )
        signatures = bloom_anti_join(
            sketches.select("node", "size", "signature"), excluded_nodes, "node"
        )
        members = materialize(forest.neighbours(signatures))
        components = _find_components(
            members,
            _get_node_texts(nodes.join(members, "node", "left_semi"), texts),
            similarity,
        )

        linked = materialize(nodes.join(components, "node"))
        min_keys = linked.groupBy("component").agg(F.min("key").alias("keeper"))
        representatives = skew_join(linked, min_keys, ["component"]).select(
            "digest", "keeper"
        )
        representatives = nodes.join(representatives, "digest", "left").select(
            "digest", coalesce("keeper", "key").alias("keeper")
        )
        joined = skew_join(
            sketches.select("key", "size", "digest"),
            representatives,
            ["digest"],
            "left",
        )
        return joined.select("key", "size", coalesce("keeper", "key").alias("keeper"))

    return materialize_steps(docs.sparkSession, compute_representatives)


def _compute_sketches(
    texts: DataFrame, forest: LshForest, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``key`` with the ``size``, 128-bit ``digest`` and MinHash ``signature`` of its shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = iter_shingle_sets(batch["text"], similarity.shingle_words)
            rows = [
                (len(s), xxhash.xxh3_128_digest(s.tobytes()), forest.signature(s))
                for s in shingle_sets
            ]
            yield pa.record_batch(
                [batch["key"], *map(pa.array, zip(*rows))],
                ["key", "size", "digest", "signature"],
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches, f"key {key_type}, size long, digest binary, signature binary"
    )


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``text`` of each ``node``. A Bloom filter drops nearly all other texts before the shuffle."""
    nodes = materialize(nodes.select("key", "node"))
    prefiltered = (
        with_bloom_filter(texts, nodes, "key").filter("passes").select("key", "text")
    )
    return materialize(
        prefiltered.dropDuplicates(["key"]).join(nodes, "key").select("node", "text")
    )


def _find_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` reported by the forest."""
    nodes = members.groupBy("node").agg(
        F.max("size").alias("size"), F.sum("leaf_depth").alias("centrality")
    )
    nodes = materialize(nodes.withColumn("component", col("node")))
    nodes = _merge_linked_components(
        nodes,
        _find_tile_links(_build_candidate_tiles(members, nodes), texts, similarity),
    )
    unresolved = _find_unresolved_members(
        members.select("region", "node").join(nodes.drop("centrality"), "node")
    )
    if not unresolved.filter(col("nodes") > _PIECE_NODES).isEmpty():
        unresolved = _find_unresolved_members(
            _prune_unmatchable_members(unresolved, texts, similarity)
        )
    if not unresolved.isEmpty():
        nodes = _merge_linked_components(
            nodes, _find_tile_links(_build_region_tiles(unresolved), texts, similarity)
        )
    return nodes.select("node", "component")


def _merge_linked_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by ``links``."""
    roots = find_connected_components(links).withColumnRenamed("node", "component")
    joined = skew_join(nodes, roots, ["component"], "left")
    return materialize(
        joined.withColumn("component", coalesce("root", "component")).drop("root")
    )


def _join_region_summaries(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join each region's summary to its members. AQE only splits a skewed region if both sides are materialized."""
    return members.join(materialize(summaries), "region")


def _chunk_count(num_nodes: Column, num_shingles: Column) -> Column:
    """Return the number of chunks needed for the given node and shingle counts."""
    return least(
        ceil(greatest(num_nodes / _PIECE_NODES, num_shingles / _SHINGLES_PER_CHUNK)),
        num_nodes,
    )


def _build_candidate_tiles(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build tiles that each contain one candidate and a chunk of the nodes paired with it."""
    scores = (
        members.filter(col("nearest").isNotNull())
        .groupBy("node", "nearest")
        .agg(F.sum("common").alias("rank"))
    )
    neighbours = scores.groupBy("node").agg(
        F.max(struct("rank", "nearest")).nearest.alias("candidate")
    )
    scored_members = members.select("region", "node").join(nodes, "node")
    centres = scored_members.groupBy("region").agg(
        F.max(struct("centrality", "node")).alias("centre")
    )
    member_centres = _join_region_summaries(members.select("region", "node"), centres)
    pairs = neighbours.union(member_centres.groupBy("node").agg(F.max("centre").node))
    pairs = materialize(
        pairs.filter(col("node") != col("candidate")).join(
            nodes.select("node", "size"), "node"
        )
    )

    chunk_counts = pairs.groupBy("candidate").agg(
        _chunk_count(count("*"), F.sum("size")).alias("pieces")
    )
    joined = skew_join(pairs, chunk_counts, ["candidate"])
    tile_id = xxhash64("candidate", pmod(xxhash64("node"), col("pieces")))
    tiles = joined.select(
        tile_id.alias("tile"), explode(array("node", "candidate")).alias("member")
    ).distinct()
    return tiles.select(
        "tile", col("member").alias("node"), col("member").alias("component")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-component regions, with each region's sizes and largest (``main``) component.

    Similar texts share regions in many trees. Regions with the same minimum node are merged to avoid shuffling the
    same text repeatedly.
    """
    members = materialize(members.select("region", "node", "size", "component"))
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    regions = (
        members.groupBy("region")
        .agg(spans_components, F.min("node").alias("least"))
        .filter("mixed")
    )
    merged = _join_region_summaries(members, regions).select(
        col("least").alias("region"), "node", "size", "component"
    )
    merged = materialize(merged.distinct())
    sizes = merged.groupBy("region", "component").agg(
        count("*").alias("nodes"), F.sum("size").alias("shingles")
    )
    main_component = F.max(struct("nodes", "shingles", "component")).alias("main")
    summaries = sizes.groupBy("region").agg(
        main_component, *(F.sum(name).alias(name) for name in ("nodes", "shingles"))
    )
    return materialize(_join_region_summaries(merged, summaries))


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of large regions that provably cannot match another component in the region.

    Shingles exclusive to one component add to the union with any other component, but never to the intersection.
    """
    is_large = col("nodes") > _PIECE_NODES
    nodes = materialize(
        members.filter(is_large).select("node", "component", "size").distinct()
    )
    exclusive = count_exclusive_shingles(
        _with_texts(nodes, texts),
        similarity.shingle_words,
        nodes.agg(F.sum("size")).first()[0],
    )
    member_counts = materialize(
        members.filter(is_large).join(exclusive, "node", "left").fillna(0, ["own"])
    )

    min_exclusive = member_counts.groupBy("region").agg(
        F.min("own").alias("fewest_own")
    )
    max_intersection = col("size") - col("own")
    min_union = col("size") + col("fewest_own")
    threshold = similarity.exact_threshold
    can_match = (
        max_intersection * threshold.denominator >= min_union * threshold.numerator
    )
    matchable = _join_region_summaries(member_counts, min_exclusive).filter(can_match)
    return members.filter(~is_large).unionByName(matchable.select(*members.columns))


def _build_region_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of chunks in a region, unless both belong to its main component.

    The main component's chunks are numbered last.
    """
    is_main = col("component") == col("main.component")
    node_hash = xxhash64("node")
    main_chunks = _chunk_count(col("main.nodes"), col("main.shingles"))
    other_chunks = _chunk_count(
        col("nodes") - col("main.nodes"), col("shingles") - col("main.shingles")
    )
    chunk_id = when(is_main, other_chunks + pmod(node_hash, main_chunks)).otherwise(
        pmod(node_hash, other_chunks)
    )
    paired_chunk_ids = sequence(
        lit(0), when(is_main, other_chunks).otherwise(other_chunks + main_chunks) - 1
    )
    paired = members.withColumn("piece", chunk_id).withColumn(
        "other", explode(paired_chunk_ids)
    )
    tile_id = xxhash64("region", least("piece", "other"), greatest("piece", "other"))
    return paired.filter(col("piece") != col("other")).select(
        tile_id.alias("tile"), "node", "component"
    )


def _with_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    return df.join(
        with_bloom_filter(texts, df, "node").filter("passes").drop("passes"), "node"
    )


def _find_tile_links(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Within each tile, link every component to the smallest component id reachable through similar texts."""

    def iter_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            shingle_sets = iter_shingle_sets(batch["text"], similarity.shingle_words)
            yield from zip(
                batch["tile"].to_pylist(), batch["component"].to_pylist(), shingle_sets
            )

    def iter_spanning_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(iter_rows(batches), itemgetter(0)):
            _, components, shingle_sets = zip(*tile_rows)
            labels = np.arange(len(shingle_sets))
            merge_components(
                labels, *find_similar_pairs(shingle_sets, similarity.exact_threshold)
            )
            yield from {
                (src, components[label])
                for src, label in zip(components, labels)
                if src != components[label]
            }

    def iter_link_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for links in batched(iter_spanning_links(batches), 10_000):
            yield pa.record_batch(list(map(pa.array, zip(*links))), ["one", "other"])

    tile_texts = _with_texts(materialize(tiles), texts).select(
        "tile", "component", "text"
    )
    partitioned = tile_texts.repartition("tile").sortWithinPartitions(
        "tile", "component"
    )
    return partitioned.mapInArrow(iter_link_batches, "one long, other long")
