"""Group near-duplicate embeddings with an exact subspace pigeonhole join.

Unit vectors with cosine similarity ``c`` have squared distance ``2 - 2c``. When split into blocks of a few
dimensions, two such vectors must be within a proportional share of that distance in at least one block. Each block
is therefore range-joined independently using k-d cells, and the candidates are verified on the full vectors. A
random rotation first spreads the variance evenly across the blocks.

Each pair is assigned to the first block in which it is close, so the union needs no deduplication shuffle. Tasks
return link counts and spanning links rather than all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from playmart.llm.arrays import merge_components
from playmart.llm.kd_cells import KdCells
from playmart.operators.components import find_connected_components
from playmart.operators.joins import skew_join, union_all
from playmart.scratch import materialize

# Target number of vector elements per cell. A tile holds at most about four times as many.
_CELL_NUMBERS = 2**20
# The sample only affects partitioning, never the result. It has at most 16 * 2**12 vectors.
_SAMPLES_PER_CELL = 16
_MAX_LEVELS = 12
# Batch sizes for comparing a cell's own vectors (leaf rows) with probe vectors within a task.
_LEAF_ROWS = 256
_PROBE_BATCH_SIZE = 1024
_TILE_KEY = ("block", "cell", "low_piece", "high_piece")
_LINK_SCHEMA = "node long, links long, peer long"


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    block_dimensions: int = 8,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link exactly the pairs of rows whose double-precision cosine similarity is at least ``threshold``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are
    vectors of different lengths. Each row counts as a separate vector, so duplicate rows link to each other. A
    component's id is null only if all its ids are null. Other columns are ignored, and empty input returns no rows.

    Returns:
        For each row: the id, ``n_links`` (number of other rows linked directly), ``component_id`` (the minimum id
        in its connected component) and ``kept`` (whether that is the row's own id).
    """
    vector = col(vector_column)
    digest = when(
        _is_valid_vector(vector), struct(xxhash64(vector), xxhash64(lit(1), vector))
    )
    hashed_vectors = vectors.select(
        col(id_column).alias("id"), digest.alias("digest"), vector.alias("vector")
    )
    nodes = hashed_vectors.filter(col("digest").isNotNull()).groupBy("digest", "vector")
    nodes = nodes.agg(F.count("*").alias("copies"), F.min("id").alias("least_id"))
    nodes = materialize(
        nodes.withColumns(
            {"node": monotonically_increasing_id(), "length": size("vector")}
        )
    )

    edges = [vectors.sparkSession.createDataFrame([], _LINK_SCHEMA).limit(0)]
    for length, count in (
        nodes.groupBy("length").count().filter(col("count") > 1).collect()
    ):
        same_length_nodes = nodes.filter(col("length") == length).select(
            "node", "copies", "vector"
        )
        edges.append(
            _pigeonhole_join(
                same_length_nodes,
                count,
                _Subspaces(length, block_dimensions, threshold, seed),
            )
        )
    edges = materialize(union_all(edges))

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    roots = find_connected_components(edges.select("node", "peer"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    nodes = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    root = coalesce("root", "node").alias("root")
    nodes = materialize(nodes.select("digest", "least_id", n_links.alias("n"), root))
    labelled_nodes = skew_join(
        nodes, nodes.groupBy("root").agg(F.min("least_id").alias("component")), ["root"]
    )
    component_id = coalesce("component", "id")
    return skew_join(
        hashed_vectors.drop("vector"), labelled_nodes, ["digest"], "left"
    ).select(
        col("id").alias(id_column),
        coalesce("n", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return all_finite & exists(vector, lambda x: x != 0)


class _Subspaces:
    """A random rotation and the blocks of rotated dimensions, each with a squared-distance budget."""

    def __init__(self, length: int, block_dimensions: int, threshold: float, seed: int):
        self.length, self.threshold = length, threshold
        self._rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((length, length))
        ).Q
        self.blocks = [
            slice(*bounds)
            for bounds in pairwise([*range(0, length, block_dimensions), length])
        ]
        # The tolerance is far larger than any floating-point error, so rounding cannot drop a link.
        self.budgets = [
            (2 - 2 * threshold) * (block.stop - block.start) / length + 1e-10
            for block in self.blocks
        ]

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to a float64 matrix, scaling each exactly by a power of two so squares cannot overflow."""
        values = (
            pc.list_flatten(vectors)
            .cast(pa.float64(), safe=False)
            .to_numpy()
            .reshape(-1, self.length)
        )
        return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])

    def rotated(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix @ self._rotation) / np.linalg.norm(matrix, axis=1, keepdims=True)

    def close(self, block: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the point pairs within a block's distance budget, given their coordinates in that block."""
        # Rewrite |a - b|^2 <= budget as dot(a, b) - |b|^2/2 >= (|a|^2 - budget)/2: one product and one comparison.
        products = np.column_stack([left, np.ones(len(left))]) @ np.vstack(
            [right.T, (right**2).sum(axis=1) / -2]
        )
        return (
            products >= ((left**2).sum(axis=1, keepdims=True) - self.budgets[block]) / 2
        )


def _pigeonhole_join(nodes: DataFrame, count: int, subspaces: _Subspaces) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``links`` count in that tile and a connected ``peer``."""
    rows_per_cell = max(_CELL_NUMBERS // subspaces.length, 1)
    levels = min(_levels(count, rows_per_cell), _MAX_LEVELS)
    sample_size = _SAMPLES_PER_CELL * 2 ** max(levels, 6) if levels else 0
    sample = (
        nodes.select("vector")
        .sample(min(1.0, sample_size / count), seed=0)
        .limit(sample_size)
        .toArrow()["vector"]
    )
    sample = subspaces.rotated(subspaces.matrix(sample))
    trees = [KdCells(sample[:, block], levels) for block in subspaces.blocks]
    # Salt skewed cells into shards. Each pair of shards forms a tile.
    shard_counts = {
        (block, cell): math.ceil(estimated_rows / (2 * rows_per_cell))
        for block, cell, rows, _ in _assign_to_cells(sample, trees, subspaces)
        if (estimated_rows := count * len(rows) / max(len(sample), 1))
        > 4 * rows_per_cell
    }

    def assign_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, cell, rows, in_cell in _assign_to_cells(
                subspaces.rotated(subspaces.matrix(batch["vector"])), trees, subspaces
            ):
                cell_batch, num_shards = batch.take(rows), shard_counts.get(
                    (block, cell), 1
                )
                shard_ids = cell_batch["draw"].to_numpy() % num_shards
                payload = {
                    name: cell_batch[name] for name in ("node", "copies", "vector")
                }
                for other_shard in range(num_shards):
                    tile_key = np.broadcast_arrays(
                        block,
                        cell,
                        np.minimum(shard_ids, other_shard),
                        np.maximum(shard_ids, other_shard),
                    )
                    yield pa.record_batch(
                        payload
                        | {"at_home": in_cell, "piece": shard_ids}
                        | dict(zip(_TILE_KEY, tile_key))
                    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, subspaces)

    schema_fields = [
        f"node long, copies long, vector {nodes.schema['vector'].dataType.simpleString()}, at_home boolean"
    ]
    schema_fields += [f"{name} long" for name in ("piece", *_TILE_KEY)]
    tiled_nodes = nodes.withColumn("draw", xxhash64("node")).mapInArrow(
        assign_to_tiles, ", ".join(schema_fields)
    )
    return tiled_nodes.groupBy(*_TILE_KEY).applyInArrow(compare, _LINK_SCHEMA)


def _levels(count: int, leaf_size: int) -> int:
    return max(math.ceil(count / leaf_size) - 1, 0).bit_length()


def _assign_to_cells(
    points: np.ndarray, trees: list[KdCells], subspaces: _Subspaces
) -> Iterator[tuple]:
    """Yield ``(block, cell, rows, in_cell)``, assigning each point to its own cell and to later cells within range."""
    for block, (tree, columns, budget) in enumerate(
        zip(trees, subspaces.blocks, subspaces.budgets)
    ):
        cell_ids = tree.homes(points[:, columns])
        for cell, rows in tree.within(points[:, columns], budget):
            if len(rows := rows[cell_ids[rows] <= cell]):
                yield block, cell, rows, cell_ids[rows] == cell


def _iter_candidate_pairs(
    points: np.ndarray, in_cell_rows: np.ndarray, block: int, subspaces: _Subspaces
) -> Iterator[tuple]:
    """Range-join a tile's in-cell points with all its points, yielding ``(left, right, mask of close pairs)``."""
    tree = KdCells(points[in_cell_rows], _levels(len(in_cell_rows), _LEAF_ROWS))
    leaf_ids = tree.homes(points[in_cell_rows])
    for leaf, probe_rows in tree.within(points, subspaces.budgets[block]):
        leaf_rows = in_cell_rows[leaf_ids == leaf]
        for left in np.split(
            leaf_rows, range(2 * _LEAF_ROWS, len(leaf_rows), 2 * _LEAF_ROWS)
        ):
            for right in np.split(
                probe_rows, range(_PROBE_BATCH_SIZE, len(probe_rows), _PROBE_BATCH_SIZE)
            ):
                yield _trim_pair_matrix(
                    left, right, subspaces.close(block, points[left], points[right])
                )


def _trim_pair_matrix(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return left[row_mask], right[column_mask], pair_mask[row_mask][:, column_mask]


def _compare_tile(tile: pa.Table, subspaces: _Subspaces) -> pa.Table:
    node_ids, copies, in_cell, shard_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "at_home", "piece")
    )
    block, _, low_shard, high_shard = (tile[name][0].as_py() for name in _TILE_KEY)
    matrix = subspaces.matrix(tile["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    rotated = subspaces.rotated(matrix)
    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))

    points = np.ascontiguousarray(rotated[:, subspaces.blocks[block]])
    for left, right, pair_mask in _iter_candidate_pairs(
        points, np.flatnonzero(in_cell), block, subspaces
    ):
        # Deduplicate pairs: in-cell pairs appear twice, and same-shard pairs appear in every tile of that shard.
        pair_mask &= ~in_cell[right] | (node_ids[left, None] < node_ids[right])
        pair_mask &= (shard_ids[left, None] != shard_ids[right]) | (
            low_shard == high_shard
        )
        pair_mask &= (matrix[left] @ matrix[right].T) / np.outer(
            norms[left], norms[right]
        ) >= subspaces.threshold
        for earlier_block, columns in enumerate(subspaces.blocks[:block]):
            if pair_mask.any():
                left, right, pair_mask = _trim_pair_matrix(left, right, pair_mask)
                pair_mask &= ~subspaces.close(
                    earlier_block, rotated[left, columns], rotated[right, columns]
                )
        if pair_mask.any():
            link_counts[left] += pair_mask @ copies[right]
            link_counts[right] += copies[left] @ pair_mask
            rows, columns = np.nonzero(pair_mask)
            merge_components(labels, left[rows], right[columns])
    return pa.table(
        {"node": node_ids, "links": link_counts, "peer": node_ids[labels]}
    ).filter(link_counts > 0)
