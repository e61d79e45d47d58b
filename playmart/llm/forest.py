"""An LSH forest of MinHash signatures, represented as sorted labels instead of explicit trees.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). Each tree uses its
own slice of a signature as a label. In sorted order, a subtree is a run of labels with a common prefix, and a
label shares its longest common prefix with one of its two neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    lpad,
    sequence,
    substring,
    unhex,
    xxhash64,
)

# A symbol is the low two bytes of one MinHash value.
_SYMBOL_DTYPE = np.dtype("<u2")
# Target fraction of trees in which a pair at the threshold shares a region. Regions are as deep as this allows.
_SHARED_TREES = 0.35
_MAX_REGION_DEPTH = 32
# Maximum number of labels per leaf. The tree grows deeper where this is exceeded.
_MAX_LEAF_LABELS = 4
_SHINGLE_BATCH_SIZE = 512


class LshForest:
    """An LSH forest sized so that two sets at ``threshold`` share no region with probability below ``miss_probability``.

    A *region* is a subtree at the minimum depth, ``region_depth``. The forest's shape is independent of data size.
    """

    def __init__(self, threshold: float, miss_probability: float, seed: int):
        similarity = min(threshold, _SHARED_TREES ** (1 / _MAX_REGION_DEPTH))
        self.region_depth = max(1, round(math.log(_SHARED_TREES, similarity)))
        self.depth = 2 * self.region_depth
        self.trees = math.ceil(
            math.log(miss_probability, 1 - similarity**self.region_depth)
        )
        rng = np.random.default_rng(seed)
        self._multipliers = (
            rng.integers(2**32, size=self.trees * self.depth, dtype=np.uint32) | 1
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature of a set of shingle hashes, as the concatenated labels of all trees.

        Values and multipliers are odd because multiplying by an odd number permutes the odd numbers modulo 2**32.
        """
        values = (shingles >> np.uint64(32)).astype(np.uint32) | 1
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = (
                values[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes >> 1).astype(_SYMBOL_DTYPE).tobytes()

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Sort the labels of ``(node, size, signature)`` rows and return those that may share a region with another.

        Labels are range-partitioned with node as the tiebreaker, so a large region is spread across tasks.

        Returns:
            ``region``, ``node``, ``size``, ``leaf_depth`` (the depth needed here to meet the leaf size limit),
            ``nearest`` (the leaf's node with the longest common prefix, or null) and ``common`` (that prefix's length).
        """
        label_width = self.depth * _SYMBOL_DTYPE.itemsize
        exploded = nodes.select(
            "*", explode(sequence(lit(0), lit(self.trees - 1))).alias("tree")
        )
        label = col("signature").substr(col("tree") * label_width + 1, lit(label_width))
        tree_prefix = unhex(lpad(F.hex("tree"), 2 * _SYMBOL_DTYPE.itemsize, "0"))
        labels = exploded.select(
            concat(tree_prefix, label).alias("label"), "node", "size"
        )
        sorted_labels = labels.repartitionByRange("label", "node").sortWithinPartitions(
            "label", "node"
        )
        candidates = sorted_labels.mapInArrow(
            self._sweep,
            "label binary, node long, size long, leaf_depth long, nearest long, common long",
        )
        region_prefix = substring(
            "label", 1, (1 + self.region_depth) * _SYMBOL_DTYPE.itemsize
        )
        return candidates.withColumn("region", xxhash64(region_prefix)).drop("label")

    def _sweep(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label_bytes = b"".join(batch["label"].to_numpy(zero_copy_only=False))
            labels = np.frombuffer(label_bytes, _SYMBOL_DTYPE).reshape(
                len(batch), 1 + self.depth
            )
            # Longest common prefix (LCP) length of each pair of adjacent labels.
            adjacent_lcp = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1)[
                :, 1:
            ].sum(axis=1)
            previous_lcp = np.pad(adjacent_lcp, (1, 0))
            next_lcp = np.pad(adjacent_lcp, (0, 1))
            max_lcp = np.maximum(previous_lcp, next_lcp)
            leaf_depth = np.clip(
                _overfull_depth(adjacent_lcp) + 1, self.region_depth, self.depth
            )
            nearest_rows = np.arange(len(batch)) + np.where(
                next_lcp > previous_lcp, 1, -1
            )
            result_columns = {
                "leaf_depth": leaf_depth,
                "nearest": pa.array(
                    batch["node"].to_numpy()[nearest_rows], mask=max_lcp < leaf_depth
                ),
                "common": max_lcp,
            }
            is_candidate = max_lcp >= self.region_depth
            # Keep the first and last rows, since their regions may continue in another batch.
            is_candidate[[0, -1]] = True
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names} | result_columns
            ).filter(is_candidate)


def _overfull_depth(adjacent_lcp: np.ndarray) -> np.ndarray:
    """Return the maximum depth at which each label's subtree exceeds the leaf size limit."""
    window_lcp = sliding_window_view(
        np.pad(adjacent_lcp, _MAX_LEAF_LABELS), _MAX_LEAF_LABELS
    ).min(axis=1)
    return sliding_window_view(window_lcp, _MAX_LEAF_LABELS + 1).max(axis=1)
