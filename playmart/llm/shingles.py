"""Word shingling, exact Jaccard similarity within a bounded group of sets, and counts of exclusive shingles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import iter_text_slices

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMN_BATCH_SIZE = 4096

# A posting maps a shingle to a node and its component. One with a negative node and component marks it as shared.
_POSTING_DTYPE = np.dtype([("shingle", "u8"), ("node", "i8"), ("component", "i8")])
_SHARED_MARKER = -1
_MAX_NODES_PER_SHINGLE = 16
_POSTINGS_PER_BUCKET = 500_000


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words produces
    a single shingle, and a text with no words produces none.
    """
    for text_slice in iter_text_slices(texts):
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(text_slice))
        words = word_lists.flatten()
        # Leading or trailing whitespace produces an empty word.
        non_empty = pc.binary_length(words).to_numpy() > 0
        end_offsets = np.concatenate([[0], np.cumsum(non_empty)])[
            word_lists.offsets.to_numpy()[1:]
        ]
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        for word_hashes in np.split(
            hashes[encoded.indices.to_numpy()[non_empty]], end_offsets[:-1]
        ):
            yield _hash_shingles(word_hashes, shingle_size)


def find_similar_pairs(
    shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs of sets whose Jaccard similarity is at least ``threshold``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    all_shingles = np.concatenate(shingle_sets)
    order = np.argsort(all_shingles, kind="stable")
    all_shingles = all_shingles[order]
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order]
    is_duplicate = np.concatenate([[False], all_shingles[1:] == all_shingles[:-1]])
    # Only shingles that occur at least twice get a column in the incidence matrix.
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    intersection = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for first_column in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _COLUMN_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(shingle_sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - first_column] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return np.nonzero(
        np.triu(intersection * threshold.denominator >= union * threshold.numerator, 1)
    )


def count_exclusive_shingles(
    nodes: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Compute a lower bound on the number of each node's shingles that appear in no other component.

    Takes rows of ``node``, ``component`` and ``text``, and returns ``node`` and the count, ``own``, omitting zeros.
    Postings are collapsed before the shuffle, so a shingle common to every text is shuffled only as a marker. They
    are then packed into binary bundles and hash-partitioned into buckets of bounded size.
    """
    num_buckets = total_shingles // _POSTINGS_PER_BUCKET + 1

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                rows, batch = batch[: len(texts)], batch[len(texts) :]
                shingle_sets = list(iter_shingle_sets(texts, shingle_size))
                ids = (
                    np.repeat(rows[name].to_numpy(), list(map(len, shingle_sets)))
                    for name in ("node", "component")
                )
                postings = _collapse_postings(
                    np.rec.fromarrays(
                        [np.concatenate(shingle_sets), *ids], _POSTING_DTYPE
                    )
                )
                bucket_ids, starts = np.unique(
                    (postings["shingle"] >> 32) * num_buckets >> 32, return_index=True
                )
                bundles = [
                    bundle.tobytes() for bundle in np.split(postings, starts[1:])
                ]
                yield pa.record_batch(
                    {"bucket": bucket_ids.astype(np.int64), "bundle": bundles}
                )

    def count_exclusive_in_bucket(bucket: pa.Table) -> pa.Table:
        postings = _collapse_postings(
            np.frombuffer(b"".join(bucket["bundle"].to_pylist()), _POSTING_DTYPE)
        )
        node_ids, counts = np.unique(
            postings["node"][postings["node"] != _SHARED_MARKER], return_counts=True
        )
        return pa.table({"node": node_ids, "own": counts})

    buckets = (
        nodes.select("node", "component", "text")
        .mapInArrow(partition_postings, "bucket long, bundle binary")
        .groupBy("bucket")
    )
    return (
        buckets.applyInArrow(count_exclusive_in_bucket, "node long, own long")
        .groupBy("node")
        .agg(F.sum("own").alias("own"))
    )


def _collapse_postings(postings: np.ndarray) -> np.ndarray:
    """Sort postings by shingle, collapsing each shingle found in multiple components or many nodes to one marker."""
    postings = postings[np.argsort(postings["shingle"])]
    _, starts, node_counts = np.unique(
        postings["shingle"], return_index=True, return_counts=True
    )
    min_component, max_component = (
        ufunc.reduceat(postings["component"], starts)
        for ufunc in (np.minimum, np.maximum)
    )
    is_shared = (min_component != max_component) | (
        node_counts > _MAX_NODES_PER_SHINGLE
    )
    keep_mask = np.repeat(~is_shared, node_counts)
    markers = starts[is_shared]
    keep_mask[markers], postings["node"][markers], postings["component"][markers] = (
        True,
        _SHARED_MARKER,
        _SHARED_MARKER,
    )
    return postings[keep_mask]


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    width = min(shingle_size, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
