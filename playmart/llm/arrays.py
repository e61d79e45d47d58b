"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_slices(texts: pa.Array, megabytes: int = 1) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``megabytes`` MiB, so working memory does not grow with batch size."""
    if len(texts):
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // (megabytes * 2**20)
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
        ):
            yield texts[start:end]


def merge_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in place. Invariant: ``labels`` holds the minimum index of each component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents
