"""Partition a low-dimensional space into k-d tree cells with roughly equal point counts, for range joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class KdCells:
    """The ``2 ** levels`` leaves of a k-d tree that splits points at the median of their highest-variance dimension.

    Nodes are numbered as in a heap: the root is 1, and the children of ``n`` are ``2n`` and ``2n + 1``.
    """

    def __init__(self, points: np.ndarray, levels: int):
        self._levels = levels
        self._axes = np.zeros(2**levels, np.intp)
        self._cuts = np.zeros(2**levels)
        points_by_node = {1: points}
        for node in range(1, 2**levels):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self._axes[node] = node_points.var(axis=0).argmax()
                self._cuts[node] = np.median(node_points[:, self._axes[node]])
            right_mask = node_points[:, self._axes[node]] >= self._cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~right_mask],
                node_points[right_mask],
            )

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that contains each point."""
        nodes = np.ones(len(points), np.intp)
        rows = np.arange(len(points))
        for _ in range(self._levels):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] >= self._cuts[nodes])
        return nodes

    def within(
        self, points: np.ndarray, max_sq_distance: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indexes of points within squared distance ``max_sq_distance`` of its bounding box."""
        stack = [
            (1, np.arange(len(points)), np.zeros_like(points), np.zeros(len(points)))
        ]
        while stack:
            node, rows, offsets, sq_distances = stack.pop()
            if node >= 2**self._levels:
                yield node, rows
                continue
            axis = self._axes[node]
            split_offsets = points[rows, axis] - self._cuts[node]
            for child, signed_offsets in (
                (2 * node, split_offsets),
                (2 * node + 1, -split_offsets),
            ):
                axis_offsets = np.maximum(offsets[:, axis], signed_offsets)
                child_sq_distances = (
                    sq_distances + axis_offsets**2 - offsets[:, axis] ** 2
                )
                if len(
                    in_range := np.flatnonzero(child_sq_distances <= max_sq_distance)
                ):
                    child_offsets = offsets[in_range]
                    child_offsets[:, axis] = axis_offsets[in_range]
                    stack.append(
                        (
                            child,
                            rows[in_range],
                            child_offsets,
                            child_sq_distances[in_range],
                        )
                    )
