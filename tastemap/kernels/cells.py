"""A k-d tree that partitions vectors into cells by direction and norm, with an upper bound on each cell's scores.

Vectors are indexed as points: the unit vector with the norm as an extra coordinate. A cell's bounding box of
directions bounds the angle to a query, and its range of norms turns that into a bound on the inner product.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np

_SPLIT_BY_ID = -1

# Weight of the relative spread in norm versus the spread in direction when choosing a split axis.
_NORM_WEIGHT = 2.5

# Margin for floating-point error, so that an upper bound is never below a computed score.
_EPSILON = 1e-12


def to_index_points(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([vectors / np.where(norms > 0, norms, 1), norms])


class CellTree:
    """One k-d tree per group of ``(ids, points)``; node ``g`` is the root of group ``g`` and leaves are cells."""

    def __init__(self, groups: Sequence[tuple[np.ndarray, np.ndarray]], cell_size: int):
        queue, nodes = deque(groups), []
        while queue:
            ids, points = queue.popleft()
            if len(ids) <= cell_size or ids.min() == ids.max():
                nodes.append((0, 0, 0.0, 0))
                continue
            axis, split_value, split_id, is_right = _split_at_median(
                ids, points, max(cell_size // 4, 1)
            )
            nodes.append((len(nodes) + len(queue) + 1, axis, split_value, split_id))
            queue.extend(
                [(ids[~is_right], points[~is_right]), (ids[is_right], points[is_right])]
            )
        # The children of a node are ``left`` and ``left + 1``; a leaf has left = 0.
        self._left, self._axis, self._cut, self._id_cut = map(np.array, zip(*nodes))

    def locate(
        self, ids: np.ndarray, points: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Return the cell that each item belongs to."""

        def goes_right(rows, nodes):
            axis = self._axis[nodes]
            return np.where(
                axis == _SPLIT_BY_ID,
                ids[rows] > self._id_cut[nodes],
                points[rows, axis] > self._cut[nodes],
            )

        return self._descend(roots, goes_right)

    def enclose(self, cells, low, high, min_ids) -> None:
        """Set each cell's bounding box and minimum id, and propagate them up the tree."""
        num_nodes = len(self._left)
        self._low, self._high = np.zeros((2, num_nodes, low.shape[1]))
        self._first_id = np.zeros(num_nodes, np.int64)
        self._low[cells], self._high[cells], self._first_id[cells] = low, high, min_ids
        for node in np.flatnonzero(self._left)[::-1]:
            children = slice(self._left[node], self._left[node] + 2)
            self._low[node], self._high[node] = self._low[children].min(0), self._high[
                children
            ].max(0)
            self._first_id[node] = self._first_id[children].min()

    def most_promising(self, queries: np.ndarray, root: int) -> np.ndarray:
        """Return a cell likely to hold each query's best matches: the largest-norm items in its direction."""
        targets = to_index_points(queries)
        targets[:, -1] = np.inf
        return self.locate(
            np.full(len(queries), np.iinfo(np.int64).min),
            targets,
            np.full(len(queries), root),
        )

    def contenders(
        self, queries: np.ndarray, root: int, should_visit: Callable
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate cell with the query rows for which ``should_visit(rows, bounds, min_id)`` is true."""
        # Store by column, since NumPy is faster along the long query axis than along the short coordinate axis.
        columns = np.ascontiguousarray(to_index_points(queries).T)
        stack = [(root, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            rows = rows[
                should_visit(
                    rows,
                    self.ceiling(columns.take(rows, axis=1).T, node),
                    self._first_id[node],
                )
            ]
            if rows.size and self._left[node]:
                stack += [(self._left[node] + 1, rows), (self._left[node], rows)]
            elif rows.size:
                yield node, rows

    def ceiling(self, query_points: np.ndarray, node: int) -> np.ndarray:
        """Return an upper bound on the inner product of each query with any item under ``node``."""
        directions = query_points[:, :-1]
        norms = query_points[:, -1]
        low, high = self._low[node], self._high[node]
        delta = directions.clip(low[:-1], high[:-1])
        delta -= directions
        distance_bound = 1 - np.einsum("ij,ij->i", delta, delta) / 2
        corner_bound = (
            directions @ (high + low)[:-1]
            + np.abs(directions, out=delta) @ (high - low)[:-1]
        ) / 2
        cosine_bound = np.minimum(distance_bound, corner_bound) + _EPSILON
        return norms * cosine_bound * np.where(cosine_bound > 0, high[-1], low[-1])

    def _descend(self, roots: np.ndarray, goes_right: Callable) -> np.ndarray:
        nodes = roots.astype(np.int64)
        while (rows := np.flatnonzero(self._left[nodes])).size:
            nodes[rows] = self._left[nodes[rows]] + goes_right(rows, nodes[rows])
        return nodes


def _split_at_median(
    ids: np.ndarray, points: np.ndarray, min_size: int
) -> tuple[int, float, int, np.ndarray]:
    """Split at the median of the axis with the largest spread, or by id if nearly all points are duplicates."""
    spreads = points.std(axis=0)
    spreads[-1] *= _NORM_WEIGHT / (points[:, -1].mean() or 1)
    axis = int(spreads.argmax())
    values = points[:, axis]
    median = np.median(values)
    split_value = min(
        median,
        np.nextafter(median, -np.inf),
        key=lambda pivot: abs((values > pivot).mean() - 0.5),
    )
    is_right = values > split_value
    if min_size <= is_right.sum() <= len(ids) - min_size:
        return axis, split_value, 0, is_right
    unique_ids = np.unique(ids)
    split_id = unique_ids[len(unique_ids) // 2 - 1]
    return _SPLIT_BY_ID, 0.0, split_id, ids > split_id
