"""Top-k inner product search for a batch of queries over the items held by one task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tastemap.kernels.cells import CellTree, to_index_points

# Scores are computed in blocks of this many queries by this many items, sized to fit the CPU cache.
_BLOCK_QUERIES = 128
_BLOCK_ITEMS = 512

# The first pass visits cells that could raise a query's threshold by this fraction of the maximum possible increase.
_FIRST_PASS_RATIO = 0.9


class TopKConfig(NamedTuple):
    """Search settings: ``k`` matches per query, with scores rounded to ``decimals``."""

    k: int
    decimals: int | None

    @property
    def resolution(self) -> float:
        return 0.0 if self.decimals is None else 10.0**-self.decimals

    def rounded(self, scores: np.ndarray) -> np.ndarray:
        # Adding zero turns -0.0 into 0.0.
        return scores if self.decimals is None else scores.round(self.decimals) + 0.0


class Matches(NamedTuple):
    """Parallel arrays, sorted by query row and rank. Higher scores rank first, with ties broken by smaller id."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    ranks: np.ndarray


class Bar:
    """Per-query pruning threshold: the (score, id) that a cell must be able to outrank to be scored."""

    def __init__(self, config: TopKConfig, scores: np.ndarray, ids: np.ndarray):
        self.wanted = config
        self.scores = scores.copy()
        self.ids = ids.copy()

    @classmethod
    def lowest(cls, config: TopKConfig, num_queries: int) -> "Bar":
        return cls(
            config, np.full(num_queries, -np.inf), np.zeros(num_queries, np.int64)
        )

    def is_beaten(self, rows: np.ndarray, scores: np.ndarray, ids) -> np.ndarray:
        scores = self.wanted.rounded(scores)
        thresholds = self.scores[rows]
        return (scores > thresholds) | ((scores == thresholds) & (ids < self.ids[rows]))

    def raise_to(self, matches: Matches) -> None:
        """Raise each query's threshold to its k-th match, if it has one that ranks higher."""
        kth = np.flatnonzero(matches.ranks == self.wanted.k)
        kth = kth[
            self.is_beaten(matches.rows[kth], matches.scores[kth], matches.ids[kth])
        ]
        self.scores[matches.rows[kth]], self.ids[matches.rows[kth]] = (
            matches.scores[kth],
            matches.ids[kth],
        )


class _TopKScores:
    """Tracks each query's running top-k scores and ``floor``, a lower bound on its k-th best score."""

    def __init__(self, queries: np.ndarray, threshold: Bar, items: int):
        self.queries = queries
        self.wanted = threshold.wanted
        self.floor = threshold.scores.copy()
        self._best = np.full(
            (len(queries), min(threshold.wanted.k, items + 1)), -np.inf
        )
        points = to_index_points(queries)
        self._directions = points[:, :-1].astype(np.float32)
        self._lengths = points[:, -1].copy()

    def least(self, rows: np.ndarray) -> np.ndarray:
        """Return the score an item must exceed to be a top-k candidate for each query in ``rows``."""
        return np.nextafter(self.floor[rows] - self.wanted.resolution, -np.inf)

    def hopeful(
        self, rows: np.ndarray, items: np.ndarray, max_norm: float
    ) -> np.ndarray:
        """Return the ``rows`` whose top k may be improved by ``items``, using float32 with a rounding error margin."""
        if np.isneginf(self.floor[rows]).all():
            return rows
        scaled_items = (items / max_norm).astype(np.float32).T
        directions = self._directions.take(rows, axis=0)
        blocks = (
            directions[start : start + _BLOCK_QUERIES]
            for start in range(0, len(rows), _BLOCK_QUERIES)
        )
        max_scores = np.concatenate(
            [(scaled_items @ block.T).max(axis=0) for block in blocks], dtype=np.float64
        )
        tolerance = (len(items) + 2) * float(np.finfo(np.float32).eps)
        return rows[
            ~(
                (max_scores + tolerance) * max_norm * self._lengths[rows]
                < self.least(rows)
            )
        ]

    def admit(self, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge ``scores`` into the running top k. The items must not have been scored for ``rows`` before."""
        k = self._best.shape[1]
        merged = np.hstack([self._best[rows], scores])
        merged.partition(-k, axis=1)
        self._best[rows], self.floor[rows] = merged[:, -k:], np.maximum(
            self.floor[rows], merged[:, -k]
        )


class ItemIndex:
    """Partitions items into small cells, so that a query scores only the cells that can improve its top k."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        id_order = np.argsort(ids)
        ids, vectors = ids[id_order], vectors[id_order]
        self._ids, points = ids, to_index_points(vectors)
        self._tree = CellTree([(ids, points)], _BLOCK_ITEMS)
        self._cell_of = self._tree.locate(ids, points, np.zeros(len(ids)))
        self._members = positions_by_value(self._cell_of)
        self._items = {
            cell: np.ascontiguousarray(vectors[rows].T)
            for cell, rows in self._members.items()
        }
        self._longest = {
            cell: points[rows, -1].max() or 1.0 for cell, rows in self._members.items()
        }
        extents = [
            (points[rows].min(0), points[rows].max(0), ids[rows[0]])
            for rows in self._members.values()
        ]
        self._tree.enclose(list(self._members), *map(np.array, zip(*extents)))

    def search(
        self,
        queries: np.ndarray,
        threshold: Bar,
        excluded_rows: np.ndarray,
        excluded_ids: np.ndarray,
    ) -> Matches:
        """Return each query's top-k matches, skipping excluded (row, id) pairs. Updates ``threshold`` in place.

        Each query scores its most promising cell, then a first pass of cells with high upper bounds, and finally
        any remaining cells that can still beat the raised threshold.
        """
        exclusions = self._bans_by_cell(excluded_rows, excluded_ids)
        top_scores = _TopKScores(queries, threshold, len(self._ids))
        lower_bounds, visited = top_scores.floor, {}

        def scan_cells(probes, candidates) -> Matches:
            for cell, rows in probes:
                rows = (
                    rows[~np.isin(rows, visited[cell], kind="table")]
                    if cell in visited
                    else rows
                )
                candidates.extend(
                    self._score_cell(cell, rows, top_scores, exclusions.get(cell))
                )
            rows, ids, scores = map(np.concatenate, zip(*candidates))
            is_candidate = scores > top_scores.least(rows)
            matches = _select_top_k(
                rows[is_candidate],
                ids[is_candidate],
                scores[is_candidate],
                threshold.wanted.k,
            )
            threshold.raise_to(matches)
            np.maximum(lower_bounds, threshold.scores, out=lower_bounds)
            return matches

        def find_cells(min_scores: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            def should_visit(
                rows: np.ndarray, bounds: np.ndarray, min_id: int
            ) -> np.ndarray:
                return threshold.is_beaten(rows, bounds, min_id) & (
                    bounds >= min_scores[rows] - threshold.wanted.resolution
                )

            return self._tree.contenders(queries, 0, should_visit)

        seed_cells = positions_by_value(self._tree.most_promising(queries, 0))
        matches = scan_cells(
            seed_cells.items(), [(np.empty(0, int), self._ids[:0], np.empty(0))]
        )
        visited |= seed_cells
        first_pass = dict(
            find_cells(
                _FIRST_PASS_RATIO * self._tree.ceiling(to_index_points(queries), 0)
                + (1 - _FIRST_PASS_RATIO) * lower_bounds
            )
        )
        matches = scan_cells(first_pass.items(), [matches[:3]])
        visited |= {
            cell: np.concatenate([rows, seed_cells.get(cell, rows[:0])])
            for cell, rows in first_pass.items()
        }
        return scan_cells(find_cells(lower_bounds), [matches[:3]])

    def _score_cell(
        self, cell, rows, top_scores: _TopKScores, exclusions
    ) -> Iterator[tuple]:
        """Yield (rows, ids, scores) for the cell's items that are top-k candidates for the queries in ``rows``."""
        members = self._members[cell]
        items = self._items[cell]
        config = top_scores.wanted
        rows = top_scores.hopeful(rows, items, self._longest[cell])
        for start in range(0, len(rows), _BLOCK_QUERIES):
            block = rows[start : start + _BLOCK_QUERIES]
            scores = top_scores.queries[block] @ items
            if exclusions is not None:
                positions, found = search_sorted(block, exclusions[0])
                scores[positions[found], exclusions[1][found]] = -np.inf
            top_scores.admit(block, scores)
            is_candidate = scores > top_scores.least(block)[:, None]
            if np.count_nonzero(is_candidate) > 2 * config.k * len(block):
                # Members are sorted by id, so a small increasing penalty breaks rounded-score ties by smaller id.
                adjusted_scores = config.rounded(scores) - np.linspace(
                    0, config.resolution / 2, len(members)
                )
                is_candidate &= (
                    adjusted_scores
                    >= np.partition(adjusted_scores, -config.k, axis=1)[
                        :, -config.k, None
                    ]
                )
            flat_indices = np.flatnonzero(is_candidate)
            row, column = np.divmod(flat_indices, len(members))
            yield block[row], self._ids[members[column]], config.rounded(
                scores.ravel()[flat_indices]
            )

    def _bans_by_cell(
        self, rows: np.ndarray, ids: np.ndarray
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        positions, found = search_sorted(self._ids, ids)
        rows, positions = rows[found], positions[found]
        return {
            cell: (
                rows[indices],
                np.searchsorted(self._members[cell], positions[indices]),
            )
            for cell, indices in positions_by_value(self._cell_of[positions]).items()
        }


def positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the positions at which it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's position in ``sorted_array`` and a mask of the values that were found."""
    positions = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    return positions, sorted_array[positions] == values


def _select_top_k(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> Matches:
    order = np.lexsort(
        (ids, -scores, rows.astype(np.min_scalar_type(rows.max(initial=0))))
    )
    counts = np.bincount(rows)
    ranks = np.arange(len(order)) - np.repeat(counts.cumsum() - counts, counts) + 1
    top_indices = order[ranks <= k]
    return Matches(
        rows[top_indices],
        ids[top_indices],
        scores[top_indices],
        ranks[ranks <= k].astype(np.int32),
    )
