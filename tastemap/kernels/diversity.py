"""Maximal marginal relevance (MMR; Carbonell and Goldstein, 1998), vectorized over a batch of users."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemap.kernels.arrays import to_matrix
from tastemap.kernels.matching import positions_by_value


def pick_diverse(
    k: int, relevance: float, decimals: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select up to ``k`` products per user by MMR.

    ``candidates`` must list each user's (product_id, similarity, vector) by ascending id, which breaks ties.
    """
    for batch in batches:
        for count, rows in positions_by_value(
            pc.list_value_length(batch["candidates"]).to_numpy()
        ).items():
            ids, similarity, vectors = pc.list_flatten(
                batch["candidates"].take(rows)
            ).flatten()
            similarity = similarity.to_numpy().reshape(-1, count)
            vectors = to_matrix(vectors)
            unit_vectors = (
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            ).reshape(len(rows), count, -1)
            selected = _select_greedy_mmr(
                similarity, unit_vectors, min(k, count), relevance, decimals
            )
            yield pa.record_batch(
                {
                    "user_id": np.repeat(
                        batch["user_id"].to_numpy()[rows], selected.shape[1]
                    ),
                    "rank": np.tile(
                        np.arange(1, selected.shape[1] + 1, dtype=np.int32), len(rows)
                    ),
                    "product_id": np.take_along_axis(
                        ids.to_numpy().reshape(-1, count), selected, 1
                    ).ravel(),
                    "similarity": np.take_along_axis(similarity, selected, 1).ravel(),
                }
            )


def _select_greedy_mmr(
    similarity: np.ndarray,
    unit_vectors: np.ndarray,
    k: int,
    relevance: float,
    decimals: int,
) -> np.ndarray:
    rows = np.arange(len(similarity))
    selected = [similarity.argmax(axis=1)]
    redundancy = np.full(similarity.shape, -1.0)
    while len(selected) < k:
        redundancy = np.maximum(
            redundancy,
            np.einsum(
                "ucd,ud->uc", unit_vectors, unit_vectors[rows, selected[-1]]
            ).round(decimals),
        )
        mmr_scores = (relevance * similarity - (1 - relevance) * redundancy).round(
            decimals + 1
        )
        mmr_scores[rows, selected] = -np.inf
        selected.append(mmr_scores.argmax(axis=1))
    return np.stack(selected, axis=1)
