"""Grouping of sorted rows into lists by key."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pack_runs(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Collapse each run of equal ``keys`` in a batch into one row with its ``_batch`` index and ordered ``_values``.

    ``_at_edge`` marks the first and last run of a batch, the only ones that can continue in an adjacent batch.
    """
    for batch_index, batch in enumerate(filter(len, batches)):
        codes = [
            pc.dictionary_encode(batch[key], null_encoding="encode").indices.to_numpy()
            for key in keys
        ]
        starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        values = pa.ListArray.from_arrays(
            np.append(starts, len(batch)).astype(np.int32), batch["_value"]
        )
        is_boundary = pa.array((starts == 0) | (starts == starts[-1]))
        runs = (
            batch.select(keys)
            .take(starts)
            .append_column("_batch", pa.repeat(batch_index, len(starts)))
        )
        yield runs.append_column("_at_edge", is_boundary).append_column(
            "_values", values
        )
