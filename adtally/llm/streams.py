"""Helpers for tasks that read their partition as a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal (non-null, numeric) keys from a partition sorted by them.

    Only the run at the end of a batch is carried over to the next one.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        change = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            values = table.column(key).to_numpy()
            change |= values[1:] != values[:-1]
        if held and any(held[-1].column(k)[-1].as_py() != table.column(k)[0].as_py() for k in keys):
            yield pa.concat_tables(held)
            held = []
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-2], cuts[1:-1], strict=True):
            held.append(table.slice(start, end - start))
            yield pa.concat_tables(held) if len(held) > 1 else held[0]
            held = []
        held.append(table.slice(cuts[-2]))
    if held:
        yield pa.concat_tables(held)


def byte_rows(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A binary column of equally long values as a (rows, width) uint8 matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), width)
