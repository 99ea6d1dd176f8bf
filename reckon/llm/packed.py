"""Exchanging arrays between tasks as packed rows.

A row holds an owner and, for each column, the raw values of many items.  An
exchange by owner then moves few, large rows, and the owner's task works on
whole arrays.  Columns that mostly ascend are stored as differences, which
compress to almost nothing.  Items of differing length are given as bytes
objects and arrive as one array of all their bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ASCENDING = {"docs", "places", "begins", "ends"}
#: A task sends on what it has gathered when it reaches this many items.
ITEMS = 1_000_000


def _pack(name: str, values: np.ndarray) -> bytes:
    if values.dtype == object:
        return b"".join(values)
    return np.diff(values, prepend=values.dtype.type(0)).tobytes() if name in ASCENDING else values.tobytes()


def _unpack(name: str, kind: type, data: pa.Scalar) -> np.ndarray:
    values = np.frombuffer(data.as_buffer(), kind)
    return np.cumsum(values, dtype=kind) if name in ASCENDING else values


def dealt(owners: np.ndarray, chosen: np.ndarray, columns: dict[str, np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row for each owner of the chosen items; columns that are not given are null."""
    chosen = chosen[np.argsort(owners[chosen], kind="stable")]
    found, cuts = np.unique(owners[chosen], return_index=True)
    rows = np.split(chosen, cuts[1:]) if len(found) else []
    packed = [
        pa.array([_pack(name, columns[name][row]) for row in rows], pa.binary()) if name in columns else pa.nulls(len(rows), pa.binary())
        for name in names
    ]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *packed], names=["owner", *names])


def received(batches, kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """The joined items of all rows."""
    parts = {name: [] for name in kinds}
    for batch in batches:
        for name in kinds:
            parts[name].extend(_unpack(name, kinds[name], row) for row in batch[name])
    return {name: np.concatenate(values) if values else np.zeros(0, kinds[name]) for name, values in parts.items()}


def owned(batches):
    """The rows of one owner at a time, from batches sorted by owner."""
    owner, rows = None, []
    for batch in batches:
        owners = batch["owner"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(owners)) + 1).tolist(), len(owners)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                if rows and owners[start] != owner:
                    yield rows
                    rows = []
                owner = owners[start]
                rows.append(batch.slice(start, end - start))
    if rows:
        yield rows
