"""Numpy arrays as binary columns, so that a shuffle moves few rows of many values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def blobs(key: str, keys: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per distinct key with the values of each column as bytes."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else keys
    data = {name: [part.tobytes() for part in np.split(values[order], first[1:])] if len(keys) else [] for name, values in columns.items()}
    return pa.RecordBatch.from_arrays([pa.array(keys[first].astype(np.int32)), *(pa.array(v, pa.binary()) for v in data.values())], names=[key, *data])


def joined(batches, kinds: dict) -> dict[str, np.ndarray]:
    """The arrays of all rows put together."""
    parts = {name: [b""] for name in kinds}
    for batch in batches:
        for name in kinds:
            parts[name] += batch.column(name).to_pylist()
    return {name: np.frombuffer(b"".join(parts.pop(name)), kind) for name, kind in kinds.items()}


def schema_of(key: str, kinds: dict) -> str:
    return f"{key} int, " + ", ".join(f"{name} binary" for name in kinds)
