"""Packs many small rows into a few large ones to reduce shuffle overhead.

Spark's per-row overhead far exceeds the cost of a payload of two hashes. A *packed row* holds all of a task's rows for
one bucket, with each column as one binary value, so the shuffle copies raw bytes and compresses them column by column.
"""

import numpy as np
import pyarrow as pa

from fundlabel.llm.arrays import run_offsets


def pack_buckets(
    hashes: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack rows by hash bucket into ``bucket`` and one binary column per input, preserving order within a bucket."""
    buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = buckets.argsort(kind="stable")
    offsets = run_offsets(buckets[order])
    packed = {"bucket": pa.array(buckets[order[offsets[:-1]]], pa.int64())}
    for name, values in columns.items():
        values = values.take(order, axis=0)
        buffers = [
            None,
            pa.py_buffer((offsets * values[:1].nbytes).astype(np.int32)),
            pa.py_buffer(values.tobytes()),
        ]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return packed


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> np.ndarray:
    """Unpack a packed binary column into one flat NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
