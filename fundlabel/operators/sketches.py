"""Int8 vector quantization (8x compression) and searches that bound the true distances. Runs on executors.

A *sketch* stores one signed byte per dimension, the quantization step, and the *error*: its distance from the original
vector. By the triangle inequality, the distance between two vectors differs from the distance between their sketches
by at most the sum of both errors.
"""

import numpy as np
import pyarrow as pa

from fundlabel.functions.matrices import from_matrix, to_matrix
from fundlabel.operators.cells import (
    DISTANCE_TOLERANCE,
    UNBOUNDED_DISTANCE,
    BlockIndex,
    RegionLayout,
    to_point_set,
)

_QUANTIZATION_LEVELS = 127


def encode(vectors: pa.Array) -> pa.Array:
    matrix = to_matrix(vectors)
    sketches = np.zeros(len(matrix), _sketch_dtype(matrix.shape[1]))
    sketches["step"] = np.abs(matrix).max(axis=1, initial=0) / _QUANTIZATION_LEVELS
    steps = np.where(sketches["step"] > 0, sketches["step"], 1)[:, None]
    sketches["codes"] = np.rint(matrix / steps).clip(
        -_QUANTIZATION_LEVELS, _QUANTIZATION_LEVELS
    )
    sketches["error"] = np.nextafter(
        np.linalg.norm(matrix - _dequantize(sketches), axis=1).astype(np.float32),
        np.inf,
    )
    buffers = [None, pa.py_buffer(sketches.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(sketches.itemsize), len(sketches), buffers
    ).cast(pa.binary())


def decode(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the table with each ``sketch`` dequantized into a ``vector`` column, and the quantization errors."""
    packed = table["sketch"].to_pylist()
    sketches = np.frombuffer(
        b"".join(packed),
        _sketch_dtype(len(packed[0]) - _sketch_dtype(0).itemsize if packed else 0),
    )
    return table.append_column("vector", from_matrix(_dequantize(sketches))), sketches[
        "error"
    ].astype(float)


def filter_home(
    queries: pa.Table, points: pa.Table, layout: RegionLayout, n_pools: int, k: int
) -> pa.Table:
    """Search the home block like ``cells.search_home``, but return ``lower`` and ``upper`` bounds on each distance."""
    (queries, query_errors), (points, point_errors) = decode(queries), decode(points)
    query_points = to_point_set(queries)
    margins = query_errors + point_errors.max(initial=0) + DISTANCE_TOLERANCE
    query_indices, members, distances, bounds = BlockIndex(points, k).nearest_unbounded(
        query_points, n_pools, None
    )
    bounds = np.minimum(bounds + margins, UNBOUNDED_DISTANCE)
    blocks = layout.blocks_in_reach(
        query_points.vectors, bounds + query_errors, queries["block"][0].as_py(), None
    )
    offsets = np.searchsorted(query_indices, np.arange(len(queries) + 1)).astype(
        np.int32
    )
    intervals = pa.ListArray.from_arrays(
        offsets,
        _build_distance_intervals(
            members, distances, margins[query_indices]
        ).to_struct_array(),
    )
    passthrough_cols = {
        name: queries[name] for name in ("key", "block", "sketch", "active")
    }
    return pa.table(
        {**passthrough_cols, "bound": bounds, "blocks": blocks, "finds": intervals}
    )


def filter_further(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Return distance intervals per query and pool for the block's k nearest members that may be within the bound."""
    (queries, query_errors), (points, point_errors) = decode(queries), decode(points)
    margins = query_errors + point_errors.max(initial=0) + DISTANCE_TOLERANCE
    search_radii = queries["bound"].to_numpy() + margins
    query_indices, members, distances = BlockIndex(points, k).nearest(
        to_point_set(queries), search_radii, None
    )
    probe_keys = queries.select(["key", "block"]).take(query_indices)
    intervals = _build_distance_intervals(members, distances, margins[query_indices])
    return pa.table(
        [*probe_keys.columns, *intervals.columns],
        [*probe_keys.column_names, *intervals.column_names],
    )


def _build_distance_intervals(
    members: pa.Array, distances: np.ndarray, margins: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "pool": members.field("pool"),
            "lower": distances - margins,
            "upper": distances + margins,
        }
    )


def _sketch_dtype(dimensions: int) -> np.dtype:
    return np.dtype(
        [("step", "<f4"), ("error", "<f4"), ("codes", np.int8, (dimensions,))]
    )


def _dequantize(sketches: np.ndarray) -> np.ndarray:
    return sketches["codes"] * sketches["step"].astype(float)[:, None]
