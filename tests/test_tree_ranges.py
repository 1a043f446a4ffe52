"""Tests for the memory a task retains when keying rows by interval for the decision tree split search."""

import numpy as np

from fundlabel.models.gini_splits import Node, _key_rows_by_interval, _SearchInterval


def test_interval_arrays_are_copies_of_in_range_values():
    values = np.arange(1_000)
    node = Node("kind", np.array([500, 500]))
    block = {
        "columns": np.float32([values]),
        "orders": values[None],
        "active": np.empty((1_000, 0), np.int32),
        "weights": np.ones(1_000, np.int64),
        "classes": {"kind": values % 2},
    }
    interval_arrays = [
        rows[0]
        for _, rows in _key_rows_by_interval(
            block,
            [_SearchInterval(node, 0, [9, 12]), _SearchInterval(node, 0, [500, 502])],
        )
    ]
    assert [array.tolist() for array in interval_arrays] == [[10, 11, 12], [501, 502]]
    assert all(array.base is None for array in interval_arrays)
