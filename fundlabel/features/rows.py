"""Task-side feature representation: dense values plus one-hot indicators stored as sparse indices."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundlabel.functions.matrices import (
    count_differences,
    padded_positions,
    squared_distances,
    to_matrix,
)


@dataclass(frozen=True)
class FeatureRows:
    """Behaves like a matrix of the dense columns followed by all indicators, without materializing it."""

    dense: np.ndarray
    active: np.ndarray
    """Indices of each row's nonzero indicators, padded with -1."""

    @classmethod
    def of(cls, features: pa.Array | pa.ChunkedArray) -> Self:
        return cls.from_parts(
            *(pc.struct_field(features, name) for name in ("dense", "active"))
        )

    @classmethod
    def from_parts(cls, dense: pa.Array, active: pa.Array | None = None) -> Self:
        empty_indices = np.empty((len(dense), 0), np.int32)
        return cls(
            to_matrix(dense),
            empty_indices if active is None else padded_positions(active),
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        dimensions = self.dense.shape[1]
        product = self.dense @ weights[:dimensions]
        for indices in self.active.T:
            product[indices >= 0] += weights[dimensions + indices[indices >= 0]]
        return product

    def squared_distances(self, other: "FeatureRows") -> np.ndarray:
        distances = squared_distances(self.dense, other.dense)
        if self.active.size or other.active.size:
            distances += count_differences(self.active[:, None], other.active[None])
        return distances

    def power_sums(self, power: int) -> np.ndarray:
        """Return the row-wise sum of values raised to ``power``, which must be positive."""
        return (self.dense**power).sum(axis=1) + (self.active >= 0).sum(axis=1)
