"""Trees over binned features, as boosting grows and applies them inside tasks.

*Bins* are a byte matrix with one row per feature and one column per example. An indicator has two bins.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from fundlabel.features.rows import FeatureRows

NUM_BINS = 32
# Edges lie just above real values, so that a difference in the last bit cannot move an example across one.
_EDGE_EPSILON = 1e-10
# So many margins stay in the processor's cache while tree after tree is added to them.
_MARGINS_PER_CHUNK = 2**16
_FIELD_BITS = 21


@dataclass(frozen=True)
class BinnedFeatures:
    """The bins of the dense features, and the indicators that are 1. An indicator's row is built when asked for."""

    dense: np.ndarray
    active: np.ndarray
    """Positions, padded with -1, in one column per example."""

    @property
    def shape(self) -> tuple[int, int]:
        return self.dense.shape

    def __getitem__(self, features: np.ndarray) -> np.ndarray:
        rows = self.dense.take(features, axis=0, mode="clip")
        for row in np.flatnonzero(features >= len(self.dense)):
            rows[row] = (self.active == features[row] - len(self.dense)).any(axis=0)
        return rows


class Tree(NamedTuple):
    """Splits level by level, so node ``i`` has the children ``2i + 1`` and ``2i + 2``, and values per leaf and class.

    An example goes right if its bin of the node's feature exceeds the cut. A growing tree has no leaves yet.
    """

    features: np.ndarray = np.empty(0, np.intp)
    cuts: np.ndarray = np.empty(0, np.uint8)
    leaves: np.ndarray | None = None

    @property
    def width(self) -> int:
        """The number of nodes below the last splits."""
        return len(self.features) + 1

    def deepened(self, features: np.ndarray, cuts: np.ndarray) -> "Tree":
        return Tree(
            np.append(self.features, features),
            np.append(self.cuts, cuts.astype(np.uint8)),
        )

    def descend(self, bins: BinnedFeatures) -> np.ndarray:
        """Which of the nodes below the last splits each example reaches.

        Testing every split and folding the turns from the bottom up is plain byte arithmetic, and for shallow
        trees faster than following each example's own path.
        """
        turns = bins[self.features] > self.cuts[:, None]
        below = np.zeros(
            (self.width, bins.shape[1]), np.min_scalar_type(self.width - 1)
        )
        for height in range(len(self.features).bit_length()):
            left, right = below[0::2], below[1::2]
            below = left + turns[len(left) - 1 : len(below) - 1] * (
                right + 2**height - left
            )
        return below[0]


def compute_bin_edges(features: np.ndarray) -> np.ndarray:
    """Quantiles of each feature. They start at its minimum, so that even a lopsided indicator can be cut."""
    return (
        np.quantile(
            features, np.arange(NUM_BINS - 1) / (NUM_BINS - 1), axis=0, method="lower"
        ).T
        + _EDGE_EPSILON
    )


def bin_features(features: FeatureRows, edges: np.ndarray) -> BinnedFeatures:
    columns = np.ascontiguousarray(features.dense.T)
    dense = np.array(
        [
            (column > own[:, None]).sum(0, np.uint8)
            for column, own in zip(columns, edges)
        ]
    )
    return BinnedFeatures(dense, np.ascontiguousarray(features.active.T))


def predict_margins(
    start: np.ndarray, trees: Iterable[Tree], bins: BinnedFeatures
) -> np.ndarray:
    """Class margins per example: a start, common or per example, plus the leaf values of all trees."""
    margins = np.broadcast_to(start, (bins.shape[1], start.shape[-1])).copy()
    reached = [(tree.leaves, tree.descend(bins)) for tree in trees]
    step = max(_MARGINS_PER_CHUNK // margins.shape[1], 1)
    for rows in (slice(first, first + step) for first in range(0, len(margins), step)):
        for leaves, nodes in reached:
            margins[rows] += leaves.take(nodes[rows], axis=0)
    return margins


def compute_split_statistics(
    tree: Tree,
    bins: BinnedFeatures,
    tried: np.ndarray,
    channels: np.ndarray,
    n_indicators: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The ``histograms`` of the tried dense features and of the tried indicators, by the tree's bottom nodes.

    For the latter, only the indicators that are 1 are visited; what is left of a node's total is in the other bin.
    """
    nodes = tree.descend(bins)
    is_dense = tried < len(bins.dense)
    of_dense = build_histograms(
        nodes, tree.width, bins.dense[tried[is_dense]], NUM_BINS, channels
    )
    if is_dense.all():
        return of_dense, of_dense[:, :, :0, :2]
    slots = np.vstack([np.zeros_like(nodes), bins.active + 1])
    by_slot = build_histograms(nodes, tree.width, slots, n_indicators + 1, channels)
    ones = by_slot.sum(axis=2)[:, :, tried[~is_dense] - len(bins.dense) + 1]
    return of_dense, np.stack([by_slot[:, :, 0, :1] - ones, ones], axis=-1)


def build_histograms(
    nodes: np.ndarray, n_nodes: int, rows: np.ndarray, n_bins: int, channels: np.ndarray
) -> np.ndarray:
    """Sums of per-example values by channel, node, row of bins and bin.

    Three channels are added at a time, as fixed-point fields of one integer. Their unit is a millionth of a
    channel's summed magnitudes, which is close to the single precision of the result.
    """
    units = np.abs(channels).sum(axis=1).clip(min=1e-30) / (2 ** (_FIELD_BITS - 1) - 1)
    fields = np.trunc(channels / units[:, None]).astype(np.int64)
    nodes, sums = nodes * np.intp(n_bins), []
    for group in batched(fields, 64 // _FIELD_BITS):
        packed = sum(
            field << (place * _FIELD_BITS) for place, field in enumerate(group)
        )
        totals = np.zeros((len(rows), n_nodes * n_bins), np.int64)
        for total, row in zip(totals, rows):
            np.add.at(total, nodes + row, packed)
        for _ in group:
            sums.append((totals << (64 - _FIELD_BITS)) >> (64 - _FIELD_BITS))
            totals = (totals - sums[-1]) >> _FIELD_BITS
    scaled = np.array(sums, np.float32) * units.astype(np.float32)[:, None, None]
    return scaled.reshape(len(channels), len(rows), n_nodes, n_bins).swapaxes(1, 2)


def find_best_cuts(summed: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Per node and feature, the largest second-order gain and its cut. The last cut splits nothing.

    ``summed`` holds ``histograms`` whose last channel is the curvature and whose others are gradients.
    """
    left = summed.cumsum(axis=-1, dtype=np.float64)
    right = left[..., -1:] - left
    gains = sum(
        (side[:-1] ** 2).sum(axis=0) / (side[-1] + penalty) for side in (left, right)
    )
    return gains.max(axis=-1), gains.argmax(axis=-1)
