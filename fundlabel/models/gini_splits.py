"""Exact Gini split search for tree nodes, over all midpoints between adjacent values of every feature.

Sorting every feature of every example at every level would shuffle the table hundreds of times. Instead, each
feature's values are binned into *ranges*, and one shuffle-free pass builds a class histogram per range. Prefix sums
of the histograms give the exact impurity of thresholds between ranges and a lower bound for thresholds within a
range, similar to Alsabti, Ranka and Singh (1998). Only ranges that this bound cannot prune are shuffled, each to a
single task that scans all its thresholds. A range too large for one task is first subdivided.

Impurities are size-weighted (``Split.mass``): row count times Gini impurity. Features are compared as float32.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fundlabel.features.featurizer import FEATURES_COL
from fundlabel.features.rows import FeatureRows
from fundlabel.models.blocks import CachedBlocks
from fundlabel.models.training_set import index_column

NUM_RANGES = 32
EXAMPLES_PER_SCAN = 1_000_000
TIE_TOLERANCE = 1e-12
"""Splits whose size-weighted Gini impurities are within this tolerance are treated as tied."""

_COUNTS_PER_PASS = 2**23
_BOUND_TOLERANCE = 1e-9


class Split(NamedTuple):
    dimension: int
    threshold: float
    mass: float
    left: np.ndarray
    """Row count per class in the left child."""


@dataclass(eq=False)
class Node:
    """A tree node covering the target's rows that meet all ``conditions``, each (dimension, threshold, goes_right)."""

    target: str
    counts: np.ndarray
    conditions: tuple[tuple[int, float, bool], ...] = ()

    @property
    def path(self) -> str:
        return "".join("LR"[goes_right] for *_, goes_right in self.conditions)

    def children(self, split: Split) -> list["Node"]:
        sides = enumerate([split.left, self.counts - split.left])
        return [
            Node(self.target, counts, (*self.conditions, (*split[:2], bool(side))))
            for side, counts in sides
        ]


@dataclass
class _SearchInterval:
    """A node's values of one dimension in ``(edges[0], edges[-1]]``. ``below`` holds the class counts below them.

    If ``dimension`` is None, the interval covers all indicators, with one range per indicator for rows where it is 1.
    """

    node: Node
    dimension: int | None
    edges: Sequence[float]
    below: np.ndarray | int = 0
    n_examples: int = 0
    bound: float = 0.0


@dataclass
class _SplitCandidates:
    """The best splits found so far for one node, including ties."""

    n_rows: int
    splits: list[Split] = field(default_factory=list)

    def offer(self, splits: list[Split]) -> None:
        min_impurity = min((split.mass for split in self.splits + splits), default=0)
        self.splits = [
            split
            for split in self.splits + splits
            if split.mass <= min_impurity + TIE_TOLERANCE * self.n_rows
        ]

    def may_win(self, bound: float | np.ndarray) -> bool | np.ndarray:
        return (
            bound
            <= min((split.mass for split in self.splits), default=math.inf)
            + _BOUND_TOLERANCE * self.n_rows
        )


def pack(batch: pa.RecordBatch, targets: list[str]) -> dict:
    """Convert a record batch to a block with every dimension presorted. Missing labels are encoded as class -1."""
    rows = FeatureRows.of(batch[FEATURES_COL])
    columns = np.ascontiguousarray(rows.dense.T, np.float32)
    return {
        "columns": columns,
        "orders": columns.argsort(axis=1).astype(np.min_scalar_type(len(batch))),
        "active": rows.active,
        "weights": batch["weight"].to_numpy(),
        "classes": {
            target: batch[index_column(target)].fill_null(-1).to_numpy()
            for target in targets
        },
    }


def compute_range_edges(sample: np.ndarray) -> list[np.ndarray]:
    """Return quantile bin edges for each dimension of the sample. They affect performance, not the result."""
    quantiles = np.quantile(
        sample.astype(np.float32),
        np.arange(1, NUM_RANGES) / NUM_RANGES,
        axis=0,
        method="lower",
    )
    return [np.float32([-np.inf, *np.unique(column), np.inf]) for column in quantiles.T]


def find_best_splits(
    blocks: CachedBlocks,
    nodes: list[Node],
    edges: list[np.ndarray],
    n_indicators: int,
    examples_per_scan: int,
) -> dict[Node, Split]:
    """Return the best split for each splittable node, breaking ties by lowest dimension, then lowest threshold."""
    candidates = {node: _SplitCandidates(node.counts.sum()) for node in nodes}
    axes = [
        *enumerate(edges),
        *([(None, range(n_indicators + 1))] if n_indicators else []),
    ]
    spans, unpruned_spans = [
        _SearchInterval(node, *axis) for node in nodes for axis in axes
    ], []
    while spans:
        cumulative_sizes = np.cumsum(
            [len(span.edges) * len(span.node.counts) for span in spans]
        )
        batch_size = max(np.searchsorted(cumulative_sizes, _COUNTS_PER_PASS), 1)
        span_batch, spans = spans[:batch_size], spans[batch_size:]
        stats_by_index = blocks.reduce(
            partial(_compute_range_stats, spans=span_batch),
            _merge_range_stats,
            _downcast_range_stats,
        )
        range_stats = [stats_by_index[index] for index in range(len(span_batch))]
        for span, stats in zip(span_batch, range_stats):
            candidates[span.node].offer(
                _find_boundary_splits(span, *stats, n_dimensions=len(edges))
            )
        for span, stats in zip(span_batch, range_stats):
            for subspan in _get_unpruned_ranges(
                span, *stats, candidates[span.node], examples_per_scan
            ):
                (
                    spans if subspan.n_examples > examples_per_scan else unpruned_spans
                ).append(subspan)

    if spans_to_scan := [
        span for span in unpruned_spans if candidates[span.node].may_win(span.bound)
    ]:
        n_tasks = math.ceil(
            sum(span.n_examples for span in spans_to_scan) / EXAMPLES_PER_SCAN
        )
        for index, splits in blocks.regroup(
            _key_rows_by_interval, _scan_thresholds, spans_to_scan, n_tasks
        ):
            candidates[spans_to_scan[index].node].offer(splits)
    return {
        node: min(best.splits, key=lambda split: split[:2])
        for node, best in candidates.items()
        if best.splits
    }


def weighted_gini_impurity(counts: np.ndarray) -> np.ndarray:
    """Return the row count times the Gini impurity, given class counts along the last axis."""
    sizes = counts.sum(axis=-1)
    return sizes - np.square(counts, dtype=float).sum(axis=-1) / np.maximum(sizes, 1)


def _iter_interval_rows(
    block: dict, spans: list[_SearchInterval]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each interval, yield the values, classes and weights of the block's examples in it, sorted by value."""
    columns = block["columns"]
    active = block["active"]
    for node, node_spans in groupby(spans, key=lambda span: span.node):
        classes = block["classes"][node.target]
        in_node = classes >= 0
        for dimension, threshold, goes_right in node.conditions:
            values = (
                columns[dimension]
                if dimension < len(columns)
                else (active == dimension - len(columns)).any(1)
            )
            in_node &= (values > np.float64(threshold)) == goes_right
        for dimension, dimension_spans in groupby(
            node_spans, key=lambda span: span.dimension
        ):
            if dimension is None:
                rows, positions = np.nonzero(in_node[:, None] & (active >= 0))
                order = active[rows, positions].argsort()
                rows, values = rows[order], active[rows, positions][order] + 1
            else:
                rows = (order := block["orders"][dimension]).compress(
                    in_node.take(order)
                )
                values = columns[dimension].take(rows)
            for span in dimension_spans:
                span_slice = slice(
                    *values.searchsorted([span.edges[0], span.edges[-1]], "right")
                )
                # Copy, since a view would keep all the node's values in memory until a narrow range is shuffled.
                yield values[span_slice].copy(), classes.take(rows[span_slice]), block[
                    "weights"
                ].take(rows[span_slice])


def _compute_range_stats(
    block: dict, spans: list[_SearchInterval]
) -> dict[int, tuple[np.ndarray, ...]]:
    """Return the row count per class, example count, and min and max value for each range of each interval."""
    range_stats = []
    for span, (values, classes, weights) in zip(
        spans, _iter_interval_rows(block, spans)
    ):
        offsets = values.searchsorted(span.edges, "right")
        n_classes = len(span.node.counts)
        sizes = offsets[1:] - offsets[:-1]
        flat_indices = (
            np.arange(0, len(sizes) * n_classes, n_classes).repeat(sizes) + classes
        )
        counts = np.bincount(flat_indices, weights, len(sizes) * n_classes).reshape(
            -1, n_classes
        )
        mins, maxs = np.full((2, len(sizes)), np.nan, np.float32)
        mins[sizes > 0], maxs[sizes > 0] = (
            values[offsets[:-1][sizes > 0]],
            values[offsets[1:][sizes > 0] - 1],
        )
        range_stats.append(
            (counts.astype(np.min_scalar_type(int(counts.max()))), sizes, mins, maxs)
        )
    return dict(enumerate(range_stats))


def _merge_range_stats(left: tuple, right: tuple) -> tuple:
    merge_fns = partial(np.add, dtype=np.uint64), np.add, np.fmin, np.fmax
    return tuple(merge(a, b) for merge, a, b in zip(merge_fns, left, right))


def _downcast_range_stats(_: int, tally: tuple) -> tuple:
    counts, *other_stats = tally
    return counts.astype(np.min_scalar_type(int(counts.max()))), *other_stats


def _find_boundary_splits(
    span: _SearchInterval,
    counts: np.ndarray,
    sizes: np.ndarray,
    mins: np.ndarray,
    maxs: np.ndarray,
    n_dimensions: int,
) -> list[Split]:
    """Return the best splits on the boundaries between the interval's ranges."""
    total = span.node.counts
    nonempty = np.flatnonzero(sizes)
    counts = counts[nonempty].astype(np.int64)
    if span.dimension is None:
        left_counts, dimensions, thresholds = (
            total - counts,
            n_dimensions + nonempty,
            np.full(len(nonempty), 0.5),
        )
    else:
        left_counts, dimensions = span.below + counts.cumsum(axis=0)[:-1], np.full(
            len(nonempty), span.dimension
        )
        thresholds = (maxs[nonempty[:-1]].astype(float) + mins[nonempty[1:]]) / 2
    impurities = np.where(
        left_counts.any(axis=1),
        weighted_gini_impurity(left_counts)
        + weighted_gini_impurity(total - left_counts),
        np.inf,
    )
    return [
        Split(int(dimensions[i]), float(thresholds[i]), impurities[i], left_counts[i])
        for i in _select_candidates(impurities, total)
    ]


def _select_candidates(impurities: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Given splits in tie-break order, return the indices of those that tie with the best and beat all earlier ones."""
    running_min = np.minimum.accumulate(np.append(np.inf, impurities))
    return np.flatnonzero(
        (impurities < running_min[:-1])
        & (impurities <= running_min[-1] + TIE_TOLERANCE * total.sum())
    )


def _get_unpruned_ranges(
    span: _SearchInterval,
    counts: np.ndarray,
    sizes: np.ndarray,
    mins: np.ndarray,
    maxs: np.ndarray,
    candidates: _SplitCandidates,
    examples_per_scan: int,
) -> Iterator[_SearchInterval]:
    """Yield the ranges that may contain the best threshold, each subdivided into parts sized for one task to scan.

    The lower bound holds for any threshold within a range: rows before the range go left, rows after it go right,
    and each row in it adds at least the smaller of its minimum impurity increases for the two sides.
    """
    if span.dimension is None:
        return
    counts = counts.astype(np.int64)
    counts_before = span.below + counts.cumsum(axis=0) - counts
    counts_after = span.node.counts - counts_before - counts
    min_increase = np.minimum(
        _impurity_rate_lower_bound(counts_before, counts),
        _impurity_rate_lower_bound(counts_after, counts),
    )
    bounds = (
        weighted_gini_impurity(counts_before)
        + weighted_gini_impurity(counts_after)
        + (counts * min_increase).sum(axis=1)
    )
    for i in np.flatnonzero((mins < maxs) & candidates.may_win(bounds)):
        n_parts = min(2 * math.ceil(sizes[i] / examples_per_scan), NUM_RANGES)
        inner_edges = np.linspace(float(mins[i]), float(maxs[i]), n_parts + 1).astype(
            np.float32
        )
        edges = np.unique(np.append(span.edges[i], inner_edges))
        yield _SearchInterval(
            span.node,
            span.dimension,
            edges,
            counts_before[i].copy(),
            sizes[i],
            bounds[i],
        )


def _impurity_rate_lower_bound(
    side_counts: np.ndarray, added_counts: np.ndarray
) -> np.ndarray:
    """Lower-bound the impurity added per class-c row, 1 - 2 p[c] + sum(p * p), as any ``added_counts`` join a side."""
    sizes = side_counts.sum(axis=1, keepdims=True).astype(float)
    max_proportions = (side_counts + added_counts) / np.maximum(sizes + added_counts, 1)
    min_proportions = side_counts / np.maximum(
        sizes + added_counts.sum(axis=1, keepdims=True), 1
    )
    return np.maximum(
        1 - 2 * max_proportions + np.square(min_proportions).sum(axis=1, keepdims=True),
        0,
    )


def _key_rows_by_interval(
    block: dict, spans: list[_SearchInterval]
) -> Iterator[tuple[int, tuple]]:
    return (
        (index, rows)
        for index, rows in enumerate(_iter_interval_rows(block, spans))
        if len(rows[0])
    )


def _scan_thresholds(span: _SearchInterval, parts: list[tuple]) -> list[Split]:
    """Return the best splits within one range. Moving each example left in turn updates only one term per side."""
    values, classes, weights = map(np.concatenate, zip(*parts))
    order, total = values.argsort(), span.node.counts
    values, classes, weights = (
        values[order].astype(float),
        classes[order],
        weights[order].astype(float),
    )
    class_order = classes.argsort(kind="stable")
    range_counts = np.bincount(classes, weights, len(total))
    left_counts = np.empty(len(values))
    left_counts[class_order] = weights[class_order].cumsum()
    left_counts += (span.below + range_counts - range_counts.cumsum())[classes]
    right_counts = total[classes] - left_counts

    run_ends = np.flatnonzero(values[:-1] < values[1:])
    n_left = span.below.sum() + weights.cumsum()[run_ends]
    left_squares, right_squares = (
        np.square(side, dtype=float).sum() for side in (span.below, total - span.below)
    )
    left_squares += (weights * (2 * left_counts - weights)).cumsum()[run_ends]
    right_squares -= (weights * (2 * right_counts + weights)).cumsum()[run_ends]
    impurities = (
        total.sum() - left_squares / n_left - right_squares / (total.sum() - n_left)
    )

    def build_split(end: int, impurity: float) -> Split:
        moved_counts = np.bincount(
            classes[: end + 1], weights[: end + 1], len(total)
        ).astype(np.int64)
        return Split(
            span.dimension,
            float(values[end] + values[end + 1]) / 2,
            impurity,
            span.below + moved_counts,
        )

    return [
        build_split(run_ends[i], impurities[i])
        for i in _select_candidates(impurities, total)
    ]
