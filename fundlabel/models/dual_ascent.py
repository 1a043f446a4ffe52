"""Per-task dual coordinate ascent for one-vs-one hinge-loss SVMs (Hsieh et al., 2008).

A *block* holds examples sorted by class. Its ``duals`` hold one dual variable per example and opposing class: the
combined weight of the example's records in the binary SVM for that class pair. Each row of ``machines`` is the weight
vector of one binary SVM, whose decision values are positive for the class with the lower index.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

_MACHINE_BATCH_SIZE = 96
_MAX_NEW_DUALS = 8
_SWEEPS_PER_CYCLE = 2


def count_class_pairs(n_classes: int) -> int:
    return n_classes * (n_classes - 1) // 2


def build_pair_index(n_classes: int) -> np.ndarray:
    """Return a symmetric matrix that maps each class pair to the index of its binary SVM."""
    pair_index = np.zeros((n_classes, n_classes), np.intp)
    pair_index[np.triu_indices(n_classes, 1)] = np.arange(count_class_pairs(n_classes))
    return pair_index + pair_index.T


def compute_pairwise_margins(
    features: np.ndarray, classes: np.ndarray, machines: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return each example's margin against every class, positive if it favours the true class (whose entry is 1)."""
    margins = np.ones((len(features), n_classes), machines.dtype)
    for rows, other_classes, pair_ids, signs in _iter_class_slices(classes, n_classes):
        margins[rows, other_classes] = features[rows] @ (machines[pair_ids] * signs).T
    return margins


def compute_machine_weights(block: dict) -> np.ndarray:
    """Return the block's contribution to each SVM's weights: the signed, dual-weighted sum of its feature vectors."""
    duals = block["duals"]
    machines = np.zeros((count_class_pairs(duals.shape[1]), block["features"].shape[1]))
    for rows, other_classes, pair_ids, signs in _iter_class_slices(
        block["classes"], duals.shape[1]
    ):
        machines[pair_ids] += (
            signs * (duals[rows].T @ block["features"][rows])[other_classes]
        )
    return machines


def compute_objectives(block: dict, machines: np.ndarray) -> np.ndarray:
    """Return the block's contributions to the primal objective and the duality gap."""
    duals = block["duals"]
    margins = compute_pairwise_margins(
        block["features"], block["classes"], machines, duals.shape[1]
    )
    squared_norm = (duals * margins).sum()
    loss = block["limits"] @ np.maximum(1 - margins, 0).sum(axis=1)
    return np.array([squared_norm / 2 + loss, squared_norm + loss - duals.sum()])


def initialize_duals(
    vector_ids: np.ndarray,
    classes: np.ndarray,
    upper_bounds: np.ndarray,
    n_classes: int,
) -> np.ndarray:
    """Return initial duals that leave all SVM weights zero: examples sharing a vector ID across classes cancel out.

    Coordinate ascent would need as many sweeps to reach this point as those examples have records.
    """
    totals = np.zeros((vector_ids.max() + 1, n_classes))
    np.add.at(totals, (vector_ids, classes), upper_bounds)
    duals = upper_bounds[:, None] * np.minimum(
        totals[vector_ids] / totals[vector_ids, classes][:, None], 1
    )
    duals[np.arange(len(classes)), classes] = 0
    return duals


def run_dual_ascent(
    block: dict,
    machines: np.ndarray,
    scale: float,
    tolerance: float,
    max_cycles: int,
    seed: int,
) -> dict:
    """Return the block with its duals optimized on a local copy of the weights, whose updates are scaled by ``scale``.

    Each cycle computes all margins and then sweeps over a working set of duals. Iteration stops early once the
    block's local subproblem has converged to within ``tolerance``.
    """
    features = block["features"]
    classes = block["classes"]
    upper_bounds = block["limits"][:, None]
    duals = block["duals"].copy()
    local_weights = machines.copy()
    rng = np.random.default_rng(seed)
    for cycle in range(max_cycles):
        violations = 1 - compute_pairwise_margins(
            features, classes, local_weights, duals.shape[1]
        )
        gaps = np.maximum(violations, 0) * upper_bounds - violations * duals
        if cycle and gaps.sum() <= tolerance * duals.sum():
            break
        _run_coordinate_sweep(
            block,
            duals,
            local_weights,
            *_select_working_set(classes, duals, upper_bounds, gaps, rng),
            scale,
            rng
        )
    return {**block, "duals": duals}


def _iter_class_slices(
    classes: np.ndarray, n_classes: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For each class present, yield its row slice, the other classes, their pair indices and a column of its signs."""
    pair_index = build_pair_index(n_classes)
    for class_id, (start, stop) in enumerate(
        pairwise(np.searchsorted(classes, np.arange(n_classes + 1)))
    ):
        if start < stop:
            other_classes = np.delete(np.arange(n_classes), class_id)
            yield slice(start, stop), other_classes, pair_index[
                class_id, other_classes
            ], np.sign(other_classes - class_id).astype(np.float32)[:, None]


def _select_working_set(
    classes: np.ndarray,
    duals: np.ndarray,
    upper_bounds: np.ndarray,
    gaps: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (example, opposing class) indices of the positive duals that can change and a sample of the zero ones.

    Most duals that violate their margin in early cycles end up at zero again. The sample is therefore only about as
    large as the number of positive duals, and is weighted by each dual's contribution to the duality gap.
    """
    _, class_starts, class_sizes = np.unique(
        classes, return_index=True, return_counts=True
    )
    quotas = _MAX_NEW_DUALS + np.add.reduceat(duals > 0, class_starts, dtype=np.float32)
    thresholds = np.repeat(
        np.add.reduceat(gaps * (duals == 0), class_starts) / quotas, class_sizes, axis=0
    )
    is_sampled = gaps > thresholds * rng.random(gaps.shape, np.float32)
    return np.nonzero(
        np.where(duals > 0, (duals < upper_bounds) | (gaps > 0), is_sampled)
    )


def _run_coordinate_sweep(
    block: dict,
    duals: np.ndarray,
    machines: np.ndarray,
    rows: np.ndarray,
    other_classes: np.ndarray,
    scale: float,
    rng: np.random.Generator,
) -> None:
    """Optimize the selected duals one coordinate at a time, in place. The SVMs are independent, so each step updates
    one dual in many of them at once; SVMs with similar numbers of selected duals are batched together.
    """
    features = block["features"]
    true_classes = block["classes"][rows]
    pair_ids = build_pair_index(duals.shape[1])[true_classes, other_classes]
    counts = np.bincount(pair_ids, minlength=len(machines))
    order = (pair_ids + rng.random(len(rows))).argsort()
    offsets = counts.cumsum() - counts
    pairs_by_count = np.argsort(-counts)[: np.count_nonzero(counts)]
    step_sizes = 1 / (scale * np.einsum("ij,ij->i", features, features))
    for start in range(0, len(pairs_by_count), _MACHINE_BATCH_SIZE):
        batch = pairs_by_count[start : start + _MACHINE_BATCH_SIZE]
        step_ids, batch_positions = np.nonzero(
            np.arange(counts[batch[0]])[:, None] < counts[batch]
        )
        selected = order[offsets[batch][batch_positions] + step_ids]
        batch_rows = rows[selected]
        signs = np.sign(other_classes[selected] - true_classes[selected]).astype(
            np.float32
        )
        signed_duals = duals[batch_rows, other_classes[selected]] * signs
        bounds = block["limits"][batch_rows] * signs
        batch_step_sizes = step_sizes[batch_rows]
        lower = np.minimum(bounds, 0)
        upper = np.maximum(bounds, 0)
        batch_weights = machines[batch]
        steps = [
            slice(*ends)
            for ends in pairwise(
                np.searchsorted(step_ids, np.arange(step_ids[-1] + 2)).tolist()
            )
        ]
        for _ in range(_SWEEPS_PER_CYCLE):
            rng.shuffle(steps)
            for step in steps:
                examples = features.take(batch_rows[step], axis=0)
                weights = batch_weights[: len(examples)]
                new_duals = (
                    signed_duals[step]
                    + (signs[step] - np.vecdot(examples, weights))
                    * batch_step_sizes[step]
                )
                new_duals = np.minimum(np.maximum(new_duals, lower[step]), upper[step])
                examples *= (scale * (new_duals - signed_duals[step])).astype(
                    np.float32
                )[:, None]
                weights += examples
                signed_duals[step] = new_duals
        machines[batch], duals[batch_rows, other_classes[selected]] = (
            batch_weights,
            np.abs(signed_duals),
        )
