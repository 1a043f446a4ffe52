"""Compare decision trees with a brute-force reference that evaluates every threshold."""

import numpy as np
import pytest
from fundlabel.models.bundle import ModelBundle
from tests.support import collect_dicts, collect_sorted_tuples
from tests.toy_records import make_training_set


def gini(counts: np.ndarray) -> np.ndarray:
    return 1 - np.square(counts).sum(axis=-1) / np.square(counts.sum(axis=-1))


def reference_tree_nodes(
    x: np.ndarray, counts: np.ndarray, labels: list[str], depth: int, path: str = ""
) -> list[tuple]:
    """Return the tree's nodes in path order, given distinct feature rows ``x`` and their per-class ``counts``."""
    total, candidates = counts.sum(axis=0), []
    for dimension, column in (
        enumerate(x.T) if len(path) < depth and np.count_nonzero(total) > 1 else ()
    ):
        order = column.argsort()
        boundaries = np.flatnonzero(np.diff(column[order]))
        left_counts = counts[order][:, total > 0].cumsum(axis=0)[boundaries]
        scores = (
            sum(
                side.sum(axis=1) * gini(side)
                for side in (left_counts, total[total > 0] - left_counts)
            )
            / total.sum()
        )
        best = np.flatnonzero(scores <= scores.min(initial=1) + 1e-12)
        candidates += [
            (
                scores[i],
                dimension,
                (column[order[boundaries[i]]] + column[order[boundaries[i] + 1]]) / 2,
            )
            for i in best
        ]
    split = min(
        (
            candidate[1:]
            for candidate in candidates
            if candidate[0] <= min(candidates)[0] + 1e-12
        ),
        default=(None, None),
    )
    nodes = [
        (
            path,
            *split,
            total.sum(),
            labels[total.argmax()],
            total.max(),
            pytest.approx(gini(total), abs=1e-12),
        )
    ]
    for branch, compare in zip("LR", (np.less_equal, np.greater)) if candidates else ():
        mask = compare(x[:, split[0]], split[1])
        nodes += reference_tree_nodes(
            x[mask], counts[mask], labels, depth, path + branch
        )
    return nodes


def reference_tree(
    features: np.ndarray, labels: list, classes: list[str], depth: int
) -> list[tuple]:
    labelled_indices = [i for i, label in enumerate(labels) if label is not None]
    x, inverse_indices = np.unique(
        features[labelled_indices].astype(np.float32).astype(float),
        axis=0,
        return_inverse=True,
    )
    counts = np.zeros((len(x), len(classes)), int)
    np.add.at(
        counts,
        (inverse_indices, [classes.index(labels[i]) for i in labelled_indices]),
        1,
    )
    return reference_tree_nodes(x, counts, classes, depth)


@pytest.mark.parametrize(
    ("examples_per_scan", "seed"),
    [(10**6, 0), (4, 1)],
    ids=["one cut", "cut again and again"],
)
def test_matches_reference_with_noise_ties_and_adjacent_floats_across_blocks(
    spark, monkeypatch, examples_per_scan, seed
):
    monkeypatch.setattr("fundlabel.models.training_set.MIN_EXAMPLES_PER_TASK", 200)
    rng = np.random.default_rng(seed)
    continuous = rng.normal(size=400)
    discrete = rng.integers(200, size=400)
    columns = [
        np.zeros(400),
        discrete // 70,
        continuous,
        1 + discrete * 2.0**-23,
        continuous,
        rng.lognormal(0, 9, 400),
    ]
    vectors = np.float32(columns).T
    vector_indices = rng.integers(400, size=1_000)
    labels = [
        rng.choice(["a", "b", "", None, "ab"[int(discrete[index] > 77)]])
        for index in vector_indices
    ]
    training_set = make_training_set(spark, vectors, list(zip(vector_indices, labels)))
    bundle = ModelBundle.fit(
        training_set, "decision_tree", depth=4, examples_per_scan=examples_per_scan
    )
    expected = reference_tree(
        vectors[vector_indices], labels, bundle.labels["kind"], depth=4
    )
    assert [
        rule[1:]
        for rule in collect_sorted_tuples(bundle.classifier.rules(spark, bundle.labels))
    ] == expected
    n_correct = sum(
        row["kind"] == row["kind_pred"]
        for row in collect_dicts(bundle.score(training_set.records))
    )
    assert n_correct == sum(
        n_majority for _, dimension, *_, n_majority, _ in expected if dimension is None
    )


def test_node_splits_on_zero_gain_but_requires_a_candidate_threshold(spark):
    vectors = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], float)
    rows = [
        (0, "b"),
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (0, "c"),
        (1, "c"),
        (2, "c"),
        (3, "c"),
    ]
    bundle = ModelBundle.fit(make_training_set(spark, vectors, rows), "decision_tree")
    rules = collect_sorted_tuples(
        bundle.classifier.rules(spark, bundle.labels),
        "node_path",
        "dimension",
        "majority_label",
    )
    leaves = [
        ("LL", None, "b"),
        ("LR", None, "a"),
        ("RL", None, "a"),
        ("RR", None, "b"),
    ]
    assert rules == sorted([("", 0, "c"), ("L", 1, "c"), ("R", 1, "c"), *leaves])
