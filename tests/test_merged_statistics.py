"""Tests that cached block statistics are merged on executors, keeping driver results small for any block count."""

import numpy as np

from fundlabel.models.binned_trees import NUM_BINS
from fundlabel.models.blocks import CachedBlocks
from fundlabel.models.bundle import ModelBundle
from tests.toy_records import make_training_set

VECTORS = np.random.default_rng(0).normal(size=(400, 40))
ROWS = [(i, "abc"[vector[:3].argmax()]) for i, vector in enumerate(VECTORS)]


def make_partitioned_training_set(spark, monkeypatch, n_tasks: int):
    monkeypatch.setattr(
        "fundlabel.models.training_set.MAX_EXAMPLES_PER_TASK", len(ROWS) // n_tasks
    )
    return make_training_set(spark, VECTORS, ROWS)


def test_partition_sums_are_merged_before_collect(spark, collected_bytes):
    # Use more partitions than a single task merges, and leave some of them empty.
    with CachedBlocks(
        spark, spark.sparkContext.parallelize([{"n": n} for n in range(30)], 35)
    ) as blocks:
        sums = blocks.sum(
            lambda block: {"wide": np.full(10_000, block["n"]), ("a", 1): np.ones(1)}
        )
    np.testing.assert_equal(
        sums, {"wide": np.full(10_000, 435), ("a", 1): np.array([30])}
    )
    assert sum(collected_bytes) < 1.1 * sums["wide"].nbytes


def test_boosting_does_not_collect_histograms_to_driver(
    spark, monkeypatch, collected_bytes
):
    classifier = ModelBundle.fit(
        make_partitioned_training_set(spark, monkeypatch, 5), depth=2, rounds=2
    ).classifier
    assert set(classifier.parameters["kind"]["features"][:, 0]) <= {0, 1, 2}
    assert max(collected_bytes) < VECTORS.shape[1] * NUM_BINS * 4


def test_decision_tree_collected_bytes_do_not_scale_with_task_count(
    spark, monkeypatch, collected_bytes
):
    def fit(n_tasks):
        collected_bytes.clear()
        tree = ModelBundle.fit(
            make_partitioned_training_set(spark, monkeypatch, n_tasks),
            "decision_tree",
            depth=2,
        ).classifier
        return tree.splits, sum(collected_bytes)

    (single_task_splits, single_task_bytes), (multi_task_splits, multi_task_bytes) = (
        fit(1),
        fit(5),
    )
    assert (
        multi_task_splits == single_task_splits
        and multi_task_bytes < 1.5 * single_task_bytes
    )
