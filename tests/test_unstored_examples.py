"""Tests for unmaterialized training examples.

A decision tree reads its examples only once, so features are loaded directly into its blocks.
"""

import math

import numpy as np

from fundlabel.models.bundle import ModelBundle
from tests.toy_records import make_training_set

VECTORS = np.random.default_rng(0).normal(size=(600, 4))
ROWS = [(i, "ab"[int(vector[2] > 0)]) for i, vector in enumerate(VECTORS)]


def test_tree_fits_without_materializing_features(spark, monkeypatch):
    training_set = make_training_set(spark, VECTORS, ROWS)
    monkeypatch.setattr("fundlabel.models.training_set.materialize", None)
    tree = ModelBundle.fit(training_set, "decision_tree").classifier
    assert {
        path: dimension for path, (dimension, _) in tree.splits["kind"].items()
    } == {"": 2}
    assert [sum(tree.leaves["kind"][path]) for path in "LR"] == np.bincount(
        VECTORS[:, 2] > 0
    ).tolist()


def test_unmaterialized_examples_match_materialized_and_round_partitions_up_to_multiple_of_cores(
    spark, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "fundlabel.models.training_set.MAX_EXAMPLES_PER_TASK",
        math.ceil(len(ROWS) / (1.5 * n_cores)),
    )
    training_set = make_training_set(spark, VECTORS, ROWS)
    unmaterialized_df = training_set.unstored_examples()
    assert unmaterialized_df.rdd.getNumPartitions() == 2 * n_cores
    assert sorted(unmaterialized_df.collect()) == sorted(
        training_set.examples.collect()
    )


def test_feature_sample_is_independent_of_materialization(spark):
    training_set = make_training_set(spark, VECTORS, ROWS)
    sample = training_set.typical_features(50, seed=1, stored=False)
    assert 25 < len(sample) < 75
    np.testing.assert_array_equal(sample, training_set.typical_features(50, seed=1))
