"""One shallow decision tree per target, fitted with exact Gini splits and scored as a plain CASE expression."""

import json
from collections.abc import Callable, Mapping
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.features.featurizer import FEATURES_COL, FeatureSource
from fundlabel.functions.vectors import string_array_literal
from fundlabel.models.blocks import CachedBlocks
from fundlabel.models.classifier import PROBABILITIES_COL, PREDICTIONS_COL, Classifier
from fundlabel.models.gini_splits import (
    EXAMPLES_PER_SCAN,
    Node,
    find_best_splits,
    pack,
    compute_range_edges,
)
from fundlabel.models.training_set import TrainingSet, index_column
from fundlabel.operators.impurity import with_impurity
from fundlabel.runtime import create_local_df
from fundlabel.storage.filesystem import Folder

# Feature and threshold of each internal node, keyed by its path from the root: L for <= threshold, R for > threshold.
Splits = dict[str, tuple[int, float]]

_BIN_EDGE_SAMPLE_SIZE = 2_000


class DecisionTree(Classifier):
    """Decision tree classifier. ``leaves`` holds the training row count per class, keyed by target and leaf path."""

    def __init__(
        self, splits: dict[str, Splits], leaves: dict[str, dict[str, list[int]]]
    ):
        self.splits, self.leaves = splits, leaves

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        depth: int = 3,
        seed: int = 42,
        examples_per_scan: int = EXAMPLES_PER_SCAN,
    ) -> Self:
        """Split every impure node that is shallower than ``depth`` and has at least one non-constant feature.

        The trees for all targets are grown together, level by level. ``seed`` and ``examples_per_scan`` only tune
        the split search (see ``gini_splits``) and never change the resulting trees.
        """
        level = [
            Node(target, np.array(list(training.label_sizes[target].values())))
            for target in training.targets
        ]
        tree = cls(
            {target: {} for target in training.targets},
            {target: {} for target in training.targets},
        )
        edges = compute_range_edges(
            training.typical_features(_BIN_EDGE_SAMPLE_SIZE, seed, stored=False)
        )
        with CachedBlocks.of(
            training.unstored_examples(), partial(pack, targets=training.targets)
        ) as blocks:
            while level:
                splittable = [
                    node
                    for node in level
                    if len(node.path) < depth and np.count_nonzero(node.counts) > 1
                ]
                best_splits = find_best_splits(
                    blocks,
                    splittable,
                    edges,
                    training.featurizer.n_indicators,
                    examples_per_scan,
                )
                for node in level:
                    if node in best_splits:
                        tree.splits[node.target][node.path] = (
                            best_splits[node].dimension,
                            best_splits[node].threshold,
                        )
                    else:
                        tree.leaves[node.target][node.path] = node.counts.tolist()
                level = [
                    child
                    for node, split in best_splits.items()
                    for child in node.children(split)
                ]
        return tree

    def rules(self, spark: SparkSession, labels: Mapping[str, list[str]]) -> DataFrame:
        """Return each node's split (if any), training row count, majority label (first on ties) and Gini impurity."""
        rows = []
        for target, leaves in self.leaves.items():
            for path in sorted([*self.splits[target], *leaves]):
                counts = np.sum(
                    [
                        leaf_counts
                        for leaf, leaf_counts in leaves.items()
                        if leaf.startswith(path)
                    ],
                    axis=0,
                )
                majority = labels[target][counts.argmax()], int(counts.max())
                gini = float(1 - np.square(counts / counts.sum()).sum())
                split = self.splits[target].get(path, (None, None))
                rows.append((target, path, *split, int(counts.sum()), *majority, gini))
        node_schema = (
            "target_name string, node_path string, dimension int, threshold double"
        )
        return create_local_df(
            spark,
            rows,
            f"{node_schema}, n_rows bigint, majority_label string, n_majority bigint, gini double",
        )

    def classify(self, prepared_df: DataFrame, featurizer: FeatureSource) -> DataFrame:
        def build_prediction(probs: list[float]) -> Column:
            return F.struct(
                F.lit(probs.index(max(probs))).alias("index"),
                F.lit(max(probs)).alias("confidence"),
            )

        return featurizer.with_features(prepared_df).withColumn(
            PREDICTIONS_COL, self._per_target(build_prediction, featurizer)
        )

    def weigh_classes(
        self,
        prepared_df: DataFrame,
        featurizer: FeatureSource,
        n_classes: Mapping[str, int],
    ) -> DataFrame:
        probabilities = self._per_target(
            lambda probs: F.from_json(F.lit(json.dumps(probs)), "array<double>"),
            featurizer,
        )
        return featurizer.with_features(prepared_df).withColumn(
            PROBABILITIES_COL, probabilities
        )

    def _per_target(
        self, postprocess: Callable[[list[float]], Column], featurizer: FeatureSource
    ) -> Column:
        def build_leaf_value(target: str, path: str) -> Column:
            counts = np.array(self.leaves[target][path])
            return postprocess((counts / counts.sum()).tolist())

        def build_target_column(target: str) -> Column:
            return _build_leaf_expression(
                self.splits[target],
                partial(build_leaf_value, target),
                featurizer.dimensions,
            ).alias(target)

        return F.struct(*map(build_target_column, self.splits))

    def save(self, folder: Folder) -> None:
        folder.create(
            "trees.json",
            json.dumps({"splits": self.splits, "leaves": self.leaves}).encode(),
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(**json.loads(folder.read("trees.json")))


def summarize_leaves(training: TrainingSet, splits: dict[str, Splits]) -> DataFrame:
    """Return training row counts per target, leaf and label, with each leaf's size, majority label and impurity."""
    leaf_assignments = (
        F.struct(
            F.lit(target).alias("target_name"),
            _build_leaf_expression(
                splits.get(target, {}), F.lit, training.featurizer.dimensions
            ).alias("leaf_path"),
            F.get(string_array_literal(labels), index_column(target)).alias("label"),
        )
        for target, labels in training.labels.items()
    )
    leaf_keys = ["target_name", "leaf_path"]
    counts_df = (
        training.examples.select("weight", F.inline(F.array(*leaf_assignments)))
        .filter(F.col("label").isNotNull())
        .groupBy(*leaf_keys, "label")
        .agg(F.sum("weight").alias("n_rows"))
    )
    return with_impurity(counts_df, leaf_keys).select(
        *leaf_keys,
        "label",
        "n_rows",
        F.col("n_group").alias("n_leaf"),
        "majority_label",
        "gini",
        "entropy",
    )


def _build_leaf_expression(
    splits: Splits,
    leaf_value_fn: Callable[[str], Column],
    dimensions: int,
    path: str = "",
) -> Column:
    """Build a CASE expression for the value of each row's leaf. Feature indices >= ``dimensions`` are indicators."""
    if path not in splits:
        return leaf_value_fn(path)
    feature, threshold = splits[path]
    if feature < dimensions:
        goes_right = (
            F.col(FEATURES_COL)["dense"][feature].cast("float").cast("double")
            > threshold
        )
    else:
        goes_right = F.array_contains(
            F.col(FEATURES_COL)["active"], feature - dimensions
        )
    left, right = (
        _build_leaf_expression(splits, leaf_value_fn, dimensions, path + branch)
        for branch in "LR"
    )
    return F.when(goes_right, right).otherwise(left)
