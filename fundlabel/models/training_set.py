"""Labelled training data, prepared once and shared across classifiers."""

import hashlib
import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.features.embedding import DEFAULT_METHOD, TOKENS_COL, WordVectors
from fundlabel.features.featurizer import FEATURES_COL, FeatureSource, Featurizer
from fundlabel.features.indicators import MAX_CATEGORIES, Indicators
from fundlabel.features.learning import learn_word_vectors
from fundlabel.features.rows import FeatureRows
from fundlabel.functions.text import word_tokens
from fundlabel.functions.vectors import position_in
from fundlabel.operators.labels import LABEL_KEY, unpivot_labels
from fundlabel.operators.ranking import top_k_per_group
from fundlabel.operators.sampling import is_sampled, sample_column_values
from fundlabel.runtime import run_in_parallel, materialize
from fundlabel.schema import TARGETS, TEXT_COLUMN, require_columns

MAX_LABELS = 2_000
# Smaller partitions are not worth the task overhead; larger ones do not cache well.
MIN_EXAMPLES_PER_TASK = 4_000
MAX_EXAMPLES_PER_TASK = 200_000


def index_column(target: str) -> str:
    """Return the name of the column that holds the class index for ``target``."""
    return f"{target}_index"


@dataclass(frozen=True)
class TrainingSet:
    """Training records with their featurizer and each target's row counts per label, in order of first appearance.

    Funds report the same instruments repeatedly. Records with identical tokens, attributes and labels are
    deduplicated into one *example* whose ``weight`` is the record count. A fit therefore gives the same result
    as it would on all records, while its cost scales with the number of distinct ones.
    """

    records: DataFrame
    featurizer: FeatureSource
    label_sizes: dict[str, dict[str, int]]
    groups: DataFrame
    n_examples: int
    n_records: int
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @classmethod
    def build(
        cls,
        records: DataFrame,
        *,
        attributes: Sequence[str] = (),
        word_vectors: WordVectors | str = DEFAULT_METHOD,
        validation: Column | None = None,
        targets: Sequence[str] = TARGETS,
        text: str = TEXT_COLUMN,
        max_labels: int = MAX_LABELS,
        max_categories: int = MAX_CATEGORIES,
    ) -> Self:
        """Build a training set with a single scan of the records.

        ``word_vectors`` is either pretrained vectors or the name of the method used to learn them from all texts.
        ``validation`` marks the rows that boosting holds out for early stopping. Model size grows with the number of
        labels and categories, so exceeding ``max_labels`` or ``max_categories`` raises an error; none are dropped.
        """
        require_columns(records, ["row_id", text, *targets, *attributes])
        groups_df = _aggregate_duplicates(
            records,
            [word_tokens(text).alias(TOKENS_COL), *attributes, *targets],
            validation,
        )
        vectors, indicators, label_sizes, counts = run_in_parallel(
            records.sparkSession,
            [
                lambda: (
                    learn_word_vectors(groups_df, word_vectors)
                    if isinstance(word_vectors, str)
                    else word_vectors
                ),
                lambda: Indicators.fit(groups_df, attributes, max_categories),
                lambda: _count_rows_per_label(groups_df, targets, max_labels),
                lambda: _count_examples_and_rows(groups_df),
            ],
        )
        return cls(
            records,
            Featurizer(vectors, indicators, text),
            label_sizes,
            groups_df,
            *counts,
        )

    @classmethod
    def over(
        cls,
        records: DataFrame,
        featurizer: FeatureSource,
        targets: Sequence[str],
        max_labels: int,
        weight_col: str | None = None,
    ) -> Self:
        """Like ``build``, but with an existing featurizer. ``weight_col`` holds each row's record count (default 1)."""
        require_columns(records, ["row_id", *targets])
        groups_df = _aggregate_duplicates(
            featurizer.prepare(records),
            [*featurizer.inputs, *targets],
            None,
            weight_col,
        )
        return cls(
            records,
            featurizer,
            _count_rows_per_label(groups_df, targets, max_labels),
            groups_df,
            *_count_examples_and_rows(groups_df),
        )

    @property
    def labels(self) -> dict[str, list[str]]:
        return {target: list(counts) for target, counts in self.label_sizes.items()}

    @property
    def targets(self) -> list[str]:
        """The targets that have at least one label."""
        return [target for target, labels in self.labels.items() if labels]

    def cases(self) -> DataFrame:
        """Return one record per example, with its ``weight``. Scoring these is equivalent to scoring all records."""
        return self.groups.withColumn(
            self.featurizer.text, F.array_join(TOKENS_COL, " ")
        ).drop(TOKENS_COL)

    def without_attributes(self) -> Self:
        """Return a copy with the same rows, labels and word vectors that uses only text features."""
        return replace(
            self, featurizer=replace(self.featurizer, indicators=Indicators())
        )

    def label_indexes(self) -> list[Column]:
        """Return one class index column per target, null for unlabelled rows."""
        return [
            position_in(labels, F.col(name)).alias(index_column(name))
            for name, labels in self.labels.items()
        ]

    @property
    def examples(self) -> DataFrame:
        """The ``FEATURES_COL``, class indexes and weights of every example, with the ``row_id`` of its first record.

        Computed lazily, and only once even when several fits run concurrently.
        """
        with self._lock:
            return self._examples

    @cached_property
    def _examples(self) -> DataFrame:
        examples_df = self._as_examples(
            self.groups.repartition(self._n_tasks(), "row_id")
        )
        # A deterministic row order makes floating-point rounding, and therefore the fit, reproducible.
        return materialize(examples_df.sortWithinPartitions("row_id"))

    def unstored_examples(self) -> DataFrame:
        """Return ``examples`` unsorted and unmaterialized, for a fit that reads them once and in any order."""
        return self._as_examples(
            self.groups.repartition(self._n_tasks(full_waves=True), "row_id")
        )

    def typical_features(
        self, sample_size: int, seed: int, stored: bool = True
    ) -> np.ndarray:
        """Return the dense features of approximately ``sample_size`` random examples, for computing bin edges.

        If ``stored`` is true, they are read from the materialized examples; otherwise only the sample is featurized.
        """
        sample_args = "row_id", sample_size / self.n_examples, seed
        examples_df = (
            self.examples
            if stored
            else self._as_examples(self.groups.filter(is_sampled(*sample_args)))
        )
        return FeatureRows.of(
            sample_column_values(examples_df, FEATURES_COL, *sample_args)
        ).dense

    def fingerprint(self) -> str:
        """Return a hash of the examples and labels that is independent of partitioning."""
        # Hash at single precision: sums over a large vocabulary may differ in their last bits from run to run.
        feature_hash = F.xxhash64(
            F.col(FEATURES_COL)["dense"].cast("array<float>"),
            F.col(FEATURES_COL)["active"],
        )
        row_hash = F.xxhash64(
            feature_hash, F.to_json(F.struct(*self.examples.drop(FEATURES_COL).columns))
        )
        checksum = self.examples.agg(F.sum(row_hash.cast("decimal(38, 0)"))).first()[0]
        return hashlib.sha256(repr((checksum, self.labels)).encode()).hexdigest()

    def _as_examples(self, groups_df: DataFrame) -> DataFrame:
        features_df = self.featurizer.with_features(groups_df)
        return features_df.select(
            "row_id", FEATURES_COL, *self.label_indexes(), "weight", "validation_weight"
        )

    def _n_tasks(self, full_waves: bool = False) -> int:
        """Return the number of partitions for the examples.

        With ``full_waves``, a count above the number of cores is rounded up to a multiple of it, so that no core is
        idle during the last wave of tasks.
        """
        cores = self.groups.sparkSession.sparkContext.defaultParallelism
        min_tasks, max_tasks = (
            math.ceil(self.n_examples / n)
            for n in (MAX_EXAMPLES_PER_TASK, MIN_EXAMPLES_PER_TASK)
        )
        if full_waves and min_tasks > cores:
            return math.ceil(min_tasks / cores) * cores
        return max(min(cores, max_tasks), min_tasks, 1)


def _aggregate_duplicates(
    records: DataFrame,
    keys: list[Column | str],
    validation: Column | None,
    weight_col: str | None = None,
) -> DataFrame:
    return materialize(
        records.groupBy(*keys).agg(
            (F.sum(weight_col) if weight_col else F.count("*")).alias("weight"),
            F.count_if(F.lit(False) if validation is None else validation).alias(
                "validation_weight"
            ),
            F.min("row_id").alias("row_id"),
        )
    )


def _count_examples_and_rows(groups_df: DataFrame) -> tuple[int, int]:
    return tuple(
        groups_df.agg(F.count("*"), F.coalesce(F.sum("weight"), F.lit(0))).first()
    )


def _count_rows_per_label(
    groups_df: DataFrame, targets: Sequence[str], max_labels: int
) -> dict[str, dict[str, int]]:
    grouped_by_label = unpivot_labels(groups_df, ["row_id", "weight"], targets).groupBy(
        *LABEL_KEY
    )
    label_stats_df = grouped_by_label.agg(
        F.min("row_id").alias("first_seen"), F.sum("weight").alias("n_rows")
    )
    label_counts = {target: {} for target in targets}
    rows = top_k_per_group(
        label_stats_df, ["target_name"], ["first_seen", "label"], max_labels + 1
    ).collect()
    for row in sorted(rows, key=lambda row: row.rank_no):
        if row.rank_no > max_labels:
            raise ValueError(
                f"{row.target_name} has too many labels: over {max_labels}; see max_labels."
            )
        label_counts[row.target_name][row.label] = row.n_rows
    return label_counts
