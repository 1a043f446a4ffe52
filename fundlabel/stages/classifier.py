"""Pipeline stage that trains a label classifier on feature vectors, using any of the five model families."""

import json

from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.features.featurizer import VectorFeaturizer
from fundlabel.functions.vectors import vector_size
from fundlabel.models.bundle import (
    DEFAULT_FAMILY,
    MODEL_FAMILIES,
    fit_classifier,
    get_classifier_class,
)
from fundlabel.models.classifier import Classifier
from fundlabel.models.nearest_neighbours import NearestNeighbours
from fundlabel.models.training_set import MAX_LABELS, TrainingSet
from fundlabel.runtime import materialize
from fundlabel.schema import TARGETS, require_columns
from fundlabel.stages.base import FittedStage, Stage, param
from fundlabel.stages.features import ColumnLineage, get_column_lineage
from fundlabel.storage.filesystem import Folder

_METADATA_FIELDS = ("label_sizes", "n_trained", "dimensions", "n_indicators")
_FIRST, _REPEATS = "_first", "_repeats"


class _ClassifierParams(HasFeaturesCol):
    indicatorsCol = param(
        "indicatorsCol",
        "vectors of 0 and 1 that stay sparse, if any",
        TypeConverters.toString,
    )
    targets = param(
        "targets",
        "the label columns; each gets a classifier of its own",
        TypeConverters.toListString,
    )
    orderCol = param(
        "orderCol",
        "unique integers that settle ties; without them, row order",
        TypeConverters.toString,
    )
    family = param(
        "family", f"one of {', '.join(MODEL_FAMILIES)}", TypeConverters.toString
    )
    settings = param("settings", "keywords for the family's fit", dict)
    maxLabels = param(
        "maxLabels", "more labels of one target raise an error", TypeConverters.toInt
    )

    def _source(self, dimensions: int, n_indicators: int) -> VectorFeaturizer:
        return VectorFeaturizer(
            self.getFeaturesCol(),
            dimensions,
            self.getOrDefault("indicatorsCol"),
            n_indicators,
        )


class LabelClassifier(Stage, Estimator, _ClassifierParams):
    """Fit a classifier per target on its labelled rows, using the features concatenated with the indicators.

    The vectors may come from any stage. All targets share the same passes over the data; to use different model
    families or settings, add one stage per target.

    When this stage directly follows the library's own vector stages, records are deduplicated and vectors are
    computed once per distinct record. After other stages, and for nearest neighbours, vectors are needed for every
    record. The fitted model is the same either way.
    """

    _DEFAULTS = {
        "featuresCol": "embedding",
        "indicatorsCol": None,
        "targets": list(TARGETS),
        "orderCol": "row_id",
        "family": DEFAULT_FAMILY,
        "settings": {},
        "maxLabels": MAX_LABELS,
    }

    def _fit(self, records: DataFrame) -> "LabelClassifierModel":
        targets, order_col, family = map(
            self.getOrDefault, ["targets", "orderCol", "family"]
        )
        vector_cols = [self.getFeaturesCol(), self.getOrDefault("indicatorsCol")]
        classifier_cls = get_classifier_class(family)
        require_columns(records, [*filter(None, vector_cols), *targets])
        row_id = (
            F.col(order_col).cast("long")
            if order_col in records.columns
            else F.monotonically_increasing_id()
        )
        labels = (F.col(target).cast("string") for target in targets)
        lineages = [
            get_column_lineage(records).get(name) for name in filter(None, vector_cols)
        ]
        # Skip deduplication for nearest neighbours: each record votes individually and has its own tie-break rank.
        if all(lineages) and classifier_cls is not NearestNeighbours:
            distinct_df = _deduplicate_records(records, row_id, lineages, targets)
            weight_col = _REPEATS
            train_df = distinct_df.select(
                F.col(_FIRST).alias("row_id"),
                *filter(None, vector_cols),
                *labels,
                weight_col,
            )
        else:
            train_df, weight_col = (
                records.select(
                    row_id.alias("row_id"), *filter(None, vector_cols), *labels
                ),
                None,
            )
            train_df = (
                train_df if order_col in records.columns else materialize(train_df)
            )

        model = self._copyValues(LabelClassifierModel())
        model.dimensions, model.n_indicators = (
            _get_vector_size(train_df, name) if name else 0 for name in vector_cols
        )
        featurizer = self._source(model.dimensions, model.n_indicators)
        training_set = TrainingSet.over(
            train_df, featurizer, targets, self.getOrDefault("maxLabels"), weight_col
        )
        model.classifier = fit_classifier(
            training_set, family, self.getOrDefault("settings")
        )
        model.label_sizes, model.n_trained = (
            training_set.label_sizes,
            training_set.n_records,
        )
        return model


class LabelClassifierModel(FittedStage, _ClassifierParams):
    """Add ``<target>_pred`` and ``<target>_confidence``, as a model bundle does. Label columns are not required."""

    classifier: Classifier
    label_sizes: dict[str, dict[str, int]]
    n_trained: int
    dimensions: int
    n_indicators: int

    def _transform(self, records: DataFrame) -> DataFrame:
        labels = {
            target: list(label_counts)
            for target, label_counts in self.label_sizes.items()
        }
        return self.classifier.label(
            records, self._source(self.dimensions, self.n_indicators), labels
        )

    def _save_state(self, folder: Folder) -> None:
        self.classifier.save(Folder(folder.spark, f"{folder.path}/classifier"))
        folder.create(
            "facts.json",
            json.dumps(
                {name: getattr(self, name) for name in _METADATA_FIELDS}
            ).encode(),
        )

    def _load_state(self, folder: Folder) -> None:
        classifier_cls = get_classifier_class(self.getOrDefault("family"))
        self.classifier = classifier_cls.load(
            Folder(folder.spark, f"{folder.path}/classifier")
        )
        vars(self).update(json.loads(folder.read("facts.json")))


def _deduplicate_records(
    records: DataFrame,
    row_id: Column,
    lineages: list[ColumnLineage],
    targets: list[str],
) -> DataFrame:
    """Deduplicate records by their labels and vector input columns, then compute the vectors for each distinct row."""
    keys = dict.fromkeys(
        [*(name for lineage in lineages for name in lineage.inputs), *targets]
    )
    grouped = records.select(row_id.alias(_FIRST), *keys).groupBy(*keys)
    distinct_df = materialize(
        grouped.agg(F.min(_FIRST).alias(_FIRST), F.count("*").alias(_REPEATS))
    )
    for lineage in lineages:
        distinct_df = lineage.stage.transform(distinct_df)
    return distinct_df


def _get_vector_size(df: DataFrame, vector_col: str) -> int:
    metadata_size = df.schema[vector_col].metadata.get("ml_attr", {}).get("num_attrs")
    return (
        metadata_size
        if metadata_size is not None
        else (df.select(vector_size(vector_col)).first() or [0])[0]
    )
