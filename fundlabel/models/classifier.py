"""Base classes and helpers shared by all classifier families."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.features.featurizer import FEATURES_COL, FeatureSource
from fundlabel.features.rows import FeatureRows
from fundlabel.functions.matrices import from_matrix
from fundlabel.functions.numbers import CONFIDENCE_DECIMALS, round_scaled
from fundlabel.functions.vectors import string_array_literal
from fundlabel.models.training_set import TrainingSet
from fundlabel.schema import prediction_columns
from fundlabel.storage.filesystem import Folder

# Struct column with one field per fitted target, each a struct of ``index`` (the predicted class) and ``confidence``.
PREDICTIONS_COL = "_verdicts"
# Struct column with one field per fitted target, each an array of class probabilities.
PROBABILITIES_COL = "_probabilities"

Parameters = dict[str, np.ndarray]


class Classifier(ABC):
    """Base class for models that fit an independent classifier per target on shared features."""

    @classmethod
    @abstractmethod
    def fit(cls, training: TrainingSet) -> Self:
        """Fit each target on its labelled rows. Subclasses add their hyperparameters as keyword arguments."""

    @abstractmethod
    def classify(self, prepared_df: DataFrame, featurizer: FeatureSource) -> DataFrame:
        """Return the input rows with ``PREDICTIONS_COL`` added."""

    @abstractmethod
    def weigh_classes(
        self,
        prepared_df: DataFrame,
        featurizer: FeatureSource,
        n_classes: Mapping[str, int],
    ) -> DataFrame:
        """Return the input rows with ``PROBABILITIES_COL`` added. The prediction is the argmax (first on ties)."""

    @abstractmethod
    def save(self, folder: Folder) -> None:
        """Write the fitted state to a new folder."""

    @classmethod
    @abstractmethod
    def load(cls, folder: Folder) -> Self:
        """Load a classifier written by ``save``."""

    def label(
        self,
        records: DataFrame,
        featurizer: FeatureSource,
        labels: Mapping[str, list[str]],
    ) -> DataFrame:
        """Add or replace ``<target>_pred`` and ``<target>_confidence``, decoding class indices with ``labels``."""
        records = records.drop(*prediction_columns(labels))
        classified_df = self.classify(featurizer.prepare(records), featurizer)
        prediction_cols, confidence_cols = [], []
        for target, class_names in labels.items():
            pred = (
                F.col(PREDICTIONS_COL)[target]
                if class_names
                else F.lit(None).cast("struct<index:int,confidence:double>")
            )
            prediction_cols.append(
                F.get(string_array_literal(class_names), pred["index"]).alias(
                    f"{target}_pred"
                )
            )
            confidence_cols.append(
                round_scaled(pred["confidence"], CONFIDENCE_DECIMALS).alias(
                    f"{target}_confidence"
                )
            )
        return classified_df.select(
            *(f"`{name}`" for name in records.columns),
            *prediction_cols,
            *confidence_cols,
        )


class ArrayClassifier(Classifier):
    """A classifier whose fitted state is a few arrays per target, with sizes that do not grow with the row count."""

    has_probabilities = True

    def __init__(self, parameters: dict[str, Parameters]):
        self.parameters = parameters

    @staticmethod
    @abstractmethod
    def margins(parameters: Parameters, features: FeatureRows) -> np.ndarray:
        """Return a raw score per row and class. Probabilities, if supported, are the softmax of these scores."""

    def classify(self, prepared_df: DataFrame, featurizer: FeatureSource) -> DataFrame:
        postprocess = partial(
            _margins_to_predictions, has_probabilities=self.has_probabilities
        )
        predictions = self._per_target(
            featurizer, postprocess, "struct<index: int, confidence: double>"
        )
        return featurizer.with_features(prepared_df).withColumn(
            PREDICTIONS_COL, predictions
        )

    def weigh_classes(
        self,
        prepared_df: DataFrame,
        featurizer: FeatureSource,
        n_classes: Mapping[str, int],
    ) -> DataFrame:
        if not self.has_probabilities:
            null_cols = (
                F.lit(None).cast("array<double>").alias(target)
                for target in self.parameters
            )
            return prepared_df.withColumn(PROBABILITIES_COL, F.struct(*null_cols))
        probabilities = self._per_target(
            featurizer, lambda margins: from_matrix(softmax(margins)), "array<double>"
        )
        return featurizer.with_features(prepared_df).withColumn(
            PROBABILITIES_COL, probabilities
        )

    def _per_target(
        self,
        featurizer: FeatureSource,
        postprocess: Callable[[np.ndarray], pa.Array],
        result_type: str,
    ) -> Column:
        parameters = self.parameters
        margins = self.margins

        @F.arrow_udf(", ".join(f"`{target}` {result_type}" for target in parameters))
        def score_batch(*feature_arrays: pa.Array) -> pa.Array:
            rows = FeatureRows.from_parts(*feature_arrays)
            per_target = [
                postprocess(margins(params, rows).astype(np.float64))
                for params in parameters.values()
            ]
            return pa.StructArray.from_arrays(per_target, list(parameters))

        # When the dense field is the only input, Spark fuses embedding and scoring into one step.
        input_fields = ["dense", "active"] if featurizer.n_indicators else ["dense"]
        return score_batch(*(F.col(FEATURES_COL)[name] for name in input_fields))

    def save(self, folder: Folder) -> None:
        for target, arrays in self.parameters.items():
            folder.create_arrays(f"{target}.npz", arrays)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(
            {
                name.removesuffix(".npz"): folder.read_arrays(name)
                for name in folder.list()
            }
        )


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert each row of class margins to probabilities that sum to 1."""
    probabilities = margins - margins.max(axis=1, keepdims=True)
    np.exp(probabilities, out=probabilities)
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    return probabilities


def _margins_to_predictions(
    margins: np.ndarray, has_probabilities: bool
) -> pa.StructArray:
    confidence = (
        pa.array(softmax(margins).max(axis=1))
        if has_probabilities
        else pa.nulls(len(margins), pa.float64())
    )
    return pa.StructArray.from_arrays(
        [margins.argmax(axis=1).astype(np.int32), confidence], ["index", "confidence"]
    )
