"""Multinomial logistic regression, fitted with MLlib."""

from collections.abc import Iterator
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fundlabel.features.featurizer import FEATURES_COL
from fundlabel.features.rows import FeatureRows
from fundlabel.functions.matrices import from_matrix
from fundlabel.functions.vectors import DENSE, SPARSE
from fundlabel.models.classifier import ArrayClassifier, Parameters
from fundlabel.models.training_set import TrainingSet, index_column
from fundlabel.runtime import run_in_parallel


class Logistic(ArrayClassifier):
    """Logistic regression classifier with one weight per feature and class, and one intercept per class."""

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        c: float = 1.0,
        max_passes: int = 300,
        tolerance: float = 1e-3,
    ) -> Self:
        """Minimise ``c`` times the total log loss plus half the squared L2 norm of the weights, on unscaled features.

        Training stops once twenty iterations together improve the objective by less than ``tolerance`` times its
        initial value.

        MLlib rescales features internally, and its solver stalls if one has much lower variance than the others.
        The dense features are therefore rotated to even out their variances. Both the loss and the penalty are
        rotation invariant, so applying the inverse rotation to the weights gives the same optimum.
        """

        def fit_target(target: str) -> Parameters:
            model = LogisticRegression(
                family="multinomial",
                weightCol="weight",
                # MLlib minimises the mean loss, so divide the penalty by the row count.
                regParam=1 / (c * sum(training.label_sizes[target].values())),
                standardization=False,
                maxIter=max_passes,
                tol=tolerance,
            ).fit(_to_mllib_examples(training, target))
            # For a single label, MLlib fits two classes and gives the first an infinite intercept.
            classes = slice(len(training.labels[target]))
            dimensions = training.featurizer.dimensions
            rotated_coefs, indicator_coefs = np.hsplit(
                model.coefficientMatrix.toArray()[classes], [dimensions | 1]
            )
            return {
                "weights": np.vstack(
                    [
                        _rotate_features(rotated_coefs, back=True).T[:dimensions],
                        indicator_coefs.T,
                    ]
                ),
                "intercepts": np.nan_to_num(
                    model.interceptVector.toArray()[classes], posinf=0.0
                ),
            }

        fits = run_in_parallel(
            training.records.sparkSession,
            (partial(fit_target, name) for name in training.targets),
        )
        return cls(dict(zip(training.targets, fits)))

    @staticmethod
    def margins(parameters: Parameters, features: FeatureRows) -> np.ndarray:
        return features @ parameters["weights"] + parameters["intercepts"]


def _to_mllib_examples(training: TrainingSet, target: str) -> DataFrame:
    """Return the ``features``, ``label`` and ``weight`` columns for the examples labelled for ``target``."""
    n_indicators = training.featurizer.n_indicators
    label = F.col(index_column(target))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.set_column(
                0,
                "features",
                _to_mllib_vectors(FeatureRows.of(batch[FEATURES_COL]), n_indicators),
            )

    labelled_df = training.examples.where(label.isNotNull()).select(
        FEATURES_COL, label.alias("label"), "weight"
    )
    schema = (
        StructType()
        .add("features", VectorUDT())
        .add("label", "integer")
        .add("weight", "long")
    )
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(len(training.labels[target]), 2)}
    }
    return labelled_df.mapInArrow(convert_batches, schema).withMetadata(
        "label", label_metadata
    )


def _to_mllib_vectors(rows: FeatureRows, n_indicators: int) -> pa.StructArray:
    """Encode the rotated dense features followed by the indicators as MLlib vectors, sparse if there are indicators."""
    rotated = _rotate_features(rows.dense)
    fields = list(to_arrow_type(VectorUDT.sqlType()))
    n_rows, width = rotated.shape
    if n_indicators:
        mask = np.hstack([np.ones(rotated.shape, bool), rows.active >= 0])
        offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
        indices = np.hstack(
            [np.broadcast_to(np.arange(width), rotated.shape), width + rows.active],
            dtype=np.int32,
        )
        values = np.hstack([rotated, np.ones(rows.active.shape)])
        list_arrays = [
            pa.ListArray.from_arrays(offsets, matrix[mask])
            for matrix in (indices, values)
        ]
        parts = [
            np.full(n_rows, SPARSE, np.int8),
            np.full(n_rows, width + n_indicators, np.int32),
            *list_arrays,
        ]
    else:
        null_arrays = [pa.nulls(n_rows, field.type) for field in fields[1:3]]
        parts = [np.full(n_rows, DENSE, np.int8), *null_arrays, from_matrix(rotated)]
    return pa.StructArray.from_arrays(
        [pa.array(part, field.type) for part, field in zip(parts, fields)],
        fields=fields,
    )


def _rotate_features(rows: np.ndarray, back: bool = False) -> np.ndarray:
    """Apply a fixed rotation that mixes all columns by shifting each FFT frequency by a random phase.

    Input with an even number of columns is first padded with a zero column. ``back`` applies the inverse rotation.
    """
    width = rows.shape[1] | 1
    spectrum = np.fft.rfft(rows, width)
    phases = np.random.default_rng(0).uniform(0, 2 * np.pi, width // 2)
    spectrum[:, 1:] *= np.exp(-1j * phases if back else 1j * phases)
    return np.fft.irfft(spectrum, width)
