"""Nystroem approximation of the Gaussian (RBF) kernel using a few hundred landmarks (Williams and Seeger, 2001)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fundlabel.features.featurizer import FEATURES_COL
from fundlabel.features.rows import FeatureRows
from fundlabel.models.blocks import CachedBlocks, Sums
from fundlabel.models.classifier import Parameters
from fundlabel.operators.sampling import sample_column_values

# Duplicate landmarks make the kernel matrix rank-deficient, which shows up as eigenvalues below this threshold.
_MIN_EIGENVALUE = 1e-6
_ROWS_PER_CHUNK = 4_096


@dataclass(frozen=True)
class KernelSpace:
    """A feature space whose inner products approximate ``exp(-gamma * squared distance)``, allowing a linear fit."""

    landmarks: FeatureRows
    gamma: float
    basis: np.ndarray

    def enter(self, block: dict) -> dict:
        """Replace the block's ``dense`` and ``active`` with projected ``features``, ending in an intercept column."""
        block = dict(block)
        dense = block.pop("dense")
        active = block.pop("active")
        projected = np.ones((len(dense), self.basis.shape[1] + 1), np.float32)
        for chunk in (
            slice(start, start + _ROWS_PER_CHUNK)
            for start in range(0, len(projected), _ROWS_PER_CHUNK)
        ):
            projected[chunk, :-1] = (
                _rbf_kernel(
                    FeatureRows(dense[chunk], active[chunk]), self.landmarks, self.gamma
                )
                @ self.basis
            )
        return {**block, "features": projected}

    def parameters(self, weights: np.ndarray) -> Parameters:
        """Convert weight columns in this space to intercepts and weights for ``compute_landmark_similarities``."""
        landmark_params = {
            "landmarks": self.landmarks.dense,
            "landmark_indicators": self.landmarks.active,
        }
        linear_params = {
            "weights": self.basis @ weights[:-1],
            "intercepts": weights[-1],
        }
        return {**landmark_params, "gamma": np.array(self.gamma), **linear_params}


def fit_kernel_space(
    examples: DataFrame,
    blocks: CachedBlocks,
    n_features: int,
    n_landmarks: int,
    seed: int,
) -> KernelSpace:
    """Fit on examples and their blocks (``dense``, ``active``, ``weights``). Gamma is 1 / (n_features * variance)."""
    n_examples, n_rows, total, sum_squares = blocks.sum(_compute_moments)["moments"]
    variance = (
        sum_squares / (n_rows * n_features) - (total / (n_rows * n_features)) ** 2
    )
    gamma = 1 / (n_features * variance) if variance > 0 else 1.0
    landmarks = FeatureRows.of(
        sample_column_values(
            examples, FEATURES_COL, "row_id", n_landmarks / n_examples, seed
        )
    )
    eigenvalues, eigenvectors = np.linalg.eigh(_rbf_kernel(landmarks, landmarks, gamma))
    is_nonzero = eigenvalues > _MIN_EIGENVALUE
    return KernelSpace(
        landmarks, gamma, eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    )


def compute_landmark_similarities(
    parameters: Parameters, features: FeatureRows
) -> np.ndarray:
    """Return the RBF kernel value between each row and each landmark."""
    dense = parameters["landmarks"]
    active = parameters.get("landmark_indicators", np.empty((len(dense), 0), np.int32))
    return _rbf_kernel(features, FeatureRows(dense, active), parameters["gamma"])


def _rbf_kernel(
    features: FeatureRows, landmarks: FeatureRows, gamma: float
) -> np.ndarray:
    exponents = features.squared_distances(landmarks)
    exponents *= -gamma
    return np.exp(exponents, out=exponents)


def _compute_moments(block: dict) -> Sums:
    rows = FeatureRows(block["dense"], block["active"])
    weights = block["weights"].astype(float)
    return {
        "moments": np.array(
            [
                len(weights),
                weights.sum(),
                *(weights @ rows.power_sums(n) for n in (1, 2)),
            ]
        )
    }
