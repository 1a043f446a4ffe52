"""Support vector classification with a Gaussian (RBF) kernel, which ``kernels`` reduces to a linear problem.

Two losses are supported. ``hinge`` trains one-vs-one classifiers and predicts by voting; see ``pairwise_svm``.
``squared_hinge`` trains one-vs-rest classifiers. That loss is smooth, so each pass updates all classes of a target
and about twenty passes suffice, whereas MLlib's ``LinearSVC`` would need separate passes for each class.
"""

from collections import deque
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.features.featurizer import FEATURES_COL
from fundlabel.features.rows import FeatureRows
from fundlabel.models.blocks import CachedBlocks, Sums
from fundlabel.models.classifier import ArrayClassifier, Parameters
from fundlabel.models.kernels import fit_kernel_space, compute_landmark_similarities
from fundlabel.models.pairwise_svm import (
    EXAMPLES_PER_BLOCK,
    fit_machines,
    expand_support_to_records,
    count_votes,
)
from fundlabel.models.training_set import TrainingSet, index_column
from fundlabel.runtime import run_in_parallel

LOSSES = ("squared_hinge", "hinge")
_LBFGS_HISTORY_SIZE = 10


class KernelSvm(ArrayClassifier):
    """Kernel SVM classifier. Predicts labels without confidence scores."""

    has_probabilities = False

    def __init__(
        self, parameters: dict[str, Parameters], support_df: DataFrame | None = None
    ):
        super().__init__(parameters)
        self._support = support_df

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        c: float = 1.0,
        n_landmarks: int = 512,
        max_passes: int = 100,
        tolerance: float = 1e-3,
        seed: int = 42,
        loss: str = "squared_hinge",
        max_gap: float = 0.05,
        examples_per_block: int = EXAMPLES_PER_BLOCK,
    ) -> Self:
        """Minimise ``c`` times the total loss plus half the squared L2 norm of the weights, including the intercept.

        The kernel is ``exp(-gamma * squared distance)``, where 1 / gamma is the number of features times the
        variance of all feature values. Gamma and the landmarks are fitted per target, from the rows labelled for it.

        With the squared hinge loss, training stops once a step's expected improvement is less than ``tolerance`` times
        the objective. With the hinge loss, it stops once the relative duality gap is at most ``max_gap``, or with a
        warning after ``max_passes`` rounds.
        """
        if loss not in LOSSES:
            raise ValueError(f"Unknown loss {loss!r}; choose from {', '.join(LOSSES)}.")
        if loss == "hinge":
            fit_target, fit_args = fit_machines, (
                c,
                n_landmarks,
                max_passes,
                max_gap,
                examples_per_block,
                seed,
            )
        else:
            fit_target, fit_args = _fit_one_vs_rest, (
                c,
                n_landmarks,
                max_passes,
                tolerance,
                seed,
            )
        jobs = (
            partial(fit_target, training, target, *fit_args)
            for target in training.targets
        )
        fits = dict(
            zip(training.targets, run_in_parallel(training.records.sparkSession, jobs))
        )
        if loss != "hinge":
            return cls(fits)
        support_dfs = (
            support_df.withColumn("target_name", F.lit(target))
            for target, (_, support_df) in fits.items()
        )
        return cls(
            {target: params for target, (params, _) in fits.items()},
            reduce(DataFrame.union, support_dfs),
        )

    @property
    def duality_gaps(self) -> dict[str, float]:
        """Relative duality gap per target, an upper bound on its suboptimality. Hinge-loss models only."""
        return {
            target: float(params["gap"])
            for target, params in self.parameters.items()
            if "gap" in params
        }

    def support_vectors(self, training: TrainingSet) -> DataFrame:
        """Return the support vector details for each target and labelled record.

        ``rivals`` lists the opposing labels against which the record has a positive weight or a margin below 1.
        ``weights`` and ``margins`` are parallel arrays; duplicate records split their weight evenly. This data grows
        with the training table, so it is not saved and is only available on a freshly fitted hinge-loss model.
        """
        if self._support is None:
            raise ValueError(
                "Only a model that was just fitted with the hinge loss knows its support vectors."
            )
        return expand_support_to_records(training, self._support)

    @staticmethod
    def margins(parameters: Parameters, features: FeatureRows) -> np.ndarray:
        if "gap" in parameters:
            return count_votes(
                parameters, compute_landmark_similarities(parameters, features)
            )
        return (
            compute_landmark_similarities(parameters, features) @ parameters["weights"]
            + parameters["intercepts"]
        )


def _fit_one_vs_rest(
    training: TrainingSet,
    target: str,
    c: float,
    n_landmarks: int,
    max_passes: int,
    tolerance: float,
    seed: int,
) -> Parameters:
    examples_df = training.examples.filter(F.col(index_column(target)).isNotNull())
    featurizer = training.featurizer
    with CachedBlocks.of(examples_df, partial(_build_block, target=target)) as blocks:
        space = fit_kernel_space(
            examples_df,
            blocks,
            featurizer.dimensions + featurizer.n_indicators,
            n_landmarks,
            seed,
        )
        blocks.update(space.enter)

        # Decorrelate the features so that a diagonal matrix is a good initial approximation of the Hessian.
        moments = blocks.sum(_compute_second_moments)
        eigenvalues, rotation = np.linalg.eigh(moments["products"] / moments["n_rows"])
        blocks.update(partial(_rotate_block, rotation=rotation.astype(np.float32)))
        weights = _minimise_lbfgs(
            blocks,
            len(training.labels[target]),
            eigenvalues.clip(0),
            c,
            max_passes,
            tolerance,
        )
    return space.parameters(rotation @ weights)


def _build_block(batch: pa.RecordBatch, target: str) -> dict:
    classes = batch[index_column(target)].to_numpy()
    weights = batch["weight"].to_numpy().astype(np.float32)
    return {
        **vars(FeatureRows.of(batch[FEATURES_COL])),
        "classes": classes,
        "weights": weights,
    }


def _compute_second_moments(block: dict) -> Sums:
    scaled = block["features"] * np.sqrt(block["weights"])[:, None]
    return {
        "products": (scaled.T @ scaled).astype(float),
        "n_rows": block["weights"].sum(dtype=float),
    }


def _rotate_block(block: dict, rotation: np.ndarray) -> dict:
    return {**block, "features": block["features"] @ rotation}


def _compute_hinge_statistics(block: dict, weights: np.ndarray) -> Sums:
    """Compute the squared hinge loss, its gradient and the number of margin violations for each class."""
    features = block["features"]
    row_weights = block["weights"]
    signs = np.full((len(features), weights.shape[1]), -1, np.float32)
    signs[np.arange(len(features)), block["classes"]] = 1
    slack = np.maximum(signs * (signs - features @ weights), 0)
    weighted_slack = slack * row_weights[:, None]
    return {
        "loss": (weighted_slack * slack).sum(axis=0, dtype=float),
        "gradient": -2 * (features.T @ (weighted_slack * signs)),
        "n_inside": row_weights @ np.sign(slack),
    }


def _minimise_lbfgs(
    blocks: CachedBlocks,
    n_classes: int,
    eigenvalues: np.ndarray,
    c: float,
    max_passes: int,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS for all classes at once. Each column has its own history and step size."""

    def evaluate(weights: np.ndarray) -> list[np.ndarray]:
        sums = blocks.sum(
            partial(_compute_hinge_statistics, weights=weights.astype(np.float32))
        )
        # Approximate the Hessian by assuming that the rows inside each class's margin are distributed like all rows.
        hessian_diag = 2 * c * np.outer(eigenvalues, sums["n_inside"]) + 1
        loss = c * sums["loss"] + _columnwise_dot(weights, weights) / 2
        return [weights, loss, c * sums["gradient"] + weights, hessian_diag]

    state = evaluate(np.zeros((len(eigenvalues), n_classes)))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step_sizes = np.ones(n_classes)
    for _ in range(max_passes):
        weights, loss, gradient, hessian_diag = state
        direction = _compute_lbfgs_direction(gradient, hessian_diag, history)
        if _columnwise_dot(gradient, direction).sum() <= tolerance * loss.sum():
            break
        trial_state = new_weights, new_loss, new_gradient, _ = evaluate(
            weights - step_sizes * direction
        )
        history.append((new_weights - weights, new_gradient - gradient))
        improved = new_loss < loss
        state = [np.where(improved, new, old) for new, old in zip(trial_state, state)]
        step_sizes = np.where(improved, 1, step_sizes / 2)
    return state[0]


def _compute_lbfgs_direction(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: deque
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion (Nocedal, 1980) to each column."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(
            _safe_divide(
                _columnwise_dot(step, direction), _columnwise_dot(step, grad_diff)
            )
        )
        direction -= alphas[-1] * grad_diff
    direction /= hessian_diag
    if history:
        step, grad_diff = history[-1]
        direction *= _safe_divide(
            _columnwise_dot(step, grad_diff),
            _columnwise_dot(grad_diff, grad_diff / hessian_diag),
        ).clip(0)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (
            alpha
            - _safe_divide(
                _columnwise_dot(grad_diff, direction), _columnwise_dot(step, grad_diff)
            )
        )
    return direction


def _columnwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", left, right)


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return np.divide(
        numerators, denominators, out=np.zeros_like(numerators), where=denominators > 0
    )
