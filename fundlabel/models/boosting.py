"""Multiclass gradient-boosted trees, trained on gradient histograms that Spark aggregates over all examples.

MLlib's boosting supports only binary classification. One-vs-rest would need classes x rounds x depth passes over the
data, about 50,000 for a hundred labels. Three design choices reduce that to rounds + depth passes for all targets:

* Each round adds one multi-output tree whose leaves hold a Newton step for every class under the softmax loss.
* By default, split search uses a few random projections of the class gradients (Iosipoi and Vakhrushev, 2022),
  so histogram size is independent of the number of classes. Leaf values always use the full gradients.
* Tree construction is pipelined: each pass starts a new tree, adds a level to the growing ones and finishes the
  oldest. A tree's upper splits therefore use slightly stale gradients; its leaf values always use current ones.

With checkpointing enabled, a fit saves the decisions of every pass and periodically the blocks with their margins.
A restart replays those decisions without scanning the data and loads the same blocks. It therefore continues exactly
as the original attempt would have, even on a cluster of a different size.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundlabel.features.featurizer import FEATURES_COL
from fundlabel.features.rows import FeatureRows
from fundlabel.models.binned_trees import (
    BinnedFeatures,
    Tree,
    predict_margins,
    find_best_cuts,
    compute_bin_edges,
    compute_split_statistics,
    bin_features,
)
from fundlabel.models.blocks import CachedBlocks, ReducedStatistics, Sums
from fundlabel.models.classifier import ArrayClassifier, Parameters, softmax
from fundlabel.models.progress import FitCheckpoint
from fundlabel.models.training_set import TrainingSet, index_column
from fundlabel.runtime import create_local_df
from fundlabel.storage.versions import new_part_name

L2_PENALTY = 1.0
# A rare class has a near-zero Hessian, so an unclipped Newton step would overshoot.
MAX_NEWTON_STEP = 4.0
MIN_PROBABILITY = 1e-15
# Interval at which finished trees are added to the cached margins; in between, tasks apply them on the fly.
PASSES_PER_CACHE_UPDATE = 12


@dataclass(frozen=True)
class LearningCurve:
    """Mean log loss after each round. Validation losses are None if no rows were held out."""

    train_losses: list[float] = field(default_factory=list)
    validation_losses: list[float | None] = field(default_factory=list)
    attempts: list[int] = field(default_factory=list)
    """The 1-based number of the fit attempt that completed each round."""

    @property
    def best_round(self) -> int:
        """The earliest round (1-based) with the lowest validation loss, or the last round without validation rows."""
        losses = self.validation_losses
        return (
            len(losses) if not losses or None in losses else int(np.argmin(losses)) + 1
        )


class BoostedTrees(ArrayClassifier):
    """Gradient-boosted trees. After fitting, ``curves`` holds each target's learning curve; it is not persisted."""

    def __init__(
        self,
        parameters: dict[str, Parameters],
        curves: dict[str, LearningCurve] | None = None,
    ):
        super().__init__(parameters)
        self.curves = curves or {}

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        depth: int | Mapping[str, int] = 5,
        rate: float = 0.3,
        rounds: int = 100,
        patience: int = 10,
        seed: int = 42,
        feature_fraction: float = 1.0,
        projections: int | None = 2,
        bin_sample_size: int = 4_000,
        progress: FitCheckpoint | None = None,
    ) -> Self:
        """Train for up to ``rounds`` boosting rounds, with a shared ``depth`` or one depth per target.

        Validation rows, if any, are held out for early stopping. A target stops after ``patience`` rounds without
        an improvement in validation loss, and its model is truncated to the best round.

        Rows are not subsampled. Each tree level searches a random ``feature_fraction`` of the features (all by
        default), using ``projections`` random projections of the class gradients, or the full gradients if None.
        Candidate thresholds are quantiles of about ``bin_sample_size`` distinct examples, so that heavily
        duplicated records do not dominate the bins.

        With ``progress``, every round is checkpointed and completed rounds are not refitted. A checkpoint created
        with different data or settings raises ``CheckpointMismatchError``.
        """
        depths = {
            target: depth[target] if isinstance(depth, Mapping) else depth
            for target in training.targets
        }
        hyperparams = [
            *depths.values(),
            rounds,
            patience,
            rate,
            feature_fraction,
            projections,
            bin_sample_size,
        ]
        if any(value is not None and value <= 0 for value in hyperparams):
            raise ValueError("All settings of boosting but the seed must be positive.")
        settings = _BoostingSettings(
            depths,
            rate,
            rounds,
            patience,
            seed,
            feature_fraction,
            projections,
            bin_sample_size,
        )
        state = _FitState(training, settings, progress)
        state.run()
        parameters = {
            target: booster.parameters(state.edges)
            for target, booster in state.boosters.items()
        }
        return cls(
            parameters,
            {target: booster.curve for target, booster in state.boosters.items()},
        )

    def learning_curves(self, spark: SparkSession) -> DataFrame:
        """Return the losses per target and round, with the selected round flagged by ``is_best``."""
        rows = (
            (target, round_no, *metrics, round_no == curve.best_round)
            for target, curve in self.curves.items()
            for round_no, metrics in enumerate(
                zip(curve.attempts, curve.train_losses, curve.validation_losses),
                start=1,
            )
        )
        loss_schema = "train_loss double, validation_loss double, is_best boolean"
        return create_local_df(
            spark,
            rows,
            f"target_name string, round_no int, attempt_no int, {loss_schema}",
        )

    @staticmethod
    def margins(parameters: Parameters, features: FeatureRows) -> np.ndarray:
        trees = map(
            Tree, parameters["features"], parameters["cuts"], parameters["leaves"]
        )
        return predict_margins(
            parameters["prior"], trees, bin_features(features, parameters["edges"])
        )


@dataclass(frozen=True)
class _BoostingSettings:
    depth: dict[str, int]
    rate: float
    rounds: int
    patience: int
    seed: int
    feature_share: float
    projections: int | None
    edge_examples: int


class _SplitSearch(NamedTuple):
    """A tree to grow by one level, its candidate features, and the gradient projection used to score splits."""

    tree: Tree
    tried: np.ndarray
    projection: np.ndarray


class _PassRequest(NamedTuple):
    """One target's work in a pass: apply ``uncached`` trees, search splits and compute the ``full`` tree's leaves."""

    prior: np.ndarray
    uncached: list[Tree]
    searches: list[_SplitSearch]
    full: Tree | None


class _Booster:
    """Training state for one target's trees. ``request`` always describes the next pass."""

    def __init__(
        self,
        weights: np.ndarray,
        dimensions: int,
        n_indicators: int,
        depth: int,
        settings: _BoostingSettings,
    ):
        self._dimensions = dimensions
        self._n_features = dimensions + n_indicators
        self.depth, self._settings = depth, settings
        self._random = np.random.default_rng(settings.seed)
        self._prior = np.log(weights.clip(min=0.5) / max(weights.sum(), 1)).astype(
            np.float32
        )
        self._trees: list[Tree] = []
        self.curve = LearningCurve()
        self.request = self._plan_pass(uncached=[], growing=[])

    @property
    def is_done(self) -> bool:
        n_rounds = len(self.curve.train_losses)
        return (
            n_rounds == self._settings.rounds
            or n_rounds - self.curve.best_round >= self._settings.patience
        )

    def decide(self, sums: dict) -> Parameters:
        """Derive the current loss, the full tree's leaf values and the other trees' next splits from a pass's sums."""
        decision = {"loss": sums["loss"], "weight": sums["weight"]}
        if self.request.full is not None:
            gradients, hessians = sums["leaves"]
            steps = np.clip(
                -gradients / (hessians + L2_PENALTY), -MAX_NEWTON_STEP, MAX_NEWTON_STEP
            )
            decision["leaves"] = (self._settings.rate * steps).astype(np.float32)
        for i, (tree, candidates, _) in enumerate(self.request.searches):
            gains, cuts = (
                np.full((tree.width, len(candidates)), fill_value)
                for fill_value in (-np.inf, 0)
            )
            for kind, mask in {
                "dense": candidates < self._dimensions,
                "indicators": candidates >= self._dimensions,
            }.items():
                positions, *best_splits = sums[kind, i]
                candidate_idx = (
                    np.arange(tree.width)[:, None],
                    np.flatnonzero(mask)[positions],
                )
                gains[candidate_idx], cuts[candidate_idx] = best_splits
            best_idx = gains.argmax(axis=1)
            decision[f"splits_{i}"] = np.stack(
                [candidates[best_idx], cuts[np.arange(len(cuts)), best_idx]]
            )
        return decision

    def advance(self, decision: Parameters, attempt: int) -> None:
        _, uncached, searches, full_tree = self.request
        if self._trees:
            totals = zip(decision["loss"], decision["weight"])
            train_loss, validation_loss = (
                float(loss / weight) if weight else None for loss, weight in totals
            )
            self.curve.train_losses.append(train_loss)
            self.curve.validation_losses.append(validation_loss)
            self.curve.attempts.append(attempt)
        if full_tree is not None:
            self._trees.append(full_tree._replace(leaves=decision["leaves"]))
            uncached = [*uncached, self._trees[-1]]
        growing = [
            search.tree.deepened(*decision[f"splits_{i}"])
            for i, search in enumerate(searches)
        ]
        self.request = self._plan_pass(uncached, growing)

    def mark_cached(self) -> None:
        self.request = self.request._replace(uncached=[])

    def parameters(self, edges: np.ndarray) -> Parameters:
        features, cuts, leaves = map(
            np.stack, zip(*self._trees[: self.curve.best_round])
        )
        return {
            "prior": self._prior,
            "edges": edges,
            "features": features,
            "cuts": cuts,
            "leaves": leaves,
        }

    def _plan_pass(self, uncached: list[Tree], growing: list[Tree]) -> _PassRequest:
        if len(self._trees) + len(growing) < self._settings.rounds:
            growing.append(Tree())
        full_tree = (
            growing.pop(0) if growing and growing[0].width == 2**self.depth else None
        )
        return _PassRequest(
            self._prior,
            uncached,
            [self._plan_search(tree) for tree in growing],
            full_tree,
        )

    def _plan_search(self, tree: Tree) -> _SplitSearch:
        n_classes = len(self._prior)
        n_projections = self._settings.projections
        candidates = self._random.permutation(self._n_features)[
            : math.ceil(self._settings.feature_share * self._n_features)
        ]
        if n_projections is None:
            return _SplitSearch(tree, candidates, np.eye(n_classes, dtype=np.float32))
        return _SplitSearch(
            tree,
            candidates,
            self._random.standard_normal((n_projections, n_classes), np.float32),
        )


class _FitState:
    """Training state for all targets. It changes only by applying log entries, so a checkpoint can be replayed.

    The first entry holds the bin edges and class weights. Each later entry either holds the decisions of a pass or
    records that the cached margins now include all finished trees. ``blocks`` names the part storing the blocks.
    """

    def __init__(
        self,
        training: TrainingSet,
        settings: _BoostingSettings,
        progress: FitCheckpoint | None,
    ):
        self._training = training
        self._settings = settings
        self._progress = progress
        self.boosters: dict[str, _Booster] = {}
        self.edges = self._blocks_part = None
        self._n_passes = self._attempt = 0
        for entry in (
            progress.resume({"data": training.fingerprint(), **asdict(settings)})
            if progress
            else ()
        ):
            self._attempt = int(entry["attempt"])
            self._apply(entry)
        self._attempt += 1

    def run(self) -> None:
        """Run passes over the examples until every target has finished training."""
        with self._open_blocks() as blocks:
            if not self.boosters:
                n_classes = {
                    target: len(self._training.labels[target])
                    for target in self._training.targets
                }
                self._record(
                    {
                        "edges": self.edges,
                        **blocks.sum(partial(_sum_class_weights, n_classes=n_classes)),
                    },
                    blocks,
                )
            while requests := {
                target: booster.request for target, booster in self._due().items()
            }:
                if (
                    max(len(request.uncached) for request in requests.values())
                    >= PASSES_PER_CACHE_UPDATE
                ):
                    blocks.update(partial(_with_cached_margins, requests=requests))
                    self._record({}, blocks)
                else:
                    self._make_pass(blocks, requests)

    def _open_blocks(self) -> CachedBlocks:
        training = self._training
        if self._blocks_part:
            return CachedBlocks.load(
                training.records.sparkSession,
                self._progress.table_path(self._blocks_part),
            )
        self.edges = compute_bin_edges(
            training.typical_features(self._settings.edge_examples, self._settings.seed)
        )
        return CachedBlocks.of(
            training.examples,
            partial(_build_block, edges=self.edges, targets=training.targets),
        )

    def _due(self) -> dict[str, _Booster]:
        """Return the boosters active in the next pass. Shallower ones start later, so all finish a round together."""
        max_depth = max(self._settings.depth.values())
        return {
            target: booster
            for target, booster in self.boosters.items()
            if not booster.is_done and self._n_passes >= max_depth - booster.depth
        }

    def _make_pass(
        self, blocks: CachedBlocks, requests: dict[str, _PassRequest]
    ) -> None:
        n_indicators = self._training.featurizer.n_indicators
        statistics = partial(
            _compute_pass_statistics, requests=requests, n_indicators=n_indicators
        )
        sums = blocks.sum(ReducedStatistics(statistics, _reduce_to_best_splits))
        entry = {}
        for target in requests:
            target_sums = {
                name: value
                for (key_target, name), value in sums.items()
                if key_target == target
            }
            entry |= {
                f"{target}/{name}": value
                for name, value in self.boosters[target].decide(target_sums).items()
            }
        self._record(entry)
        if self._progress and (
            round_no := max(
                len(self.boosters[target].curve.attempts) for target in requests
            )
        ):
            self._progress.after_round(round_no)

    def _record(self, entry: dict, blocks: CachedBlocks | None = None) -> None:
        if blocks:
            entry["blocks"] = new_part_name()
        if self._progress:
            if blocks:
                blocks.save(self._progress.table_path(entry["blocks"]))
            self._progress.add({**entry, "attempt": self._attempt})
        self._apply(entry)

    def _apply(self, entry: dict) -> None:
        if "edges" in entry:
            self.edges, featurizer = entry["edges"], self._training.featurizer
            for target, depth in self._settings.depth.items():
                weights = entry[f"{target}/class_weights"]
                self.boosters[target] = _Booster(
                    weights,
                    featurizer.dimensions,
                    featurizer.n_indicators,
                    depth,
                    self._settings,
                )
        if "blocks" in entry:
            self._blocks_part = str(entry["blocks"])
            for booster in self.boosters.values():
                booster.mark_cached()
            return
        parsed_entry = {name.rpartition("/"): value for name, value in entry.items()}
        for target, booster in self._due().items():
            decision = {
                name: value
                for (key_target, _, name), value in parsed_entry.items()
                if key_target == target
            }
            booster.advance(decision, self._attempt)
        self._n_passes += 1


def _build_block(batch: pa.RecordBatch, edges: np.ndarray, targets: list[str]) -> dict:
    """Build a block of binned features with each target's class indices and sample weights.

    The weights have two rows, training and validation. Unlabelled examples get zero weight.
    """
    total_weights = batch["weight"].to_numpy()
    validation_weights = batch["validation_weight"].to_numpy()
    block = asdict(bin_features(FeatureRows.of(batch[FEATURES_COL]), edges))
    for target in targets:
        classes = batch[index_column(target)].fill_null(-1).to_numpy()
        block[f"{target}/classes"] = classes.clip(min=0)
        block[f"{target}/weights"] = np.array(
            [total_weights - validation_weights, validation_weights]
        ) * (classes >= 0)
    return block


def _sum_class_weights(block: dict, n_classes: dict[str, int]) -> Sums:
    return {
        f"{target}/class_weights": np.bincount(
            block[f"{target}/classes"], block[f"{target}/weights"][0], size
        )
        for target, size in n_classes.items()
    }


def _get_binned_features(block: dict) -> BinnedFeatures:
    return BinnedFeatures(block["dense"], block["active"])


def _compute_margins(block: dict, target: str, request: _PassRequest) -> np.ndarray:
    return predict_margins(
        block.get(f"{target}/margins", request.prior),
        request.uncached,
        _get_binned_features(block),
    )


def _with_cached_margins(block: dict, requests: dict[str, _PassRequest]) -> dict:
    return block | {
        f"{target}/margins": _compute_margins(block, target, request)
        for target, request in requests.items()
    }


def _compute_pass_statistics(
    block: dict, requests: dict[str, _PassRequest], n_indicators: int
) -> Sums:
    """Compute each target's current losses, histograms per split search, and leaf sums for the full tree."""
    bins, sums = _get_binned_features(block), {}
    rows = np.arange(bins.shape[1])
    for target, request in requests.items():
        classes = block[f"{target}/classes"]
        weights = block[f"{target}/weights"]
        probabilities = softmax(_compute_margins(block, target, request))
        sums[target, "loss"] = weights @ -np.log(
            probabilities[rows, classes].astype(float).clip(MIN_PROBABILITY)
        )
        sums[target, "weight"] = weights.sum(axis=1)

        train_weights = weights[0].astype(np.float32)
        gradients = probabilities * train_weights[:, None]
        hessians = gradients * (1 - probabilities)
        gradients[rows, classes] -= train_weights

        row_hessians = hessians.sum(axis=1)
        for i, (tree, candidates, projection) in enumerate(request.searches):
            channels = np.vstack(
                [projection @ gradients.T, row_hessians], dtype=np.float64
            )
            histograms = compute_split_statistics(
                tree, bins, candidates, channels, n_indicators
            )
            sums[target, ("dense", i)], sums[target, ("indicators", i)] = histograms
        if request.full is not None:
            sums[target, "leaves"] = _sum_by_leaf(
                request.full, bins, [gradients, hessians]
            )
    return sums


def _reduce_to_best_splits(
    name: tuple, total: np.ndarray
) -> np.ndarray | tuple[np.ndarray, ...]:
    """Reduce aggregated histograms to each node's best feature, gain and threshold.

    Ties go to the first feature. Other statistics are returned unchanged.
    """
    if isinstance(name[1], str):
        return total
    gains, cuts = find_best_cuts(total, L2_PENALTY)
    best_idx = (-gains).argsort(axis=1, kind="stable")[:, :1]
    return (
        best_idx,
        np.take_along_axis(gains, best_idx, axis=1),
        np.take_along_axis(cuts, best_idx, axis=1),
    )


def _sum_by_leaf(
    tree: Tree, bins: BinnedFeatures, matrices: list[np.ndarray]
) -> np.ndarray:
    """Sum the rows of each matrix, grouped by leaf."""
    leaf_ids = tree.descend(bins)
    groups = np.split(
        leaf_ids.argsort(kind="stable"),
        np.bincount(leaf_ids, minlength=tree.width).cumsum()[:-1],
    )
    return np.array(
        [
            [matrix.take(rows, axis=0).sum(axis=0) for rows in groups]
            for matrix in matrices
        ],
        np.float64,
    )
