"""One-vs-one hinge-loss SVMs (*machines*) for a target's labels, fitted by distributed dual coordinate ascent.

Each block stores the dual variables of its examples, and all machines are trained in the same passes. A round has two
steps. First, all blocks update their duals in parallel, each against a local copy of the consensus weights, as in ADMM
(Boyd et al., 2011). Then only the block with the most frequent examples is updated, against the exact weights, because
a small error in their margins is multiplied by their record counts. Convergence is checked with the duality gap over
all examples. Until training ends, the weights stay on the executors and the driver sees only that gap.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlabel.features.featurizer import FEATURE_KEY_COL, FEATURES_COL
from fundlabel.features.rows import FeatureRows
from fundlabel.models.blocks import Sums
from fundlabel.models.classifier import Parameters
from fundlabel.models.dual_ascent import (
    run_dual_ascent,
    initialize_duals,
    compute_machine_weights,
    compute_pairwise_margins,
    count_class_pairs,
    compute_objectives,
)
from fundlabel.models.kernels import fit_kernel_space
from fundlabel.models.model_blocks import BlocksWithModel
from fundlabel.models.training_set import TrainingSet, index_column
from fundlabel.operators.joins import salted_join
from fundlabel.operators.labels import LABEL_KEY, unpivot_labels
from fundlabel.runtime import materialize, ensure_min_partitions

EXAMPLES_PER_BLOCK = 65_536
# Every task holds all of a target's machines in memory: at most 128 MB, or 362 labels with 512 landmarks.
MAX_MACHINE_VALUES = 2**25

_DUALS_PER_BLOCK = 2**23
_SINGLE_BLOCK_CYCLES = 30
_MULTI_BLOCK_CYCLES = 2
_NUM_MACHINE_SLICES = 8
_SUPPORT_SCHEMA = "rivals array<string>, weights array<double>, margins array<double>"

logger = logging.getLogger(__name__)


def fit_machines(
    training: TrainingSet,
    target: str,
    c: float,
    n_landmarks: int,
    max_rounds: int,
    max_gap: float,
    examples_per_block: int,
    seed: int,
) -> tuple[Parameters, DataFrame]:
    """Return the fitted parameters with their relative duality ``gap``, and each distinct example's support weights."""
    labels = training.labels[target]
    featurizer = training.featurizer
    if count_class_pairs(len(labels)) * (n_landmarks + 1) > MAX_MACHINE_VALUES:
        raise ValueError(
            f"{target} has too many labels for a machine per pair; lower n_landmarks or change the loss."
        )
    examples_df = _deduplicate_examples(training, target)
    partitioned_df, n_blocks = _partition_into_blocks(
        examples_df, min(examples_per_block, _DUALS_PER_BLOCK // len(labels))
    )
    with BlocksWithModel.of(
        partitioned_df,
        partial(_build_block, c=c, n_classes=len(labels)),
        whole_partitions=True,
    ) as blocks:
        space = fit_kernel_space(
            examples_df,
            blocks,
            featurizer.dimensions + featurizer.n_indicators,
            n_landmarks,
            seed,
        )
        blocks.update(space.enter)
        shape = count_class_pairs(len(labels)), space.basis.shape[1] + 1
        machines, gap = _maximise_dual(
            blocks, shape, n_blocks, max_rounds, max_gap, seed
        )
        if gap > max_gap:
            logger.warning(
                "The machines of %s ended after %d rounds at a duality gap of %g.",
                target,
                max_rounds,
                gap,
            )
        build_support = partial(_support, machines=machines, labels=labels)
        support_df = materialize(
            blocks.to_table(
                build_support,
                f"{FEATURE_KEY_COL} binary, label string, {_SUPPORT_SCHEMA}",
            )
        )
    return (
        space.parameters(machines.T)
        | {"n_classes": np.array(len(labels)), "gap": np.array(gap)},
        support_df,
    )


def count_votes(parameters: Parameters, similarities: np.ndarray) -> np.ndarray:
    """Count the one-vs-one votes for each row and class."""
    n_classes = int(parameters["n_classes"])
    offset = 0
    counts = np.zeros((len(similarities), n_classes))
    for class_idx in range(n_classes - 1):
        pair_slice = slice(offset, offset := offset + n_classes - class_idx - 1)
        wins = (
            similarities @ parameters["weights"][:, pair_slice]
            + parameters["intercepts"][pair_slice]
            >= 0
        )
        counts[:, class_idx] += wins.sum(axis=1)
        counts[:, class_idx + 1 :] += ~wins
    return counts


def expand_support_to_records(
    training: TrainingSet, support_df: DataFrame
) -> DataFrame:
    """Expand per-example support, which must include ``target_name``, to one row per target and labelled record."""
    featurizer = training.featurizer
    keyed_df = featurizer.with_feature_key(
        featurizer.prepare(ensure_min_partitions(training.records))
    )
    labelled_df = materialize(
        unpivot_labels(keyed_df, ["row_id", FEATURE_KEY_COL], training.targets)
    )
    joined_df = salted_join(labelled_df, support_df, [*LABEL_KEY, FEATURE_KEY_COL])
    return joined_df.select(
        "target_name", "row_id", "label", "rivals", "weights", "margins"
    )


def _deduplicate_examples(training: TrainingSet, target: str) -> DataFrame:
    """Return one row per class and feature vector; ``total`` counts that vector's records across all classes."""
    featurizer = training.featurizer
    keyed_df = featurizer.with_feature_key(
        training.groups.filter(F.col(target).isNotNull())
    )
    indexed_df = keyed_df.select("*", *training.label_indexes()).withColumnRenamed(
        index_column(target), "_class"
    )
    deduped_df = indexed_df.groupBy(FEATURE_KEY_COL, *featurizer.inputs, "_class").agg(
        F.sum("weight").alias("weight"), F.min("row_id").alias("row_id")
    )
    features_df = featurizer.with_features(
        deduped_df.withColumn(
            "total", F.sum("weight").over(Window.partitionBy(FEATURE_KEY_COL))
        )
    )
    return materialize(
        features_df.select(
            FEATURE_KEY_COL, FEATURES_COL, "_class", "weight", "total", "row_id"
        )
    )


def _partition_into_blocks(
    examples_df: DataFrame, block_size: int
) -> tuple[DataFrame, int]:
    """Create one partition per block. Identical feature vectors are co-located, and the most frequent form block 0."""
    n_blocks = math.ceil(examples_df.count() / block_size)
    block = F.lit(0)
    if n_blocks > 1:
        threshold = (
            examples_df.select("total")
            .orderBy(F.desc("total"))
            .limit(block_size)
            .agg(F.min("total"))
            .first()[0]
        )
        block = (
            F.when(F.col("total") > threshold, 0)
            .otherwise(1 + F.pmod(F.xxhash64(FEATURE_KEY_COL), n_blocks))
            .cast("int")
        )
        n_blocks += 1
    partitioned_df = examples_df.withColumn("block", block).repartitionById(
        n_blocks, "block"
    )
    return partitioned_df.sortWithinPartitions("_class", "row_id"), n_blocks


def _build_block(batch: pa.RecordBatch, c: float, n_classes: int) -> dict:
    classes = batch["_class"].to_numpy()
    weights = batch["weight"].to_numpy().astype(float)
    vector_ids = batch[FEATURE_KEY_COL].dictionary_encode().indices.to_numpy()
    return {
        "number": batch["block"][0].as_py(),
        "keys": batch[FEATURE_KEY_COL],
        **vars(FeatureRows.of(batch[FEATURES_COL])),
        "classes": classes,
        "weights": weights,
        "limits": c * weights,
        "duals": initialize_duals(vector_ids, classes, c * weights, n_classes),
    }


def _maximise_dual(
    blocks: BlocksWithModel,
    shape: tuple[int, int],
    n_blocks: int,
    max_rounds: int,
    max_gap: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    scale = max(math.sqrt(n_blocks) / 2, 1)
    tolerance = max_gap / 3
    gap = math.inf

    def compute_consensus(model: Sums) -> np.ndarray:
        return (n_blocks * model["consensus"] + scale * model["machines"]) / (
            n_blocks + scale
        )

    def run_admm_step(block: dict, model: Sums, seed: int) -> dict:
        initial_weights = 2 * compute_consensus(model) - model["consensus"]
        return run_dual_ascent(
            block,
            initial_weights.astype(np.float32),
            scale,
            tolerance,
            _MULTI_BLOCK_CYCLES,
            seed,
        )

    def update_first_block(block: dict, model: Sums, seed: int) -> dict:
        if block["number"] > 0:
            return block
        cycles = _SINGLE_BLOCK_CYCLES if n_blocks == 1 else _MULTI_BLOCK_CYCLES + 1
        return run_dual_ascent(
            block, model["machines"].astype(np.float32), 1, tolerance, cycles, seed
        )

    def update_model(model: Sums, slices: Sums) -> Sums:
        return _with_machines(model, slices) | {"consensus": compute_consensus(model)}

    blocks.start(lambda: {"machines": np.zeros(shape), "consensus": np.zeros(1)})
    for round_no in range(max_rounds):
        if n_blocks > 1:
            blocks.step(
                partial(run_admm_step, seed=seed + 2 * round_no),
                _compute_machine_slices,
                update_model,
            )
        blocks.step(
            partial(update_first_block, seed=seed + 2 * round_no + 1),
            _compute_machine_slices,
            _with_machines,
        )
        primal, absolute_gap = blocks.measure(
            lambda block, model: {"both": compute_objectives(block, model["machines"])}
        )["both"]
        if (gap := float(absolute_gap / primal) if primal else 0.0) <= max_gap:
            break
    return blocks.fetch("machines"), gap


def _compute_machine_slices(block: dict) -> Sums:
    """Split the block's contribution to the weights into numbered slices that separate tasks can sum."""
    return dict(
        enumerate(np.array_split(compute_machine_weights(block), _NUM_MACHINE_SLICES))
    )


def _with_machines(model: Sums, slices: Sums) -> Sums:
    return model | {
        "machines": np.vstack([slices[i] for i in range(_NUM_MACHINE_SLICES)])
    }


def _support(block: dict, machines: np.ndarray, labels: list[str]) -> pa.RecordBatch:
    """List, in sorted order, the opposing labels against which each example has a positive weight or a margin below 1.

    Weights are reported per record.
    """
    label_order = sorted(range(len(labels)), key=labels.__getitem__)
    margins = compute_pairwise_margins(
        block["features"], block["classes"], machines, len(labels)
    )[:, label_order]
    weights = block["duals"][:, label_order] / block["weights"][:, None]
    is_support = (weights > 0) | (margins < 1)
    offsets = np.append(0, is_support.sum(axis=1).cumsum()).astype(np.int32)
    rivals = pa.array(sorted(labels)).take(np.nonzero(is_support)[1])
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (rivals, weights[is_support], margins[is_support])
    ]
    column_names = [FEATURE_KEY_COL, "label", "rivals", "weights", "margins"]
    return pa.record_batch(
        [block["keys"], pa.array(labels).take(block["classes"]), *list_arrays],
        column_names,
    )
