"""Tests for resuming failed boosting fits from a checkpoint, and for split search on full gradients."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlabel.models.blocks import CachedBlocks
from fundlabel.models.bundle import ModelBundle
from fundlabel.models.progress import FitCheckpoint, CheckpointMismatchError
from fundlabel.storage.filesystem import Folder
from tests.toy_records import make_toy_records, make_training_set

RNG = np.random.default_rng(0)
VECTORS = RNG.normal(size=(300, 5))
ROWS = [
    (int(n), "abc"[(VECTORS[n, :3] + RNG.normal(size=3)).argmax()])
    for n in RNG.integers(300, size=600)
]


class SimulatedCrashError(Exception):
    pass


def crash_after_rounds(*rounds):
    def after_round(round_no):
        if round_no in rounds:
            raise SimulatedCrashError

    return after_round


def make_noisy_training_set(spark, rows=ROWS):
    return make_training_set(spark, VECTORS, rows, validation=F.col("row_id") % 4 == 0)


def test_resumed_fit_matches_uninterrupted_fit_without_repeating_passes(
    spark, tmp_path, monkeypatch
):
    passes = []
    original_sum = CachedBlocks.sum
    original_move = Folder.move
    monkeypatch.setattr(
        CachedBlocks, "sum", lambda *args: passes.append(1) or original_sum(*args)
    )

    def fit(*crash_rounds, path=str(tmp_path)):
        checkpoint = path and FitCheckpoint(
            spark, path, crash_after_rounds(*crash_rounds)
        )
        return ModelBundle.fit(
            make_noisy_training_set(spark), depth=4, patience=15, progress=checkpoint
        ).classifier

    baseline, n_passes = fit(path=None), len(passes)
    best_round = baseline.curves["kind"].best_round
    assert (
        2 < best_round < 12 and len(baseline.curves["kind"].attempts) == best_round + 15
    )
    with pytest.raises(SimulatedCrashError):
        fit(2)
    # The second attempt simulates a different cluster size, and crashes after writing its margins
    # but before committing their journal entry.
    monkeypatch.setattr("fundlabel.models.training_set.MIN_EXAMPLES_PER_TASK", 100)

    def move_or_crash_on_second_table(folder, name, new_name):
        crash_after_rounds(2)(len(list((tmp_path / "tables").iterdir())))
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrashError):
        patch.setattr(Folder, "move", move_or_crash_on_second_table)
        fit()
    with pytest.raises(SimulatedCrashError):
        fit(14)
    for resumed in (fit(), fit()):
        np.testing.assert_equal(resumed.parameters, baseline.parameters)
        assert (
            resumed.curves["kind"].validation_losses
            == baseline.curves["kind"].validation_losses
        )
        assert resumed.curves["kind"].attempts == [1] * 2 + [2] * 9 + [3] * 3 + [4] * (
            best_round + 1
        )
    assert len(passes) == 2 * n_passes


def test_checkpoint_with_mismatched_data_or_settings_is_rejected(spark, tmp_path):
    def fit(training_set, family="xg_boost", depth=1):
        return ModelBundle.fit(
            training_set,
            family,
            progress=FitCheckpoint(spark, str(tmp_path)),
            depth=depth,
            rounds=1,
        )

    training_set = make_noisy_training_set(spark)
    assert fit(training_set).settings == {"depth": 1, "rounds": 1}
    with pytest.raises(CheckpointMismatchError, match="other depth"):
        fit(training_set, depth=2)
    for mismatched_set in (
        make_noisy_training_set(spark, [*ROWS[:-1], (ROWS[-1][0], None)]),
        make_training_set(spark, VECTORS, ROWS),
    ):
        with pytest.raises(CheckpointMismatchError, match="other data"):
            fit(mismatched_set)
    with pytest.raises(ValueError, match="Only boosting"):
        fit(training_set, "logistic")


def test_learned_word_vectors_are_restored_from_checkpoint(
    spark, tmp_path, monkeypatch
):
    def fit(*crash_rounds):
        checkpoint = FitCheckpoint(
            spark, str(tmp_path), crash_after_rounds(*crash_rounds)
        )
        return ModelBundle.fit(
            make_toy_records(spark), depth=2, rounds=3, progress=checkpoint
        )

    with pytest.raises(SimulatedCrashError):
        fit(1)
    monkeypatch.setattr("fundlabel.models.training_set.learn_word_vectors", None)
    assert fit().score_one("steel madrid")["territory_pred"] == "ESP"


def test_full_gradient_search_selects_max_gain_split(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(6, size=(400, 12)).astype(float)
    classes = rng.integers(9, size=400)
    training_set = make_training_set(spark, vectors, list(enumerate(map(str, classes))))
    params = ModelBundle.fit(
        training_set, depth=1, rounds=1, projections=None
    ).classifier.parameters["kind"]
    prior = np.bincount(classes) / len(classes)

    def compute_gain(split):
        child_grads = [
            (prior - np.eye(9)[classes])[(vectors[:, split[0]] > split[1]) == is_right]
            for is_right in (False, True)
        ]
        return sum(
            np.square(grads.sum(axis=0)).sum() / (len(grads) * prior @ (1 - prior) + 1)
            for grads in child_grads
        )

    feature = params["features"].item()
    split_bin = params["cuts"].item()
    assert (feature, round(params["edges"][feature, split_bin])) == max(
        np.ndindex(12, 5), key=compute_gain
    )
