"""Tests for model bundles of every family, using small datasets with known expected results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlabel.features.embedding import WordVectors
from fundlabel.models.binned_trees import NUM_BINS, build_histograms
from fundlabel.models.blocks import CachedBlocks
from fundlabel.models.bundle import MODEL_FAMILIES, ModelBundle
from fundlabel.models.decision_tree import DecisionTree, summarize_leaves
from fundlabel.models.store import ModelStore
from fundlabel.models.training_set import TrainingSet
from fundlabel.operators.labels import with_top_class
from fundlabel.operators.metrics import unpivot_predictions
from fundlabel.runtime import create_local_df
from fundlabel.schema import MissingColumnsError, prediction_columns
from tests.support import collect_dicts, collect_sorted_tuples
from tests.toy_records import LABELLED_ROWS, EDGE_CASE_ROWS, make_toy_records

parametrize_families = pytest.mark.parametrize("family", MODEL_FAMILIES)


def fit(training_set, family: str) -> ModelBundle:
    return ModelBundle.fit(
        training_set, family, **({"rounds": 15} if family == "xg_boost" else {})
    )


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.build(make_toy_records(spark))


@pytest.fixture(scope="module")
def line_vectors(spark):
    """Return one-dimensional word vectors for the tokens left, middle and right."""
    rows = [("left", [-1.0]), ("middle", [0.0]), ("right", [1.0])]
    return WordVectors(
        create_local_df(spark, rows, "token string, vector array<float>"), dimensions=1
    )


def make_1d_training_set(spark, word_vectors, rows, **options) -> TrainingSet:
    records_df = create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "row_id bigint, note string, kind string",
    )
    return TrainingSet.build(
        records_df, word_vectors=word_vectors, targets=["kind"], text="note", **options
    )


def test_duplicate_records_are_merged_into_one_weighted_example(training):
    assert training.labels == {
        "sector": ["S122", "S1311", "S11"],
        "territory": ["PRT", "ESP"],
    }
    assert (
        sorted(row.weight for row in training.examples.collect())
        == [1] * len(EDGE_CASE_ROWS) + [len(LABELLED_ROWS) // 6] * 6
    )


@parametrize_families
def test_bundle_fits_and_round_trips_through_save_and_load(
    spark, training, family, tmp_path
):
    bundle = fit(training, family)
    records_df = make_toy_records(spark)
    scored_df = bundle.score(records_df)
    assert scored_df.columns == records_df.columns + prediction_columns()
    rows = collect_dicts(scored_df.orderBy("row_id"))
    predictions = [(row["sector_pred"], row["territory_pred"]) for row in rows]
    assert predictions[: len(LABELLED_ROWS)] == [row[2:] for row in LABELLED_ROWS]
    for row in rows:
        assert row["sector_pred"] in training.labels["sector"]
        assert (
            row["sector_confidence"] is None
            if family == "svm"
            else 1 / 3 <= row["sector_confidence"] <= 1
        )

    bundle.save(str(tmp_path / "bundle"))
    loaded = ModelBundle.load(spark, str(tmp_path / "bundle"))
    assert collect_sorted_tuples(loaded.score(scored_df)) == collect_sorted_tuples(
        scored_df
    )
    assert loaded.score_one("Lisboa bank unheard") == {
        name: rows[0][name] for name in prediction_columns()
    }
    assert loaded.score(records_df.filter("row_id < 0")).count() == 0
    assert (loaded.settings, loaded.label_sizes) == (
        bundle.settings,
        training.label_sizes,
    )


@parametrize_families
def test_class_probabilities_sum_to_one_and_match_predictions(spark, training, family):
    bundle = fit(training, family)
    records_df = make_toy_records(spark).drop("sector", "territory")
    top_classes = collect_dicts(
        with_top_class(bundle.class_scores(records_df), bundle.dictionary()).orderBy(
            "row_id", "target_name"
        )
    )
    predictions = collect_dicts(
        unpivot_predictions(bundle.score(records_df), ["row_id"]).orderBy(
            "row_id", "target_name"
        )
    )
    for row, prediction in zip(top_classes, predictions, strict=True):
        if family == "svm":
            assert row["probabilities"] is None
        else:
            assert len(row["probabilities"]) == len(training.labels[row["target_name"]])
            assert sum(row["probabilities"]) == pytest.approx(1, abs=1e-9)
            assert (row["label"], row["confidence"]) == (
                prediction["predicted"],
                prediction["confidence"],
            )


@parametrize_families
def test_single_class_target_predicts_constant_and_unlabelled_target_predicts_null(
    spark, training, family
):
    records_df = make_toy_records(spark).withColumns(
        {"sector": F.lit("S11"), "territory": F.lit(None).cast("string")}
    )
    bundle = fit(
        TrainingSet.build(records_df, word_vectors=training.featurizer.word_vectors),
        family,
    )
    confidence = None if family == "svm" else 1.0
    assert list(bundle.score_one("bank").values()) == ["S11", None, confidence, None]


def test_knn_predicts_null_without_candidates(spark, line_vectors):
    bundle = ModelBundle.fit(
        make_1d_training_set(spark, line_vectors, [("left", None)]), "knn"
    )
    assert bundle.score_one("left") == {"kind_pred": None, "kind_confidence": None}


@pytest.mark.parametrize("family", ["xg_boost", "knn"])
def test_attributes_are_saved_with_bundle_and_required_for_scoring(
    spark, training, family, tmp_path
):
    records_df = make_toy_records(spark).withColumn(
        "sector", F.coalesce("maturity", F.lit("none"))
    )
    training_with_attributes = TrainingSet.build(
        records_df,
        attributes=["maturity"],
        word_vectors=training.featurizer.word_vectors,
    )
    fit(training_with_attributes, family).save(str(tmp_path / "bundle"))
    bundle = ModelBundle.load(spark, str(tmp_path / "bundle"))
    assert bundle.featurizer.indicators.names == [
        "maturity_",
        "maturity_01",
        "maturity__Z",
    ]
    assert bundle.score_one("bank madrid", maturity="_Z")["sector_pred"] == "_Z"
    assert bundle.score_one("bank madrid", maturity="unseen")["sector_pred"] == "none"
    with pytest.raises(MissingColumnsError, match="maturity"):
        bundle.score_one("bank madrid")


def test_kernel_svm_fits_linearly_inseparable_classes(spark, line_vectors):
    training_set = make_1d_training_set(
        spark,
        line_vectors,
        [("left", "edge"), ("middle", "centre"), ("right", "edge")] * 10,
    )
    assert (
        ModelBundle.fit(training_set, "svm")
        .score(training_set.records)
        .filter("kind <> kind_pred")
        .count()
        == 0
    )


def test_svm_gamma_is_computed_per_target_from_labelled_rows(spark, line_vectors):
    rows = [
        ("left middle", "a", "x"),
        ("right middle", "b", "y"),
        ("left", None, "x"),
        ("right", None, "y"),
    ]
    schema = "row_id bigint, description string, sector string, territory string"
    records_df = create_local_df(
        spark, [(i, *row) for i, row in enumerate(rows)], schema
    )
    params = ModelBundle.fit(
        TrainingSet.build(records_df, word_vectors=line_vectors), "svm"
    ).classifier.parameters
    assert (params["sector"]["gamma"], params["territory"]["gamma"]) == pytest.approx(
        (1 / 0.25, 1 / 0.625)
    )


@pytest.mark.parametrize("size", [0.005, 1.0])
def test_logistic_regression_converges_with_small_and_near_zero_features(spark, size):
    rows = [("left", [-size, 1e-9, 0.5]), ("right", [size, 0.0, 0.5])]
    word_vectors = WordVectors(
        create_local_df(spark, rows, "token string, vector array<float>"), dimensions=3
    )
    bundle = ModelBundle.fit(
        make_1d_training_set(
            spark, word_vectors, [("left", "a"), ("right", "b")] * 100
        ),
        "logistic",
    )
    weights = bundle.classifier.parameters["kind"]["weights"]
    weight_grid = np.linspace(0, 5, 50_001)
    objective = 200 * np.log1p(np.exp(-2 * weight_grid * size)) + weight_grid**2
    assert weights[0] == pytest.approx(
        weight_grid[objective.argmin()] * np.array([-1, 1]), rel=0.02
    )
    assert [bundle.score_one(word)["kind_pred"] for word in ("left", "right")] == [
        "a",
        "b",
    ]


def test_boosting_searches_every_feature_by_default(spark):
    rows = [("left", [0.0] * 50), ("right", [0.0] * 49 + [1.0])]
    word_vectors = WordVectors(
        create_local_df(spark, rows, "token string, vector array<float>"), dimensions=50
    )
    bundle = ModelBundle.fit(
        make_1d_training_set(spark, word_vectors, [("left", "a"), ("right", "b")] * 8),
        depth=1,
        rounds=4,
    )
    assert bundle.classifier.parameters["kind"]["features"].ravel().tolist() == [49] * 4


@pytest.mark.parametrize("n_channels", [2, 3, 5])
def test_packed_histograms_match_bincount(n_channels):
    rng = np.random.default_rng(0)
    bins = rng.integers(NUM_BINS, size=(4, 5_000), dtype=np.uint8)
    channels = rng.normal(size=(n_channels, 5_000))
    bins[3], channels[0], channels[1] = 0, -np.abs(channels[0]), 0
    expected = [
        [np.bincount(feature_bins, channel, NUM_BINS) for feature_bins in bins]
        for channel in channels
    ]
    histograms = build_histograms(
        np.zeros(5_000, np.uint8), 1, bins, NUM_BINS, channels
    )
    np.testing.assert_allclose(histograms[:, 0], expected, rtol=5e-3, atol=0.15)


def test_single_boosting_round_matches_newton_step(spark, line_vectors):
    training_set = make_1d_training_set(
        spark, line_vectors, [("left", "a")] * 8 + [("right", "b")] * 8
    )
    result = ModelBundle.fit(
        training_set, "xg_boost", depth=1, rounds=1, rate=0.3
    ).score_one("left")
    step = 0.3 * (8 * 0.5) / (8 * 0.25 + 1)
    assert result == {
        "kind_pred": "a",
        "kind_confidence": round(1 / (1 + np.exp(-2 * step)), 3),
    }


def test_boosting_early_stopping_keeps_best_round(spark, line_vectors):
    clean_rows = [("left", "a"), ("right", "b")]
    noisy_rows = clean_rows * 4 + [("left", "b"), ("right", "a")]
    training_set = make_1d_training_set(
        spark,
        line_vectors,
        noisy_rows + clean_rows * 50,
        validation=F.col("row_id") < len(noisy_rows),
    )
    bundle = ModelBundle.fit(training_set, "xg_boost", depth=2, patience=4)
    curve = bundle.classifier.curves["kind"]
    assert len(curve.validation_losses) == curve.best_round + 4
    assert curve.train_losses == sorted(curve.train_losses, reverse=True)
    confidence = bundle.score_one("left")["kind_confidence"]
    validation_loss = -0.8 * np.log(confidence) - 0.2 * np.log(1 - confidence)
    assert validation_loss == pytest.approx(min(curve.validation_losses), abs=1e-3)
    assert -np.log(confidence) == pytest.approx(
        curve.train_losses[curve.best_round - 1], abs=1e-3
    )


def test_boosting_recomputes_evicted_blocks(spark, training, monkeypatch):
    expected = fit(training, "xg_boost").classifier.parameters
    original_sum = CachedBlocks.sum

    def unpersist_then_sum(blocks, stats_fn):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_sum(blocks, stats_fn)

    monkeypatch.setattr(CachedBlocks, "sum", unpersist_then_sum)
    np.testing.assert_equal(fit(training, "xg_boost").classifier.parameters, expected)


@pytest.mark.parametrize("family", ["decision_tree", "knn"])
def test_predictions_are_unchanged_when_vocabulary_is_too_large_to_broadcast(
    spark, training, family
):
    non_broadcast_vectors = WordVectors(
        training.featurizer.word_vectors.table, broadcast_values=0
    )
    records_df = make_toy_records(spark)
    scored_df = fit(
        TrainingSet.build(records_df, word_vectors=non_broadcast_vectors), family
    ).score(records_df)
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        fit(training, family).score(records_df)
    )


def test_decision_tree_splits_when_children_share_majority_label(spark, line_vectors):
    training_set = make_1d_training_set(
        spark,
        line_vectors,
        [("left", "a")] * 10 + [("right", "a")] * 6 + [("right", "b")] * 4,
    )
    summary_df = summarize_leaves(training_set, DecisionTree.fit(training_set).splits)
    assert collect_sorted_tuples(summary_df, "leaf_path", "label", "n_rows") == [
        ("L", "a", 10),
        ("R", "a", 6),
        ("R", "b", 4),
    ]


def test_invalid_training_input_is_rejected(spark, training, line_vectors):
    with pytest.raises(MissingColumnsError, match="territory"):
        ModelBundle.fit(make_toy_records(spark).drop("territory"))
    with pytest.raises(ValueError, match="Unknown model family"):
        ModelBundle.fit(training, "forest")
    with pytest.raises(ValueError, match="positive"):
        ModelBundle.fit(training, "xg_boost", depth=0)
    with pytest.raises(ValueError, match="No record has a label"):
        ModelBundle.fit(make_1d_training_set(spark, line_vectors, [("left", None)]))
    with pytest.raises(ValueError, match="too many"):
        make_1d_training_set(
            spark,
            line_vectors,
            [("left", str(label)) for label in range(4)],
            max_labels=3,
        )


def test_model_store_retains_old_versions_and_hides_staged_bundles(
    spark, training, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    tree = fit(training, "decision_tree")
    logistic = fit(training, "logistic")
    first_version = store.save("production", tree)
    store.save("production", logistic)
    store.stage("production", tree)
    store.stage("draft", tree)
    assert store.names() == ["production"]
    assert store.load("production").family == "logistic"
    assert (
        ModelBundle.load(spark, store.path("production", first_version)).family
        == "decision_tree"
    )
    with pytest.raises(FileNotFoundError):
        store.load("draft")
    with pytest.raises(ValueError, match="model name"):
        store.load("../elsewhere")
