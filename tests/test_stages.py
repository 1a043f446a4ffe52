"""Tests for the Spark ML pipeline stages and the equivalence of sparse and dense indicator features."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    SQLTransformer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import functions as F

from fundlabel.features.featurizer import FEATURES_COL
from fundlabel.features.rows import FeatureRows
from fundlabel.models.bundle import MODEL_FAMILIES, ModelBundle
from fundlabel.models.training_set import TrainingSet
from fundlabel.queries.chains import compose_model_stages
from fundlabel.schema import ATTRIBUTES, TARGETS, MissingColumnsError
from fundlabel.stages.chain import (
    LabelEvaluator,
    to_model_bundle,
    build_labelling_stages,
)
from fundlabel.stages.classifier import LabelClassifier
from fundlabel.stages.features import (
    AttributeIndicators,
    MeanWordVectors,
    WordTokenizer,
)
from tests.support import (
    accuracy,
    majority_baseline_accuracy,
    collect_dicts,
    read_stored_rows,
    tokenize,
    collect_sorted_tuples,
)
from tests.toy_records import LABELLED_ROWS, make_toy_records, make_training_set

SETTINGS = {
    "xg_boost": {"rounds": 4, "depth": 3},
    "knn": {"k": 3},
    "logistic": {"tolerance": 1e-9},
}


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_reloaded_pipeline_matches_bundle_scores(spark, family, tmp_path):
    records_df = (
        make_toy_records(spark).toDF("id", "note", "term", "kind", "place").coalesce(2)
    )
    stages = build_labelling_stages(
        family, "note", ["term"], ["kind"], **SETTINGS.get(family, {})
    )
    custom_stage = SQLTransformer(
        statement="SELECT *, lower(kind_pred) AS mine FROM __THIS__"
    )
    Pipeline(stages=[*stages, custom_stage]).fit(records_df).save(f"{tmp_path}/chain")
    pipeline_model = PipelineModel.load(f"{tmp_path}/chain")
    unlabelled_df = records_df.drop("kind")
    scored_df = pipeline_model.transform(unlabelled_df)
    bundle = to_model_bundle(pipeline_model)
    added_columns = [
        "tokens",
        "embedding",
        "indicators",
        "kind_pred",
        "kind_confidence",
        "mine",
    ]
    assert scored_df.columns == unlabelled_df.columns + added_columns
    assert (bundle.family, bundle.settings, bundle.featurizer.text) == (
        family,
        SETTINGS.get(family, {}),
        "note",
    )
    rows = collect_sorted_tuples(
        scored_df, *unlabelled_df.columns, "kind_pred", "kind_confidence"
    )
    assert rows == collect_sorted_tuples(bundle.score(unlabelled_df))
    assert [row[-2] for row in rows[: len(LABELLED_ROWS)]] == [
        row[2] for row in LABELLED_ROWS
    ]


def test_feature_stages_compose_with_builtin_spark_stages(spark, tmp_path):
    stages = [
        WordTokenizer(outputCol="words"),
        StopWordsRemover(
            inputCol="words", outputCol="tokens", stopWords=["lisboa"], locale="en_US"
        ),
        MeanWordVectors(dimensions=4),
        AttributeIndicators(inputCols=["maturity"]),
        VectorAssembler(inputCols=["embedding", "indicators"], outputCol="features"),
        StringIndexer(inputCol="sector", outputCol="label"),
        LogisticRegression(maxIter=10),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    records_df = make_toy_records(spark).limit(len(LABELLED_ROWS))
    pipeline_model = Pipeline.load(f"{tmp_path}/unfitted").fit(records_df)
    assert all(
        row.features.size == 6 and row.prediction == row.label
        for row in pipeline_model.transform(records_df).collect()
    )
    assert pipeline_model.stages[2].word_vectors.vocabulary_size == 4
    with pytest.raises(MissingColumnsError, match="maturity"):
        pipeline_model.transform(records_df.drop("maturity"))
    with pytest.raises(ValueError, match="already exists"):
        pipeline_model.transform(records_df.withColumn("embedding", F.lit(1)))


def test_classifier_can_be_tuned_on_features_from_another_stage(spark):
    classifier = LabelClassifier(
        featuresCol="counts", targets=["sector"], family="decision_tree"
    )
    hashing_tf = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=32)
    tuned_model = TrainValidationSplit(
        estimator=Pipeline(stages=[WordTokenizer(), hashing_tf, classifier]),
        estimatorParamMaps=[
            {classifier.settings: {"depth": depth}} for depth in (1, 2)
        ],
        evaluator=LabelEvaluator(targets=["sector"]),
        seed=0,
    ).fit(make_toy_records(spark).coalesce(1))
    assert tuned_model.validationMetrics[0] < tuned_model.validationMetrics[1] == 1
    assert tuned_model.bestModel.stages[-1].getOrDefault("settings") == {"depth": 2}
    with pytest.raises(ValueError, match="MeanWordVectorsModel"):
        to_model_bundle(tuned_model.bestModel)


def test_pipeline_with_review_flag_on_sample_tables(spark, data_dir):
    train_rows = read_stored_rows(data_dir, "fund_records")
    eval_rows = read_stored_rows(data_dir, "eval_records")
    categories = [
        (name, value)
        for name in ATTRIBUTES
        for value in sorted({row[name] for row in train_rows} - {None})
    ]
    rows = collect_dicts(compose_model_stages(spark, data_dir))
    for row, record in zip(
        *(sorted(table, key=lambda row: row["row_id"]) for table in (rows, eval_rows)),
        strict=True,
    ):
        assert row["tokens"] == tokenize(record["description"])
        assert row["active_positions"] == [
            i for i, (name, value) in enumerate(categories) if record[name] == value
        ]
        assert all(
            (row[target], row[f"{target}_pred"])
            == (record[target], row[f"bundle_{target}_pred"])
            for target in TARGETS
        )
        assert row["needs_review"] == (
            min(row["sector_confidence"], row["territory_confidence"]) < 0.5
        )
    assert (
        accuracy(rows, "sector")
        >= majority_baseline_accuracy(train_rows, eval_rows, "sector") + 0.3
    )


@pytest.fixture(scope="module")
def sparse_and_dense(spark):
    rng = np.random.default_rng(0)
    vectors = np.float32(rng.normal(size=(200, 3)))
    codes = rng.integers(-1, 4, size=(200, 2))
    labels = [
        "abc"[(int(vector[0] > 0.5) + (a == 2) + (b > 1)) % 3]
        for vector, (a, b) in zip(vectors, codes.tolist())
    ]
    rows = [
        (i, labels[i], *(None if code < 0 else str(code) for code in row_codes))
        for i, row_codes in enumerate(codes)
    ]
    dense_features = np.hstack(
        [vectors, (codes[..., None] == np.arange(4)).reshape(200, -1)]
    )
    return make_training_set(spark, vectors, rows, ["one", "two"]), make_training_set(
        spark, dense_features, list(enumerate(labels))
    )


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_sparse_and_dense_indicators_produce_same_scores(sparse_and_dense, family):
    def fit_and_score(training_set):
        bundle = ModelBundle.fit(training_set, family, **SETTINGS.get(family, {}))
        if family != "svm":
            return [
                row[-1]
                for row in collect_sorted_tuples(
                    bundle.class_scores(training_set.records)
                )
            ]
        features = FeatureRows.of(
            training_set.examples.orderBy("row_id").toArrow()[FEATURES_COL]
        )
        return bundle.classifier.margins(bundle.classifier.parameters["kind"], features)

    np.testing.assert_allclose(*map(fit_and_score, sparse_and_dense), atol=2e-3)


def test_row_size_does_not_grow_with_category_cardinality(spark):
    training_set = make_training_set(
        spark,
        np.eye(2),
        [(0, "ab"[n == 4_321], f"{n:05}") for n in range(15_000)],
        ["code"],
    )
    sizes_df = training_set.examples.select(
        *(
            F.size(F.col(FEATURES_COL)[field]).alias(field)
            for field in ("dense", "active")
        )
    )
    assert collect_sorted_tuples(sizes_df.distinct()) == [(2, 1)]
    assert ModelBundle.fit(training_set, "decision_tree").classifier.splits == {
        "kind": {"": (2 + 4_321, 0.5)}
    }
    vector = (
        AttributeIndicators(inputCols=["code"])
        .fit(training_set.records)
        .transform(training_set.records)
        .first()[-1]
    )
    assert (vector.size, vector.values.tolist()) == (15_000, [1.0])


def test_deduplicates_records_before_vectorizing_unless_another_stage_intervenes(
    spark, monkeypatch
):
    training_sets = []
    original_over = TrainingSet.over
    monkeypatch.setattr(
        TrainingSet,
        "over",
        lambda *args: training_sets.append(original_over(*args)) or training_sets[-1],
    )
    *stages, classifier = build_labelling_stages(
        "decision_tree", attributes=["maturity"], depth=1
    )
    records_df = make_toy_records(spark).coalesce(2)
    features_df = Pipeline(stages=stages).fit(records_df).transform(records_df)
    direct_model = classifier.fit(features_df)
    indirect_model = classifier.fit(features_df.select("*"))
    assert [training_set.records.count() for training_set in training_sets] == [
        6 * 3 + 3,
        records_df.count(),
    ]
    assert collect_sorted_tuples(training_sets[0].examples) == collect_sorted_tuples(
        training_sets[1].examples
    )
    assert (direct_model.n_trained, direct_model.label_sizes) == (
        indirect_model.n_trained,
        indirect_model.label_sizes,
    )
