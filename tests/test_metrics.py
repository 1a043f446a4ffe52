import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from fundlabel.operators import metrics
from fundlabel.operators.impurity import with_impurity
from fundlabel.operators.labels import (
    decode_labels,
    extend_dictionary,
    build_label_dictionary,
    with_label_indexes,
)
from fundlabel.queries.evaluation import approx_confidence_quantiles
from fundlabel.runtime import create_local_df
from tests.support import collect_dicts, read_stored_rows, collect_sorted_tuples


@pytest.fixture
def scored(spark):
    """Return label/prediction pairs.

    C is never predicted, D is never the true label, and the last two rows contain nulls so cannot be evaluated.
    """
    pairs = [
        *map(tuple, ["AA", "AA", "AA", "AB", "BB", "BA", "BD", "CA"]),
        ("A", None),
        (None, "A"),
    ]
    return create_local_df(spark, pairs, "kind string, kind_pred string")


def test_classification_report_matches_hand_computed_values(scored):
    report = collect_dicts(
        metrics.build_classification_report(scored, targets=["kind"])
    )
    metric_cols = ["class_precision", "class_recall", "f1", "support"]
    assert {
        row["label"] or row["row_type"]: [round(row[name], 4) for name in metric_cols]
        for row in report
    } == {
        "A": [0.6, 0.75, 0.6667, 4],
        "B": [0.5, 0.3333, 0.4, 3],
        "C": [0, 0, 0, 1],
        "D": [0, 0, 0, 0],
        "macro": [0.275, 0.2708, 0.2667, 8],
        "weighted": [0.4875, 0.5, 0.4833, 8],
        "accuracy": [0.5, 0.5, 0.5, 8],
    }


def test_quality_metrics_match_mllib(scored):
    actual = metrics.compute_quality_metrics(scored, targets=["kind"]).first()
    numeric_df = scored.dropna().selectExpr(
        "double(ascii(kind)) AS label", "double(ascii(kind_pred)) AS prediction"
    )
    for column, metric_name in zip(
        metrics.METRICS.values(), ["accuracy", "weightedPrecision", "weightedRecall"]
    ):
        assert actual[column] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=metric_name).evaluate(
                numeric_df
            )
        )


def test_uplift_is_null_when_baseline_is_zero(spark):
    rows = [("old", "A", "B"), ("new", "A", "A")]
    scored_df = create_local_df(
        spark, rows, "model_name string, kind string, kind_pred string"
    )
    uplift_df = metrics.compute_uplift(
        metrics.compute_quality_metrics(scored_df, ["model_name"], ["kind"]),
        "old",
        "new",
    )
    assert (
        collect_sorted_tuples(
            uplift_df, "base_value", "candidate_value", "uplift", "uplift_text"
        )
        == [(0.0, 1.0, None, None)] * 3
    )


def test_impurity_matches_hand_computed_values(spark):
    rows = [(1, "a", 50), (2, "b", 49), (2, "c", 5), (3, "y", 4), (3, "x", 4)]
    counts_df = create_local_df(spark, rows, "leaf int, label string, n_rows bigint")
    leaves_df = with_impurity(counts_df, ["leaf"]).select(
        "leaf", "majority_label", F.round("gini", 4), F.round("entropy", 4)
    )
    assert sorted(set(map(tuple, leaves_df.collect()))) == [
        (1, "a", 0, 0),
        (2, "b", 0.168, 0.3085),
        (3, "x", 0.5, 0.6931),
    ]


def test_labels_encode_extend_and_decode(spark):
    records_df = create_local_df(
        spark, [(7, "A"), (3, None), (5, "B"), (9, "B")], "row_id bigint, kind string"
    )
    dictionary_df = build_label_dictionary(records_df, ["kind"])
    encoded_df = with_label_indexes(records_df, dictionary_df, ["kind"])
    assert collect_sorted_tuples(encoded_df, "row_id", "kind_index") == [
        (3, None),
        (5, 0),
        (7, 1),
        (9, 0),
    ]

    new_records_df = create_local_df(
        spark, [(2, "C"), (0, "A"), (1, "D")], records_df.schema
    )
    extended_df = extend_dictionary(dictionary_df, new_records_df, ["kind"])
    assert collect_sorted_tuples(extended_df, "label_index", "label", "is_new") == [
        (0, "B", False),
        (1, "A", False),
        (2, "D", True),
        (3, "C", True),
    ]
    assert (
        extend_dictionary(extended_df, new_records_df, ["kind"])
        .filter("is_new")
        .count()
        == 0
    )

    indexes_df = create_local_df(
        spark, [("kind", 1), ("kind", 8)], "target_name string, label_index int"
    )
    assert collect_sorted_tuples(
        decode_labels(indexes_df, dictionary_df), "label_index", "label"
    ) == [(1, "A"), (8, None)]


def test_confidence_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    history = read_stored_rows(data_dir, "scored_history")
    quantiles = collect_dicts(approx_confidence_quantiles(spark, data_dir))
    assert {row["pct"] for row in quantiles} == {1, 5, 25, 50, 75, 95}
    for row in quantiles:
        model_records = (
            record for record in history if record["model_name"] == row["model_name"]
        )
        confidences = (
            record[f"{row['target_name']}_confidence"] for record in model_records
        )
        values = np.sort([value for value in confidences if value is not None])
        ranks = np.flatnonzero(values == row["confidence"]) + 1
        assert row["n_rows"] == len(values)
        assert (
            np.abs(ranks - len(values) * row["pct"] / 100).min()
            <= 0.005 * len(values) + 1
        )
