"""Tests for model-based jobs: counts and metadata must be exact, and accuracy well above the majority baseline."""

import math
from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pytest
from fundlabel.models.classifier import softmax
from fundlabel.queries import bundles, files
from fundlabel.schema import TARGETS, prediction_columns
from tests.support import (
    accuracy,
    majority_baseline_accuracy,
    labels_in_order,
    collect_dicts,
    read_stored_rows,
    tokenize,
)


@pytest.fixture(scope="module")
def training(data_dir) -> list[dict]:
    return read_stored_rows(data_dir, "fund_records")


@pytest.fixture(scope="module")
def entries(data_dir) -> list[dict]:
    return list(
        {
            entry["entry_id"]: entry
            for entry in read_stored_rows(data_dir, "form_entries")
        }.values()
    )


@pytest.fixture(scope="module")
def guessing(training) -> dict[str, float]:
    return {
        target: majority_baseline_accuracy(training, training, target)
        for target in TARGETS
    }


@pytest.fixture(scope="module")
def accepted_files(spark, data_dir) -> list[dict]:
    formats = {
        file["file_id"]: file["file_format"]
        for file in read_stored_rows(data_dir, "source_files")
    }
    report_df = files.validate_source_files(spark, data_dir).filter(
        "status = 'accepted' AND n_records > 0"
    )
    return [
        row | {"file_format": formats[row["file_id"]]}
        for row in collect_dicts(report_df)
    ]


def label_sizes(records: list[dict]) -> Counter:
    return Counter(
        (target, row[target])
        for row in records
        for target in TARGETS
        if row[target] is not None
    )


def reported_class_sizes(rows: list[dict]) -> Counter:
    sizes = Counter()
    for row in rows:
        sizes[row["target_name"], row["label"]] += row["n_rows"]
    return sizes


def total(rows: list[dict], target: str, column: str) -> float:
    return sum(row[column] for row in rows if row["target_name"] == target)


def assert_records_unchanged(scored_rows: list[dict], records: list[dict]) -> None:
    get_shared_fields = itemgetter(
        *(name for name in records[0] if name in scored_rows[0])
    )
    assert sorted(map(get_shared_fields, scored_rows)) == sorted(
        map(get_shared_fields, records)
    )


def assert_same_tokens_same_predictions(scored_rows: list[dict]) -> None:
    predictions_by_tokens = defaultdict(set)
    for row in scored_rows:
        predictions_by_tokens[tuple(tokenize(row["description"]))].add(
            tuple(map(row.get, prediction_columns()))
        )
    assert all(len(predictions) == 1 for predictions in predictions_by_tokens.values())


def agreement_with_training(
    scored_rows: list[dict], training: list[dict], target: str
) -> float:
    """Among rows whose description occurs in training, return the fraction predicted as one of its training labels."""
    labels_by_description = defaultdict(set)
    for record in training:
        labels_by_description[record["description"]].add(record[target])
    assert {row[f"{target}_pred"] for row in scored_rows} <= set(
        labels_in_order(training, target)
    )
    seen_rows = [
        row for row in scored_rows if row["description"] in labels_by_description
    ]
    return np.mean(
        [
            row[f"{target}_pred"] in labels_by_description[row["description"]]
            for row in seen_rows
        ]
    )


def exact_logistic_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimise the L2-regularised logistic loss by Nesterov-accelerated steps on a quadratic upper bound.

    The last feature is the constant intercept term and is not penalised.
    """
    penalties = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    inverse_hessian_bound = np.linalg.inv(x.T @ x / 2 + penalties)
    weights = lookahead = np.zeros((x.shape[1], y.shape[1]))
    for step in range(600):
        gradient = x.T @ (softmax(x @ lookahead) - y) + penalties @ lookahead
        prev_weights = weights
        weights = lookahead - inverse_hessian_bound @ gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    assert np.abs(gradient).max() < 0.05
    return weights


def test_logged_accuracy_is_computed_on_labelled_scored_files(spark, data_root):
    # Only the largest sample has enough workbook records to train on.
    sample_dir = str(data_root / "sf0.1")
    formats = {
        file["file_id"]: file["file_format"]
        for file in read_stored_rows(sample_dir, "source_files")
    }
    report = collect_dicts(
        files.validate_source_files(spark, sample_dir).filter(
            "channel = 'dataset' AND n_records > 0"
        )
    )
    files_with_description = [
        file
        for file in report
        if "DescricaoInstrumento" not in (file["missing_headers"] or "")
    ]
    accepted_ids = {file["file_id"] for file in report if file["status"] == "accepted"}
    scored_rows = collect_dicts(bundles.run_orders_on_dataset_files(spark, sample_dir))
    expected_counts = {
        file["file_id"]: file["n_records"]
        for file in files_with_description
        if formats[file["file_id"]] == "csv"
    }
    assert Counter(row["file_id"] for row in scored_rows) == expected_counts

    eval_rows = [row for row in scored_rows if row["file_id"] in accepted_ids]
    for target in TARGETS:
        assert {row[f"accuracy_{target}"] for row in scored_rows} == {
            np.round(accuracy(eval_rows, target), 2)
        }
    train_rows = [
        row
        for row in collect_dicts(files.read_workbooks(spark, sample_dir))
        if row["file_id"] in accepted_ids
    ]
    assert (
        accuracy(eval_rows, "sector")
        >= majority_baseline_accuracy(train_rows, eval_rows, "sector") + 0.15
    )
