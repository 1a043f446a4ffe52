"""Score tables and uploaded files with a saved model, and evaluate it. No training happens in this module."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.models.bundle import ModelBundle
from fundlabel.models.store import ModelStore
from fundlabel.operators.leaderboard import mean_over_targets
from fundlabel.operators.metrics import build_metrics_log_row, compute_quality_metrics
from fundlabel.runtime import run_in_parallel, materialize
from fundlabel.schema import prediction_columns, require_columns
from fundlabel.sources.exports import write_csv, write_csv_per_file
from fundlabel.sources.files import (
    decode_files,
    extract_records,
    is_accepted,
    get_rejected_files,
    repartition_large_files,
)
from fundlabel.storage.metrics_log import MetricsLog


def export_predictions(bundle: ModelBundle, records: DataFrame, path: str) -> DataFrame:
    """Score the records, write them as CSV to a new folder and return them."""
    scored = materialize(bundle.score(records))
    write_csv(scored, path)
    return scored


def log_evaluation(
    bundle: ModelBundle, records: DataFrame, model_name: str, metrics_log: MetricsLog
) -> None:
    """Evaluate a model on labelled records and append the result to the metrics log."""
    metrics_log.add_lines(_evaluate_model(bundle, records, model_name))


def rank_stored_models(
    model_store: ModelStore, records: DataFrame, metrics_log: MetricsLog
) -> dict[str, float | None]:
    """Evaluate the current bundle of every stored model on labelled records and append the results to the metrics log.

    Returns the mean accuracy per model name, best first. Models without a score come last; ties are broken by name.
    """
    if not (model_names := model_store.names()):
        raise FileNotFoundError("The store holds no model.")
    metrics = materialize(
        reduce(
            DataFrame.union,
            (
                _evaluate_model(model_store.load(name), records, name)
                for name in model_names
            ),
        )
    )
    metrics_log.add_lines(metrics)
    scores = metrics.select("model_name", mean_over_targets("accuracy").alias("score"))
    return dict(scores.orderBy(F.desc_nulls_last("score"), "model_name").collect())


def score_uploads(bundle: ModelBundle, files: DataFrame, path: str) -> DataFrame:
    """Score and return the records of every accepted file in a file table.

    Writes a CSV file with each upload's original columns and the predictions to ``<path>/predictions/file_id=<id>``,
    and a table of rejected files with their reasons to ``<path>/rejected``.
    """
    return score_decoded(bundle, materialize(decode_files(files)), path)


def score_decoded(bundle: ModelBundle, chunks: DataFrame, path: str) -> DataFrame:
    """Score files that are already decoded, with the same outputs as ``score_uploads``."""
    # outer=True keeps files with no records, so their header line is still written.
    records = extract_records(
        repartition_large_files(chunks.filter(is_accepted())),
        ["header", "cells"],
        outer=True,
    )
    scored = materialize(bundle.score(records))
    run_in_parallel(
        chunks.sparkSession,
        [
            lambda: write_csv_per_file(
                scored, prediction_columns(bundle.labels), f"{path}/predictions"
            ),
            lambda: get_rejected_files(chunks).write.parquet(f"{path}/rejected"),
        ],
    )
    return scored.dropna(subset="record_no").drop("header", "cells")


def _evaluate_model(
    bundle: ModelBundle, records: DataFrame, model_name: str
) -> DataFrame:
    require_columns(records, [bundle.featurizer.text, *bundle.labels])
    return build_metrics_log_row(
        compute_quality_metrics(bundle.score(records)), model_name
    )
