"""The batch entry point: train, evaluate or predict on raw dataset files."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.features.embedding import DEFAULT_METHOD
from fundlabel.models.bundle import DEFAULT_FAMILY, MODEL_FAMILIES, ModelBundle
from fundlabel.models.store import ModelStore
from fundlabel.models.training_set import TrainingSet
from fundlabel.operators.ranking import number_rows
from fundlabel.plans.scoring import log_evaluation, score_decoded
from fundlabel.runtime import materialize, ensure_min_partitions
from fundlabel.schema import TARGETS, TEXT_COLUMN
from fundlabel.sources.csv_splits import decode_csv_files
from fundlabel.sources.files import (
    CHANNELS,
    FORMATS,
    extract_accepted_records,
    decode_files,
    list_files,
    get_rejected_files,
    repartition_large_files,
)
from fundlabel.sources.tables import SCHEMAS
from fundlabel.storage.metrics_log import MetricsLog
from fundlabel.storage.versions import new_part_name

ORDERS = ("train", "eval", "pred")

logger = logging.getLogger(__name__)


def run_order(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    order: str = "train",
    file_format: str = "xlsx",
    model_name: str = DEFAULT_FAMILY,
    output_path: str | None = None,
    attributes: Sequence[str] = (),
    word_vectors: str = DEFAULT_METHOD,
) -> DataFrame | None:
    """Run the batch job selected by ``order`` on the dataset files at ``data_path``. Choices are case-insensitive.

    * ``train`` fits the model family ``model_name``, using any coded ``attributes`` as extra features, and saves it
      under that name in the store at ``model_path``. ``word_vectors`` selects the word embedding method.
    * ``eval`` evaluates the saved model, appends a row to the metrics log at ``output_path`` and returns the log.
    * ``pred`` scores the records and returns them. It needs no label columns, and writes each file's original columns
      with the predictions to the new folder ``output_path``, as ``score_uploads`` does.

    Without ``output_path``, the log and the predictions go to ``_metrics`` and ``_predictions`` in the store.
    ``train`` and ``eval`` record skipped files and their rejection reasons in a new table under ``_rejected`` there.
    """
    order = _validate_choice("order", order, ORDERS)
    file_format = _validate_choice("format", file_format, FORMATS)
    model_name = _validate_choice("model name", model_name, MODEL_FAMILIES)
    model_store = ModelStore(spark, model_path)
    run_id = new_part_name()

    if order == "pred":
        bundle = model_store.load(model_name)
        output_dir = output_path or f"{model_path}/_predictions/{run_id}"
        scored = score_decoded(
            bundle,
            _decode_dataset_files(spark, data_path, file_format, (TEXT_COLUMN,)),
            output_dir,
        )
        _warn_rejected_files(
            spark.read.parquet(f"{output_dir}/rejected").count(),
            f"{output_dir}/rejected",
        )
        return scored
    records = read_dataset(
        spark, data_path, file_format, f"{model_path}/_rejected/{run_id}"
    )
    if order == "train":
        training_set = TrainingSet.build(
            with_row_ids(records), attributes=attributes, word_vectors=word_vectors
        )
        model_store.save(model_name, ModelBundle.fit(training_set, model_name))
        return None
    metrics_log = MetricsLog(spark, output_path or f"{model_path}/_metrics")
    log_evaluation(model_store.load(model_name), records, model_name, metrics_log)
    return metrics_log.read()


def read_dataset(
    spark: SparkSession, path: str, file_format: str, rejected_path: str
) -> DataFrame:
    """Read the records of all readable dataset files of one format that have the description and both label columns.

    ``path`` is a file, a folder of files, or a file table whose name ends in ``.parquet``. Any rejected
    files are listed with their reasons in a new table at ``rejected_path``.
    """
    chunks = _decode_dataset_files(spark, path, file_format, (TEXT_COLUMN, *TARGETS))
    if n_rejected := get_rejected_files(chunks).count():
        get_rejected_files(chunks).write.parquet(rejected_path)
    _warn_rejected_files(n_rejected, rejected_path)
    return extract_accepted_records(repartition_large_files(chunks))


def with_row_ids(records: DataFrame) -> DataFrame:
    """Add a 0-based ``row_id``, ordered by file and position within the file."""
    return number_rows(records, "row_id", ["file_id", "record_no"], start=0)


def _decode_dataset_files(
    spark: SparkSession, path: str, file_format: str, required_cols: tuple[str, ...]
) -> DataFrame:
    channel = replace(CHANNELS["dataset"], required=required_cols)
    if path.rstrip("/").endswith(".parquet"):
        files = spark.read.schema(SCHEMAS["source_files"]).parquet(path)
        files = files.filter(
            (F.col("channel") == "dataset") & (F.col("file_format") == file_format)
        )
    elif file_format == "csv":
        return decode_csv_files(spark, path, channel)
    else:
        files = list_files(spark, path, "dataset", file_format)
    return materialize(decode_files(ensure_min_partitions(files), {"dataset": channel}))


def _warn_rejected_files(count: int, path: str) -> None:
    if count:
        logger.warning("%d files were skipped; the table at %s says why.", count, path)


def _validate_choice(option_name: str, value: str, choices: Collection[str]) -> str:
    if value.lower() not in choices:
        raise ValueError(
            f"Unknown {option_name} {value!r}; choose from {', '.join(choices)}."
        )
    return value.lower()
