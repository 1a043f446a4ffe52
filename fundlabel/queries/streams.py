"""Streaming jobs, each run by replaying a full table in several batches with a stop and restart in between.

``output_path`` is a new directory for the job's ``inbox``, ``checkpoint`` and ``result``, from which a live stream
can resume. ``table_path`` and ``store_path`` may point to existing state. All three default to new directories
under the shared directory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.operators.labels import LABEL_KEY
from fundlabel.operators.metrics import compute_class_totals
from fundlabel.plans.retraining import TrainingStore
from fundlabel.queries.bundles import QUICK_FAMILY, load_or_train_bundle
from fundlabel.queries.stores import get_or_create_training_table
from fundlabel.runtime import new_work_dir, ensure_min_partitions
from fundlabel.schema import RECORD_COLUMNS, TARGETS, TEXT_COLUMN, prediction_columns
from fundlabel.sources.tables import read_table
from fundlabel.storage.versions import VersionedTable
from fundlabel.streaming import monitors
from fundlabel.streaming.intake import UploadIntake, append_entries, retrain_on_entries
from fundlabel.streaming.runner import replay_table
from fundlabel.streaming.scoring import SCORED_SCHEMA, score_stream


def stream_score_records(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str = QUICK_FAMILY,
    output_path: str | None = None,
) -> DataFrame:
    """Score a stream of pending records with a saved model."""
    pending_df = read_table(spark, data_dir, "pending_records").select(
        "row_id", TEXT_COLUMN
    )
    job = partial(
        score_stream,
        bundle=load_or_train_bundle(spark, data_dir, model_path, model_name),
    )
    return _replay_into_table(pending_df, job, SCORED_SCHEMA, output_path)


def stream_upload_intake(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Validate a stream of labelled uploads, quarantine invalid files, and return the records of the valid ones."""
    work_dir = output_path or new_work_dir(spark, "intake")
    intake = UploadIntake(spark, f"{work_dir}/result")
    replay_table(
        read_table(spark, data_dir, "source_files").filter(
            F.col("channel") == "retrain"
        ),
        intake.take_in,
        work_dir,
    )
    return intake.records()


def stream_append_entries(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Append a stream of form entries to the training table, skipping duplicates, and return the appended rows."""
    table = get_or_create_training_table(spark, data_dir, table_path)
    entries_df = read_table(spark, data_dir, "form_entries")
    replay_table(
        entries_df, partial(append_entries, table=table), new_work_dir(spark, "entries")
    )
    return (
        table.read()
        .dropna(subset="entry_id")
        .select("entry_id", "row_id", *RECORD_COLUMNS)
    )


def stream_retrain(
    spark: SparkSession,
    data_dir: str,
    family: str = QUICK_FAMILY,
    store_path: str | None = None,
) -> DataFrame:
    """Retrain after each micro-batch of form entries and return the latest model's per-label evaluation counts."""
    work_dir = new_work_dir(spark, "retraining")
    store = TrainingStore(spark, store_path or f"{work_dir}/store")
    if not store.table.current().number:
        store.start(read_table(spark, data_dir, "fund_records"))
    eval_df = read_table(spark, data_dir, "eval_records")
    job = partial(
        retrain_on_entries, store=store, model_name=family, evaluation=eval_df
    )
    replay_table(
        read_table(spark, data_dir, "form_entries"), job, work_dir, n_deliveries=2
    )
    # An empty stream produces no model, so in that case train one on the current table.
    store.retrain(None, family, evaluation=eval_df)

    latest_model = store.models.load(family)
    totals_df = compute_class_totals(
        latest_model.score(ensure_min_partitions(eval_df))
    ).withColumnRenamed("support", "n_eval")
    labels_df = latest_model.dictionary().join(totals_df, LABEL_KEY, "left")
    return labels_df.select(*LABEL_KEY, "n_rows", "n_eval", "n_correct").fillna(0)


def stream_top_tokens(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Track each territory's five most frequent tokens over a stream of labelled records."""
    records_df = read_table(spark, data_dir, "fund_records").select(
        "territory", TEXT_COLUMN
    )
    return _replay_into_table(
        records_df, monitors.track_top_tokens, monitors.TOP_TOKENS_SCHEMA, output_path
    )


def stream_model_metrics(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Track each model's accuracy, precision and recall over a stream of scored records."""
    predictions_df = _read_predictions(spark, data_dir)
    return _replay_into_table(
        predictions_df,
        monitors.track_model_quality,
        monitors.MODEL_METRICS_SCHEMA,
        output_path,
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Track each model's daily volume, low-confidence count and accuracy, updating past days for late data."""
    predictions_df = _read_predictions(spark, data_dir)
    return _replay_into_table(
        predictions_df,
        monitors.track_daily_quality,
        monitors.DAILY_QUALITY_SCHEMA,
        output_path,
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    history_df = read_table(spark, data_dir, "scored_history")
    return history_df.select("model_name", "scored_at", *TARGETS, *prediction_columns())


def _replay_into_table(
    source_df: DataFrame, job: Callable, schema: str, path: str | None
) -> DataFrame:
    """Replay a DataFrame through a streaming job that writes to a versioned ``table`` and return the final rows."""
    work_dir = path or new_work_dir(source_df.sparkSession, "stream")
    table = VersionedTable(source_df.sparkSession, f"{work_dir}/result", schema)
    replay_table(source_df, partial(job, table=table), work_dir)
    return table.read()
