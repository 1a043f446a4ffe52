"""Jobs that update the training table and the metrics log.

Each job uses the table or log at the given path, which defaults to a new work directory. If none exists there yet,
it is initialized from the corresponding table in the data directory.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.operators.metrics import build_metrics_log_rows
from fundlabel.runtime import new_work_dir
from fundlabel.schema import TEXT_COLUMN
from fundlabel.sources.tables import read_table
from fundlabel.storage.metrics_log import MetricsLog
from fundlabel.storage.training_table import TrainingTable


def get_or_create_training_table(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> TrainingTable:
    """Open the training table at ``path`` (default: a new directory), seeding it from ``fund_records`` if absent."""
    table = TrainingTable(spark, path or new_work_dir(spark, "training-table"))
    if not table.current().number:
        table.start(read_table(spark, data_dir, "fund_records"))
    return table


def get_or_create_metrics_log(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> MetricsLog:
    """Open the metrics log at ``path`` (default: a new directory), seeding it from ``model_metrics`` if absent."""
    metrics_log = MetricsLog(spark, path or new_work_dir(spark, "metrics-log"))
    if not metrics_log.current().number:
        metrics_log.append(read_table(spark, data_dir, "model_metrics"))
    return metrics_log


def append_form_entries(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Append deduplicated form entries to the training table with new row IDs and return the updated table."""
    table = get_or_create_training_table(spark, data_dir, table_path)
    table.add_entries(read_table(spark, data_dir, "form_entries"))
    return table.read().drop("file_id")


def snapshot_training_table(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Publish a training table version for each month with new form entries and return statistics per version."""
    table = get_or_create_training_table(spark, data_dir, table_path)
    month_col = F.date_format(F.col("submitted_at").cast("date"), "yyyy-MM")
    entries_df = read_table(spark, data_dir, "form_entries")
    for month in sorted(
        row[0] for row in entries_df.select(month_col).distinct().collect()
    ):
        if staged := table.stage_entries(entries_df.filter(month_col == month)):
            table.publish(staged.with_notes(entry_month=month))

    current_version = table.current()
    version_stats = (
        table.read(version).agg(
            F.lit(version.number).alias("version_no"),
            F.lit(version.notes.get("entry_month")).cast("string").alias("entry_month"),
            F.count("*").alias("n_rows"),
            F.count_distinct(TEXT_COLUMN).alias("n_descriptions"),
            F.count_distinct("territory").alias("n_territories"),
            F.lit(version == current_version).alias("is_current"),
        )
        for version in table.versions()
    )
    return reduce(DataFrame.unionByName, version_stats)


def append_metrics_log(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Append each model's test metrics to the log, preserving existing rows, and return the updated log."""
    metrics_log = get_or_create_metrics_log(spark, data_dir, log_path)
    return metrics_log.read(
        metrics_log.add_lines(_compute_test_metrics(spark, data_dir))
    )


def upsert_model_metrics(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Upsert each model's test metrics into the log and return the updated log."""
    metrics_log = get_or_create_metrics_log(spark, data_dir, log_path)
    return metrics_log.read(
        metrics_log.upsert_lines(_compute_test_metrics(spark, data_dir))
    )


def _compute_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_metrics_log_rows(
        read_table(spark, data_dir, "scored_history").filter(
            F.col("data_split") == "test"
        )
    )
