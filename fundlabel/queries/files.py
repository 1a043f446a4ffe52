"""Jobs that ingest raw files and export CSV."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.operators.sampling import split_holdouts
from fundlabel.runtime import new_work_dir, ensure_min_partitions
from fundlabel.schema import RECORD_COLUMNS, TARGETS, TEXT_COLUMN
from fundlabel.sources.exports import export_csv, export_csv_parts
from fundlabel.sources.files import (
    decode_files,
    extract_records,
    build_file_report,
    preview_files,
)
from fundlabel.sources.tables import read_table

_UPLOAD_CHANNELS = ("predict", "retrain")


def read_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable comma-delimited dataset files into string columns, regardless of column order."""
    return extract_records(
        _decode_source_files(
            spark,
            data_dir,
            (F.col("channel") == "dataset") & (F.col("file_format") == "csv"),
        )
    )


def read_upload_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable semicolon-delimited uploads and include each file's detected charset."""
    is_upload_csv = F.col("channel").isin(*_UPLOAD_CHANNELS) & (
        F.col("file_format") == "csv"
    )
    return extract_records(
        _decode_source_files(spark, data_dir, is_upload_csv), ["charset"]
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable Excel workbooks, using the third sheet for datasets and the first for uploads."""
    return extract_records(
        _decode_source_files(spark, data_dir, F.col("file_format") == "xlsx")
    )


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is readable and has the columns required by its channel."""
    report_df = build_file_report(_decode_source_files(spark, data_dir, F.lit(True)))
    return report_df.select(
        "file_id", "channel", "status", "missing_headers", "n_records"
    )


def preview_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records of each valid upload for inspection before processing."""
    preview_df = preview_files(
        _decode_source_files(spark, data_dir, F.col("channel").isin(*_UPLOAD_CHANNELS))
    )
    return preview_df.select("file_id", "record_no", "file_name", TEXT_COLUMN, *TARGETS)


def export_scored_csv(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export the scoring history as CSV and return the data read back from the exported files."""
    history_df = read_table(spark, data_dir, "scored_history")
    return export_csv(history_df, output_path or new_work_dir(spark, "scored-csv"))


def split_holdout_files(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Split the training table into evaluation, prediction and training CSV outputs, and read them back."""
    splits = split_holdouts(read_table(spark, data_dir, "fund_records"))
    exported_splits = export_csv_parts(
        splits, output_path or new_work_dir(spark, "holdouts")
    )
    subset_dfs = (
        df.select("row_id", F.lit(name).alias("subset"), *RECORD_COLUMNS)
        for name, df in exported_splits.items()
    )
    return reduce(DataFrame.unionByName, subset_dfs)


def _decode_source_files(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    return decode_files(
        ensure_min_partitions(
            read_table(spark, data_dir, "source_files").filter(condition)
        )
    )
