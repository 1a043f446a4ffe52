"""Streaming ingestion of labelled data from uploaded files and form entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fundlabel.plans.retraining import TrainingStore
from fundlabel.schema import RECORD_COLUMNS, string_fields_ddl
from fundlabel.sources.files import (
    decode_files,
    extract_records,
    is_accepted,
    rejection_reason,
)
from fundlabel.storage.training_table import TrainingTable
from fundlabel.streaming.sinks import for_each_batch


class UploadIntake:
    """A directory of validated uploads, partitioned by ``status``: accepted records and one row per rejected file.

    A single Parquet sink writes both, so each file is decoded once and its result is committed exactly once.
    """

    _SCHEMA = (
        f"file_id bigint, record_no bigint, file_name string, reason string, {string_fields_ddl(RECORD_COLUMNS)}, "
        "status string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def take_in(self, files_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Validate each labelled upload in a stream of files and write the result."""
        uploads_df = files_df.filter(F.col("channel") == "retrain")
        chunks_df = decode_files(uploads_df).filter(
            is_accepted() | (F.col("first_record_no") == 1)
        )
        chunks_df = chunks_df.withColumns(
            {
                "reason": rejection_reason(),
                "records": F.when(is_accepted(), F.col("records")),
            }
        )
        records_df = extract_records(
            chunks_df, ["file_name", "status", "reason"], outer=True
        )
        writer = records_df.writeStream.format("parquet").partitionBy("status")
        return writer.options(path=self.path, checkpointLocation=checkpoint)

    def records(self) -> DataFrame:
        accepted_df = self._read().filter(
            is_accepted() & F.col("record_no").isNotNull()
        )
        return accepted_df.select("file_id", "record_no", *RECORD_COLUMNS)

    def rejections(self) -> DataFrame:
        return (
            self._read()
            .filter(~is_accepted())
            .select("file_id", "file_name", "status", "reason")
        )

    def _read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self.path)


def append_entries(
    entries: DataFrame, checkpoint: str, table: TrainingTable
) -> DataStreamWriter:
    """Append form entries to the training table, skipping duplicates.

    Entries are deduplicated against the table itself, so a duplicate is detected no matter how late it arrives.
    """
    return for_each_batch(entries, checkpoint, table.add_entries)


def retrain_on_entries(
    entries: DataFrame,
    checkpoint: str,
    store: TrainingStore,
    model_name: str,
    **options,
) -> DataStreamWriter:
    """Publish a table version and a retrained model for each micro-batch that contains new entries."""
    return for_each_batch(
        entries,
        checkpoint,
        lambda batch: store.retrain_with_entries(batch, model_name, **options),
    )
