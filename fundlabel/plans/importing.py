"""Import an existing training table from CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.operators.ranking import number_rows
from fundlabel.plans.retraining import TrainingStore
from fundlabel.sources.csv_splits import decode_csv_files
from fundlabel.sources.files import (
    extract_accepted_records,
    build_file_report,
    is_accepted,
    get_rejected_files,
)
from fundlabel.storage.versions import Version


def import_training_table(store: TrainingStore, path: str) -> Version | None:
    """Publish the records of a dataset CSV file of any size, or of a folder of them, as the store's training table.

    A file that is corrupt anywhere, or lacks the description or a label column, is recorded in the store's
    ``rejections`` with the reason, and none of its records are stored. If no file is accepted, the table is unchanged
    and None is returned. Otherwise any previous table is kept as a backup, and all existing models become stale.

    Row ids preserve file order. They come from an unnamed first column if it holds strictly increasing integers, as
    an exported row index does. Otherwise the records are numbered from 0, with files ordered by name.
    """
    store.finish_publishing()
    chunks = decode_csv_files(store.spark, path)
    store.note_rejections(get_rejected_files(chunks))
    n_files = build_file_report(chunks).filter(is_accepted()).count()
    if not n_files:
        return None
    row_index = F.when(
        F.col("header")[0].isNull(), F.col("cells")[0].try_cast("bigint")
    )
    records = extract_accepted_records(
        chunks, ["file_name", "header", "cells"]
    ).withColumn("row_id", row_index)
    if n_files > 1:
        records = number_rows(
            records.drop("header", "cells"),
            "row_id",
            ["file_name", "file_id", "record_no"],
            start=0,
        )
    elif not _has_increasing_ids(records):
        records = records.withColumn("row_id", F.col("record_no") - 1)
    return store.table.take_over(records.drop("file_id"))


def _has_increasing_ids(records: DataFrame) -> bool:
    """Check that row ids are non-null and strictly increasing, grouping adjacent pairs to avoid a global window."""
    exploded = records.select(
        "record_no", "row_id", F.explode(F.array(F.lit(0), F.lit(1))).alias("shift")
    )
    adjacent_pairs = exploded.groupBy(F.col("record_no") + F.col("shift")).agg(
        F.max(F.when(F.col("shift") == 1, F.col("row_id"))).alias("earlier"),
        F.max(F.when(F.col("shift") == 0, F.col("row_id"))).alias("later"),
        F.bool_or(F.col("row_id").isNull()).alias("lacks_id"),
    )
    return adjacent_pairs.filter("lacks_id OR earlier >= later").isEmpty()
