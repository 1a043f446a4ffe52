"""Jobs that count, encode and decode labels."""

from pyspark.sql import DataFrame, SparkSession

from fundlabel.operators import labels
from fundlabel.runtime import new_work_dir
from fundlabel.schema import TARGETS, TEXT_COLUMN
from fundlabel.sources.tables import read_table, write_and_reload_table


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per sector and per territory, ranked by descending count, to show class imbalance."""
    return labels.rank_labels(read_table(spark, data_dir, "fund_records"))


def rare_label_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose sector or territory has fewer than ten training examples."""
    rare_df = labels.get_rare_label_rows(
        read_table(spark, data_dir, "fund_records"), ["row_id", TEXT_COLUMN]
    )
    return rare_df.select("target_name", "row_id", "label", "n_rows", TEXT_COLUMN)


def first_record_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record for each label, numbered in order of first occurrence."""
    return labels.get_first_occurrences(read_table(spark, data_dir, "fund_records"))


def label_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label-to-index dictionaries for both targets."""
    return labels.build_label_dictionary(read_table(spark, data_dir, "fund_records"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the label dictionaries and use them to add both label indexes to each record."""
    dictionary_df = write_and_reload_table(
        label_dictionaries(spark, data_dir), new_work_dir(spark, "label-dictionaries")
    )
    records_df = read_table(spark, data_dir, "fund_records").select("row_id", *TARGETS)
    return labels.with_label_indexes(records_df, dictionary_df)


def extend_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved dictionaries extended with unseen labels from form entries, preserving existing indexes."""
    entries_df = read_table(spark, data_dir, "form_entries")
    extended_df = labels.extend_dictionary(
        _read_label_dictionary(spark, data_dir), entries_df, order="entry_id"
    )
    return extended_df.withColumnRenamed("label", "label_code")


def decode_top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw class probabilities into the most probable label and its confidence."""
    top_class_df = labels.with_top_class(
        read_table(spark, data_dir, "class_scores"),
        _read_label_dictionary(spark, data_dir),
    )
    return top_class_df.select(
        "row_id", "target_name", "label_index", "label", "confidence"
    )


def _read_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_labels").withColumnRenamed(
        "label_code", "label"
    )
