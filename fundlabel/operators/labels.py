"""Label counting and dictionary encoding. Labels are matched exactly, and null means unlabelled.

A *dictionary* is a table of ``target_name``, ``label`` and ``label_index``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.functions.numbers import CONFIDENCE_DECIMALS, round_scaled
from fundlabel.functions.vectors import top_index
from fundlabel.operators.joins import join_lookup
from fundlabel.operators.ranking import rank_within_group
from fundlabel.schema import TARGETS, TEXT_COLUMN

LABEL_KEY = ["target_name", "label"]
RARE_LABEL_THRESHOLD = 10


def unpivot_labels(
    records_df: DataFrame,
    keep_cols: Sequence[str] = (),
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Return one row per record and labelled target, with ``keep_cols``, ``target_name`` and ``label``."""
    return records_df.unpivot(
        list(keep_cols), list(targets), "target_name", "label"
    ).filter(F.col("label").isNotNull())


def count_labels(records_df: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Return the row count (``n_rows``) per target and label."""
    return (
        unpivot_labels(records_df, targets=targets)
        .groupBy(*LABEL_KEY)
        .agg(F.count("*").alias("n_rows"))
    )


def rank_labels(records_df: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Return label counts with each label's ``rank_no`` within its target, most frequent first."""
    rank = rank_within_group(["target_name"], [F.desc("n_rows"), "label"])
    return count_labels(records_df, targets).withColumn("rank_no", rank)


def get_rare_label_rows(
    records_df: DataFrame,
    keep_cols: Sequence[str],
    threshold: int = RARE_LABEL_THRESHOLD,
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Return one row per record and target whose label has fewer than ``threshold`` rows, with that count."""
    rare_labels_df = count_labels(records_df, targets).filter(
        F.col("n_rows") < threshold
    )
    return join_lookup(
        unpivot_labels(records_df, keep_cols, targets), rare_labels_df, LABEL_KEY
    )


def get_first_occurrences(
    records_df: DataFrame, text_col: str = TEXT_COLUMN, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Return each label with its ``order_no`` of first appearance and the id and text of its first record."""
    first_occurrences_df = (
        unpivot_labels(records_df, ["row_id", text_col], targets)
        .groupBy(*LABEL_KEY)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.min_by(text_col, "row_id").alias(f"first_{text_col}"),
        )
    )
    order = rank_within_group(["target_name"], ["first_row_id"])
    return first_occurrences_df.select(
        *LABEL_KEY, order.alias("order_no"), "first_row_id", f"first_{text_col}"
    )


def build_label_dictionary(
    records_df: DataFrame, targets: Sequence[str] = TARGETS, order: str = "row_id"
) -> DataFrame:
    """Assign zero-based indexes to each target's labels in order of first appearance."""
    return _assign_label_indexes(_compute_first_seen(records_df, targets, order))


def extend_dictionary(
    dictionary_df: DataFrame,
    records_df: DataFrame,
    targets: Sequence[str] = TARGETS,
    order: str = "row_id",
) -> DataFrame:
    """Append unseen labels with the next available indexes, flagged ``is_new``. Existing indexes never change."""
    unseen_df = _assign_label_indexes(
        _compute_first_seen(records_df, targets, order).join(
            dictionary_df, LABEL_KEY, "left_anti"
        )
    )
    next_index_df = dictionary_df.groupBy("target_name").agg(
        (F.max("label_index") + 1).alias("next_free")
    )
    new_df = unseen_df.join(next_index_df, "target_name", "left").select(
        *LABEL_KEY,
        (F.col("label_index") + F.coalesce("next_free", F.lit(0))).alias("label_index"),
    )
    existing_df = dictionary_df.select(*new_df.columns)
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )


def with_label_indexes(
    records_df: DataFrame, dictionary_df: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Add ``<target>_index`` for each target; null if the label is null or not in the dictionary."""
    encoded_df = records_df
    for target in targets:
        indexes_df = dictionary_df.filter(F.col("target_name") == target).select(
            F.col("label").alias(target), F.col("label_index").alias(f"{target}_index")
        )
        encoded_df = join_lookup(encoded_df, indexes_df, [target], "left")
    return encoded_df.select(
        *records_df.columns, *(f"{target}_index" for target in targets)
    )


def decode_labels(indexed_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Add the ``label`` for each row's ``target_name`` and ``label_index``; null for an unknown index."""
    return indexed_df.join(
        dictionary_df, ["target_name", "label_index"], "left"
    ).select(*indexed_df.columns, "label")


def with_top_class(scores_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Add ``label_index``, ``confidence`` and ``label`` of the most probable class in ``probabilities``."""
    confidence = round_scaled(F.array_max("probabilities"), CONFIDENCE_DECIMALS)
    top_class_df = scores_df.withColumns(
        {"label_index": top_index("probabilities"), "confidence": confidence}
    )
    return decode_labels(top_class_df, dictionary_df)


def _compute_first_seen(
    records_df: DataFrame, targets: Sequence[str], order: str
) -> DataFrame:
    return (
        unpivot_labels(records_df, [order], targets)
        .groupBy(*LABEL_KEY)
        .agg(F.min(order).alias("first_seen"))
    )


def _assign_label_indexes(first_seen_df: DataFrame) -> DataFrame:
    index = rank_within_group(["target_name"], ["first_seen", "label"]) - 1
    return first_seen_df.select(*LABEL_KEY, index.alias("label_index"))
