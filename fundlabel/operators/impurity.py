"""Label impurity (Gini and entropy) within groups of records, such as tree leaves or the values of a coded field."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlabel.operators.labels import LABEL_KEY, unpivot_labels
from fundlabel.schema import ATTRIBUTES, TARGETS


def with_impurity(label_counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add group-level statistics to a DataFrame of ``label`` and ``n_rows``.

    Adds ``n_group``, ``n_labels``, ``majority_label`` (ties broken by label), ``gini`` and ``entropy`` in nats.
    """
    window = Window.partitionBy(*group_cols)
    proportion = F.col("n_rows") / F.col("n_group")
    return label_counts_df.withColumn(
        "n_group", F.sum("n_rows").over(window)
    ).withColumns(
        {
            "n_labels": F.count("*").over(window).cast("int"),
            "majority_label": F.min_by(
                "label", F.struct(-F.col("n_rows"), "label")
            ).over(window),
            "gini": 1 - F.sum(proportion * proportion).over(window),
            "entropy": F.sum(proportion * F.log(1 / proportion)).over(window),
        }
    )


def compute_attribute_impurity(
    records_df: DataFrame,
    fields: Sequence[str] = ATTRIBUTES,
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Compute the row count, majority label and impurity per target, coded field and code."""
    group_cols = ["target_name", "field_name", "code"]
    combination_counts_df = records_df.groupBy(*fields, *targets).count()
    label_counts_df = (
        unpivot_labels(combination_counts_df, [*fields, "count"], targets)
        .unpivot([*LABEL_KEY, "count"], list(fields), "field_name", "code")
        .filter(F.col("code").isNotNull())
        .groupBy(*group_cols, "label")
        .agg(F.sum("count").alias("n_rows"))
    )
    majority_df = with_impurity(label_counts_df, group_cols).filter(
        F.col("label") == F.col("majority_label")
    )
    return majority_df.select(
        *group_cols,
        F.col("n_group").alias("n_rows"),
        "n_labels",
        "majority_label",
        F.col("n_rows").alias("n_majority"),
        "gini",
        "entropy",
    )
