"""Prediction confidence statistics and the resulting manual review workload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.operators.metrics import is_correct, unpivot_predictions
from fundlabel.schema import TARGETS

REVIEW_THRESHOLD = 0.5
THRESHOLDS_PCT = tuple(range(10, 100, 10))
QUANTILES_PCT = (1, 5, 25, 50, 75, 95)
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000


def get_low_confidence_predictions(
    scored_df: DataFrame,
    keep_cols: Sequence[str],
    threshold: float = REVIEW_THRESHOLD,
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Return one row per scored row and target whose confidence is strictly below the threshold."""
    return unpivot_predictions(scored_df, keep_cols, targets).filter(
        F.col("confidence") < threshold
    )


def summarize_review_load(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = REVIEW_THRESHOLD,
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Compute ``n_scored``, ``n_unsure``, ``n_checked`` and the accuracy on labelled rows. Supports streaming input."""
    return (
        unpivot_predictions(scored_df, group_cols, targets)
        .groupBy(*group_cols, "target_name")
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(F.col("confidence") < threshold).alias("n_unsure"),
            F.count(is_correct()).alias("n_checked"),
            F.avg(is_correct().cast("double")).alias("accuracy"),
        )
    )


def compute_threshold_tradeoff(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    thresholds_pct: Sequence[int] = THRESHOLDS_PCT,
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """For each threshold, count the predictions below it and compute the accuracy of the accepted ones."""
    # Bucket rows by the highest threshold they meet, so that only the aggregated counts are exploded.
    bucket_exprs = (
        F.when(F.col("confidence") >= pct / 100, pct)
        for pct in sorted(thresholds_pct, reverse=True)
    )
    bucket_counts_df = (
        unpivot_predictions(scored_df, group_cols, targets)
        .filter(F.col("predicted").isNotNull() & F.col("confidence").isNotNull())
        .groupBy(
            *group_cols,
            "target_name",
            F.coalesce(*bucket_exprs, F.lit(-1)).alias("reached"),
            is_correct().alias("correct"),
        )
        .count()
    )
    accepted_count = F.when(
        F.col("reached") >= F.col("threshold_pct"), F.col("count")
    ).otherwise(0)
    n_checked = F.sum(F.when(F.col("correct").isNotNull(), accepted_count).otherwise(0))
    n_correct = F.sum(F.when(F.col("correct"), accepted_count).otherwise(0))
    return (
        bucket_counts_df.withColumn(
            "threshold_pct", F.explode(F.lit(list(thresholds_pct)))
        )
        .groupBy(*group_cols, "target_name", "threshold_pct")
        .agg(
            F.sum(F.col("count") - accepted_count).alias("n_review"),
            F.sum(accepted_count).alias("n_accepted"),
            n_checked.alias("n_checked"),
            F.try_divide(n_correct, n_checked).alias("accuracy"),
        )
    )


def estimate_confidence_quantiles(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    quantiles_pct: Sequence[int] = QUANTILES_PCT,
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Compute approximate confidence quantiles, using one mergeable sketch per group."""
    quantiles = F.percentile_approx(
        "confidence", [pct / 100 for pct in quantiles_pct], QUANTILE_ACCURACY
    )
    quantiles_df = (
        unpivot_predictions(scored_df, group_cols, targets, ["confidence"])
        .filter(F.col("confidence").isNotNull())
        .groupBy(*group_cols, "target_name")
        .agg(F.count("*").alias("n_rows"), quantiles.alias("quantiles"))
    )
    pairs = F.arrays_zip(F.lit(list(quantiles_pct)), "quantiles")
    exploded_df = quantiles_df.select("*", F.inline(pairs).alias("pct", "confidence"))
    return exploded_df.select(*group_cols, "target_name", "pct", "n_rows", "confidence")


def get_least_confident(scores_df: DataFrame) -> DataFrame:
    """Return each target's lowest top-class value in ``probabilities`` and the first ``row_id`` that has it."""
    confidence_df = scores_df.filter(F.size("probabilities") > 0).select(
        "target_name",
        F.struct(F.array_max("probabilities").alias("min_confidence"), "row_id").alias(
            "top"
        ),
    )
    min_confidence_df = confidence_df.groupBy("target_name").agg(
        F.count("*").alias("n_rows"), F.min("top").alias("lowest")
    )
    return min_confidence_df.select("target_name", "n_rows", "lowest.*")
