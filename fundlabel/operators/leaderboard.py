"""Ranking of the models in the metrics log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.functions.numbers import row_mean
from fundlabel.operators.metrics import METRICS
from fundlabel.operators.ranking import top_k_per_group
from fundlabel.schema import TARGETS

# Means are rounded so that floating-point error does not break ties between equal scores.
_SCORE_DECIMALS = 6


def mean_over_targets(metric: str, targets: Sequence[str] = TARGETS) -> Column:
    """Return a log row's mean of one metric across targets, ignoring nulls."""
    return F.round(
        row_mean(*(f"{metric}_{target}" for target in targets)), _SCORE_DECIMALS
    )


def rank_models(
    metrics_log_df: DataFrame, k: int = 3, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Return the top ``k`` log rows per metric by mean across targets, breaking ties by lowest ``line_no``."""
    means = [mean_over_targets(metric, targets).alias(metric) for metric in METRICS]
    id_cols = ["line_no", "model_name"]
    scores_df = (
        metrics_log_df.select(*id_cols, *means)
        .unpivot(id_cols, list(METRICS), "metric", "score")
        .dropna(subset="score")
    )
    top_models_df = top_k_per_group(
        scores_df, ["metric"], [F.desc("score"), "line_no"], k
    )
    return top_models_df.select("metric", "rank_no", *id_cols, "score")
