"""Classification metrics for a scored table, with arbitrary grouping columns.

A *scored table* has ``<target>``, ``<target>_pred`` and ``<target>_confidence`` for each target. A row is evaluated
for a target only if both its actual and predicted labels are non-null. Results are grouped by ``target_name``
and the columns in ``group_cols``.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.functions.numbers import (
    METRIC_DECIMALS,
    percent_text,
    safe_divide,
    round_scaled,
)
from fundlabel.operators.ranking import rank_within_group, top_k_per_group
from fundlabel.operators.tokens import TOP_TOKENS, explode_tokens
from fundlabel.schema import TARGETS, TEXT_COLUMN

# Maps short metric names to the output columns of ``compute_quality_metrics``.
METRICS = {
    "accuracy": "accuracy",
    "precision": "weighted_precision",
    "recall": "weighted_recall",
}
SUPPORT_THRESHOLD = 10
FAILING_RECALL_THRESHOLD = 0.5


def unpivot_predictions(
    scored_df: DataFrame,
    keep_cols: Sequence[str] = (),
    targets: Sequence[str] = TARGETS,
    fields: Sequence[str] = ("actual", "predicted", "confidence"),
) -> DataFrame:
    """Return one row per scored row and target, with ``target_name`` and that target's ``fields``.

    Spark does not prune unused ``fields``, so it reads all of them. Unlabelled records have a null ``actual``.
    """
    available_cols = set(scored_df.columns)

    def build_prediction_struct(target: str) -> Column:
        field_exprs = {
            "actual": (
                F.col(target)
                if target in available_cols
                else F.lit(None).cast("string")
            ),
            "predicted": F.col(f"{target}_pred"),
            "confidence": F.col(f"{target}_confidence"),
        }
        return F.struct(
            F.lit(target).alias("target_name"),
            *(field_exprs[name].alias(name) for name in fields),
        )

    return scored_df.select(
        *keep_cols, F.inline(F.array(*map(build_prediction_struct, targets)))
    )


def is_correct() -> Column:
    """Return whether the predicted label matches the actual label; null if either is null."""
    return F.col("actual") == F.col("predicted")


def get_labelled_predictions(
    scored_df: DataFrame,
    keep_cols: Sequence[str] = (),
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Return the unpivoted predictions that have both an actual and a predicted label."""
    return unpivot_predictions(
        scored_df, keep_cols, targets, ["actual", "predicted"]
    ).filter(is_correct().isNotNull())


def compute_confusion_counts(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Return the row count ``n`` for each observed pair of ``actual`` and ``predicted`` labels."""
    grouped = get_labelled_predictions(scored_df, group_cols, targets).groupBy(
        *group_cols, "target_name", "actual", "predicted"
    )
    return grouped.agg(F.count("*").alias("n"))


def build_confusion_matrix(
    scored_df: DataFrame,
    target: str,
    codes: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one target's confusion matrix, with a ``pred_<code>`` column per code and ``pred_other`` for the rest."""
    predicted = F.col("predicted")
    code_counts = [
        F.count_if(predicted == code).alias(f"pred_{code.lower()}") for code in codes
    ]
    other_count = F.count_if(~predicted.isin(*codes)).alias("pred_other")
    return (
        get_labelled_predictions(scored_df, group_cols, [target])
        .groupBy(*group_cols, "actual")
        .agg(*code_counts, other_count)
    )


def compute_class_totals(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    targets: Sequence[str] = TARGETS,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``support``, ``n_predicted`` and ``n_correct`` for every actual or predicted ``label``.

    All metrics derive from this single aggregation, which also supports streaming input. ``weight`` optionally
    names a column with the number of records each row represents.
    """
    keep_cols = [*group_cols, weight] if weight else group_cols
    labelled_df = get_labelled_predictions(scored_df, keep_cols, targets).withColumn(
        "correct", is_correct()
    )
    unpivoted_df = labelled_df.unpivot(
        [*keep_cols, "target_name", "correct"], ["actual", "predicted"], "role", "label"
    )

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(weight) if weight else 1).otherwise(0))

    is_actual = F.col("role") == "actual"
    return unpivoted_df.groupBy(*group_cols, "target_name", "label").agg(
        weighted_count_if(is_actual).alias("support"),
        weighted_count_if(~is_actual).alias("n_predicted"),
        weighted_count_if(is_actual & F.col("correct")).alias("n_correct"),
    )


def with_class_metrics(totals_df: DataFrame) -> DataFrame:
    """Add ``class_precision``, ``class_recall`` and ``f1`` to class totals, treating 0/0 as 0."""
    return totals_df.withColumns(
        {
            "class_precision": safe_divide("n_correct", "n_predicted"),
            "class_recall": safe_divide("n_correct", "support"),
            "f1": safe_divide(
                2 * F.col("n_correct"), F.col("support") + F.col("n_predicted")
            ),
        }
    )


def summarize_totals(totals_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate class totals into ``n_rows``, ``accuracy``, ``weighted_precision`` and ``weighted_recall``.

    Support-weighted recall is the fraction of correct predictions, so it equals accuracy.
    """
    n_rows = F.sum("support")
    accuracy = F.sum("n_correct") / n_rows
    precision = (
        F.sum(safe_divide("n_correct", "n_predicted") * F.col("support")) / n_rows
    )
    return totals_df.groupBy(*group_cols, "target_name").agg(
        n_rows.alias("n_rows"),
        accuracy.alias("accuracy"),
        precision.alias("weighted_precision"),
        accuracy.alias("weighted_recall"),
    )


def compute_quality_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Compute the row count, accuracy and support-weighted precision and recall, without rounding."""
    return summarize_totals(
        compute_class_totals(scored_df, group_cols, targets), group_cols
    )


def build_metrics_log_row(metrics_df: DataFrame, model_name: str) -> DataFrame:
    """Pivot one model's ``compute_quality_metrics`` output into a metrics log row of ``<metric>_<target>`` columns.

    Values are rounded to two decimals. They are null for a target with no rows to evaluate.
    """
    return metrics_df.agg(
        F.lit(model_name).alias("model_name"), *_metrics_log_columns()
    )


def build_metrics_log_rows(scored_df: DataFrame) -> DataFrame:
    """Build one metrics log row per ``model_name`` in a scored table, as in ``build_metrics_log_row``."""
    metrics_df = compute_quality_metrics(scored_df, ["model_name"])
    all_models_df = metrics_df.unionByName(
        scored_df.select("model_name").distinct(), allowMissingColumns=True
    )
    return all_models_df.groupBy("model_name").agg(*_metrics_log_columns())


def _metrics_log_columns() -> Iterator[Column]:
    for target in reversed(TARGETS):
        for metric, column in METRICS.items():
            value = F.max(F.when(F.col("target_name") == target, F.col(column)))
            yield round_scaled(value, METRIC_DECIMALS).alias(f"{metric}_{target}")


def build_classification_report(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus three summary rows with an empty label.

    ``row_type`` is ``class``, ``macro`` (unweighted means), ``weighted`` (support-weighted means) or ``accuracy``.
    """
    metric_cols = ["class_precision", "class_recall", "f1"]
    class_metrics_df = with_class_metrics(
        compute_class_totals(scored_df, group_cols, targets)
    )

    def build_contribution(
        row_type: str, label: Column, weight: Column, source_cols: Sequence[str]
    ) -> Column:
        return F.struct(
            F.lit(row_type).alias("row_type"),
            label.alias("label"),
            weight.cast("bigint").alias("weight"),
            *(
                F.col(source_col).alias(metric_col)
                for source_col, metric_col in zip(source_cols, metric_cols)
            ),
        )

    # Every report row is a weighted mean over classes; a class row is the mean of a single class.
    contributions = F.array(
        build_contribution("class", F.col("label"), F.lit(1), metric_cols),
        build_contribution("macro", F.lit(""), F.lit(1), metric_cols),
        build_contribution("weighted", F.lit(""), F.col("support"), metric_cols),
        build_contribution(
            "accuracy", F.lit(""), F.col("support"), ["class_recall"] * len(metric_cols)
        ),
    )
    means = (
        (F.sum(F.col(metric_col) * F.col("weight")) / F.sum("weight")).alias(metric_col)
        for metric_col in metric_cols
    )
    return (
        class_metrics_df.select(
            *group_cols, "target_name", "support", F.inline(contributions)
        )
        .groupBy(*group_cols, "target_name", "row_type", "label")
        .agg(*means, F.sum("support").alias("support"))
    )


def is_failing(threshold: float = FAILING_RECALL_THRESHOLD) -> Column:
    """Return whether a class occurs as an actual or predicted label and has recall below the threshold."""
    return (F.col("class_recall") < threshold) & (
        F.col("support") + F.col("n_predicted") > 0
    )


def is_well_supported(threshold: int = SUPPORT_THRESHOLD) -> Column:
    """Return whether a class's support exceeds the threshold, so that its metrics are meaningful."""
    return F.col("support") > threshold


def select_classes(
    scored_df: DataFrame,
    condition: Column,
    group_cols: Sequence[str] = (),
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Return the classes whose metrics satisfy ``condition``, with their ``rank_no`` by descending support."""
    class_metrics_df = with_class_metrics(
        compute_class_totals(scored_df, group_cols, targets)
    ).filter(condition)
    return class_metrics_df.withColumn(
        "rank_no",
        rank_within_group([*group_cols, "target_name"], [F.desc("support"), "label"]),
    )


def compute_uplift(
    metrics_df: DataFrame,
    base_model: str,
    candidate_model: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the candidate model's relative improvement over the base model.

    ``metrics_df`` is the output of ``compute_quality_metrics`` grouped by ``model_name``. Returns one row per target
    and metric available for both models. ``uplift`` and ``uplift_text`` are null when the base value is 0.
    """
    metric_exprs = [F.col(column).alias(metric) for metric, column in METRICS.items()]
    unpivoted_df = metrics_df.unpivot(
        ["model_name", "target_name", *group_cols], metric_exprs, "metric", "value"
    )
    comparison_df = unpivoted_df.groupBy("target_name", *group_cols, "metric").agg(
        F.max(F.when(F.col("model_name") == base_model, F.col("value"))).alias(
            "base_value"
        ),
        F.max(F.when(F.col("model_name") == candidate_model, F.col("value"))).alias(
            "candidate_value"
        ),
    )
    uplift = F.try_divide(F.col("candidate_value") - F.col("base_value"), "base_value")
    matched_df = comparison_df.dropna(subset=["base_value", "candidate_value"])
    return matched_df.withColumns(
        {"uplift": uplift, "uplift_text": percent_text(uplift)}
    )


def get_top_error_tokens(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    k: int = TOP_TOKENS,
    targets: Sequence[str] = TARGETS,
    text_col: str = TEXT_COLUMN,
) -> DataFrame:
    """Return the ``k`` most frequent tokens in misclassified rows for each actual label."""
    partition_cols = [*group_cols, "target_name", "actual"]
    tokens_df = get_labelled_predictions(
        explode_tokens(scored_df, scored_df.columns, text_col),
        [*group_cols, "token"],
        targets,
    )
    counts_df = tokens_df.groupBy(*partition_cols, "token").agg(
        F.count_if(~is_correct()).alias("n_wrong"), F.count("*").alias("n_all")
    )
    top_tokens_df = top_k_per_group(
        counts_df.filter(F.col("n_wrong") > 0),
        partition_cols,
        [F.desc("n_wrong"), "token"],
        k,
    )
    return top_tokens_df.select(*partition_cols, "rank_no", "token", "n_wrong", "n_all")
