"""Jobs that evaluate models from their historical predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.functions.numbers import METRIC_DECIMALS, format_decimal, round_scaled
from fundlabel.operators import confidence, metrics
from fundlabel.operators.labels import LABEL_KEY, count_labels
from fundlabel.operators.leaderboard import rank_models
from fundlabel.schema import SECTOR_CODES, TEXT_COLUMN
from fundlabel.sources.tables import read_table

_MODEL_KEYS = ["model_name"]
_MODEL_SPLIT_KEYS = ["model_name", "data_split"]
_GROUP_KEYS = ["model_name", "target_name", "data_split"]
_METRIC_COLUMNS = ["n_rows", *metrics.METRICS.values()]


def evaluate_scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per model with accuracy, precision and recall for both targets."""
    return metrics.build_metrics_log_rows(_read_scored_history(spark, data_dir))


def train_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics on the training, test and live splits to help detect overfitting."""
    metrics_df = metrics.compute_quality_metrics(
        _read_scored_history(spark, data_dir), _MODEL_SPLIT_KEYS
    )
    return metrics_df.select(
        *_GROUP_KEYS,
        *_METRIC_COLUMNS,
        format_decimal(F.col("accuracy"), 4).alias("accuracy_text")
    )


def quality_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics per reporting fund to identify funds whose descriptions it classifies poorly."""
    metrics_df = metrics.compute_quality_metrics(
        _read_scored_history(spark, data_dir), ["model_name", "entity_code"]
    )
    return metrics_df.select(
        "model_name", "target_name", "entity_code", *_METRIC_COLUMNS
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus accuracy, macro and weighted summary rows."""
    report_df = metrics.build_classification_report(
        _read_scored_history(spark, data_dir), _MODEL_SPLIT_KEYS
    )
    return report_df.select(
        *_GROUP_KEYS,
        "row_type",
        "label",
        "class_precision",
        "class_recall",
        "f1",
        "support"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix in long format, with a count for each (actual, predicted) label pair."""
    counts_df = metrics.compute_confusion_counts(
        _read_scored_history(spark, data_dir), _MODEL_SPLIT_KEYS
    )
    return counts_df.select(*_GROUP_KEYS, "actual", "predicted", "n")


def sector_confusion_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector confusion matrix in wide format, suitable for a heatmap."""
    return metrics.build_confusion_matrix(
        _read_scored_history(spark, data_dir), "sector", SECTOR_CODES, _MODEL_SPLIT_KEYS
    )


def well_supported_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision of classes with more than ten rows, ranked by descending support."""
    classes_df = metrics.select_classes(
        _read_scored_history(spark, data_dir),
        metrics.is_well_supported(),
        _MODEL_SPLIT_KEYS,
    )
    precision = round_scaled(F.col("class_precision"), METRIC_DECIMALS).alias(
        "class_precision"
    )
    return classes_df.select(*_GROUP_KEYS, "label", precision, "support", "rank_no")


def failing_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's low-recall classes with their current training record counts."""
    classes_df = metrics.select_classes(
        _read_scored_history(spark, data_dir), metrics.is_failing(), _MODEL_SPLIT_KEYS
    )
    with_counts_df = classes_df.join(
        count_labels(read_table(spark, data_dir, "fund_records")), LABEL_KEY, "left"
    )
    n_training_rows = F.coalesce("n_rows", F.lit(0)).alias("n_training_rows")
    return with_counts_df.select(
        *_GROUP_KEYS,
        "label",
        "class_precision",
        "class_recall",
        "support",
        n_training_rows,
        "rank_no"
    )


def error_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens in misclassified records for each model and actual class."""
    return metrics.get_top_error_tokens(
        _read_scored_history(spark, data_dir), _MODEL_KEYS
    )


def metric_uplift(
    spark: SparkSession,
    data_dir: str,
    base: str = "xg_boost",
    candidate: str = "xg_boost_extra",
) -> DataFrame:
    """Compute a candidate model's relative uplift over a baseline model for each metric."""
    predictions_df = _read_scored_history(spark, data_dir).filter(
        F.col("model_name").isin(base, candidate)
    )
    return metrics.compute_uplift(
        metrics.compute_quality_metrics(predictions_df, _MODEL_SPLIT_KEYS),
        base,
        candidate,
        ["data_split"],
    )


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three metrics log entries for each of accuracy, precision and recall."""
    return rank_models(read_table(spark, data_dir, "model_metrics"))


def low_confidence_predictions(
    spark: SparkSession, data_dir: str, threshold: float = confidence.REVIEW_THRESHOLD
) -> DataFrame:
    """Return predictions that need manual review because their confidence is below ``threshold``."""
    low_confidence_df = confidence.get_low_confidence_predictions(
        _read_scored_history(spark, data_dir),
        ["row_id", "model_name", TEXT_COLUMN],
        threshold,
    )
    return low_confidence_df.select(
        "row_id",
        "model_name",
        "target_name",
        TEXT_COLUMN,
        "actual",
        "predicted",
        "confidence",
    )


def accuracy_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review volume and the accuracy of accepted predictions at each confidence threshold."""
    return confidence.compute_threshold_tradeoff(
        _read_scored_history(spark, data_dir), _MODEL_KEYS
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's confidence quantiles to help choose its review threshold."""
    return confidence.estimate_confidence_quantiles(
        _read_scored_history(spark, data_dir), _MODEL_KEYS
    )


def min_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-confidence prediction per target, based on the raw class probabilities."""
    return confidence.get_least_confident(read_table(spark, data_dir, "class_scores"))


def _read_scored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_history")
