"""Jobs that train and save model bundles (including word vectors) and run inference with saved bundles.

Inference jobs load ``model_name`` from the store at ``model_path`` without fitting anything. If ``model_path`` is
omitted, they first train a model into a new store. ``output_path`` defaults to a new shared work directory.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.models.bundle import DEFAULT_FAMILY, ModelBundle
from fundlabel.models.store import ModelStore
from fundlabel.models.training_set import TrainingSet
from fundlabel.operators.labels import LABEL_KEY, with_top_class
from fundlabel.operators.metrics import compute_class_totals
from fundlabel.plans.orders import run_order
from fundlabel.plans.scoring import (
    export_predictions,
    log_evaluation,
    rank_stored_models,
    score_uploads,
)
from fundlabel.plans.study import WITH_ATTRIBUTES
from fundlabel.queries.stores import (
    get_or_create_metrics_log,
    get_or_create_training_table,
)
from fundlabel.runtime import run_in_parallel, new_work_dir, ensure_min_partitions
from fundlabel.schema import ATTRIBUTES, TARGETS, TEXT_COLUMN, prediction_columns
from fundlabel.sources.tables import read_table, write_and_reload_table, table_path
from fundlabel.storage.metrics_log import MetricsLog

# The cheapest model family to fit, used by jobs that work with any family.
QUICK_FAMILY = "decision_tree"


def load_or_train_bundle(
    spark: SparkSession, data_dir: str, model_path: str | None, model_name: str
) -> ModelBundle:
    """Load a bundle from the model store, first training it into a new store if ``model_path`` is None."""
    store = ModelStore(spark, model_path or new_work_dir(spark, "models"))
    if model_path is None:
        populate_model_store(
            store, read_table(spark, data_dir, "fund_records"), [model_name]
        )
    return store.load(model_name)


def populate_model_store(
    store: ModelStore, records_df: DataFrame, model_names: list[str]
) -> None:
    """Train and save one model per name, sharing word vectors. Each name is a model family or ``WITH_ATTRIBUTES``."""
    training_set = TrainingSet.build(
        records_df, attributes=ATTRIBUTES if WITH_ATTRIBUTES in model_names else ()
    )
    text_only_set = training_set.without_attributes()

    def train_and_save(name: str) -> None:
        store.save(
            name,
            (
                ModelBundle.fit(training_set)
                if name == WITH_ATTRIBUTES
                else ModelBundle.fit(text_only_set, name)
            ),
        )

    run_in_parallel(
        store.spark, (partial(train_and_save, name) for name in model_names)
    )


def train_model_bundle(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    model_path: str | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Train and save a bundle, then return the number of correctly classified training records per label.

    The bundle is saved to the store at ``model_path`` as ``model_name``, which defaults to the family name.
    """
    training_set = TrainingSet.build(read_table(spark, data_dir, "fund_records"))
    store = ModelStore(spark, model_path or new_work_dir(spark, "models"))
    store.save(model_name or family, ModelBundle.fit(training_set, family))
    bundle = store.load(model_name or family)
    class_totals_df = compute_class_totals(
        bundle.score(ensure_min_partitions(training_set.cases())), weight="weight"
    )
    vocabulary_size = F.lit(bundle.featurizer.word_vectors.vocabulary_size).cast(
        "bigint"
    )
    label_stats_df = bundle.dictionary().join(class_totals_df, LABEL_KEY)
    return label_stats_df.select(
        *LABEL_KEY,
        "label_index",
        "n_rows",
        "n_correct",
        vocabulary_size.alias("vocabulary_size"),
    )


def predict_pending_records(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str = DEFAULT_FAMILY,
    output_path: str | None = None,
) -> DataFrame:
    """Score all pending records with a saved model and export the predictions as CSV."""
    bundle = load_or_train_bundle(spark, data_dir, model_path, model_name)
    pending_df = ensure_min_partitions(read_table(spark, data_dir, "pending_records"))
    return export_predictions(
        bundle, pending_df, output_path or new_work_dir(spark, "predictions")
    )


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str = DEFAULT_FAMILY,
    output_path: str | None = None,
) -> DataFrame:
    """Evaluate a saved model on the evaluation records and return the updated metrics log at ``output_path``."""
    bundle = load_or_train_bundle(spark, data_dir, model_path, model_name)
    metrics_log = get_or_create_metrics_log(spark, data_dir, output_path)
    log_evaluation(
        bundle,
        ensure_min_partitions(read_table(spark, data_dir, "eval_records")),
        model_name,
        metrics_log,
    )
    return metrics_log.read()


def predict_with_attributes(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str = WITH_ATTRIBUTES,
) -> DataFrame:
    """Score the evaluation records with a saved model that uses both text and categorical attribute features."""
    bundle = load_or_train_bundle(spark, data_dir, model_path, model_name)
    scored_df = bundle.score(
        ensure_min_partitions(read_table(spark, data_dir, "eval_records"))
    )
    return scored_df.select("row_id", *TARGETS, *prediction_columns())


def class_probabilities(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str = DEFAULT_FAMILY,
    output_path: str | None = None,
) -> DataFrame:
    """Return class probabilities per evaluation record and target, with the actual and predicted labels.

    Writes the ``class_scores`` and ``saved_labels`` tables to ``output_path``, so other jobs can use it as a data
    directory. Model families that do not output probabilities produce nulls.
    """
    bundle = load_or_train_bundle(spark, data_dir, model_path, model_name)
    output_dir = output_path or new_work_dir(spark, "probabilities")
    dictionary_df = bundle.dictionary().drop("n_rows")
    dictionary_df.withColumnRenamed("label", "label_code").coalesce(1).write.parquet(
        table_path(output_dir, "saved_labels")
    )
    scores_df = bundle.class_scores(
        ensure_min_partitions(read_table(spark, data_dir, "eval_records")),
        ["row_id", *TARGETS],
    )
    actual_label = F.coalesce(
        *(F.when(F.col("target_name") == target, F.col(target)) for target in TARGETS)
    )
    scores_df = write_and_reload_table(
        scores_df.withColumn("actual", actual_label).drop(*TARGETS),
        table_path(output_dir, "class_scores"),
    )
    return with_top_class(scores_df, dictionary_df).select(
        *scores_df.columns, F.col("label").alias("predicted"), "confidence"
    )


def score_with_best_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str | None = None,
    output_path: str | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Rank all stored models on the evaluation records and score the pending records with the best one.

    Pass ``model_name`` to override the selection. One row per model is appended to the metrics log at ``log_path``,
    and every output row includes the full ranking.
    """
    store = ModelStore(spark, model_path or new_work_dir(spark, "models"))
    if model_path is None:
        model_names = ["logistic", DEFAULT_FAMILY, WITH_ATTRIBUTES]
        populate_model_store(
            store, read_table(spark, data_dir, "fund_records"), model_names
        )
    metrics_log = MetricsLog(spark, log_path or new_work_dir(spark, "metrics-log"))
    ranking = rank_stored_models(
        store,
        ensure_min_partitions(read_table(spark, data_dir, "eval_records")),
        metrics_log,
    )
    scored_df = predict_pending_records(
        spark, data_dir, store.root, model_name or next(iter(ranking)), output_path
    )
    return scored_df.select(
        "row_id",
        TEXT_COLUMN,
        F.lit(list(ranking)).alias("ranked_models"),
        F.lit(list(ranking.values())).cast("array<double>").alias("ranked_scores"),
        *prediction_columns(),
    )


def score_uploaded_files(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str = QUICK_FAMILY,
    output_path: str | None = None,
) -> DataFrame:
    """Score the records of all valid uploads with a saved model and write one CSV file per upload."""
    bundle = load_or_train_bundle(spark, data_dir, model_path, model_name)
    uploads_df = ensure_min_partitions(
        read_table(spark, data_dir, "source_files").filter(
            F.col("channel") == "predict"
        )
    )
    scored_df = score_uploads(
        bundle, uploads_df, output_path or new_work_dir(spark, "downloads")
    )
    return scored_df.select(
        "file_id", "record_no", TEXT_COLUMN, "sector_pred", "territory_pred"
    )


def run_orders_on_dataset_files(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    model_name: str = "logistic",
    output_path: str | None = None,
) -> DataFrame:
    """Run the ``train`` order on the dataset workbooks, then ``eval`` and ``pred`` on the dataset CSV files."""
    files_path = table_path(data_dir, "source_files")
    store_path = model_path or new_work_dir(spark, "orders")
    run = partial(run_order, spark, files_path, store_path, model_name=model_name)
    run(order="train", file_format="xlsx")
    latest_metrics = (
        run(order="eval", file_format="csv").orderBy(F.desc("line_no")).first()
    )
    predictions_df = run(order="pred", file_format="csv", output_path=output_path)
    accuracy_cols = (
        F.lit(latest_metrics[name]).cast("double").alias(name)
        for name in ("accuracy_sector", "accuracy_territory")
    )
    return predictions_df.select(
        "file_id",
        "record_no",
        TEXT_COLUMN,
        *TARGETS,
        *prediction_columns(),
        *accuracy_cols,
    )


def model_version_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save two models and a retrained version of one, then reload each version and compare it with the original."""

    def fit_initial_models() -> list[ModelBundle]:
        training_set = TrainingSet.build(read_table(spark, data_dir, "fund_records"))
        return run_in_parallel(
            spark,
            (
                partial(ModelBundle.fit, training_set, name)
                for name in ("decision_tree", "logistic")
            ),
        )

    def retrain_with_form_entries() -> ModelBundle:
        training_table = get_or_create_training_table(spark, data_dir)
        training_table.add_entries(read_table(spark, data_dir, "form_entries"))
        return ModelBundle.fit(training_table.read(), "decision_tree")

    initial_bundles, retrained_bundle = run_in_parallel(
        spark, [fit_initial_models, retrain_with_form_entries]
    )
    store = ModelStore(spark, new_work_dir(spark, "models"))
    fitted_bundles = {}
    for bundle in [*initial_bundles, retrained_bundle]:
        fitted_bundles[bundle.family, store.save(bundle.family, bundle).number] = bundle

    pending_df = read_table(spark, data_dir, "pending_records")
    comparison_dfs = (
        _compare_bundles(
            fitted_bundles[name, version.number], store.load(name, version), pending_df
        ).select(
            F.lit(name).alias("model_name"),
            F.lit(version.number).alias("version_no"),
            F.lit(version == store.history(name).current()).alias("is_current"),
            "*",
        )
        for name in store.names()
        for version in store.history(name).versions()
    )
    return reduce(DataFrame.unionByName, comparison_dfs)


def _compare_bundles(
    fitted: ModelBundle, loaded: ModelBundle, records_df: DataFrame
) -> DataFrame:
    """Return one row with the loaded bundle's label and vocabulary sizes and its mismatch count against ``fitted``."""
    prediction_struct = F.struct(*prediction_columns())
    return loaded.score(
        fitted.score(records_df).withColumn("before", prediction_struct)
    ).agg(
        F.lit(len(loaded.labels["sector"])).alias("n_sectors"),
        F.lit(len(loaded.labels["territory"])).alias("n_territories"),
        F.lit(loaded.featurizer.word_vectors.vocabulary_size)
        .cast("bigint")
        .alias("vocabulary_size"),
        F.count_if(
            F.col("sector_pred").isNotNull() & F.col("territory_pred").isNotNull()
        ).alias("n_scored"),
        F.count_if(~prediction_struct.eqNullSafe(F.col("before"))).alias("n_changed"),
    )
