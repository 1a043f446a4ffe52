"""Job that builds and runs the model as a Spark ML pipeline."""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, HasThreshold
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.functions.vectors import nonzero_positions
from fundlabel.runtime import new_work_dir, ensure_min_partitions
from fundlabel.schema import ATTRIBUTES, TARGETS, prediction_columns
from fundlabel.sources.tables import read_table
from fundlabel.stages.base import Stage
from fundlabel.stages.chain import to_model_bundle, build_labelling_stages


class ReviewFlag(Stage, Transformer, HasInputCols, HasOutputCol, HasThreshold):
    """Custom transformer that flags rows where any confidence is null or below the threshold."""

    _DEFAULTS = {
        "inputCols": [f"{name}_confidence" for name in TARGETS],
        "outputCol": "needs_review",
        "threshold": 0.5,
    }

    def _transform(self, scored_df: DataFrame) -> DataFrame:
        needs_review = F.exists(
            F.array(*self.getInputCols()),
            lambda x: x.isNull() | (x < self.getThreshold()),
        )
        return self._with_output(scored_df, scored_df, needs_review)


def compose_model_stages(
    spark: SparkSession,
    data_dir: str,
    family: str = "logistic",
    output_path: str | None = None,
) -> DataFrame:
    """Fit a pipeline ending in a ``ReviewFlag`` stage, save and reload it, and score the evaluation records.

    The output also includes predictions from the same fitted model converted to a ``ModelBundle``.
    """
    pipeline = Pipeline(
        stages=[*build_labelling_stages(family, attributes=ATTRIBUTES), ReviewFlag()]
    )
    pipeline_path = output_path or new_work_dir(spark, "chain")
    pipeline.fit(
        ensure_min_partitions(read_table(spark, data_dir, "fund_records"))
    ).save(pipeline_path)
    pipeline_model = PipelineModel.load(pipeline_path)

    rename_map = {f"{target}_pred": f"bundle_{target}_pred" for target in TARGETS}
    bundle_scored_df = (
        to_model_bundle(pipeline_model)
        .score(ensure_min_partitions(read_table(spark, data_dir, "eval_records")))
        .withColumnsRenamed(rename_map)
    )
    active_positions = nonzero_positions("indicators").alias("active_positions")
    output_cols = [*prediction_columns(), "needs_review", *rename_map.values()]
    return pipeline_model.transform(bundle_scored_df).select(
        "row_id", *TARGETS, "tokens", active_positions, *output_cols
    )
