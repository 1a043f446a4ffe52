"""The usual chain of stages, its form as a bundle, and an evaluator to tune it by."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.features.featurizer import Featurizer
from fundlabel.features.indicators import Indicators
from fundlabel.models.bundle import DEFAULT_FAMILY, ModelBundle
from fundlabel.operators.metrics import METRICS, compute_quality_metrics
from fundlabel.schema import TARGETS, TEXT_COLUMN
from fundlabel.stages.base import Stage, param
from fundlabel.stages.classifier import LabelClassifier, LabelClassifierModel
from fundlabel.stages.features import (
    AttributeIndicators,
    AttributeIndicatorsModel,
    MeanWordVectors,
    MeanWordVectorsModel,
    WordTokenizer,
)


def build_labelling_stages(
    family: str = DEFAULT_FAMILY,
    text: str = TEXT_COLUMN,
    attributes: Sequence[str] = (),
    targets: Sequence[str] = TARGETS,
    **settings,
) -> list[Stage]:
    """The stages from a text and coded attributes to predicted labels, for a ``Pipeline``."""
    indicators = [AttributeIndicators(inputCols=list(attributes))] if attributes else []
    column = indicators[0].getOutputCol() if attributes else None
    classifier = LabelClassifier(
        indicatorsCol=column, targets=list(targets), family=family, settings=settings
    )
    return [WordTokenizer(inputCol=text), MeanWordVectors(), *indicators, classifier]


def to_model_bundle(chain: PipelineModel) -> ModelBundle:
    """A fitted chain's classifier and the stages that feed it, as a bundle for the model store and the batch jobs.

    Nothing is fitted. Other stages are left out, and features that one of those has made raise an error.
    """

    def only[T](kind: type[T], output: str | None = None) -> T:
        found = [stage for stage in chain.stages if isinstance(stage, kind)]
        found = [
            stage for stage in found if output is None or stage.getOutputCol() == output
        ]
        if len(found) != 1:
            raise ValueError(
                f"A bundle needs exactly one fitting {kind.__name__}, but the chain has {len(found)}."
            )
        return found[0]

    last = only(LabelClassifierModel)
    vectors = only(MeanWordVectorsModel, last.getFeaturesCol())
    column = last.getOrDefault("indicatorsCol")
    indicators = (
        only(AttributeIndicatorsModel, column).indicators if column else Indicators()
    )
    featurizer = Featurizer(
        vectors.word_vectors,
        indicators,
        only(WordTokenizer, vectors.getInputCol()).getInputCol(),
    )
    family = last.getOrDefault("family")
    settings = last.getOrDefault("settings")
    return ModelBundle(
        family, settings, last.label_sizes, featurizer, last.classifier, last.n_trained
    )


class LabelEvaluator(Stage, Evaluator):
    """One metric of predicted labels, averaged over the targets, for ``CrossValidator`` and its like."""

    targets = param(
        "targets",
        "the label columns, each beside its predictions",
        TypeConverters.toListString,
    )
    metricName = param(
        "metricName", f"one of {', '.join(METRICS)}", TypeConverters.toString
    )
    _DEFAULTS = {"targets": list(TARGETS), "metricName": "accuracy"}

    def _evaluate(self, scored: DataFrame) -> float:
        per_target = compute_quality_metrics(
            scored, targets=self.getOrDefault("targets")
        )
        return (
            per_target.agg(F.avg(METRICS[self.getOrDefault("metricName")])).first()[0]
            or 0.0
        )
