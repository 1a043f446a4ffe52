"""Model bundle that fits, saves and loads all components needed to label records."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.features.embedding import DEFAULT_METHOD, WordVectors
from fundlabel.features.featurizer import Featurizer
from fundlabel.features.indicators import Indicators
from fundlabel.models.boosting import BoostedTrees
from fundlabel.models.classifier import PROBABILITIES_COL, Classifier
from fundlabel.models.decision_tree import DecisionTree
from fundlabel.models.logistic import Logistic
from fundlabel.models.nearest_neighbours import NearestNeighbours
from fundlabel.models.progress import FitCheckpoint
from fundlabel.models.svm import KernelSvm
from fundlabel.models.training_set import TrainingSet
from fundlabel.runtime import create_local_df
from fundlabel.schema import prediction_columns
from fundlabel.storage.filesystem import Folder

MODEL_FAMILIES: dict[str, type[Classifier]] = {
    "xg_boost": BoostedTrees,
    "decision_tree": DecisionTree,
    "knn": NearestNeighbours,
    "logistic": Logistic,
    "svm": KernelSvm,
}
DEFAULT_FAMILY = "xg_boost"

# Written last as a commit marker: a folder without it does not contain a complete bundle.
MANIFEST_FILE = "bundle.json"


def get_classifier_class(family: str) -> type[Classifier]:
    """Return the classifier class for a model family. Raises ``ValueError`` if the family is unknown."""
    if family not in MODEL_FAMILIES:
        raise ValueError(
            f"Unknown model family {family!r}; choose from {', '.join(MODEL_FAMILIES)}."
        )
    return MODEL_FAMILIES[family]


def fit_classifier(training: TrainingSet, family: str, settings: dict) -> Classifier:
    classifier_cls = get_classifier_class(family)
    if not training.targets and classifier_cls is not NearestNeighbours:
        raise ValueError("No record has a label to learn from.")
    return classifier_cls.fit(training, **settings)


@dataclass(frozen=True)
class ModelBundle:
    """Label dictionaries, feature definitions and one fitted classifier per target, all from the same model family.

    ``settings`` holds the hyperparameters passed to ``fit``, and ``label_sizes`` the training row count per target
    and label. ``n_trained`` is the total number of training rows, labelled or not.
    """

    family: str
    settings: dict
    label_sizes: dict[str, dict[str, int]]
    featurizer: Featurizer
    classifier: Classifier
    n_trained: int | None = None

    @property
    def labels(self) -> dict[str, list[str]]:
        """The labels of each target, ordered by class index."""
        return {
            target: list(label_counts)
            for target, label_counts in self.label_sizes.items()
        }

    @property
    def spark(self) -> SparkSession:
        return self.featurizer.word_vectors.table.sparkSession

    def dictionary(self) -> DataFrame:
        """Return a lookup table of ``target_name``, ``label``, ``label_index`` and training row count ``n_rows``."""
        rows = (
            (target, label, index, count)
            for target, label_counts in self.label_sizes.items()
            for index, (label, count) in enumerate(label_counts.items())
        )
        return create_local_df(
            self.spark,
            rows,
            "target_name string, label string, label_index int, n_rows bigint",
        )

    @classmethod
    def fit(
        cls,
        training: TrainingSet | DataFrame,
        family: str = DEFAULT_FAMILY,
        *,
        progress: FitCheckpoint | None = None,
        **settings,
    ) -> Self:
        """Fit on a prepared training set, or on labelled records with word vectors learned from them.

        ``settings`` are forwarded to the classifier's ``fit``. Boosting can checkpoint its state, including learned
        word vectors, to ``progress``; repeating the call after a failure then resumes from the checkpoint.
        """
        classifier_cls = get_classifier_class(family)
        if progress and classifier_cls is not BoostedTrees:
            raise ValueError("Only boosting can keep its progress.")
        if isinstance(training, DataFrame):
            training = (
                _build_with_saved_vectors(training, progress)
                if progress
                else TrainingSet.build(training)
            )
        classifier = fit_classifier(
            training, family, settings | ({"progress": progress} if progress else {})
        )
        return cls(
            family,
            settings,
            training.label_sizes,
            training.featurizer,
            classifier,
            training.n_records,
        )

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``<target>_pred`` and ``<target>_confidence`` columns, replacing any existing ones.

        Confidences are rounded to three decimals and are null if the model family does not provide them. Both
        columns are null for a target with no labelled training rows.
        """
        return self.classifier.label(records, self.featurizer, self.labels)

    def class_scores(
        self, records: DataFrame, keep: Sequence[str] = ("row_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns, ``target_name`` and unrounded ``probabilities`` for each record and target.

        Array position i corresponds to ``label_index`` i in ``dictionary``. The array is null if the model family
        does not provide probabilities or the target had no labelled training rows.
        """
        n_classes = {target: len(labels) for target, labels in self.labels.items()}
        scored_df = self.classifier.weigh_classes(
            self.featurizer.prepare(records), self.featurizer, n_classes
        )

        def build_target_struct(target: str) -> Column:
            values = (
                F.col(PROBABILITIES_COL)[target]
                if n_classes[target]
                else F.lit(None).cast("array<double>")
            )
            return F.struct(
                F.lit(target).alias("target_name"), values.alias("probabilities")
            )

        return scored_df.select(
            *keep, F.inline(F.array(*map(build_target_struct, n_classes)))
        )

    def score_one(self, description: str | None, **attributes: str | None) -> dict:
        """Return the predicted labels and confidences for a single description, identical to those from ``score``."""
        values = {self.featurizer.text: description, **attributes}
        record_df = self.spark.range(1, numPartitions=1).select(
            *(F.lit(value).cast("string").alias(name) for name, value in values.items())
        )
        return (
            self.score(record_df)
            .select(*prediction_columns(self.labels))
            .first()
            .asDict()
        )

    def save(self, path: str) -> None:
        """Write the bundle to a new folder as Parquet, JSON and plain arrays."""
        word_vectors = self.featurizer.word_vectors
        word_vectors.save(f"{path}/word_vectors")
        self.classifier.save(Folder(self.spark, f"{path}/classifier"))
        manifest = {
            "family": self.family,
            "settings": self.settings,
            "label_sizes": self.label_sizes,
            "n_trained": self.n_trained,
            "text": self.featurizer.text,
            "dimensions": word_vectors.dimensions,
            "vector_method": word_vectors.method,
            "categories": self.featurizer.indicators.categories,
        }
        Folder(self.spark, path).create(MANIFEST_FILE, json.dumps(manifest).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        folder = Folder(spark, path)
        if not folder.exists(MANIFEST_FILE):
            raise FileNotFoundError(f"No complete model bundle in {path}.")
        manifest = json.loads(folder.read(MANIFEST_FILE))
        method = manifest.get("vector_method", DEFAULT_METHOD)
        vectors = WordVectors.load(
            spark, f"{path}/word_vectors", manifest["dimensions"], method
        )
        featurizer = Featurizer(
            vectors, Indicators(manifest["categories"]), manifest["text"]
        )
        classifier = get_classifier_class(manifest["family"]).load(
            Folder(spark, f"{path}/classifier")
        )
        metadata = (manifest[name] for name in ("family", "settings", "label_sizes"))
        return cls(*metadata, featurizer, classifier, manifest.get("n_trained"))


def _build_with_saved_vectors(
    records: DataFrame, progress: FitCheckpoint
) -> TrainingSet:
    vectors_df = progress.kept_table(
        "word_vectors", lambda: TrainingSet.build(records).featurizer.word_vectors.table
    )
    return TrainingSet.build(records, word_vectors=WordVectors(vectors_df))
