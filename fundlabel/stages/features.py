"""Feature stages that embed text as mean word vectors and one-hot encode categorical columns."""

import json
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasSeed
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.features.embedding import (
    DEFAULT_METHOD,
    DIMENSIONS,
    EMBEDDING_COL,
    TOKENS_COL,
    WordVectors,
)
from fundlabel.features.indicators import MAX_CATEGORIES, Indicators
from fundlabel.features.learning import EMBEDDING_METHODS, learn_word_vectors
from fundlabel.features.word_vectors import WINDOW
from fundlabel.functions.text import word_tokens
from fundlabel.functions.vectors import indicator_vector
from fundlabel.runtime import materialize
from fundlabel.schema import ATTRIBUTES, TEXT_COLUMN, require_columns
from fundlabel.stages.base import FittedStage, Stage, param
from fundlabel.storage.filesystem import Folder


class ColumnLineage(NamedTuple):
    """The stage that produced a vector column. Each vector depends only on the ``inputs`` columns of its own row."""

    stage: Transformer
    inputs: list[str]


_lineage_registry: WeakKeyDictionary[DataFrame, dict[str, ColumnLineage]] = (
    WeakKeyDictionary()
)


def get_column_lineage(records: DataFrame) -> dict[str, ColumnLineage]:
    """Return lineage by column for the direct output of these stages. Any other transformation invalidates it."""
    return _lineage_registry.get(records, {})


class WordTokenizer(Stage, Transformer, HasInputCol, HasOutputCol):
    """Split text into ordered lowercase word tokens, dropping rates and dates. Null text yields no tokens."""

    _DEFAULTS = {"inputCol": TEXT_COLUMN, "outputCol": "tokens"}

    def _transform(self, records: DataFrame) -> DataFrame:
        require_columns(records, [self.getInputCol()])
        return self._with_output(records, records, word_tokens(self.getInputCol()))


class _WordVectorParams(HasInputCol, HasOutputCol, HasSeed):
    method = param(
        "method",
        f"how vectors are learned: {' or '.join(EMBEDDING_METHODS)}",
        TypeConverters.toString,
    )
    dimensions = param("dimensions", "the length of a vector", TypeConverters.toInt)
    window = param(
        "window",
        "how many tokens on each side are a token's context",
        TypeConverters.toInt,
    )

    def _tokenized(self, records: DataFrame) -> DataFrame:
        require_columns(records, [self.getInputCol()])
        return records.withColumn(
            TOKENS_COL, F.coalesce(F.array_compact(self.getInputCol()), F.array())
        )


class MeanWordVectors(Stage, Estimator, _WordVectorParams):
    """Learn a vector per token. The model averages each row's in-vocabulary vectors, or outputs zeros if it has none."""

    _DEFAULTS = {
        "inputCol": "tokens",
        "outputCol": "embedding",
        "method": DEFAULT_METHOD,
        "dimensions": DIMENSIONS,
        "window": WINDOW,
        "seed": 42,
    }

    def _fit(self, records: DataFrame) -> "MeanWordVectorsModel":
        sentences = (
            self._tokenized(records)
            .groupBy(TOKENS_COL)
            .agg(F.count("*").alias("weight"))
        )
        settings = {
            name: self.getOrDefault(name)
            for name in ("method", "dimensions", "window", "seed")
        }
        model = self._copyValues(MeanWordVectorsModel())
        model.word_vectors = learn_word_vectors(materialize(sentences), **settings)
        return model


class MeanWordVectorsModel(FittedStage, _WordVectorParams):
    """Model fitted by ``MeanWordVectors``. Vectors are kept in a DataFrame, so vocabulary size is not limited."""

    word_vectors: WordVectors

    def _transform(self, records: DataFrame) -> DataFrame:
        embedded_df = self.word_vectors.embed(self._tokenized(records))
        result = self._with_output(
            records, embedded_df, array_to_vector(F.col(EMBEDDING_COL))
        )
        result = _with_vector_size(
            result, self.getOutputCol(), self.word_vectors.dimensions
        )
        return _with_lineage(
            result, records, ColumnLineage(self.copy(), [self.getInputCol()])
        )

    def _save_state(self, folder: Folder) -> None:
        self.word_vectors.save(folder.path)

    def _load_state(self, folder: Folder) -> None:
        dimensions = self.getOrDefault("dimensions")
        method = self.getOrDefault("method")
        self.word_vectors = WordVectors.load(
            folder.spark, folder.path, dimensions, method
        )


class _IndicatorParams(HasInputCols, HasOutputCol):
    maxCategories = param(
        "maxCategories",
        "more distinct values in all columns raise an error",
        TypeConverters.toInt,
    )


class AttributeIndicators(Stage, Estimator, _IndicatorParams):
    """One-hot encode categorical columns into a single sparse vector. Null and unseen values encode as zeros."""

    _DEFAULTS = {
        "inputCols": list(ATTRIBUTES),
        "outputCol": "indicators",
        "maxCategories": MAX_CATEGORIES,
    }

    def _fit(self, records: DataFrame) -> "AttributeIndicatorsModel":
        require_columns(records, self.getInputCols())
        model = self._copyValues(AttributeIndicatorsModel())
        model.indicators = Indicators.fit(
            records, self.getInputCols(), self.getOrDefault("maxCategories")
        )
        return model


class AttributeIndicatorsModel(FittedStage, _IndicatorParams):
    """Model fitted by ``AttributeIndicators``. ``indicators.names`` holds the feature name for each vector index."""

    indicators: Indicators

    def _transform(self, records: DataFrame) -> DataFrame:
        require_columns(records, self.indicators.attributes)
        size = len(self.indicators.names)
        result = self._with_output(
            records, records, indicator_vector(self.indicators.positions(), size)
        )
        result = _with_vector_size(result, self.getOutputCol(), size)
        return _with_lineage(
            result, records, ColumnLineage(self.copy(), self.indicators.attributes)
        )

    def _save_state(self, folder: Folder) -> None:
        folder.create(
            "categories.json", json.dumps(self.indicators.categories).encode()
        )

    def _load_state(self, folder: Folder) -> None:
        self.indicators = Indicators(json.loads(folder.read("categories.json")))


def _with_lineage(
    output_df: DataFrame, input_df: DataFrame, lineage: ColumnLineage
) -> DataFrame:
    _lineage_registry[output_df] = get_column_lineage(input_df) | {
        lineage.stage.getOutputCol(): lineage
    }
    return output_df


def _with_vector_size(table: DataFrame, vector_col: str, size: int) -> DataFrame:
    """Store the vector size in the column metadata, so downstream stages need not evaluate a row to infer it."""
    return table.withMetadata(vector_col, {"ml_attr": {"num_attrs": size}})
