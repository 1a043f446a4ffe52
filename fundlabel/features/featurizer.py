"""Feature definitions shared by training and scoring.

``FEATURES_COL`` is a struct of ``dense``, an array of doubles, and ``active``, the sorted indices of the nonzero
one-hot indicators. It represents the dense values followed by all indicators, but the sparse encoding keeps its size
independent of the number of categories.
"""

from dataclasses import dataclass, field

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.features.embedding import (
    EMBEDDING_COL,
    KNOWN_TOKENS_COL,
    TOKENS_COL,
    WordVectors,
)
from fundlabel.features.indicators import Indicators
from fundlabel.functions.text import word_tokens
from fundlabel.functions.vectors import nonzero_positions
from fundlabel.schema import TEXT_COLUMN, require_columns

FEATURES_COL = "_features"
FEATURE_KEY_COL = "_feature_key"


@dataclass(frozen=True)
class Featurizer:
    """Builds features from the mean word vector of the text column, followed by any one-hot attribute indicators."""

    word_vectors: WordVectors
    indicators: Indicators = field(default_factory=Indicators)
    text: str = TEXT_COLUMN

    @property
    def dimensions(self) -> int:
        return self.word_vectors.dimensions

    @property
    def n_indicators(self) -> int:
        return len(self.indicators.names)

    @property
    def inputs(self) -> list[str]:
        """The columns of the prepared DataFrame that determine a row's features."""
        return [TOKENS_COL, *self.indicators.attributes]

    def prepare(self, records: DataFrame) -> DataFrame:
        """Validate that the required input columns exist and tokenize the text into ``TOKENS_COL``."""
        require_columns(records, [self.text, *self.indicators.attributes])
        return records.withColumn(TOKENS_COL, word_tokens(self.text))

    def with_features(self, prepared_df: DataFrame) -> DataFrame:
        features = _build_features_struct(
            F.col(EMBEDDING_COL), self.indicators.positions()
        )
        return (
            self.word_vectors.embed(prepared_df)
            .withColumn(FEATURES_COL, features)
            .drop(KNOWN_TOKENS_COL, EMBEDDING_COL)
        )

    def with_feature_key(self, prepared_df: DataFrame) -> DataFrame:
        """Drop out-of-vocabulary tokens and add the ``FEATURE_KEY_COL`` hash; equal keys imply equal features."""
        in_vocab_df = (
            self.word_vectors.embed(prepared_df)
            .drop(TOKENS_COL, EMBEDDING_COL)
            .withColumnRenamed(KNOWN_TOKENS_COL, TOKENS_COL)
        )
        return in_vocab_df.withColumn(FEATURE_KEY_COL, _key(self.inputs))


@dataclass(frozen=True)
class VectorFeaturizer:
    """Builds features from upstream model stages: an MLlib vector column and an optional indicator vector column."""

    vectors: str
    dimensions: int
    indicator_vectors: str | None = None
    n_indicators: int = 0

    inputs = (FEATURES_COL,)

    def prepare(self, records: DataFrame) -> DataFrame:
        require_columns(records, filter(None, [self.vectors, self.indicator_vectors]))
        active = (
            nonzero_positions(self.indicator_vectors)
            if self.indicator_vectors
            else F.array().cast("array<int>")
        )
        return records.withColumn(
            FEATURES_COL,
            _build_features_struct(vector_to_array(F.col(self.vectors)), active),
        )

    def with_features(self, prepared_df: DataFrame) -> DataFrame:
        return prepared_df

    def with_feature_key(self, prepared_df: DataFrame) -> DataFrame:
        return prepared_df.withColumn(FEATURE_KEY_COL, _key(self.inputs))


FeatureSource = Featurizer | VectorFeaturizer


def _build_features_struct(dense: Column, active: Column) -> Column:
    return F.struct(dense.alias("dense"), active.alias("active"))


def _key(input_cols: list[str]) -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct(*input_cols)), 256))
