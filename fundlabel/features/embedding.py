"""Embed token lists by mean-pooling their word vectors."""

from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.features import lookup
from fundlabel.functions.matrices import from_matrix, list_parent_indices, sum_runs
from fundlabel.operators.joins import salted_join
from fundlabel.runtime import materialize

DIMENSIONS = 100
DEFAULT_METHOD = "cooccurrence"
BROADCAST_VALUES = lookup.BROADCAST_VALUES

TOKENS_COL = "_tokens"
KNOWN_TOKENS_COL = "_known_tokens"
EMBEDDING_COL = "_embedding"

_OCCURRENCES_PER_STEP = 2**12


def bag_of_words_key() -> Column:
    """Return an order-independent hash of ``TOKENS_COL``."""
    return F.unhex(F.sha2(F.array_join(F.sort_array(TOKENS_COL), " "), 256))


class WordVectors:
    """A table of ``token`` and ``vector`` used to embed token lists.

    The table size determines the strategy. A table with up to ``broadcast_values`` values (by default, the limit
    set in ``lookup``) is shared with all tasks, which avoids a shuffle. A larger table is joined to the distinct
    token lists instead, with skewed tokens and lists salted. Either way, the input is scanned once. ``method`` is
    the algorithm to use when retraining the vectors.
    """

    def __init__(
        self,
        table: DataFrame,
        dimensions: int = DIMENSIONS,
        broadcast_values: int | None = None,
        method: str = DEFAULT_METHOD,
    ):
        self.table = table.select("token", "vector")
        self.dimensions, self.method = dimensions, method
        self._broadcast_values = broadcast_values

    def save(self, path: str) -> None:
        self.table.withColumn(
            "vector", F.col("vector").cast("array<float>")
        ).write.parquet(path)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        dimensions: int,
        method: str = DEFAULT_METHOD,
    ) -> Self:
        return cls(
            spark.read.schema("token string, vector array<float>").parquet(path),
            dimensions,
            method=method,
        )

    @cached_property
    def vocabulary_size(self) -> int:
        return self.table.count()

    def embed(self, tokenized_df: DataFrame) -> DataFrame:
        """Add ``KNOWN_TOKENS_COL`` (the sorted in-vocabulary occurrences in ``TOKENS_COL``) and ``EMBEDDING_COL``.

        The embedding is the double-precision mean of their vectors, or zeros if there are none. Out-of-vocabulary
        tokens are ignored, whereas MLlib's ``Word2VecModel`` includes them in the denominator.
        """
        if lookup.fits_lookup(
            self.table.sparkSession,
            self.vocabulary_size * self.dimensions,
            self._broadcast_values,
        ):
            return self._embed_by_lookup(tokenized_df)
        return self._embed_by_join(tokenized_df)

    @cached_property
    def _shared(self) -> lookup.VectorLookup:
        return lookup.build_vector_lookup(self.table)

    def _embed_by_lookup(self, tokenized_df: DataFrame) -> DataFrame:
        vector_lookup = self._shared
        dimensions = self.dimensions

        @F.arrow_udf("array<string>")
        def known_tokens(tokens: pa.Array) -> pa.Array:
            vocabulary, _ = vector_lookup.among(pc.list_flatten(tokens))
            row_ids, token_ids = _find_known_occurrences(tokens, vocabulary)
            offsets = np.searchsorted(row_ids, np.arange(len(tokens) + 1)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(offsets, vocabulary.take(token_ids))

        @F.arrow_udf("array<double>")
        def mean_vector(tokens: pa.Array) -> pa.Array:
            vocabulary, matrix = vector_lookup.among(pc.list_flatten(tokens))
            return from_matrix(
                _mean_vectors(
                    tokens, vocabulary, matrix.reshape(len(vocabulary), dimensions)
                )
            )

        return tokenized_df.withColumns(
            {
                KNOWN_TOKENS_COL: known_tokens(TOKENS_COL),
                EMBEDDING_COL: mean_vector(TOKENS_COL),
            }
        )

    def _embed_by_join(self, tokenized_df: DataFrame) -> DataFrame:
        keyed_df = materialize(tokenized_df.withColumn("_bag", bag_of_words_key()))
        bags = materialize(
            keyed_df.groupBy("_bag", F.sort_array(TOKENS_COL).alias(TOKENS_COL)).count()
        )
        occurrences = salted_join(
            bags.select("_bag", F.explode(TOKENS_COL).alias("token")),
            self.table,
            ["token"],
        )
        bag_embeddings = occurrences.groupBy("_bag").agg(
            F.sort_array(F.collect_list("token")).alias(KNOWN_TOKENS_COL),
            vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias(
                EMBEDDING_COL
            ),
        )
        defaults = {
            KNOWN_TOKENS_COL: F.coalesce(KNOWN_TOKENS_COL, F.array()),
            EMBEDDING_COL: F.coalesce(
                EMBEDDING_COL, F.array_repeat(F.lit(0.0), self.dimensions)
            ),
        }
        embedded_df = salted_join(
            keyed_df, bag_embeddings, ["_bag"], "left", counts=bags
        ).withColumns(defaults)
        return embedded_df.select(
            *(f"`{name}`" for name in tokenized_df.columns), *defaults
        )


def _find_known_occurrences(
    tokens: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and token id of each in-vocabulary token, sorted so sums do not depend on token order."""
    token_ids = (
        pc.index_in(pc.list_flatten(tokens), vocabulary).fill_null(-1).to_numpy()
    )
    row_ids = list_parent_indices(tokens)
    is_known = token_ids >= 0
    return np.divmod(
        np.sort(row_ids[is_known] * len(vocabulary) + token_ids[is_known]),
        len(vocabulary),
    )


def _mean_vectors(
    tokens: pa.Array, vocabulary: pa.Array, matrix: np.ndarray
) -> np.ndarray:
    row_ids, token_ids = _find_known_occurrences(tokens, vocabulary)
    sums = np.zeros((len(tokens), matrix.shape[1]))
    # Process tokens in chunks to bound memory usage when many descriptions are very long.
    for start in range(0, len(row_ids), _OCCURRENCES_PER_STEP):
        chunk = slice(start, start + _OCCURRENCES_PER_STEP)
        unique_row_ids, lengths = np.unique(row_ids[chunk], return_counts=True)
        sums[unique_row_ids] += sum_runs(matrix[token_ids[chunk]], lengths, np.float64)
    sums /= np.bincount(row_ids, minlength=len(tokens)).clip(min=1)[:, None]
    return sums
