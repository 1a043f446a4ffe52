"""Train token embeddings from co-occurrence counts.

The input ``sentences`` has one token array per row in ``TOKENS_COL``. The output has columns ``token`` and ``vector``.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.features.embedding import DIMENSIONS, TOKENS_COL
from fundlabel.features.lookup import VectorLookup, fits_lookup, build_vector_lookup
from fundlabel.functions.matrices import (
    from_matrix,
    sum_runs,
    to_matrix,
    normalize_rows,
)
from fundlabel.operators.joins import salted_join
from fundlabel.runtime import materialize, ensure_min_partitions

WINDOW = 5
# Regularizes whitening so that components with near-zero variance are not amplified.
_MIN_RELATIVE_SPREAD = 1e-4


def train_cooccurrence_vectors(
    sentences: DataFrame,
    dimensions: int = DIMENSIONS,
    window: int = WINDOW,
    seed: int = 42,
    broadcast_values: int | None = None,
) -> DataFrame:
    """Train unit-length token vectors from co-occurrence counts, for a vocabulary of any size.

    Implements Hellinger PCA (Lebret and Collobert, 2014) by subspace iteration. The text is scanned once to count
    co-occurrences. Each token is initialized with a random vector, and two iterations replace it with the sum of its
    neighbours' vectors, weighted by the square root of the counts. A token counts as its own neighbour, so one that
    only ever occurs alone still gets a distinct vector.

    Sentences are weighted by the ``weight`` column, so duplicates can be pre-aggregated. Neighbour vectors come from
    a lookup within each task, or from a join if they exceed ``broadcast_values``, as in ``WordVectors``.
    """
    pairs = materialize(
        _count_cooccurrences(
            ensure_min_partitions(sentences), window
        ).sortWithinPartitions("token")
    )
    n_tokens = pairs.filter(F.col("token") == F.col("neighbour")).count()

    # Initial vectors are derived from the bits of the token hash, so the first iteration needs no join.
    hashes = (
        F.xxhash64(F.lit(seed), F.lit(i), "neighbour")
        for i in range(math.ceil(dimensions / 64))
    )
    hashed = pairs.withColumn("bits", F.array(*hashes))
    first_pass = _sum_by_token(
        hashed,
        "bits",
        lambda bits: _hashes_to_sign_vectors(to_matrix(bits), dimensions),
    )

    with ExitStack() as stack:
        if fits_lookup(sentences.sparkSession, n_tokens * dimensions, broadcast_values):
            lookup_fn = partial(
                _lookup_unit_vectors,
                shared=build_vector_lookup(first_pass, until=stack),
            )
            second_pass = _sum_by_token(
                pairs.dropna(subset="neighbour"), "neighbour", lookup_fn
            )
        else:
            joined = salted_join(
                pairs, first_pass.withColumnRenamed("token", "neighbour"), ["neighbour"]
            )
            sorted_pairs = joined.sortWithinPartitions("token")
            second_pass = _sum_by_token(
                sorted_pairs,
                "vector",
                lambda vectors: normalize_rows(to_matrix(vectors)),
            )
        second_pass = materialize(second_pass)
    return _pca_whiten(second_pass, dimensions)


def _count_cooccurrences(sentences: DataFrame, window: int) -> DataFrame:
    """Return each (``token``, ``neighbour``) pair within the window, with the square root of its count as ``weight``."""
    position = F.col("position")
    n_preceding = F.least(position, F.lit(window))
    neighbour = F.explode(
        F.slice(TOKENS_COL, position - n_preceding + 1, n_preceding + window + 1)
    )
    return (
        sentences.select(
            TOKENS_COL, "weight", F.posexplode(TOKENS_COL).alias("position", "token")
        )
        .select("token", neighbour.alias("neighbour"), "weight")
        .groupBy("token", "neighbour")
        .agg(F.sqrt(F.sum("weight")).cast("float").alias("weight"))
    )


def _hashes_to_sign_vectors(hashes: np.ndarray, dimensions: int) -> np.ndarray:
    return (
        np.unpackbits(hashes.view(np.uint8), axis=1, count=dimensions) * np.float32(2)
        - 1
    )


def _lookup_unit_vectors(tokens: pa.Array, shared: VectorLookup) -> np.ndarray:
    known_tokens, matrix = shared.among(tokens)
    return normalize_rows(matrix)[pc.index_in(tokens, known_tokens).to_numpy()]


def _sum_by_token(
    terms: DataFrame, column: str, to_vectors: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Sum ``weight * to_vectors(column)`` per token. Partitions must be sorted by token.

    Aggregates map-side before the shuffle, so even the most frequent token shuffles only one row per partition.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_sorted_batches(
            batches, lambda b: to_vectors(b[column]) * b["weight"].to_numpy()[:, None]
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_sorted_batches(batches, lambda b: to_matrix(b["vector"]))

    schema = "token string, vector array<float>"
    partial_sums = terms.select("token", "weight", column).mapInArrow(
        compute_partial_sums, schema
    )
    return (
        partial_sums.repartition("token")
        .sortWithinPartitions("token")
        .mapInArrow(merge_partial_sums, schema)
    )


def _sum_sorted_batches(
    batches: Iterator[pa.RecordBatch],
    to_vectors: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield one sum per run of equal tokens. A batch's last run is buffered, as the next batch may continue it."""
    pending = None
    for batch in filter(len, batches):
        tokens = batch["token"]
        vectors = to_vectors(batch)
        if pending is not None:
            tokens = pa.concat_arrays([pending["token"], tokens])
            vectors = np.vstack([to_matrix(pending["vector"]), vectors])
        runs = pc.run_end_encode(tokens)
        lengths = np.diff(runs.run_ends.to_numpy(), prepend=0)
        sums = pa.record_batch(
            {"token": runs.values, "vector": from_matrix(sum_runs(vectors, lengths))}
        )
        yield sums[:-1]
        pending = sums[-1:]
    if pending is not None:
        yield pending


def _pca_whiten(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Project vectors onto their principal components and equalize the variance, so tree models can split on them.

    MLlib's PCA is avoided because its pure-Java solver fails when two fits first use it concurrently.
    """

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimensions, dimensions))
        for batch in filter(len, batches):
            matrix = normalize_rows(to_matrix(batch["vector"]))
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    cells = vectors.select("vector").mapInArrow(
        compute_gram_matrix, "cell bigint, product double"
    )
    totals = cells.groupBy("cell").agg(F.sum("product").alias("total")).toArrow()
    moments = np.bincount(totals["cell"], totals["total"], dimensions**2).reshape(
        dimensions, dimensions
    )
    eigenvalues, eigenvectors = np.linalg.eigh(moments / max(moments.trace(), 1))
    # Eigenvector signs are arbitrary; normalize them so that fits are reproducible.
    eigenvectors *= np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(dimensions)]
    )
    whitening_matrix = (eigenvectors / np.sqrt(eigenvalues + _MIN_RELATIVE_SPREAD))[
        :, ::-1
    ]

    @F.arrow_udf("array<float>")
    def whiten(vector: pa.Array) -> pa.Array:
        return from_matrix(
            normalize_rows(to_matrix(vector) @ whitening_matrix).astype(np.float32)
        )

    return vectors.withColumn("vector", whiten("vector"))
