"""Distributed continuous bag-of-words (CBOW) training with negative sampling (Mikolov et al., 2013).

Both embedding layers are stored in one DataFrame with a row per token, which is never collected into a single
process. The corpus is partitioned into *blocks* of bounded size. In each step, a block is joined to the embeddings
of its tokens and of a negative sampling pool, and one task trains them on the block's text. The results are then
averaged per token, weighted by update count, so a rare token that occurs in only one block retains its full update.
Every step ends with a reliable checkpoint.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.features.context_steps import EmbeddingLayer, train_block
from fundlabel.features.embedding import DIMENSIONS, TOKENS_COL
from fundlabel.features.word_vectors import WINDOW
from fundlabel.functions.matrices import from_matrix, list_parent_indices, to_matrix
from fundlabel.runtime import materialize

NOISE_POWER = 0.75
MIN_BLOCK_TOKENS = 25_000
MAX_BLOCK_TOKENS = 250_000

_NOISE_POOL_SIZE = 8_192
_BLOCKS_PER_STEP = 64
_MAX_STEPS_PER_PASS = 16
_INIT_SCALE = 0.1
# Weight of a token's previous embedding in the average. It only matters when no block has updated the token.
_UNTRAINED_WEIGHT = 1e-9
_UPDATE_COUNT_COLUMNS = {"vector": "uses", "output_vector": "output_uses"}
_LAYERS_SCHEMA = (
    "token string, n bigint, vector array<float>, output_vector array<float>"
)
_TRAINED_SCHEMA = "token string, n bigint, vector array<float>, uses double, output_vector array<float>, output_uses double"


@dataclass(frozen=True)
class CbowSettings:
    dimensions: int = DIMENSIONS
    window: int = WINDOW
    min_count: int = 1
    """Minimum token frequency. Rarer tokens get no vector and are removed from the text."""
    passes: int = 5
    negatives: int = 5
    rate: float = 0.2
    """Initial learning rate, which decays linearly to zero."""
    seed: int = 42
    block_tokens: int | None = None
    steps_per_pass: int | None = None
    """By default, this and ``block_tokens`` are derived from the corpus size and cluster parallelism."""

    def __post_init__(self) -> None:
        if any(
            value is not None and value <= 0
            for name, value in vars(self).items()
            if name != "seed"
        ):
            raise ValueError(
                "All settings of the context predictor but the seed must be positive."
            )


def train_cbow_vectors(
    sentences: DataFrame, settings: CbowSettings = CbowSettings()
) -> DataFrame:
    """Train on ``TOKENS_COL`` rows, each counted ``weight`` times, and return (token, n, vector, output_vector).

    A token's score in a context is the dot product of its ``output_vector`` and the mean ``vector`` of the tokens in
    the window. Training raises the score of observed tokens and lowers that of negatives sampled in proportion to
    n ** 0.75. A token that never has a context keeps its random initialization.
    """
    occurrences = sentences.select(F.explode(TOKENS_COL).alias("token"), "weight")
    token_counts = (
        occurrences.groupBy("token")
        .agg(F.sum("weight").alias("n"))
        .filter(F.col("n") >= settings.min_count)
    )
    table = materialize(token_counts.withColumns(_init_layers(settings)))
    n_tokens, total_noise = table.agg(
        F.sum("n"), F.sum(F.pow("n", NOISE_POWER))
    ).first()
    if not n_tokens:
        return table

    tokens_per_core = math.ceil(
        n_tokens / sentences.sparkSession.sparkContext.defaultParallelism
    )
    n_blocks = math.ceil(
        n_tokens
        / (
            settings.block_tokens
            or min(max(tokens_per_core, MIN_BLOCK_TOKENS), MAX_BLOCK_TOKENS)
        )
    )
    waves = settings.steps_per_pass or min(
        math.ceil(n_blocks / _BLOCKS_PER_STEP), _MAX_STEPS_PER_PASS
    )
    width = math.ceil(n_blocks / waves)
    n_steps = settings.passes * waves
    corpus_df = materialize(_assign_blocks(sentences, waves, width, settings.seed))
    block_vocab_df = materialize(
        corpus_df.select(
            "wave", "block", F.explode(TOKENS_COL).alias("token")
        ).distinct()
    )
    for step in range(n_steps):
        in_wave = F.col("wave") == step % waves
        block_rows = (
            block_vocab_df.filter(in_wave)
            .drop("wave")
            .join(table, "token")
            .withColumn("noise", F.lit(0.0))
        )
        rows = block_rows.unionByName(
            _build_noise_pools(table, total_noise, width, settings.seed + step)
        )
        table = materialize(
            _merge_block_updates(
                table,
                _train_step(
                    corpus_df.filter(in_wave), rows, width, step, n_steps, settings
                ),
            )
        )
    return table


def _hash_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / 2.0**53


def _init_layers(settings: CbowSettings) -> dict[str, Column]:
    indices = F.sequence(F.lit(1), F.lit(settings.dimensions))
    vector = F.transform(
        indices,
        lambda i: (2 * _hash_uniform(F.lit(settings.seed), "token", i) - 1)
        * _INIT_SCALE,
    )
    zeros = F.array_repeat(F.lit(0.0), settings.dimensions)
    return {
        "vector": vector.cast("array<float>"),
        "output_vector": zeros.cast("array<float>"),
    }


def _assign_blocks(
    sentences: DataFrame, waves: int, width: int, seed: int
) -> DataFrame:
    """Assign each multi-token sentence a ``wave`` and ``block``, spreading its repeats evenly across all blocks."""
    n_blocks = waves * width
    split_index = F.explode(
        F.sequence(F.lit(0), F.least("weight", F.lit(n_blocks)) - 1)
    ).alias("share")
    bucket = (
        F.pmod(F.xxhash64(F.lit(seed), TOKENS_COL), n_blocks) + F.col("share")
    ) % n_blocks
    weight = F.expr(f"weight DIV {n_blocks} + int(share < weight % {n_blocks})")
    split_df = sentences.filter(F.size(TOKENS_COL) > 1).select(
        TOKENS_COL, "weight", split_index
    )
    return split_df.select(
        F.floor(bucket / width), bucket % width, TOKENS_COL, weight
    ).toDF("wave", "block", TOKENS_COL, "weight")


def _build_noise_pools(
    table: DataFrame, total_noise: float, n_blocks: int, seed: int
) -> DataFrame:
    """Build each block's negative sampling pool. A token's expected ``noise`` weight is proportional to n ** 0.75.

    Frequent tokens appear in every pool. The rest are randomly assigned to a few blocks, so the full vocabulary
    never has to be collected.
    """
    expected_count = F.pow("n", NOISE_POWER) * (_NOISE_POOL_SIZE / total_noise)
    n_pools = F.least(
        F.floor(expected_count * n_blocks + _hash_uniform("token", F.lit(seed))),
        F.lit(n_blocks),
    )
    first_block = F.pmod(F.xxhash64(F.lit(seed), "token"), n_blocks)
    pools_df = table.filter(n_pools > 0).withColumn(
        "block", F.explode(F.sequence(first_block, first_block + n_pools - 1))
    )
    return pools_df.withColumns(
        {
            "block": F.col("block") % n_blocks,
            "noise": F.greatest(expected_count, F.lit(1.0)),
        }
    )


def _train_step(
    corpus_df: DataFrame,
    rows: DataFrame,
    n_blocks: int,
    step: int,
    n_steps: int,
    settings: CbowSettings,
) -> DataFrame:
    learning_rates = tuple(
        settings.rate * (1 - steps_done / n_steps) for steps_done in (step, step + 1)
    )

    def train_group(sentences: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("token")
        vocab_ids = (
            rows["token"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        noise, rows = np.bincount(vocab_ids, rows["noise"]), rows.take(
            np.unique(vocab_ids, return_index=True)[1]
        )
        layers = [
            EmbeddingLayer(to_matrix(rows[name]).copy(), np.zeros(len(rows)))
            for name in _UPDATE_COUNT_COLUMNS
        ]
        if len(sentences) and len(rows):
            rng = np.random.default_rng(
                [settings.seed, step, sentences["block"][0].as_py()]
            )
            token_ids, sentence_ids = _encode_sentences(
                sentences, rows["token"].combine_chunks()
            )
            train_block(
                *layers,
                token_ids,
                sentence_ids,
                noise,
                settings.window,
                settings.negatives,
                learning_rates,
                rng,
            )
        columns = {"token": rows["token"], "n": rows["n"]}
        for (vector_col, count_col), layer in zip(
            _UPDATE_COUNT_COLUMNS.items(), layers
        ):
            columns |= {vector_col: from_matrix(layer.vectors), count_col: layer.uses}
        return pa.table(columns).filter(sum(layer.uses for layer in layers) > 0)

    # Re-alias the columns to avoid self-join ambiguity. An explicit partition count prevents partition coalescing.
    left, right = (
        df.toDF(*df.columns).repartition(2 * n_blocks, "block")
        for df in (corpus_df, rows)
    )
    return (
        left.groupBy("block")
        .cogroup(right.groupBy("block"))
        .applyInArrow(train_group, _TRAINED_SCHEMA)
    )


def _encode_sentences(
    sentences: pa.Table, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token id and sentence id of each in-vocabulary token, treating repeats as separate sentences."""
    order = pc.sort_indices(
        pc.binary_join(sentences[TOKENS_COL].cast(pa.list_(pa.string())), " ")
    ).to_numpy()
    repeated = (
        sentences[TOKENS_COL]
        .combine_chunks()
        .take(order.repeat(sentences["weight"].to_numpy()[order]))
    )
    token_ids = pc.index_in(repeated.flatten(), vocabulary).fill_null(-1).to_numpy()
    return token_ids[token_ids >= 0], list_parent_indices(repeated)[token_ids >= 0]


def _merge_block_updates(table: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Average the updates per token. Each block emits at most one row per token, so no map-side combine is needed."""
    rows = updates_df.unionByName(
        table.withColumns(
            dict.fromkeys(_UPDATE_COUNT_COLUMNS.values(), F.lit(_UNTRAINED_WEIGHT))
        )
    )
    sorted_df = rows.repartition("token").sortWithinPartitions(
        "token", F.col("uses") == _UNTRAINED_WEIGHT
    )
    return sorted_df.mapInArrow(_average_sorted_batches, _LAYERS_SCHEMA)


def _average_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average each run of equal tokens into one row, buffering the last run in case the next batch continues it."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        if n_complete := len(rows) - int(_run_lengths(rows)[-1]):
            yield _average_runs(rows[:n_complete])
        pending = [rows[n_complete:]]
    yield from map(_average_runs, pending)


def _average_runs(rows: pa.RecordBatch) -> pa.RecordBatch:
    lengths = _run_lengths(rows)
    averaged = rows.select(["token", "n"]).take(lengths.cumsum() - 1)
    for vector_col, count_col in _UPDATE_COUNT_COLUMNS.items():
        means = _weighted_run_means(
            to_matrix(rows[vector_col]), rows[count_col].to_numpy(), lengths
        )
        averaged = averaged.append_column(
            vector_col, from_matrix(means.astype(np.float32))
        )
    return averaged


def _weighted_run_means(
    matrix: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute each run's weighted mean incrementally, avoiding the rounding error tiny weights add to a ratio of sums."""
    starts = lengths.cumsum() - lengths
    means = np.zeros((len(lengths), matrix.shape[1]))
    total_weights = np.zeros((len(lengths), 1))
    for offset in range(lengths.max()):
        runs = np.flatnonzero(lengths > offset)
        runs = runs[weights[starts[runs] + offset] > 0]
        rows = starts[runs] + offset
        total_weights[runs] += weights[rows, None]
        means[runs] += (
            (matrix[rows] - means[runs]) * weights[rows, None] / total_weights[runs]
        )
    return means


def _run_lengths(rows: pa.RecordBatch) -> np.ndarray:
    return np.diff(pc.run_end_encode(rows["token"]).run_ends.to_numpy(), prepend=0)
