"""A word-level language model: the probabilistic suffix tree of Ron, Singer and Tishby (1996).

Text is split on ASCII whitespace, with A to Z lowercased, and one end token is appended. Tokens are identified by
64-bit hashes. The root gives a token with count c the probability (c + 0.5) / (N + 0.5 (V + 1)). Every other node
extends its parent's context by one earlier token and smooths its own counts towards the parent's distribution:

    P(token | context) = (discounted count + strength * P(token | parent)) / (sum of discounted counts + strength)

The tree is built level by level, rescanning the corpus for each. Every context seen more than ``min_count`` times is
a candidate regardless of corpus size; a rarer one could have no gain. A candidate is retained if its distribution
diverges from its parent's, using a leave-one-out estimate so that sparse counts cannot cause a spurious divergence.
The same estimate selects its smoothing strength.

The tree grows with the corpus, so it is stored as a table keyed by the hashes of phrases (token n-grams within one
text). A phrase's context is the phrase without its last token, and its suffix is the phrase without its first. Each
step is written to Parquet and cleans up its shuffle files, so only one shuffle is on disk at a time. Only the entries
are kept after fitting.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.llm.arrays import row_sums, run_offsets
from fundlabel.llm.bit_filters import build_bloom_filter, might_contain
from fundlabel.llm.mapping import sanitize_text, chunk_slices
from fundlabel.llm.parcels import pack_buckets, unpack_column
from fundlabel.llm.scratch import short_lived_shuffles, short_lived_tables
from fundlabel.llm.texts import WHITESPACE_TABLE, Words
from fundlabel.operators.joins import salted_join
from fundlabel.runtime import new_work_dir
from fundlabel.sources.tables import write_and_reload_table

END_TOKEN = 1
SMOOTHING_STRENGTHS = [4.0**power for power in range(-3, 4)]
"""Candidate smoothing strengths, as multiples of a context's count."""
MAX_PASSES = 2
"""Maximum number of passes for the largest shuffles. Each extra pass rescans the texts but lowers peak disk usage."""
_MIN_WAVE_TOKENS = 10_000_000
_TOKENS_PER_BUCKET = 2_000_000
_MAX_BUFFERED_COUNTS = 1_500_000


@dataclass(frozen=True)
class TreeSettings:
    max_depth: int = 3
    min_count: int = 4
    discount: float = 1.0
    """Tokens seen under ``min_count`` times after a context back off to the parent; other counts are reduced by this."""
    min_divergence: float = 0.02
    min_gain: float = 4.0
    """To be retained, a context must beat its parent by ``min_divergence`` nats per token and ``min_gain`` in total."""
    max_waves: int = MAX_PASSES


def get_num_passes(n_tokens: int, max_passes: int) -> int:
    return min(n_tokens // _MIN_WAVE_TOKENS + 1, max_passes)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the tokens of all texts, and each text's offset into it."""
    words = Words.split(texts, WHITESPACE_TABLE)
    return np.insert(
        words.hashes().view(np.int64), words.offsets[1:], END_TOKEN
    ), words.offsets + np.arange(len(texts) + 1)


def phrases(tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length starting at 1, yield the key of the phrase ending at each token and a validity mask.

    The previous text's end token acts as the start token. No phrase extends back past it.
    """
    keys = tokens
    is_valid = np.ones(len(tokens), bool)
    yield keys, is_valid
    while True:
        keys = _xxhash64(np.roll(keys, 1)) ^ keys
        yield keys, is_valid
        is_valid = np.roll(is_valid & (tokens != END_TOKEN), 1)


def _xxhash64(values: np.ndarray) -> np.ndarray:
    """Reproduce Spark's ``xxhash64`` for longs, so that phrase keys computed in NumPy match the join keys."""
    primes = (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
    seed = 42
    hashes = values.view(np.uint64) * primes[1]
    hashes = ((hashes << 31 | hashes >> 33) * primes[0]) ^ (
        primes[4] + seed + values.itemsize
    )
    hashes = (hashes << 27 | hashes >> 37) * primes[0] + primes[3]
    hashes = (hashes ^ hashes >> 33) * primes[1]
    hashes = (hashes ^ hashes >> 29) * primes[2]
    return (hashes ^ hashes >> 32).view(np.int64)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree in additive form: a token's log10 probability is ``unseen`` plus the ``weight`` of each
    phrase ending at that token and the ``backoff`` of each phrase ending just before it.
    """

    entries: DataFrame
    """One (key, n, at_root, weight, backoff) row per phrase. The backoff is negative for retained contexts, else 0."""
    max_depth: int
    train_tokens: int
    unseen: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: TreeSettings = TreeSettings(),
        text: str = "text",
    ) -> "SuffixTreeModel":
        """Fit the model on all rows, including duplicates. Null text is treated as empty: just the end token.

        On empty input, the root formula gives every token a probability of 1.
        """
        texts = docs.select(sanitize_text(text).alias("text"))
        n = F.col("n")
        spark, entries = docs.sparkSession, []

        def write_table(df: DataFrame) -> DataFrame:
            return write_and_reload_table(df, new_work_dir(spark, "suffix-tree"))

        with short_lived_shuffles(spark), short_lived_tables(spark) as write_temp_table:
            vocabulary = write_table(_count_tokens(texts))
            n_tokens, vocab_size = vocabulary.agg(
                F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
            ).first()
            normalizer = n_tokens + 0.5 * (vocab_size + 1)
            level = vocabulary.withColumns(
                {"p": (n + 0.5) / normalizer, "weight": F.log10(2 * n + 1)}
            )
            n_passes = get_num_passes(n_tokens, settings.max_waves)
            n_buckets = max(
                spark.sparkContext.defaultParallelism,
                n_tokens // n_passes // _TOKENS_PER_BUCKET,
            )
            entries.append(
                _get_scoring_entries(
                    level.filter(n < settings.min_count).withColumn(
                        "backoff", F.lit(0.0)
                    ),
                    0,
                )
            )
            level = level.filter(n >= settings.min_count)
            for depth in range(settings.max_depth):
                count_phrases = partial(
                    _count_frequent_phrases,
                    texts,
                    depth + 1,
                    build_bloom_filter(level),
                    settings.min_count,
                    n_buckets,
                )
                pass_counts = [
                    count_phrases(pass_index, n_passes)
                    for pass_index in range(n_passes)
                ]
                counts = (
                    reduce(DataFrame.union, map(write_temp_table, pass_counts))
                    if n_passes > 1
                    else pass_counts[0]
                )
                successors = write_temp_table(_get_successors(counts, level, settings))
                retained = write_temp_table(_select_contexts(successors, settings))
                backoffs = retained.select(F.col("context").alias("key"), "backoff")
                entries.append(
                    write_table(
                        _get_scoring_entries(level.join(backoffs, "key", "left"), depth)
                    )
                )
                level = write_temp_table(
                    _smooth(
                        _join_on_subphrase(
                            successors, retained, "context", level, "left"
                        ),
                        settings,
                    )
                )
            entries.append(
                write_table(
                    _get_scoring_entries(
                        level.withColumn("backoff", F.lit(0.0)), settings.max_depth
                    )
                )
            )
        return cls(
            reduce(DataFrame.union, entries),
            settings.max_depth,
            n_tokens,
            math.log10(0.5 / normalizer),
        )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return (key, n) for each distinct token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, counts in _compute_partial_counts(
            batches, lambda tokens: (np.zeros_like(tokens), tokens)
        ):
            yield from pa.table({"key": tokens, "n": counts}).to_batches(2**16)

    return (
        texts.mapInArrow(count_partition, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _count_frequent_phrases(
    texts: DataFrame,
    depth: int,
    repeated: np.ndarray,
    min_count: int,
    n_buckets: int,
    wave: int,
    waves: int,
) -> DataFrame:
    """Return (context, suffix, n) for this pass's phrases with ``depth`` context tokens and n >= ``min_count``.

    A phrase cannot be more frequent than its context or suffix, so both must pass the Bloom filter ``repeated``. Most
    phrases that pass are still too rare, so counts are shuffled as packed arrays and only frequent ones become rows.
    """
    bloom_filter = texts.sparkSession.sparkContext.broadcast(repeated)

    def extract_pairs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        (subphrases, _), (_, is_valid) = islice(phrases(tokens), depth - 1, depth + 1)
        maybe_frequent = might_contain(bloom_filter.value, subphrases)
        positions = np.flatnonzero(
            is_valid & maybe_frequent & np.roll(maybe_frequent, 1)
        )
        positions = positions[
            (subphrases[positions - 1] + subphrases[positions] >> 16) % waves == wave
        ]
        return subphrases[positions - 1], subphrases[positions]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contexts, suffixes, n in _compute_partial_counts(batches, extract_pairs):
            yield pa.record_batch(
                pack_buckets(
                    suffixes + (contexts >> 32),
                    n_buckets,
                    context=contexts,
                    suffix=suffixes,
                    n=n,
                )
            )

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        contexts, suffixes, n = _merge_counts(
            *(unpack_column(bucket[name]) for name in ("context", "suffix", "n"))
        )
        return pa.table({"context": contexts, "suffix": suffixes, "n": n}).filter(
            n >= min_count
        )

    packed_counts = texts.mapInArrow(
        count_partition, "bucket long, context binary, suffix binary, n binary"
    )
    buckets = packed_counts.repartition(max(n_buckets // 2, 1), "bucket").groupBy(
        "bucket"
    )
    return buckets.applyInArrow(merge_bucket, "context long, suffix long, n long")


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], extract_pairs: Callable
) -> Iterator[list[np.ndarray]]:
    """Yield pre-aggregated contexts, suffixes and counts, flushing whenever the buffer fills to bound task memory."""
    buffer = []
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"])
    ):
        contexts, suffixes = extract_pairs(tokenize(texts)[0])
        buffer.append(
            _merge_counts(contexts, suffixes, np.ones(len(contexts), np.int64))
        )
        if sum(len(counts[0]) for counts in buffer) >= _MAX_BUFFERED_COUNTS:
            yield _merge_counts(*map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield _merge_counts(*map(np.concatenate, zip(*buffer)))


def _merge_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Sum counts by (context, suffix). Rows with the same suffix end up adjacent for better shuffle compression."""
    order = np.argsort(suffixes + (contexts >> 32))
    offsets = run_offsets(contexts[order], suffixes[order])
    first_indices = order[offsets[:-1]]
    return [
        contexts[first_indices],
        suffixes[first_indices],
        row_sums(counts[order], offsets),
    ]


def _discounted_count(count: Column, settings: TreeSettings) -> Column:
    return F.when(count >= settings.min_count, count - settings.discount).otherwise(0.0)


def _join_on_subphrase(
    phrases_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    level: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join phrases to a lookup table on their context or suffix, which is itself a phrase in ``level``.

    Common words skew the join key. A key's occurrence count is an upper bound on the number of phrases that contain
    it, so it is used to choose the number of salt buckets.
    """
    return salted_join(
        phrases_df,
        lookup_df,
        [join_key],
        how,
        counts=level.select("key", "n").toDF(join_key, "count"),
    )


def _get_successors(
    counts: DataFrame, level: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Return (key, context, n, total, p) for the candidates' frequent successors. ``p`` is the parent's probability."""
    candidates = (
        level.filter(F.col("n") > settings.min_count)
        .select("key", "n")
        .toDF("context", "total")
    )
    with_parent_prob = _join_on_subphrase(
        counts, level.select("key", "p").toDF("suffix", "p"), "suffix", level
    )
    joined = _join_on_subphrase(with_parent_prob, candidates, "context", level)
    return joined.select(
        F.xxhash64("context").bitwiseXOR(F.col("suffix")).alias("key"),
        "context",
        "n",
        "total",
        "p",
    )


def _select_contexts(successors: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return (context, strength, backoff) for the candidates that pass the divergence test at their best strength."""
    n = F.col("n")
    total = F.col("total")
    discounted_total = F.col("kept")
    lifts = [
        F.sum(
            n * F.log1p(_discounted_count(n - 1, settings) / (s * total * F.col("p")))
        )
        for s in SMOOTHING_STRENGTHS
    ]
    sums = successors.groupBy("context", "total").agg(
        F.sum(_discounted_count(n, settings)).alias("kept"),
        F.array(*lifts).alias("lifts"),
    )
    gains = F.array(
        *(
            F.col("lifts")[i] - total * F.log1p(discounted_total / (s * total))
            for i, s in enumerate(SMOOTHING_STRENGTHS)
        )
    )
    best_gain = F.array_max("gains")
    strength = (
        total
        * F.lit(SMOOTHING_STRENGTHS)[
            F.array_position("gains", best_gain).cast("int") - 1
        ]
    )
    return (
        sums.withColumn("gains", gains)
        .filter(
            best_gain
            >= F.greatest(F.lit(settings.min_gain), settings.min_divergence * total)
        )
        .select(
            "context",
            strength.alias("strength"),
            (-F.log10(1 + discounted_total / strength)).alias("backoff"),
        )
    )


def _smooth(successors: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the level's smoothed (key, n, p, weight). Pruned contexts fall back to their parent's probabilities."""
    weight = F.log10(
        1 + _discounted_count(F.col("n"), settings) / (F.col("strength") * F.col("p"))
    )
    return successors.select(
        "key",
        "n",
        F.coalesce(F.col("p") * F.pow(10, F.col("backoff") + weight), "p").alias("p"),
        F.coalesce(weight, F.lit(0.0)).alias("weight"),
    )


def _get_scoring_entries(level: DataFrame, depth: int) -> DataFrame:
    """Return the phrases of a level that can affect a score, i.e. those with a nonzero weight or backoff."""
    nonzero = level.fillna(0, ["backoff"]).filter("weight > 0 OR backoff < 0")
    return nonzero.select(
        "key", "n", F.lit(not depth).alias("at_root"), "weight", "backoff"
    )
