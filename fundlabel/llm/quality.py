"""Document quality classifier using supervised subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Words, word bigrams and character n-grams are hashed into a learned embedding table. A document is represented by the
mean of its embeddings, and a softmax layer predicts the label from that mean. Case and punctuation are preserved
because they help identify low-quality text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundlabel.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    sigmoid,
    count_unique,
)
from fundlabel.llm.mapping import annotate, sanitize_text, chunk_slices
from fundlabel.llm.samples import BinarySample, SampleSize
from fundlabel.llm.texts import CASED_WHITESPACE_TABLE, Words, hash_character_ngrams

NGRAM_SIZES = range(2, 5)
_REPEAT_MARKER = np.uint64(0)
"""Shared hash for every bigram that repeats a word, so that repetition is detected even for unseen words."""


@dataclass(frozen=True)
class QualitySettings:
    bits: int = 18
    dimensions: int = 8
    """Embedding dimension. The table has ``2**bits`` rows regardless of vocabulary size."""
    sample: SampleSize = SampleSize(rows=1_000, bytes=4 * 2**20)
    """Maximum number of training documents and bytes per label."""
    steps: int = 6_000
    """Number of SGD steps, one document each. Both learning rates decay linearly to zero."""
    vector_rate: float = 8.0
    output_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    """Softmax layer weights, one column per label."""
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        settings: QualitySettings = QualitySettings(),
        key: str = "doc_id",
        text: str = "text",
    ) -> "QualityModel":
        """Train on a bounded sample of the documents labelled 0 or 1 in ``labels``.

        Null labels are ignored. If either class is missing, every text scores the smoothed positive rate. With
        no labels at all that rate is 3/4, so an untrained filter drops nothing. Very long texts are sampled
        last, and the sample includes at least one text per label.
        """
        sample = BinarySample.draw(
            docs, labels, label, settings.sample, key, text, settings.seed
        )
        return cls.fit_sample(sample, settings)

    @classmethod
    def fit_sample(
        cls, sample: BinarySample, settings: QualitySettings = QualitySettings()
    ) -> "QualityModel":
        """Train the softmax layer and embeddings by stochastic gradient descent on the cross-entropy loss."""
        rng = np.random.default_rng(settings.seed)
        embeddings = np.zeros((1 << settings.bits, settings.dimensions), np.float32)
        output = rng.normal(size=(settings.dimensions, 2)).astype(np.float32)
        bias = np.zeros(2, np.float32)
        if not sample.has_both_labels():
            return cls(embeddings, output, np.array([0, sample.log_odds(3 / 4)]))
        bags = [
            bag
            for chunk in chunk_slices(sample.texts)
            for bag in _build_feature_bags(sample.texts[chunk], settings.bits)
        ]
        epochs = -(-settings.steps // len(bags))
        order = [idx for _ in range(epochs) for idx in rng.permutation(len(bags))][
            : settings.steps
        ]
        for step, idx in enumerate(order):
            buckets, frequencies = bags[idx]
            vectors = embeddings.take(buckets, axis=0)
            hidden = frequencies @ vectors
            logits = hidden @ output + bias
            grad = np.exp(logits - np.logaddexp.reduce(logits))
            grad[sample.labels[idx]] -= 1
            grad *= 1 - step / settings.steps
            embeddings[buckets] = vectors - np.outer(
                frequencies, settings.vector_rate * (output @ grad)
            )
            output -= settings.output_rate * np.outer(hidden, grad)
            bias -= settings.output_rate * grad
        bias[1] += sample.prior_shift
        return cls(embeddings, output, bias)

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "quality_score"
    ) -> DataFrame:
        """Add or replace the ``output`` column with the probability that the full text is high quality.

        Null, empty and blank texts map to the zero vector, so their score depends only on the bias. Identical
        texts get identical scores.
        """
        # Mean pooling and the logits are linear, so tasks only need one log-odds weight per bucket.
        bucket_weights = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(bucket_weights)
        bias = float(self.bias[1] - self.bias[0])

        def make_scorer():
            return lambda texts: {
                output: sigmoid(
                    bias + _mean_feature_weights(texts, broadcast_weights.value)
                )
            }

        return annotate(docs, [sanitize_text(text)], make_scorer, f"`{output}` double")


def _extract_hashed_features(
    texts: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (bucket per position, validity mask, text offsets) for each feature type."""
    words = Words.split(texts, CASED_WHITESPACE_TABLE)
    hashes = words.hashes()
    row_indices = words.owners()
    yield (hashes >> (64 - bits)).astype(np.uint32), np.ones(
        len(hashes), bool
    ), words.offsets
    next_hashes = np.roll(hashes, -1)
    bigrams = np.where(
        hashes == next_hashes, _REPEAT_MARKER, combine_hashes(hashes, next_hashes)
    )
    yield (bigrams >> (64 - bits)).astype(np.uint32), row_indices == np.append(
        row_indices, -1
    )[1:], words.offsets
    code_points, offsets = words.characters()
    for buckets, is_valid in hash_character_ngrams(code_points, NGRAM_SIZES, bits):
        yield buckets[:-1], is_valid[:-1], offsets


def _mean_feature_weights(texts: pa.Array, bucket_weights: np.ndarray) -> np.ndarray:
    total = np.zeros(len(texts))
    count = np.zeros(len(texts))
    for buckets, is_valid, offsets in _extract_hashed_features(
        texts, len(bucket_weights).bit_length() - 1
    ):
        total += row_sums(bucket_weights.take(buckets) * is_valid, offsets, np.float64)
        count += row_sums(is_valid, offsets, np.int64)
    return total / np.maximum(count, 1)


def _build_feature_bags(
    texts: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    keys = [
        (offsets_to_row_indices(offsets) << bits | buckets)[is_valid]
        for buckets, is_valid, offsets in _extract_hashed_features(texts, bits)
    ]
    keys, counts = count_unique(np.concatenate(keys))
    split_points = lengths_to_offsets(np.bincount(keys >> bits, minlength=len(texts)))[
        1:-1
    ]
    buckets = (keys & ((1 << bits) - 1)).astype(np.int32)
    for text_buckets, text_counts in zip(
        np.split(buckets, split_points), np.split(counts, split_points)
    ):
        yield text_buckets, (text_counts / max(text_counts.sum(), 1)).astype(np.float32)
