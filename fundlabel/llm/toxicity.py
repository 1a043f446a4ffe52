"""Toxicity classifier: logistic regression on hashed word n-grams and skip-grams, trained with FTRL-Proximal.

The optimiser follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). It uses per-feature
learning rates, and L1 regularisation drives nearly all weights to exactly zero. Only non-zero weights are stored,
so the model takes a few kilobytes even though the hash space is large enough to make collisions negligible.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundlabel.llm.arrays import HashIndex, combine_hashes, sigmoid, count_unique
from fundlabel.llm.mapping import annotate, sanitize_text, chunk_slices
from fundlabel.llm.samples import BinarySample, SampleSize
from fundlabel.llm.texts import ALPHANUMERIC_TABLE, Words

_TEXT_INDEX_MASK = np.uint64(0xFFFF)
"""The low bits of a feature hash are reserved for the text index, so a single sort orders by feature and text."""
_OTHER_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class ToxicitySettings:
    max_skip: int = 2
    """Maximum number of words between the two words of a skip-gram."""
    sample: SampleSize = SampleSize(rows=2_500, bytes=8 * 2**20)
    """Maximum number of training documents and bytes per label. This also bounds the number of weights."""
    epochs: int = 4
    alpha: float = 1.0
    beta: float = 1.0
    """The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""
    l1: float = 1.0
    l2: float = 0.0
    dropout: float = 0.25
    """Fraction of features dropped per step, so that insults that mostly co-occur with others still get a weight."""
    clean_evidence: bool = False
    """Whether to use features associated with non-toxic texts. If enabled, benign padding can mask an insult."""
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    """Feature hashes with a non-zero weight, in ascending order."""
    weights: np.ndarray
    bias: float
    max_skip: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        settings: ToxicitySettings = ToxicitySettings(),
        key: str = "doc_id",
        text: str = "text",
    ) -> "ToxicityModel":
        """Train on a bounded sample of the documents labelled 0 or 1 in ``labels``.

        Null labels are ignored and texts are deduplicated. Unless both classes are present, no weights are learned
        and every text scores the smoothed toxic rate, which is 1/4 when there are no labels.
        Sampling selects very long texts last and includes at least one text per label.
        """
        sample = BinarySample.draw(
            docs, labels, label, settings.sample, key, text, settings.seed
        )
        return cls.fit_sample(sample, settings)

    @classmethod
    def fit_sample(
        cls, sample: BinarySample, settings: ToxicitySettings = ToxicitySettings()
    ) -> "ToxicityModel":
        if not sample.has_both_labels():
            return cls(
                np.empty(0, np.uint64),
                np.empty(0),
                sample.log_odds(1 / 4),
                settings.max_skip,
            )
        sample = sample.without_copies()
        features, examples = _extract_shared_features(sample.texts, settings.max_skip)
        values = _compute_log_count_ratios(examples, sample.labels, len(features))
        values = values if settings.clean_evidence else values.clip(min=0)
        weights, bias = _fit_ftrl(examples, values, sample.labels, settings)
        nonzero = np.flatnonzero(weights)
        return cls(
            features[nonzero],
            (weights * values)[nonzero],
            bias + sample.prior_shift,
            settings.max_skip,
        )

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "toxicity"
    ) -> DataFrame:
        """Add or replace the ``output`` column with the probability that the whole text is toxic.

        Null and empty texts have no features, so only the bias applies. Identical texts get identical scores.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        def create_scorer():
            model = ToxicityModel(**broadcast_model.value)
            index = HashIndex(model.features)
            return lambda texts: {output: model._probabilities(texts, index)}

        return annotate(
            docs, [sanitize_text(text)], create_scorer, f"`{output}` double"
        )

    def _probabilities(self, texts: pa.Array, index: HashIndex) -> np.ndarray:
        hits = []
        for hashes, text_ids in _hash_ngrams(texts, self.max_skip):
            positions = index.find(hashes)
            matched = np.flatnonzero(positions >= 0)
            hits.append(
                positions[matched].astype(np.int64) * len(texts) + text_ids[matched]
            )
        feature_ids, text_ids = np.divmod(np.unique(np.concatenate(hits)), len(texts))
        return sigmoid(
            self.bias + np.bincount(text_ids, self.weights[feature_ids], len(texts))
        )


def _hash_ngrams(
    texts: pa.Array, max_skip: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(hashes, text indices)`` for unigrams, then bigrams, then skip-grams."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    words = Words.split(normalized, ALPHANUMERIC_TABLE)
    hashes, text_ids = words.hashes(), words.owners()
    yield hashes & ~_TEXT_INDEX_MASK, text_ids
    for distance in range(1, max_skip + 2):
        same_text = text_ids[:-distance] == text_ids[distance:]
        pair_hashes = combine_hashes(
            hashes[:-distance] + np.uint64(distance > 1), hashes[distance:]
        )
        yield pair_hashes[same_text] & ~_TEXT_INDEX_MASK, text_ids[distance:][same_text]


def _extract_features(texts: pa.Array, max_skip: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (feature hash, text index) pairs as two parallel arrays."""
    pairs, _ = count_unique(
        np.concatenate(
            [
                hashes | text_ids.view(np.uint64)
                for hashes, text_ids in _hash_ngrams(texts, max_skip)
            ]
        )
    )
    return pairs & ~_TEXT_INDEX_MASK, (pairs & _TEXT_INDEX_MASK).astype(np.uint16)


def _extract_shared_features(
    texts: pa.Array, max_skip: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the features that occur in at least two texts, and each text's indices into them.

    Features that occur in only one text are dropped because they cannot generalise.
    """
    chunks = [texts[chunk_slice] for chunk_slice in chunk_slices(texts)]
    all_hashes = np.concatenate(
        [_extract_features(chunk, max_skip)[0] for chunk in chunks]
    )
    all_hashes.sort()
    features, _ = count_unique(all_hashes[1:][all_hashes[1:] == all_hashes[:-1]])
    index, examples = HashIndex(features), []
    for chunk in chunks:
        hashes, text_ids = _extract_features(chunk, max_skip)
        positions = index.find(hashes)
        positions, text_ids = positions[positions >= 0], text_ids[positions >= 0]
        end_offsets = np.bincount(text_ids, minlength=len(chunk)).cumsum()
        examples += np.split(
            positions[np.argsort(text_ids, kind="stable")], end_offsets[:-1]
        )
    return features, examples


def _compute_log_count_ratios(
    examples: list[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute the value each feature takes when present: the strength of its association with toxic texts.

    This is the log-count ratio between the two classes (Wang and Manning, 2012), shrunk by its standard error.
    It lets a few discriminative words outweigh the thousands of benign features in a long text, even with little
    training data. Features associated with non-toxic texts get negative values.
    """
    counts = np.zeros((2, n_features), np.float32)
    for example, label in zip(examples, labels):
        counts[label, example] += 1
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    rates = counts / class_fractions + 1
    std_error = 1 / np.sqrt(counts.sum(axis=0) * class_fractions.prod())
    log_ratios = np.log(rates[1] / rates[0])
    return np.sign(log_ratios) * np.maximum(np.abs(log_ratios) - std_error, 0)


def _fit_ftrl(
    examples: list[np.ndarray],
    values: np.ndarray,
    labels: np.ndarray,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with FTRL-Proximal. The bias is an extra feature present in every example.

    Dropout is not applied at scoring time, so the weights are scaled by the keep probability.
    """
    bias_idx = len(values)
    examples = [example[values[example] != 0] for example in examples]
    values = np.append(values, 1.0)
    z = np.zeros(bias_idx + 1)
    sum_sq_grad = np.zeros(bias_idx + 1)

    def compute_weights(idx: np.ndarray | slice) -> np.ndarray:
        thresholded = np.sign(z[idx]) * np.maximum(np.abs(z[idx]) - settings.l1, 0)
        return -thresholded / (
            (settings.beta + np.sqrt(sum_sq_grad[idx])) / settings.alpha + settings.l2
        )

    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for example_idx in rng.permutation(len(examples)):
            feature_ids = examples[example_idx]
            idx = np.append(
                feature_ids[rng.random(len(feature_ids)) >= settings.dropout], bias_idx
            )
            weights = compute_weights(idx)
            gradient = (
                sigmoid((weights * values[idx]).sum()) - labels[example_idx]
            ) * values[idx]
            new_sum_sq_grad = sum_sq_grad[idx] + gradient**2
            z[idx] += (
                gradient
                - (np.sqrt(new_sum_sq_grad) - np.sqrt(sum_sq_grad[idx]))
                / settings.alpha
                * weights
            )
            sum_sq_grad[idx] = new_sum_sq_grad
    weights = compute_weights(slice(None))
    return weights[:bias_idx] * (1 - settings.dropout), float(weights[bias_idx])
