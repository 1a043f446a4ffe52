"""Test the language, toxicity and quality models against simple loop-based reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from fundlabel.llm.language import LanguageModel, LanguageSettings
from fundlabel.llm.quality import QualityModel, QualitySettings
from fundlabel.llm.toxicity import ToxicityModel, ToxicitySettings
from tests.llm.support import collect_sorted_by_id, random_text
from tests.llm.test_classifiers import make_labelled_df, make_binary_sample, scores

RNG = random.Random(0)
# The synthetic vocabulary is small enough that its n-grams have no hash bucket collisions.
WORDS = [["ab", "bad", "cab", "dab"], ["dab", "ebb", "ab", "bee"]]
ROWS = [(random_text(RNG, WORDS[i % 2], RNG.randint(3, 8)), i % 2) for i in range(40)]


def char_ngrams(text: str, sizes: range) -> Counter:
    padded_words = [f" {word} " for word in text.split()]
    ngrams = (
        word[start : start + size]
        for word in padded_words
        for size in sizes
        for start in range(len(word) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def l2_normalize(vector: dict) -> Counter:
    return Counter(
        {ngram: value / math.hypot(*vector.values()) for ngram, value in vector.items()}
    )


def sigmoid(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


def test_language_predictions_match_reference_tf_idf_cosine(spark):
    term_freqs = [char_ngrams(text, range(1, 4)) for text, _ in ROWS]
    doc_freq = Counter(ngram for tf in term_freqs for ngram in tf)
    idf = {
        ngram: 1 + math.log((1 + len(ROWS)) / (1 + n)) for ngram, n in doc_freq.items()
    }
    vectors = [
        l2_normalize({ngram: (1 + math.log(n)) * idf[ngram] for ngram, n in tf.items()})
        for tf in term_freqs
    ]
    centroids = {
        str(label): l2_normalize(sum(vectors[label::2], Counter())) for label in (0, 1)
    }

    docs_df = make_labelled_df(spark, ROWS).coalesce(2)
    for row, vector in zip(
        collect_sorted_by_id(
            LanguageModel.fit(docs_df, "label", LanguageSettings(1)).identify(docs_df)
        ),
        vectors,
    ):
        cosine, name = max(
            (sum(centroid[ngram] * vector[ngram] for ngram in vector), name)
            for name, centroid in centroids.items()
        )
        assert (row["nearest_language"], row["similarity"]) == (
            name,
            pytest.approx(cosine, abs=2e-6),
        )


@pytest.mark.parametrize("clean_evidence", [False, True])
def test_toxicity_weights_and_scores_match_reference_ftrl(spark, clean_evidence):
    def extract_features(words: list[str]) -> set:
        return {
            *words,
            *((a, b, gap > 1) for gap in (1, 2, 3) for a, b in zip(words, words[gap:])),
        }

    settings = ToxicitySettings(
        dropout=0, l1=0.3, l2=0.1, clean_evidence=clean_evidence
    )
    sample = make_binary_sample(ROWS).without_copies()
    examples = [
        (extract_features(text.split()), label)
        for text, label in zip(sample.texts.to_pylist(), sample.labels)
    ]
    doc_freq = Counter(ngram for features, _ in examples for ngram in features)
    class_counts = [
        Counter(
            ngram
            for features, y in examples
            for ngram in features
            if y == label and doc_freq[ngram] > 1
        )
        for label in (0, 1)
    ]
    class_shares = [
        (counts.total() + 1) / (sum(map(Counter.total, class_counts)) + 2)
        for counts in class_counts
    ]
    feature_values = {"bias": 1}
    for ngram in class_counts[0] + class_counts[1]:
        log_ratio = math.log(
            (class_counts[1][ngram] / class_shares[1] + 1)
            / (class_counts[0][ngram] / class_shares[0] + 1)
        )
        magnitude = max(
            abs(log_ratio) - 1 / math.sqrt(doc_freq[ngram] * math.prod(class_shares)), 0
        )
        feature_values[ngram] = (
            math.copysign(magnitude, log_ratio)
            if log_ratio > 0 or clean_evidence
            else 0
        )

    z = defaultdict(float)
    n = defaultdict(float)
    rng = np.random.default_rng(settings.seed)

    def get_weight(ngram) -> float:
        return -math.copysign(max(abs(z[ngram]) - 0.3, 0), z[ngram]) / (
            1 + math.sqrt(n[ngram]) + 0.1
        )

    def predict_proba(features: set) -> float:
        return sigmoid(
            sum(
                get_weight(ngram) * feature_values.get(ngram, 0)
                for ngram in {*features, "bias"}
            )
        )

    for features, label in (
        examples[i]
        for _ in range(settings.epochs)
        for i in rng.permutation(len(examples))
    ):
        rng.random(
            sum(bool(feature_values.get(ngram)) for ngram in features)
        )  # Keep the RNG in sync: the model samples dropout even at rate 0.
        error = predict_proba(features) - label
        for ngram in {*features, "bias"}:
            gradient = error * feature_values.get(ngram, 0)
            z[ngram] += gradient - (
                math.sqrt(n[ngram] + gradient**2) - math.sqrt(n[ngram])
            ) * get_weight(ngram)
            n[ngram] += gradient**2

    model = ToxicityModel.fit_sample(sample, settings)
    expected_weights = sorted(
        get_weight(ngram) * value
        for ngram, value in feature_values.items()
        if ngram != "bias" and get_weight(ngram)
    )
    assert (
        sorted(model.weights) == pytest.approx(expected_weights, abs=1e-5)
        and (expected_weights[0] < -1) == clean_evidence
    )
    expected_scores = [
        predict_proba(extract_features(text.split())) for text, _ in ROWS
    ]
    assert scores(model, make_labelled_df(spark, ROWS)) == pytest.approx(
        expected_scores, abs=1e-5
    )


def test_quality_output_weights_and_scores_match_reference_sgd(spark):
    def count_ngrams(words: list[str]) -> Counter:
        bigrams = (pair if pair[0] != pair[1] else () for pair in pairwise(words))
        return Counter([*zip(words), *bigrams]) + char_ngrams(
            " ".join(words), range(2, 5)
        )

    settings = QualitySettings(bits=20, dimensions=3, steps=80)
    rng = np.random.default_rng(0)
    embeddings, output_weights, bias = (
        defaultdict(lambda: np.zeros(3)),
        rng.normal(size=(3, 2)),
        np.zeros(2),
    )
    ngram_counts = [count_ngrams(text.split()) for text, _ in ROWS]

    def forward(counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        mean_embedding = np.mean(
            [embeddings[ngram] for ngram in counts.elements()], axis=0
        )
        return (
            mean_embedding,
            (exp_logits := np.exp(mean_embedding @ output_weights + bias))
            / exp_logits.sum(),
        )

    for step, i in enumerate([*rng.permutation(40), *rng.permutation(40)]):
        mean_embedding, probabilities = forward(ngram_counts[i])
        error = (probabilities - np.eye(2)[ROWS[i][1]]) * (1 - step / 80)
        for ngram in ngram_counts[i].elements():
            embeddings[ngram] -= (
                settings.vector_rate
                * (output_weights @ error)
                / ngram_counts[i].total()
            )
        output_weights -= settings.output_rate * np.outer(mean_embedding, error)
        bias -= settings.output_rate * error

    model = QualityModel.fit_sample(make_binary_sample(ROWS), settings)
    np.testing.assert_allclose(model.output, output_weights, atol=1e-5)
    assert scores(model, make_labelled_df(spark, ROWS)) == pytest.approx(
        [forward(counts)[1][1] for counts in ngram_counts], abs=1e-4
    )
