import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fundlabel.llm.suffix_scoring import score_texts
from fundlabel.llm.suffix_tree import SMOOTHING_STRENGTHS, SuffixTreeModel, TreeSettings
from fundlabel.runtime import get_shared_dir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    random_words,
    random_text,
    split_on_whitespace,
)

END_TOKEN = "<end> "
SETTINGS = TreeSettings()
RNG = random.Random(0)
VOCABULARY = random_words(RNG, 30)
# Predicting the last word of each phrase requires a three-word context.
PHRASES = ["Red of the rose", "blue of the sky"]
TRAINING = [
    *EDGE_CASE_TEXTS[:8],
    *(f"{random_text(RNG, VOCABULARY, 12)} {RNG.choice(PHRASES)}" for _ in range(300)),
]


class ReferenceSuffixTree:
    """Pure-Python reference implementation of SuffixTreeModel."""

    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        self.strengths = {}
        for text in texts:
            for history, token in self.events(text):
                for depth in range(len(history) + 1):
                    self.counts[history[len(history) - depth :]][token] += 1
        for context in sorted(filter(None, self.counts), key=len):
            total = self.counts[context].total()
            best_strength = max(
                (strength * total for strength in SMOOTHING_STRENGTHS),
                key=lambda strength: self.gain(context, strength),
            )
            if self.gain(context, best_strength) >= max(
                SETTINGS.min_gain, SETTINGS.min_divergence * total
            ):
                self.strengths[context] = best_strength

    @staticmethod
    def events(text):
        tokens = [END_TOKEN, *split_on_whitespace(text), END_TOKEN]
        return [
            (tuple(tokens[max(i - SETTINGS.max_depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    @staticmethod
    def discounted(count):
        return count - SETTINGS.discount if count >= SETTINGS.min_count else 0

    def smoothed(self, context, token, strength, held_out_count=0):
        counts = self.counts[context]
        backoff_probability = self.probability(context[1:], token)
        discounted_total = sum(map(self.discounted, counts.values()))
        return (
            self.discounted(counts[token] - held_out_count)
            + strength * backoff_probability
        ) / (discounted_total + strength)

    def gain(self, context, strength):
        return sum(
            count
            * math.log(
                self.smoothed(context, token, strength, 1)
                / self.probability(context[1:], token)
            )
            for token, count in self.counts[context].items()
        )

    def probability(self, context, token):
        if not context:
            return (self.counts[()][token] + 0.5) / (
                self.counts[()].total() + 0.5 * (len(self.counts[()]) + 1)
            )
        if context in self.strengths:
            return self.smoothed(context, token, self.strengths[context])
        return self.probability(context[1:], token)


@pytest.fixture(scope="module")
def model(spark):
    return SuffixTreeModel.fit(make_documents_df(spark, TRAINING))


@pytest.mark.parametrize(
    "head_share", [0, 0.01, 2], ids=["broadcast", "mixed", "joined"]
)
def test_scores_match_reference_tree(spark, model, head_share):
    reference = ReferenceSuffixTree(TRAINING)
    texts = [*EDGE_CASE_TEXTS, *TRAINING[-20:], "red of the sky", "of the rose unheard"]
    for row, text in zip(
        collect_sorted_by_id(
            score_texts(model, make_documents_df(spark, texts), head_share=head_share)
        ),
        texts,
        strict=True,
    ):
        events = reference.events(text)
        assert (row["n_tokens"], row["n_known"]) == (
            len(events),
            sum(token in reference.counts[()] for _, token in events),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10(reference.probability((), token)) for _, token in events)
        )
        assert row["score"] == pytest.approx(
            sum(math.log10(reference.probability(*event)) for event in events)
        )
    assert model.train_tokens == reference.counts[()].total()
    assert model.entries.filter("backoff < 0").count() == len(reference.strengths)


def test_fit_persists_entries_and_removes_intermediate_files(spark, model):
    assert not list(Path(get_shared_dir(spark)).glob("steps-*"))
    assert model.entries.count() > 0 and all(
        "/suffix-tree-" in file for file in model.entries.inputFiles()
    )


def test_context_seen_five_times_is_retained_in_large_corpus(spark):
    training_texts = [*PHRASES * 5, *["filler " * 1_000] * 300]
    reference = ReferenceSuffixTree(training_texts)
    fitted_model = SuffixTreeModel.fit(make_documents_df(spark, training_texts))
    texts = [*PHRASES, "red of the sky"]
    expected = [
        sum(
            math.log10(reference.probability(*event))
            for event in reference.events(text)
        )
        for text in texts
    ]
    assert ("red",) in reference.strengths
    for head_share in (0, 2):
        rows = collect_sorted_by_id(
            score_texts(
                fitted_model, make_documents_df(spark, texts), head_share=head_share
            )
        )
        assert [row["score"] for row in rows] == pytest.approx(expected)


def test_saturated_bit_filters_and_batched_fit_do_not_change_scores(
    spark, model, monkeypatch
):
    docs_df = make_documents_df(spark, TRAINING)
    expected = [
        row["score"] for row in collect_sorted_by_id(score_texts(model, docs_df))
    ]
    monkeypatch.setattr("fundlabel.llm.bit_filters.MAX_FILTER_WORDS", 1)
    monkeypatch.setattr("fundlabel.llm.suffix_tree._MIN_WAVE_TOKENS", 1)
    rows = collect_sorted_by_id(
        score_texts(SuffixTreeModel.fit(docs_df), docs_df, head_share=2)
    )
    assert [row["score"] for row in rows] == pytest.approx(expected)


def test_broadcasting_skewed_phrases_does_not_change_scores(spark, model, monkeypatch):
    docs_df = make_documents_df(spark, [*TRAINING, *["red of the unheard"] * 100])
    expected = [
        row["score"]
        for row in collect_sorted_by_id(score_texts(model, docs_df, head_share=0))
    ]
    monkeypatch.setattr("fundlabel.llm.suffix_scoring.CROWD_SAMPLE", 1.0)
    assert [
        row["score"]
        for row in collect_sorted_by_id(score_texts(model, docs_df, head_share=2))
    ] == pytest.approx(expected)


def test_reference_tree_keeps_informative_contexts_and_probabilities_sum_to_one():
    reference = ReferenceSuffixTree(TRAINING)
    assert ("red", "of", "the") in reference.strengths and len(
        reference.strengths
    ) < 30 < len(reference.counts)
    assert (
        reference.probability(("red", "of", "the"), "rose")
        > 0.95
        > 0.6
        > reference.probability(("of", "the"), "rose")
    )
    for context in reference.strengths:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.counts[()], "unheard"]
        ) == pytest.approx(1)


def test_handles_duplicate_rows_null_keys_and_conflicting_columns(spark, model):
    docs_df = make_documents_df(
        spark, ["red of the rose"] * 3, [1, 1, None]
    ).withColumns({"row": F.lit(7), "score": F.lit("old")})
    rows = collect_sorted_by_id(
        score_texts(model, docs_df, keep=["doc_id", "row", "score"], head_share=2)
    )
    assert [(row["doc_id"], row["row"], row["n_known"]) for row in rows] == [
        (1, 7, 5),
        (1, 7, 5),
        (None, 7, 5),
    ]
    assert [row["score"] for row in rows] == pytest.approx([rows[0]["score"]] * 3)


def test_handles_empty_inputs(spark, model):
    assert score_texts(model, make_documents_df(spark, [])).collect() == []
    row = score_texts(
        SuffixTreeModel.fit(make_documents_df(spark, [])),
        make_documents_df(spark, ["a b"]),
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
