"""Tests for the language, toxicity and quality classifiers, using held-out documents in synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlabel.llm.language import LanguageModel, LanguageSettings
from fundlabel.llm.quality import QualityModel
from fundlabel.llm.samples import BinarySample, SampleSize
from fundlabel.llm.toxicity import ToxicityModel, ToxicitySettings
from fundlabel.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    random_words,
    random_text,
)

RNG = random.Random(0)
VOCABULARY = random_words(RNG, 300)
# The third language is written in two scripts.
SCRIPTS = [
    ("aa", "abcdefgh"),
    ("bb", "efghijkl"),
    ("cc", "mnopqrst"),
    ("cc", "абвгдежз"),
]
LANGUAGES = [(name, random_words(RNG, 200, alphabet)) for name, alphabet in SCRIPTS]


def make_labelled_df(spark, rows, label_type="int"):
    return create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        f"doc_id bigint, text string, label {label_type}",
    )


def scores(model, docs_df) -> list[float]:
    return [
        row["score"]
        for row in collect_sorted_by_id(model.score(docs_df, output="score"))
    ]


def fit_and_evaluate_holdout(spark, model_type, rows):
    docs_df = make_labelled_df(spark, rows)
    model = model_type.fit(docs_df, docs_df.filter("doc_id >= 100"), "label")
    return model, np.mean(
        [
            (score >= 0.5) == label
            for score, (_, label) in zip(scores(model, docs_df), rows[:100])
        ]
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, words, rng.randint(5, 80)), name)
        for name, words in LANGUAGES * 80
    ]
    rows += [(None, "aa"), ("abc", None), ("123", "digits")]
    return LanguageModel.fit(make_labelled_df(spark, rows, "string"), "label")


def test_identifies_language_of_unseen_texts_regardless_of_case_and_script(
    spark, language_model
):
    rng = random.Random(2)
    texts = [random_text(rng, words, 30).upper() for _, words in LANGUAGES * 10]
    rows = collect_sorted_by_id(
        language_model.identify(make_documents_df(spark, texts))
    )
    assert [row["language"] for row in rows] == [name for name, _ in LANGUAGES] * 10
    assert min(row["similarity"] for row in rows) > 0.6


def test_rejects_unknown_language_but_reports_nearest(spark, language_model):
    rng = random.Random(3)
    row = language_model.identify(
        make_documents_df(spark, [" ".join(random_words(rng, 40, "aeuvwxyz"))])
    ).first()
    assert row.rejected and row.language == "und" != row.nearest_language


def test_texts_without_letters_are_undetermined(spark, language_model):
    rows = collect_sorted_by_id(
        language_model.identify(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, "́"]).withColumn(
                "language", F.lit(1)
            )
        )
    )
    assert [row["nearest_language"] == "und" for row in rows] == [True] * 4 + [
        False
    ] * 6 + [True]
    assert (
        all(0 <= row["similarity"] <= 1 for row in rows)
        and rows[5]["similarity"] == rows[6]["similarity"]
    )
    assert language_model.identify(make_documents_df(spark, [])).collect() == []


def test_breaks_language_ties_alphabetically(spark):
    docs_df = make_labelled_df(
        spark, [("same words", "zz"), ("same words", "yy")], "string"
    )
    assert {
        row.nearest_language
        for row in LanguageModel.fit(docs_df, "label").identify(docs_df).collect()
    } == {"yy"}


def test_learns_language_with_only_very_long_texts(spark):
    docs_df = make_labelled_df(
        spark,
        [("short plain words", "en"), ("очень длинный текст " * 500, "ru")],
        "string",
    )
    model = LanguageModel.fit(
        docs_df, "label", LanguageSettings(sample=SampleSize(rows=10, bytes=1_000))
    )
    assert [
        row["nearest_language"] for row in collect_sorted_by_id(model.identify(docs_df))
    ] == ["en", "ru"]


def test_fit_handles_empty_input_and_enforces_max_languages(spark):
    empty_model = LanguageModel.fit(make_labelled_df(spark, [], "string"), "label")
    assert (
        empty_model.identify(make_documents_df(spark, ["some text"]))
        .first()
        .nearest_language
        == "und"
    )
    two_languages_df = make_labelled_df(spark, [("a", "x"), ("b", "y")], "string")
    with pytest.raises(ValueError, match="max_languages"):
        LanguageModel.fit(two_languages_df, "label", LanguageSettings(max_languages=1))


def test_toxicity_model_learns_skip_grams_and_stays_sparse(spark):
    rng = random.Random(4)

    def make_document(is_toxic):
        # The two-word insult is synthetic. Non-toxic texts contain both words too, but far apart.
        gap = random_text(rng, VOCABULARY, rng.randint(1, 2) if is_toxic else 12)
        return (
            f"{random_text(rng, VOCABULARY, 30)} Utter {gap} “grumpkin” {random_text(rng, VOCABULARY, 30)}",
            int(is_toxic),
        )

    model, accuracy = fit_and_evaluate_holdout(
        spark, ToxicityModel, [make_document(i % 5 == 0) for i in range(600)]
    )
    assert accuracy >= 0.98 and len(model.weights) < 200
    assert (
        scores(
            model,
            make_documents_df(spark, [f"{EDGE_CASE_TEXTS[-1]} utter old GRUMPKIN!"]),
        )[0]
        > 0.5
    )


def make_binary_sample(rows) -> BinarySample:
    return BinarySample(
        pa.array([text for text, _ in rows], pa.string()),
        np.array([label for _, label in rows]),
        0.0,
    )


def test_dropout_increases_weight_of_insults_that_always_co_occur(spark):
    rng, insults = random.Random(6), [
        "grumpkin",
        "snarkle",
        "wozzock",
    ]  # Synthetic insults.
    rows = [(random_text(rng, VOCABULARY, 20), 0) for _ in range(600)]
    rows += [
        (" ".join([random_text(rng, VOCABULARY, 20), *rng.sample(insults, 3)]), 1)
        for _ in range(600)
    ]
    docs_df = make_documents_df(
        spark, [f"{random_text(rng, VOCABULARY, 20)} {insult}" for insult in insults]
    )
    no_dropout_scores = scores(
        ToxicityModel.fit_sample(make_binary_sample(rows), ToxicitySettings(dropout=0)),
        docs_df,
    )
    assert max(no_dropout_scores) < min(
        scores(ToxicityModel.fit_sample(make_binary_sample(rows)), docs_df)
    )


def test_removes_near_duplicates_per_label():
    rng = random.Random(7)
    original, *others = (random_text(rng, VOCABULARY, 200) for _ in range(50))
    distinct = [
        (original, 1),
        (original, 0),
        ("", 0),
        ("one", 0),
        ("two", 0),
        *((text, 0) for text in others),
    ]
    duplicates = [
        *((f"{original.upper()} {i}", 1) for i in range(30)),
        (" ", 0),
        ("one", 0),
    ]
    deduplicated = make_binary_sample(distinct + duplicates).without_copies()
    assert list(zip(deduplicated.texts.to_pylist(), deduplicated.labels)) == distinct
    assert not len(make_binary_sample([]).without_copies().texts)


def test_duplicated_toxic_text_does_not_make_benign_words_toxic(spark):
    rng = random.Random(8)
    benign_text = " ".join(random_words(rng, 100))
    # "grumpkin" is a synthetic insult.
    rows = [
        (random_text(rng, VOCABULARY, 40) + " grumpkin" * label, label)
        for label in [0, 0, 0, 1] * 50
    ]
    model = ToxicityModel.fit_sample(
        make_binary_sample(
            rows + [(f"{benign_text} grumpkin {i}", 1) for i in range(100)]
        )
    )
    without_insult, with_insult = scores(
        model, make_documents_df(spark, [benign_text, f"{benign_text} grumpkin"])
    )
    assert without_insult < 0.5 < with_insult


def test_quality_model_separates_prose_from_all_caps_and_repetitive_text(spark):
    rng = random.Random(5)

    def make_document(variant):
        text = random_text(rng, VOCABULARY, 60)
        low_quality_texts = {
            0: text.upper().replace(" ", "!! "),
            1: " ".join(random_words(rng, 1) * 60),
        }
        return low_quality_texts.get(variant, text), int(
            variant not in low_quality_texts
        )

    model, accuracy = fit_and_evaluate_holdout(
        spark, QualityModel, [make_document(i % 6) for i in range(400)]
    )
    assert accuracy >= 0.98
    assert (
        scores(
            model,
            make_documents_df(
                spark, [make_document(2)[0] + " " + make_document(0)[0] * 500]
            ),
        )[0]
        < 0.5
    )


@pytest.mark.parametrize("model_type", [ToxicityModel, QualityModel])
def test_fits_and_scores_edge_case_rows(spark, model_type):
    docs_df = make_labelled_df(
        spark, [(text, [0, 1, None][i % 3]) for i, text in enumerate(EDGE_CASE_TEXTS)]
    )
    model = model_type.fit(docs_df.union(docs_df), docs_df.union(docs_df), "label")
    result = scores(model, docs_df.withColumn("score", F.lit("old")))
    assert all(0 <= score <= 1 for score in result)
    assert result[0] == result[1] == result[2] and result[5] == result[6]
    assert scores(model, make_documents_df(spark, [])) == []


@pytest.mark.parametrize(
    ("model_type", "prior"), [(ToxicityModel, 1 / 4), (QualityModel, 3 / 4)]
)
def test_handles_single_class_and_empty_training_data(spark, model_type, prior):
    def fit_and_score(rows):
        docs_df = make_labelled_df(spark, rows)
        return scores(
            model_type.fit(docs_df, docs_df, "label"),
            make_documents_df(spark, ["other words"]),
        )[0]

    assert (
        fit_and_score([("some text", 0)] * 9)
        < 0.1
        < 0.9
        < fit_and_score([("some text", 1)] * 9)
    )
    assert fit_and_score([]) == pytest.approx(prior)
