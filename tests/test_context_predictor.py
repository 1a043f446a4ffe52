"""Tests for the continuous bag-of-words (CBOW) model: single steps against a NumPy reference, full fits by loss."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlabel.features import context_predictor
from fundlabel.features.context_predictor import CbowSettings, train_cbow_vectors
from fundlabel.features.context_steps import EmbeddingLayer, train_block
from fundlabel.features.embedding import TOKENS_COL
from fundlabel.functions.matrices import normalize_rows
from fundlabel.models.bundle import ModelBundle
from fundlabel.models.training_set import TrainingSet
from fundlabel.queries.features import fit_context_predictor
from fundlabel.runtime import create_local_df
from tests.support import (
    collect_dicts,
    read_stored_rows,
    tokenize,
    collect_sorted_tuples,
)
from tests.toy_records import make_toy_records

SENTENCE_SCHEMA = f"{TOKENS_COL} array<string>, weight bigint"


def token_context_pairs(sentences, window):
    pairs = (
        (token, [*s[max(i - window, 0) : i], *s[i + 1 :][:window]])
        for s in sentences
        for i, token in enumerate(s)
    )
    return [(token, context) for token, context in pairs if context]


def test_training_step_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    sentences = [[0, 1, 2, 1, 3], [4], [2, 0]]
    negative_id = 5
    initial_weights = rng.normal(size=(2, 6, 4))

    def loss(weights):
        scores = [
            (weights[1] @ weights[0][context].mean(axis=0), token)
            for token, context in pairs
        ]
        return sum(
            np.logaddexp(0, -logits[token]) + 3 * np.logaddexp(0, logits[negative_id])
            for logits, token in scores
        )

    pairs = token_context_pairs(sentences, window=2)
    deltas = 1e-6 * np.eye(initial_weights.size).reshape(-1, *initial_weights.shape)
    gradient = np.reshape(
        [
            (loss(initial_weights + delta) - loss(initial_weights - delta)) / 2e-6
            for delta in deltas
        ],
        initial_weights.shape,
    )
    ids_per_layer = [i for _, context in pairs for i in context], [
        i for t, _ in pairs for i in [t, *[negative_id] * 3]
    ]
    usage_counts = np.array([np.bincount(ids, minlength=6) for ids in ids_per_layer])

    layers = [
        EmbeddingLayer(vectors.copy(), np.zeros(6)) for vectors in initial_weights
    ]
    corpus = np.concatenate(sentences), np.repeat(range(3), [5, 1, 2])
    train_block(
        *layers,
        *corpus,
        np.eye(6)[negative_id],
        window=2,
        negatives=3,
        rates=(0.1, 0),
        random=rng,
    )
    expected = (
        initial_weights - 0.1 * gradient / np.sqrt(usage_counts.clip(1))[..., None]
    )
    np.testing.assert_allclose([layer.vectors for layer in layers], expected, atol=1e-7)
    np.testing.assert_equal([layer.uses for layer in layers], usage_counts)


def test_merge_weights_updates_by_usage_and_preserves_untrained_rows(spark):
    schema = "token string, n bigint, vector array<float>, output_vector array<float>"
    vectors_df = create_local_df(
        spark, [("aa", 9, [1.0], [2.0]), ("bb", 1, [3.0], [4.0])], schema
    )
    updates = [("aa", 9, [4.0], 3.0, [7.0], 0.0), ("aa", 9, [8.0], 1.0, [7.0], 0.0)]
    merged_df = context_predictor._merge_block_updates(
        vectors_df, create_local_df(spark, updates, context_predictor._TRAINED_SCHEMA)
    )
    assert collect_sorted_tuples(merged_df) == [
        ("aa", 9, [5.0], [2.0]),
        ("bb", 1, [3.0], [4.0]),
    ]


def test_negative_pools_follow_noise_distribution_and_duplicates_span_blocks(spark):
    vocab_df = spark.range(60_000).selectExpr(
        "string(id) AS token", "CASE WHEN id < 10 THEN 10000 ELSE 1 END AS n"
    )
    pools_df = context_predictor._build_noise_pools(
        vocab_df, 10 * 1_000 + 59_990, n_blocks=5, seed=0
    )
    shares_df = pools_df.groupBy("block").agg(
        F.expr("sum(noise) FILTER (WHERE n > 1) / sum(noise) AS share"), F.count("*")
    )
    assert collect_sorted_tuples(shares_df) == [
        (b, pytest.approx(1 / 7, rel=0.05), pytest.approx(7_000, rel=0.05))
        for b in range(5)
    ]
    assigned_df = context_predictor._assign_blocks(
        create_local_df(spark, [(["aa", "bb"], 604)], SENTENCE_SCHEMA),
        waves=2,
        width=3,
        seed=0,
    )
    assert (
        sorted(
            weight
            for *_, weight in set(collect_sorted_tuples(assigned_df.drop(TOKENS_COL)))
        )
        == [100] * 2 + [101] * 4
    )


def test_fit_reaches_low_loss_and_clusters_tokens_by_sector(spark, data_dir):
    records = read_stored_rows(data_dir, "fund_records")
    rows = collect_dicts(fit_context_predictor(spark, data_dir))
    sentences = [tokenize(record["description"]) for record in records]
    sector_counts = defaultdict(Counter)
    for record, sentence in zip(records, sentences):
        for token in sentence:
            sector_counts[token][record["sector"]] += 1
    assert sorted((row["token"], row["n"]) for row in rows) == sorted(
        (t, counter.total()) for t, counter in sector_counts.items()
    )

    token_to_index = {row["token"]: index for index, row in enumerate(rows)}
    inputs, outputs, counts = (
        np.array([row[name] for row in rows])
        for name in ("vector", "output_vector", "n")
    )
    assert (
        inputs.shape == outputs.shape == (len(rows), 100) and inputs.any(axis=1).all()
    )
    pairs = token_context_pairs(
        [list(map(token_to_index.get, sentence)) for sentence in sentences], window=5
    )[::20]
    scores = (
        np.array([inputs[context].mean(axis=0) for _, context in pairs]) @ outputs.T
    )
    positive_loss = np.logaddexp(
        0, -scores[np.arange(len(pairs)), [token for token, _ in pairs]]
    )
    assert (
        np.mean(
            positive_loss
            + 5 * np.average(np.logaddexp(0, scores), axis=1, weights=counts**0.75)
        )
        < 1.8
    )

    frequent_vectors = normalize_rows(inputs[counts >= 20])
    top_sectors = np.array(
        [
            str(sector_counts[row["token"]].most_common(1)[0][0])
            for row in rows
            if row["n"] >= 20
        ]
    )
    nearest = (
        frequent_vectors @ frequent_vectors.T - 9 * np.eye(len(frequent_vectors))
    ).argmax(axis=1)
    assert np.mean(top_sectors[nearest] == top_sectors) > 3 * np.mean(
        top_sectors[:, None] == top_sectors
    )


def test_training_respects_settings_handles_edge_cases_and_is_deterministic(spark):
    rows = [
        (["aa", "rare", "bb"], 1),
        (["bb", "aa", "cc"], 40),
        (["alone"], 5),
        ([], 3),
        (["once", "only"], 1),
    ]
    sentences_df = create_local_df(spark, rows, SENTENCE_SCHEMA)
    settings = CbowSettings(
        dimensions=3, window=1, min_count=2, passes=1, block_tokens=30, steps_per_pass=2
    )
    first, second = (
        collect_sorted_tuples(train_cbow_vectors(sentences_df.repartition(n), settings))
        for n in (1, 3)
    )
    assert [row[:2] for row in first] == [
        ("aa", 41),
        ("alone", 5),
        ("bb", 41),
        ("cc", 40),
    ]
    np.testing.assert_allclose(
        [row[2:] for row in first], [row[2:] for row in second], atol=1e-6
    )
    assert all(len(vector) == 3 and any(vector) for _, _, vector, _ in first)
    assert train_cbow_vectors(sentences_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="positive"):
        CbowSettings(window=0)


def test_bundle_trains_on_cbow_vectors_and_persists_the_method(spark, tmp_path):
    ModelBundle.fit(
        TrainingSet.build(make_toy_records(spark), word_vectors="cbow"), "decision_tree"
    ).save(f"{tmp_path}/m")
    bundle = ModelBundle.load(spark, f"{tmp_path}/m")
    assert bundle.featurizer.word_vectors.method == "cbow"
    assert bundle.score_one("treasury madrid")["sector_pred"] == "S1311"


def test_merge_averages_across_arrow_batches_without_aggregation_buffers(spark, capsys):
    schema = "token string, n bigint, vector array<float>, output_vector array<float>"
    vectors_df = create_local_df(
        spark, [(token, 1, [0.0], [0.0]) for token in ("aa", "bb", "cc")], schema
    )
    updates = [
        (token, 1, [float(i)], 1.0, [2.0], float(i))
        for token in ("aa", "cc")
        for i in range(7)
    ]
    merged_df = context_predictor._merge_block_updates(
        vectors_df, create_local_df(spark, updates, context_predictor._TRAINED_SCHEMA)
    )
    merged_df.explain()
    assert "Aggregate" not in capsys.readouterr().out
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert collect_sorted_tuples(merged_df) == [
            ("aa", 1, [3.0], [2.0]),
            ("bb", 1, [0.0], [0.0]),
            ("cc", 1, [3.0], [2.0]),
        ]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
