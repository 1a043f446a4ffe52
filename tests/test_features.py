from collections import Counter, defaultdict

import numpy as np
import pytest

from fundlabel.features.embedding import (
    BROADCAST_VALUES,
    EMBEDDING_COL,
    KNOWN_TOKENS_COL,
    TOKENS_COL,
    WordVectors,
)
from fundlabel.features.indicators import Indicators
from fundlabel.features.word_vectors import train_cooccurrence_vectors
from fundlabel.queries.features import fit_word_vectors
from fundlabel.runtime import create_local_df
from tests.support import collect_dicts, read_stored_rows, tokenize

VECTOR_SCHEMA = "token string, vector array<float>"
parametrize_join_strategy = pytest.mark.parametrize(
    "broadcast_values", [BROADCAST_VALUES, -1], ids=["broadcast", "join"]
)


def make_tokens_df(spark, token_lists: list, weights: list[int] | None = None):
    rows = zip(range(len(token_lists)), token_lists, weights or [1] * len(token_lists))
    return create_local_df(
        spark, rows, f"id int, {TOKENS_COL} array<string>, weight bigint"
    )


def fit_vectors(sentences_df, **options) -> dict[str, np.ndarray]:
    return {
        row["token"]: np.array(row["vector"])
        for row in collect_dicts(train_cooccurrence_vectors(sentences_df, **options))
    }


@parametrize_join_strategy
def test_mean_embedding_ignores_out_of_vocabulary_tokens(spark, broadcast_values):
    vectors_df = create_local_df(
        spark, [("bond", [1.0, 0.0]), ("swap", [4.0, 3.0])], VECTOR_SCHEMA
    )
    token_lists = [
        ["swap", "bond"],
        ["bond", "other"],
        ["bond", "swap", "bond"],
        ["other"],
        [],
        None,
        ["swap"] * 40_000,
    ]
    embedded_rows = collect_dicts(
        WordVectors(vectors_df, 2, broadcast_values)
        .embed(make_tokens_df(spark, token_lists))
        .orderBy("id")
    )
    expected_means = [[2.5, 1.5], [1, 0], [2, 1], [0, 0], [0, 0], [0, 0], [4, 3]]
    np.testing.assert_allclose(
        [row[EMBEDDING_COL] for row in embedded_rows], expected_means
    )
    expected_tokens = [
        sorted(token for token in tokens or [] if token != "other")
        for tokens in token_lists
    ]
    assert [row[KNOWN_TOKENS_COL] for row in embedded_rows] == expected_tokens


def test_input_is_scanned_once_when_vocabulary_is_too_large_to_broadcast(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tokens_df = make_tokens_df(spark, [["bond", "swap"], ["bond"], ["other"]] * 5)
    vectors = WordVectors(
        create_local_df(spark, [("bond", [1.0]), ("swap", [4.0])], VECTOR_SCHEMA),
        1,
        broadcast_values=0,
    )
    embedded_rows = collect_dicts(
        vectors.embed(tokens_df.mapInArrow(count_rows, tokens_df.schema))
    )
    assert Counter(row[EMBEDDING_COL][0] for row in embedded_rows) == {
        2.5: 5,
        1: 5,
        0: 5,
    }
    assert rows_read.value == 15


@parametrize_join_strategy
def test_empty_vocabulary_produces_zero_embeddings(spark, broadcast_values):
    vectors = WordVectors(
        train_cooccurrence_vectors(make_tokens_df(spark, [[]]), 3), 3, broadcast_values
    )
    assert vectors.embed(make_tokens_df(spark, [["bond"]])).first()[EMBEDDING_COL] == [
        0,
        0,
        0,
    ]


def test_join_with_small_arrow_batches_matches_broadcast_vectors(spark):
    rng = np.random.default_rng(0)
    sentences_df = make_tokens_df(
        spark, [[f"w{word}" for word in rng.integers(30, size=4)] for _ in range(200)]
    )
    expected = fit_vectors(sentences_df, dimensions=8)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        join_vectors = fit_vectors(sentences_df, dimensions=8, broadcast_values=-1)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert join_vectors.keys() == expected.keys()
    np.testing.assert_allclose(
        [join_vectors[token] for token in expected], list(expected.values()), atol=1e-2
    )


def test_weight_is_equivalent_to_repeated_rows(spark):
    token_lists = [["aa", "bb"], ["bb", "cc", "dd"], ["ee"], ["dd", "ff"]]
    weighted = fit_vectors(
        make_tokens_df(spark, token_lists, [5, 1, 1, 1]), dimensions=3
    )
    repeated = fit_vectors(
        make_tokens_df(spark, token_lists + token_lists[:1] * 4), dimensions=3
    )
    np.testing.assert_allclose(
        [repeated[token] for token in weighted], list(weighted.values()), atol=1e-3
    )


def test_word_vectors_cluster_tokens_by_sector(spark, data_dir):
    sector_counts = defaultdict(Counter)
    for record in read_stored_rows(data_dir, "fund_records"):
        for token in tokenize(record["description"]):
            sector_counts[token][record["sector"]] += 1
    vector_rows = collect_dicts(fit_word_vectors(spark, data_dir))
    assert sorted(row["token"] for row in vector_rows) == sorted(sector_counts)
    assert all(row["n"] == sector_counts[row["token"]].total() for row in vector_rows)
    matrix = np.array([row["vector"] for row in vector_rows])
    assert (
        matrix.shape[1] == 100
        and np.isfinite(matrix).all()
        and matrix.any(axis=1).all()
    )

    is_frequent = [sector_counts[row["token"]].total() >= 20 for row in vector_rows]
    top_sectors = np.array(
        [str(sector_counts[row["token"]].most_common(1)[0][0]) for row in vector_rows]
    )[is_frequent]
    unit_vectors = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[is_frequent]
    nearest = (unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))).argmax(
        axis=1
    )
    assert (top_sectors[nearest] == top_sectors).mean() >= 2 * (
        top_sectors[:, None] == top_sectors
    ).mean()


def test_rejects_high_cardinality_attribute(spark):
    codes_df = spark.range(30).selectExpr("string(id) AS code")
    assert len(Indicators.fit(codes_df, ["code"], max_categories=30).names) == 30
    with pytest.raises(ValueError, match="distinct values"):
        Indicators.fit(codes_df, ["code"], max_categories=29)


def test_broadcast_training_does_not_join_vectors_to_token_pairs(spark, monkeypatch):
    sentences_df = make_tokens_df(
        spark, [["aa", "bb"], ["bb", "cc", "dd"], ["ee"], ["dd", "ff"]], [5, 1, 1, 1]
    )
    join_vectors = fit_vectors(sentences_df, dimensions=3, broadcast_values=-1)
    monkeypatch.setattr(type(sentences_df), "join", None)
    broadcast_vectors = fit_vectors(sentences_df, dimensions=3)
    np.testing.assert_allclose(
        [broadcast_vectors[token] for token in join_vectors],
        list(join_vectors.values()),
        atol=1e-3,
    )
