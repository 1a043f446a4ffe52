import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fundlabel.llm.block_search import BlockIndex, SearchSettings, Shard, quantize
from fundlabel.runtime import create_local_df
from tests.support import collect_sorted_tuples


def make_quantized_df(spark, rows):
    df = create_local_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).withColumn("terms", F.lit("old"))
    return quantize(df, "vec_id", "embedding")


def brute_force_top_k(vectors: dict, query_ids, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in query_ids:
        scores = sorted(
            (-sum(map(int.__mul__, quantized[query_id], candidate)), vec_id)
            for vec_id, candidate in quantized.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("magnitude", "settings"),
    [(0.002, SearchSettings(4, 100)), (50, SearchSettings()), (1e5, SearchSettings(7))],
)
def test_search_matches_brute_force_with_ties_and_large_scores(
    spark, magnitude, settings
):
    vectors = dict(
        enumerate(
            (magnitude * np.random.default_rng(0).normal(size=(200, 5))).tolist(), -20
        )
    )
    vectors |= {300: vectors[0], 301: vectors[0], 305: [], 310: [magnitude]}
    invalid_rows = [
        (400, None),
        (405, [None]),
        (410, [math.nan]),
        (415, [-math.inf]),
        (None, [1.0]),
        (300, vectors[0]),
    ]
    df = make_quantized_df(spark, [*vectors.items(), *invalid_rows])
    result_df = BlockIndex.build(df, settings).search(df.filter("id % 5 = 0"), k=10)
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 10
    )


def test_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(np.eye(16), 30, axis=0) + rng.normal(scale=0.02, size=(480, 16))
    index = BlockIndex.build(
        make_quantized_df(spark, enumerate(vectors.tolist())),
        SearchSettings(block_rows=10),
    )
    shard = Shard(index.blocks.toArrow(), np.full(16, 1024.0))
    _, ids, _ = shard.top(1024 * np.eye(16)[[3]], 5)
    assert set(ids // 30) == {3} and shard.blocks_scored <= 8 < len(shard.ids) / 4


def test_prunes_whole_shards_for_clustered_vectors(spark, monkeypatch):
    visit_counts = []
    original_visit = BlockIndex._visit
    monkeypatch.setattr(
        BlockIndex,
        "_visit",
        lambda *args: visit_counts.append(args[1].count()) or original_visit(*args),
    )
    vectors = np.repeat(np.eye(16), 60, axis=0) + np.random.default_rng(3).normal(
        scale=0.02, size=(960, 16)
    )
    df = make_quantized_df(spark, enumerate(vectors.tolist()))
    index = BlockIndex.build(df, SearchSettings(block_rows=10, task_values=16 * 40))
    expected = brute_force_top_k(
        dict(enumerate(vectors.tolist())), range(0, 960, 10), 10
    )
    assert collect_sorted_tuples(index.search(df.filter("id % 10 = 0"))) == expected
    assert index.regions.sizes.sum() >= 20 and sum(visit_counts) <= 3 * 96


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    rng = np.random.default_rng(2)
    vectors = {
        vec_id: [2.0, -2.0, 2.0] if vec_id % 3 == 0 else rng.normal(size=3).tolist()
        for vec_id in range(-300, 600)
    }
    df = make_quantized_df(spark, vectors.items())
    result_df = BlockIndex.build(df, SearchSettings(block_rows=4)).search(
        df.filter("id % 50 = 0"), k=10
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        vectors, range(-300, 600, 50), 10
    )


def test_handles_small_and_empty_inputs(spark):
    pair_df = make_quantized_df(spark, [(1, [1.0]), (2, [-1.0])])
    empty_df = make_quantized_df(spark, [])
    assert collect_sorted_tuples(BlockIndex.build(pair_df).search(pair_df)) == [
        (1, 1, 2, -(2**20)),
        (2, 1, 1, -(2**20)),
    ]
    assert (
        BlockIndex.build(pair_df)
        .search(pair_df, k=1, skip_own=False)
        .filter("query_id = candidate_id")
        .count()
        == 2
    )
    assert (
        BlockIndex.build(pair_df.filter("id = 1"))
        .search(pair_df.filter("id = 1"))
        .collect()
        == []
    )
    assert (
        BlockIndex.build(empty_df).search(pair_df).collect()
        == BlockIndex.build(pair_df).search(empty_df).collect()
        == []
    )


def test_raises_when_scores_may_overflow_int64(spark):
    df = make_quantized_df(spark, [(1, [1e9]), (2, [1e9])])
    with pytest.raises(PythonException, match="may not fit 64 bits"):
        BlockIndex.build(df).search(df).collect()
