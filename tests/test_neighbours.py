"""Tests for nearest-neighbour search and voting, checked against brute-force search."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundlabel.functions.matrices import from_matrix
from fundlabel.operators import cells, sketches
from fundlabel.operators.neighbours import NeighbourIndex
from fundlabel.runtime import create_local_df, materialize
from tests.support import collect_sorted_tuples


def distances_to(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences)).round(6)


def majority_vote(labels: list[str], tie_break_order: list[str]) -> tuple[str, float]:
    votes = Counter(labels)
    winner = min(votes, key=lambda label: (-votes[label], tie_break_order.index(label)))
    return winner, votes[winner] / len(labels)


@pytest.mark.parametrize(
    ("sparse_pool_size", "region_points"), [(2, 35), (40, 35), (300, 100), (300, 2)]
)
def test_search_is_exact_across_blocks_and_salt_buckets(
    spark, sparse_pool_size, region_points
):
    rng = np.random.default_rng(3)
    # Points on a coarse grid produce many distance ties.
    vectors = rng.integers(9, size=(600, 3)) / 3
    queries = rng.integers(-2, 20, size=(150, 3)) / 6
    pools = [
        np.arange(len(vectors)),
        np.sort(rng.choice(len(vectors), sparse_pool_size, replace=False)),
    ]
    points = [
        (
            vector,
            [
                {"pool": pool, "row_id": row_id}
                for pool, ids in enumerate(pools)
                if row_id in ids
            ],
        )
        for row_id, vector in enumerate(vectors.tolist())
    ]
    schema = "vector array<double>, members array<struct<pool: int, row_id: bigint>>"
    index = NeighbourIndex.build(
        create_local_df(spark, points, schema), k=4, region_points=region_points
    )
    neighbours_df = index.search(
        create_local_df(
            spark, enumerate(queries.tolist()), "key int, vector array<double>"
        ),
        None,
        20,
    )

    expected = []
    for key, query in enumerate(queries):
        for pool, ids in enumerate(pools):
            nearest = sorted(zip(distances_to(vectors[ids], query), ids))[:4]
            expected += [(key, pool, distance, row_id) for distance, row_id in nearest]
    assert (
        collect_sorted_tuples(
            neighbours_df.select("key", "pool", "distance", "member.row_id")
        )
        == expected
    )


def test_query_vectors_are_not_broadcast_despite_small_size_estimate(
    spark, monkeypatch, capsys
):
    def materialize_and_explain(df):
        materialized_df = materialize(df)
        df.explain()
        return materialized_df

    monkeypatch.setattr(
        "fundlabel.operators.neighbours.materialize", materialize_and_explain
    )
    queries_df = spark.range(50, numPartitions=2).selectExpr(
        "id AS key", "array_repeat(double(id), 100) AS vector"
    )
    points_df = queries_df.selectExpr(
        "vector", "array(named_struct('pool', 0, 'row_id', key)) AS members"
    )
    neighbours_df = NeighbourIndex.build(points_df, k=1).search(queries_df)
    assert collect_sorted_tuples(
        neighbours_df.select("key", "member.row_id", "distance")
    ) == [(key, key, 0) for key in range(50)]
    plans = capsys.readouterr().out
    assert "Join" in plans and "BroadcastExchange" not in plans


def test_sketches_are_compact_and_bound_reconstruction_error():
    vectors = (
        np.random.default_rng(0).normal(size=(6, 100))
        * np.array([0, 1e-60, 1e-3, 1, 1, 1e6])[:, None]
    )
    encoded = sketches.encode(from_matrix(vectors))
    decoded, error_bounds = sketches.decode(pa.table({"sketch": encoded}))
    assert {len(sketch.as_py()) for sketch in encoded} == {108}
    assert (
        np.linalg.norm(cells.to_point_set(decoded).vectors - vectors, axis=1)
        <= error_bounds
    ).all()
    assert (error_bounds[2:] < 0.01 * np.linalg.norm(vectors[2:], axis=1)).all()


def test_full_vectors_are_shuffled_to_few_blocks_despite_near_duplicate_points(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    probe_counts = []
    original_search = NeighbourIndex._search_within_bounds
    vectors = (
        np.repeat(rng.normal(size=(600, 40)), 2, axis=0)
        + rng.normal(size=(1_200, 40)) * 1e-4
    )
    queries = np.vstack([rng.normal(size=(98, 40)), np.zeros(40), vectors[0]])
    points = [
        (vector, [{"pool": 0, "row_id": row_id}])
        for row_id, vector in enumerate(vectors.tolist())
    ]
    schema = "vector array<double>, members array<struct<pool: int, row_id: bigint>>"
    index = NeighbourIndex.build(
        create_local_df(spark, points, schema), k=3, region_points=30
    )

    def spy_search(index, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_search(index, probes_df, *args)

    monkeypatch.setattr(NeighbourIndex, "_search_within_bounds", spy_search)
    neighbours_df = index.search(
        create_local_df(
            spark, enumerate(queries.tolist()), "key int, vector array<double>"
        )
    )
    nearest = (
        distances_to(vectors, query).argsort(kind="stable")[:3] for query in queries
    )
    expected = [
        (key, rank_no, row_id)
        for key, ids in enumerate(nearest)
        for rank_no, row_id in enumerate(ids, 1)
    ]
    assert (
        collect_sorted_tuples(neighbours_df.select("key", "rank_no", "member.row_id"))
        == expected
    )
    assert index.layout.sizes.sum() >= 30 and probe_counts[0] <= 4 * len(queries)


@pytest.mark.parametrize("n_points", [5_000, 50_000])
def test_approximate_search_cost_per_query_is_independent_of_index_size(
    monkeypatch, n_points
):
    rng = np.random.default_rng(0)
    comparison_counts = []
    original_shortlist = cells._shortlist
    vectors = rng.normal(size=(n_points, 20))
    queries = rng.normal(size=(50, 20))

    def spy_shortlist(query_batch, bounds, points, *args):
        comparison_counts.append(len(query_batch) * len(points))
        return original_shortlist(query_batch, bounds, points, *args)

    monkeypatch.setattr(cells, "_shortlist", spy_shortlist)
    members = [[{"pool": 0, "row_id": row_id}] for row_id in range(n_points)]
    block_table = pa.table(
        {"vector": from_matrix(vectors), "members": members, "lot": range(n_points)}
    )
    query_table = pa.table(
        {"key": range(50), "vector": from_matrix(queries), "block": [0] * 50}
    )
    layout = cells.RegionLayout(vectors[: n_points // 100], np.full(n_points // 100, 2))
    result = cells.search_home(
        query_table,
        block_table,
        layout,
        n_pools=1,
        k=5,
        probes=cells.ProbeSettings(blocks=3, cells=4),
    )
    assert sum(comparison_counts) / len(queries) <= (1 + 4) * 2 * cells.POINTS_PER_CELL
    assert {(len(row["blocks"]), len(row["finds"])) for row in result.to_pylist()} == {
        (2, 5)
    }
