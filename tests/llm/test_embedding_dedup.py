from dataclasses import replace
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlabel.functions.matrices import normalize_rows
from fundlabel.llm import embedding_links
from fundlabel.llm.cross_polytope import HashTables, hadamard_transform
from fundlabel.llm.embedding_dedup import find_near_duplicate_vectors
from fundlabel.llm.embedding_links import LinkSettings
from fundlabel.runtime import create_local_df
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<float>, label int"
HIGH_RECALL_SETTINGS = LinkSettings(recall=1 - 1e-7)


def brute_force_groups(ids, vectors, labels, min_cosine=0.93):
    """Compare all pairs and return (id, link count, component id, keep flag) tuples sorted by id.

    The component id is the smallest id in the connected component.
    """
    ids = np.array(ids)
    unit_vectors = normalize_rows(np.float32(vectors).astype(float))
    labels = np.array(labels)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    components = ids
    while not np.array_equal(
        next_components := np.where(adjacency, components, ids.max()).min(axis=1),
        components,
    ):
        components = next_components
    return sorted(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            components.tolist(),
            ids == components,
        )
    )


def random_vectors_at_cosine(rng, unit_vectors, cosine):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, vectors, labels):
    return create_local_df(
        spark, zip(range(len(vectors)), vectors.tolist(), map(int, labels)), SCHEMA
    ).coalesce(3)


def test_fast_hadamard_transform_matches_matrix_product():
    columns = np.random.default_rng(0).normal(size=(32, 5))
    np.testing.assert_allclose(
        hadamard_transform(columns.copy()),
        reduce(np.kron, [[[1, 1], [1, -1]]] * 5) @ columns,
    )


@pytest.mark.parametrize(
    ("width", "n_cells"), [(3, 1), (64, 1), (64, 10_000), (100, 1e6)]
)
def test_pairs_at_threshold_collide_at_target_recall_for_any_size(width, n_cells):
    rng = np.random.default_rng(1)
    tables = HashTables.plan(width, n_cells, 0.93, 0.99, probes=4, seed=0)
    base_vectors = normalize_rows(rng.normal(size=(2_000, width)))
    unit_vectors = np.vstack(
        [base_vectors, random_vectors_at_cosine(rng, base_vectors, 0.93)]
    )
    pairs = np.arange(4_000).reshape(2, -1)
    assert (
        np.any(
            [
                tables.meet(unit_vectors, *pairs, table)
                for table in range(tables.n_tables)
            ],
            axis=0,
        ).mean()
        >= 0.98
    )
    assert (
        tables.meet(unit_vectors, *pairs, 0).mean()
        > replace(tables, probes=1).meet(unit_vectors, *pairs, 0).mean()
    )
    assert (
        width < 10
        or tables.meet(unit_vectors, pairs[0], pairs[1, ::-1], 0).mean() < 0.005
    )


def test_high_recall_with_no_links_below_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(1_000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            random_vectors_at_cosine(rng, base_vectors[:500], 0.93001),
            random_vectors_at_cosine(rng, base_vectors[500:], 0.92999),
        ]
    )
    actual_counts = np.array(
        collect_sorted_tuples(
            find_near_duplicate_vectors(make_embeddings_df(spark, vectors, [0] * 2_000))
        )
    )[:, 1]
    expected_counts = np.array(brute_force_groups(range(2_000), vectors, [0] * 2_000))[
        :, 1
    ]
    assert (
        (actual_counts <= expected_counts).all()
        and expected_counts.sum() == 1_000
        and actual_counts.sum() >= 970
    )


@pytest.mark.parametrize(
    "settings",
    [HIGH_RECALL_SETTINGS, replace(HIGH_RECALL_SETTINGS, lane_rows=40)],
    ids=["cells", "tiles and cliques"],
)
def test_dense_clusters_chains_and_exact_duplicates_match_brute_force(spark, settings):
    rng = np.random.default_rng(3)
    centres = normalize_rows(rng.normal(size=(3, 24)))
    chain = [centres[2:]]
    for _ in range(30):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.95))
    cluster = random_vectors_at_cosine(
        rng, centres[[0] * 400], rng.uniform(0.95, 0.999, (400, 1))
    )
    vectors = np.vstack(
        [
            cluster,
            cluster[:30],
            3 * cluster[:5],
            centres[[1] * 50],
            *chain,
            rng.normal(size=(200, 24)),
        ]
    )
    vectors, labels = rng.permutation(vectors), rng.random(len(vectors)) < 0.1
    actual = collect_sorted_tuples(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, vectors, labels), settings
        )
    )
    assert actual == brute_force_groups(range(len(vectors)), vectors, labels)


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    captured_tiles = []
    original_tiles = embedding_links._tiles
    vectors = random_vectors_at_cosine(
        rng, normalize_rows(rng.normal(size=(1, 64)))[[0] * 3_000], 0.995
    )
    monkeypatch.setattr(
        embedding_links,
        "_tiles",
        lambda *args: captured_tiles.append(original_tiles(*args)) or captured_tiles[0],
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors, [0] * 3_000), LinkSettings(lane_rows=50)
    )
    assert collect_sorted_tuples(result_df) == [
        (vec_id, 2_999, 0, vec_id == 0) for vec_id in range(3_000)
    ]
    assert captured_tiles[0].count() < 3_000


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, -float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [-1.0, -2.0], 1),
    ]
    rows += [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (30, [1e-300, 2e-300, 0.0], 1),
    ]
    df = create_local_df(spark, rows, SCHEMA.replace("float", "double"))
    df = df.withColumns(
        dict.fromkeys(["key", "group", "content", "n_links"], F.lit("mine"))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(14), 20, 21, 22, 23]]
    duplicates = [(vec_id, 3, 30, vec_id == 30) for vec_id in (None, 30, 31, 31)]
    assert collect_sorted_tuples(find_near_duplicate_vectors(df)) == [
        duplicates[0],
        *singletons,
        *duplicates[1:],
    ]
    assert (
        find_near_duplicate_vectors(df, label=None)
        .filter("component_id = 20 AND n_links = 6")
        .count()
        == 7
    )
    assert find_near_duplicate_vectors(df.limit(0)).collect() == []
