import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fundlabel.llm.anchors import build_block_codes, link_fingerprints
from fundlabel.llm.components import connected_components
from fundlabel.llm.simhash import drop_near_duplicates, near_duplicate_groups
from fundlabel.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    random_words,
    split_on_whitespace,
)
from tests.support import collect_sorted_tuples


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint(text) -> int:
    words = split_on_whitespace(text)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def smallest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(6):
        words = random_words(rng, 400)
        for _ in range(20):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    expected = smallest_reachable(fingerprints, find_hamming_pairs(fingerprints, 4))
    rows = collect_sorted_by_id(
        near_duplicate_groups(
            make_documents_df(spark, texts).withColumn("fingerprint", F.lit("old"))
        )
    )
    assert [(row["fingerprint"], row["component_id"]) for row in rows] == list(
        zip(fingerprints.values(), expected.values())
    )
    assert len(set(expected.values())) < len(set(fingerprints.values())) - 30


@pytest.mark.parametrize(
    ("distance", "blocks", "tile_homes"),
    [(4, 2, 2_048), (4, 2, 2), (4, 3, 3), (1, 4, 2_048)],
)
def test_anchor_links_preserve_components_for_any_differing_bits(
    spark, distance, blocks, tile_homes
):
    rng, values = random.Random(1), set()

    def flip_random_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    for _ in range(300):
        value = rng.getrandbits(64)
        values |= {
            value,
            flip_random_bits(value, rng.choice([distance, distance, distance + 1])),
        }
    values |= {flip_random_bits(value, 5, range(22)) for _ in range(120)}
    fingerprints = {to_signed_int64(value): value for value in values}
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints] * 2, "fingerprint bigint"
    )
    edges = collect_sorted_tuples(
        link_fingerprints(fingerprints_df, distance, blocks, tile_homes)
    )
    assert smallest_reachable(fingerprints, edges) == smallest_reachable(
        fingerprints, find_hamming_pairs(fingerprints, distance)
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    cluster = [(1 << a | 1 << b,) for a, b in combinations(range(63), 2)]
    assert link_fingerprints(
        create_local_df(spark, cluster, "fingerprint bigint"), 4
    ).count() < 100 * len(cluster)


def test_rejects_distance_requiring_excessive_replication():
    with pytest.raises(ValueError, match="blocks"):
        build_block_codes(6, 2)


def test_connected_components_handles_long_path_hub_and_duplicate_or_null_edges(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((900, leaf) for leaf in range(500, 1_300))]
    components_df = connected_components(
        create_local_df(spark, [*edges, *edges[:5], (None, 3)], "a bigint, b bigint")
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (3, "other"),
        (None, "keyless"),
        (7, None),
        (8, ""),
    ]
    docs_df = create_local_df(spark, rows, "doc_id bigint, text string").withColumns(
        {"root": F.lit(1), "member": F.lit(2)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df) == [
        (None, "keyless", 1, 2),
        (3, "A  b", 1, 2),
        (3, "other", 1, 2),
        (7, None, 1, 2),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
