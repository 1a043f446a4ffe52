import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlabel.llm.arrays import HashIndex
from fundlabel.llm.decontamination import (
    OverlapRule,
    WindowSet,
    find_overlap,
    remove_contaminated_documents,
    remove_contaminated_passages,
)
from fundlabel.llm.texts import Words
from fundlabel.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    ascii_lower,
    random_words,
)
from tests.support import collect_sorted_tuples


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_overlap(text, items, window_size):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        length = min(window_size, len(item_words))
        windows = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        }
        for start in range(len(words) - length + 1) if length else []:
            if tuple(words[start : start + length]) in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(window=3), OverlapRule(shard_bytes=400)]
)
def test_overlap_matches_brute_force(spark, rule):
    rng = random.Random(0)
    item_texts = [
        " ".join(random_words(rng, length))
        for length in (1, 2, 5, 12, 13, 14, 30, 30, 30)
    ]
    items = [*enumerate(item_texts, 5), (9, item_texts[4]), (100, item_texts[6])]
    items += [(None, "SAME text"), (1, None), (2, "?!"), (3, "ΟΔΟΣ")]
    doc_texts = [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} {item_texts[4]}",
        *item_texts[1].split(),
        item_texts[4].upper().replace(" ", ",\n"),
    ]
    for _ in range(60):
        excerpt = rng.choice(item_texts).split()[rng.choice([0, 0, 1, 9]) :][
            : rng.choice([12, 13, 40])
        ]
        doc_texts.append(
            " ".join([*random_words(rng, rng.choice([0, 5, 247, 248])), *excerpt])
        )
    rows = collect_sorted_by_id(
        find_overlap(
            make_documents_df(spark, doc_texts), make_benchmark_df(spark, items), rule
        )
    )
    actual = [
        (row["n_words"], row["hit_words"], row["item_ids"], row["contaminated"])
        for row in rows
    ]
    assert actual == [
        brute_force_overlap(text, items, rule.window) for text in doc_texts
    ]


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.ones(words.offsets[-1], np.uint64)
    )
    windows = WindowSet.build(
        pa.table({"item_id": ["a", "b"], "text": ["red fox", "blue fox"]}), 13
    )
    result = windows.scan(
        pa.array(["green fox", "a blue fox"]), HashIndex(windows.hashes)
    )
    assert (result["item_ids"], result["hit_words"].to_pylist()) == (
        [[], ["b"]],
        [[], [1, 2]],
    )


def test_removes_contaminated_passages_by_span(spark):
    docs_df = make_documents_df(spark, ["Él: Red, fox! and red fox", "clean", None])
    rows = collect_sorted_by_id(
        remove_contaminated_passages(
            docs_df, make_benchmark_df(spark, [(1, "red fox")])
        )
    )
    assert [row["clean_text"] for row in rows] == ["Él: ! and ", "clean", None]
    assert [[tuple(span.values()) for span in row["hit_spans"]] for row in rows] == [
        [(4, 12), (18, 25)],
        [],
        [],
    ]


def test_document_removal_preserves_duplicate_rows_and_conflicting_columns(spark):
    docs_df = make_documents_df(
        spark, ["red fox", "clean", "clean", None], [1, 2, 2, None]
    )
    clean_df = remove_contaminated_documents(
        docs_df.withColumn("contaminated", F.lit(True)),
        make_benchmark_df(spark, [(1, "red fox")]),
    )
    assert collect_sorted_tuples(clean_df) == [
        (None, None, True),
        (2, "clean", True),
        (2, "clean", True),
    ]


def test_handles_empty_inputs(spark):
    assert (
        find_overlap(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    assert (
        not find_overlap(make_documents_df(spark, ["a"]), make_benchmark_df(spark, []))
        .first()
        .contaminated
    )
