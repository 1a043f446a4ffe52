import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlabel.llm.arrays import HashIndex, bounded_slices, mix64
from fundlabel.llm.mapping import annotate, sanitize_text
from fundlabel.llm.samples import BinarySample, SampleSize, sample_texts_per_label
from fundlabel.llm.texts import WHITESPACE_TABLE, Words
from fundlabel.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    split_on_whitespace,
)
from tests.support import collect_sorted_tuples


@settings(deadline=None)
@given(st.lists(st.text("aAé日 \t\n\x00", max_size=40), max_size=6))
def test_word_split_matches_regex_and_hashes_do_not_collide(texts):
    words = Words.split(pa.array(texts, pa.string()), WHITESPACE_TABLE)
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.data.decode() == "".join(f"{word} " for word in expected)
    assert words.counts().tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_hash_index_returns_first_occurrence():
    hashes = np.sort(mix64(np.arange(200_000) // 2))
    lookup_hashes = mix64(np.arange(50_000, 150_000))
    expected = np.where(
        np.arange(50_000, 150_000) < 100_000, np.searchsorted(hashes, lookup_hashes), -1
    )
    np.testing.assert_array_equal(HashIndex(hashes).find(lookup_hashes), expected)


def test_slices_respect_limit_unless_single_item_exceeds_it():
    assert list(bounded_slices(np.array([2, 2, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def lengths(docs_df):
    def make_batch_fn():
        return lambda texts: {"size": [len(text) for text in texts.to_pylist()]}

    return annotate(docs_df, [sanitize_text("text")], make_batch_fn, "size long")


def test_annotate_overwrites_output_columns_and_preserves_others(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"size": F.lit("old"), "odd.name": F.lit(1), "input_0": F.lit(2)}
    )
    rows = collect_sorted_by_id(lengths(docs_df))
    assert [row["size"] for row in rows] == [
        len(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert [(row["text"], row["odd.name"], row["input_0"]) for row in rows] == [
        (text, 1, 2) for text in EDGE_CASE_TEXTS
    ]


def test_invalid_utf8_does_not_fail_task(spark):
    # The 0xFF byte deliberately makes the string invalid UTF-8.
    assert (
        lengths(
            spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
        )
        .first()
        .size
        == 3
    )


def test_filter_on_output_column_does_not_evaluate_udf_twice(spark, capsys):
    lengths(make_documents_df(spark, ["a"])).filter("size > 0").explain("formatted")
    assert capsys.readouterr().out.count(") ArrowEvalPython") == 1


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, ["a" * (10 if doc_id % 2 else 100) for doc_id in range(2_000)]
    )

    def collect_sample(df):
        return collect_sorted_tuples(
            sample_texts_per_label(
                df, F.col("doc_id") % 2, SampleSize(50, 2_000), "doc_id", "text", 0
            )
        )

    sampled_rows = collect_sample(docs_df)
    assert sampled_rows == collect_sample(docs_df.repartition(5))
    assert [label for label, *_ in sampled_rows].count(0) == 20 and 30 <= [
        label for label, *_ in sampled_rows
    ].count(1) <= 50


def test_binary_sample_records_prior_shift(spark):
    rows = [(doc_id, int(doc_id < 20)) for doc_id in range(1_020)] + [
        (5, None),
        (6, 7),
        (None, 1),
        (9_999, 1),
        (0, 1),
    ]
    labels_df = create_local_df(spark, rows, "doc_id bigint, flag int")
    docs_df = make_documents_df(spark, ["a"] * 1_020)
    sample = BinarySample.draw(
        docs_df, labels_df, "flag", SampleSize(100, 50), "doc_id", "text", 0
    )
    assert np.bincount(sample.labels).tolist() == [50, 20]
    assert sample.prior_shift == np.log(51 / 1_001)
