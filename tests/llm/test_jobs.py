"""Test the built-in jobs and the corpus pipeline on the sample tables."""

import hashlib
import math
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from fundlabel.llm import queries, queries_sql
from fundlabel.llm.pieces import DEFAULT_MODEL
from fundlabel.runtime import create_local_df, materialize
from fundlabel.sources.tables import table_path
from tests.llm.support import EDGE_CASE_TEXTS, split_on_whitespace
from tests.llm.test_alignment import plain_alignment, reference_scores
from tests.llm.test_embedding_dedup import brute_force_groups
from tests.llm.test_simhash import find_hamming_pairs, fingerprint, smallest_reachable
from tests.support import assert_same_table, running_ahead, read_stored_rows

JOBS = [
    queries.benchmark_overlap,
    queries.nearest_embeddings,
    queries.document_languages,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.piece_round_trip,
    queries.sentence_token_counts,
    queries.language_model_scores,
    queries.simhash_groups,
    queries.personal_data,
    queries.embedding_groups,
    queries.token_alignment,
]


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    with running_ahead(spark, JOBS, data_dir) as results:
        yield results


@pytest.fixture(scope="module")
def docs(data_dir):
    return sorted(
        read_stored_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )


@pytest.fixture(scope="module")
def beside_docs(result_of, docs):
    def zip_with_docs(job):
        rows = result_of(job).sort_by("doc_id").to_pylist()
        assert [row["doc_id"] for row in rows] == [doc["doc_id"] for doc in docs]
        return list(zip(rows, docs))

    return zip_with_docs


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc, n_folds: int) -> int:
    return zlib.crc32(str(doc["doc_id"]).encode()) % n_folds


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["overlap", "nearest"],
)
def test_job_matches_reference_sql(result_of, data_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        assert_same_table(result_of(job), connection.sql(sql).to_arrow_table())


def test_language_accuracy_on_held_out_set(beside_docs):
    pairs = beside_docs(queries.document_languages)
    assert all(
        row["held_out"] == (assign_fold(doc, 5) == 0) and 0 <= row["score"] <= 1
        for row, doc in pairs
    )
    assert (
        np.mean(
            [row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]]
        )
        >= 0.98
    )
    assert np.mean([row["rejected"] for row, _ in pairs]) < 0.03


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds", "threshold", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0, 5, 0.5, 0.92),
        (queries.quality_scores, "quality", 2, 4, 0.7, 0.97),
    ],
)
def test_classifier_accuracy_on_held_out_set(
    beside_docs, data_dir, job, label, fold, folds, threshold, accuracy
):
    rows_by_id = {doc["doc_id"]: row for row, doc in beside_docs(job)}
    assert all(
        row["held_out"] == (assign_fold(row, folds) == fold)
        for row in rows_by_id.values()
    )
    assert all(
        row["predicted"] == (row["score"] >= threshold) for row in rows_by_id.values()
    )
    held_out_labels = [
        label_row
        for label_row in read_stored_rows(data_dir, "labels")
        if rows_by_id[label_row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                rows_by_id[label_row["doc_id"]]["predicted"] == label_row[label]
                for label_row in held_out_labels
            ]
        )
        >= accuracy
    )


def test_toxicity_recall_and_precision_on_held_out_set(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, dataset_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, dataset_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = Counter(map(tuple, held_out_df.select("toxic", "predicted").collect()))
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0]) and confusion[
        1, 1
    ] >= 0.97 * (confusion[1, 1] + confusion[0, 1])


def test_embedding_groups_match_brute_force(result_of, data_dir):
    columns = pq.read_table(
        table_path(data_dir, "embeddings"), columns=["vec_id", "embedding", "label"]
    ).to_pydict()
    rows = result_of(queries.embedding_groups).to_pylist()
    assert sorted(tuple(row.values()) for row in rows) == brute_force_groups(
        *columns.values()
    )


def test_alignments_match_full_text_reference(beside_docs, docs):
    alignments = [plain_alignment(doc["text"]) for doc in docs]
    for (row, _), expected, scores in zip(
        beside_docs(queries.token_alignment), alignments, reference_scores(alignments)
    ):
        assert all(
            row[name] == expected[name]
            for name in ("n_a", "n_b", "n_groups", "n_links")
        )
        assert (row["n_best"], row["count_sum"]) == scores
        assert row["groups_sha256"] == (
            expected["groups"] and sha256(expected["groups"])
        )


def test_token_digests_and_sentence_counts_match_sentencepiece(
    result_of, beside_docs, library
):
    token_counts_by_doc = Counter()
    for sentence in result_of(queries.sentence_token_counts).to_pylist():
        token_counts_by_doc[sentence["doc_id"]] += sentence["n_tokens"]
    for row, doc in beside_docs(queries.piece_round_trip):
        ids = library.encode(doc["text"] or "")
        assert row["n_tokens"] == len(ids) == token_counts_by_doc[doc["doc_id"]]
        assert row["ids_sha256"] == sha256(",".join(map(str, ids)))
        assert row["decoded_sha256"] == sha256(library.decode(ids))


def test_base_score_matches_unigram_model_and_context_improves_score(beside_docs, docs):
    train_counts = Counter(
        token
        for doc in docs
        if assign_fold(doc, 5) != 1
        for token in [*split_on_whitespace(doc["text"]), None]
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    pairs = beside_docs(queries.language_model_scores)
    for row, doc in pairs:
        token_counts = [
            train_counts[token] for token in [*split_on_whitespace(doc["text"]), None]
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row["held_out"] == (assign_fold(doc, 5) == 1)
        assert row["base_score"] == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
            rel=1e-11,
        )
    assert {row["train_tokens"] for row, _ in pairs} == {train_counts.total()}
    assert (
        sum(row["score"] - row["base_score"] for row, _ in pairs if row["held_out"]) > 0
    )


def near_duplicate_groups(docs) -> dict[int, int]:
    fingerprints = {doc["doc_id"]: fingerprint(doc["text"]) for doc in docs}
    return smallest_reachable(fingerprints, find_hamming_pairs(fingerprints, 4))


def test_simhash_fingerprints_and_groups_match_reference(beside_docs, docs):
    groups = near_duplicate_groups(docs)
    for row, doc in beside_docs(queries.simhash_groups):
        assert row["fingerprint"] == f"{fingerprint(doc['text']) % 2**64:016x}"
        assert row["component_id"] == groups[doc["doc_id"]]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, stage):
    texts = [
        *EDGE_CASE_TEXTS,
        *(doc["text"] for doc in read_stored_rows(small_dir, "documents")[:5]),
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(texts), (None, "no id"), (4, texts[4])]
    ]
    conflicting_names = [
        "quality_score",
        "fingerprint",
        "contaminated",
        "spans",
        "redacted",
        "decoded",
        "key",
        "label",
    ]
    extra_columns = dict.fromkeys(conflicting_names, F.lit("mine"))
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    input_df = create_local_df(spark, rows, schema).withColumns(extra_columns)
    result_df = materialize(stage(spark, input_df, small_dir))
    assert result_df.dtypes[: len(input_df.columns)] == input_df.dtypes
    assert result_df.select(*extra_columns).distinct().collect() == [
        ("mine",) * len(extra_columns)
    ]
    assert stage(spark, input_df.limit(0), small_dir).collect() == []
