"""Test encoding and decoding against the sentencepiece library, and token counts against its character offsets."""

import os
import random
from operator import itemgetter
from statistics import fmean

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlabel.llm.pieces import DEFAULT_MODEL, Decoder, Encoder, PieceModel
from fundlabel.llm.token_counts import (
    ALLOCATION_RULES,
    count_by_boundary,
    count_by_field,
    count_by_section,
)
from fundlabel.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents_df


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(st.text() | st.text(" ▁ab=\r\n-é"), max_size=5))
def test_encode_matches_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_backtracks_on_concatenated_pieces_and_long_runs(
    model, encoder, library
):
    rng, pieces = random.Random(0), list(model.ids)
    texts = ["".join(rng.choices(pieces, k=5)).replace(" ", "") for _ in range(3_000)]
    texts += [char * count + "x" for char in " =-a." for count in range(70)]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece(model, library):
    rng = random.Random(1)
    edge_case_ids = [0, 1, 2, 35, 259, 28705, 198, 172]
    id_lists = [
        rng.choices([*edge_case_ids, rng.randrange(259), rng.randrange(32_000)], k=5)
        for _ in range(5_000)
    ]
    assert Decoder(model).decode(pa.array(id_lists)) == library.decode(id_lists)


def test_edge_case_texts_round_trip(spark, model, library):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(0)}
    )
    rows = collect_sorted_by_id(model.round_trip(docs_df))
    assert [row["token_ids"] for row in rows] == [
        library.encode(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert [row["decoded"] for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]
    assert collect_sorted_by_id(model.decode(model.encode(docs_df))) == rows
    assert model.round_trip(make_documents_df(spark, [])).collect() == []


def test_decode_handles_null_empty_and_out_of_range_ids(spark, model):
    token_ids_df = create_local_df(
        spark,
        enumerate([None, [], [264, None], [32_000], [-1]]),
        "doc_id int, token_ids array<int>",
    )
    assert [
        row["decoded"] for row in collect_sorted_by_id(model.decode(token_ids_df))
    ] == ["", "", "a", None, None]


def test_load_rejects_unsupported_model(library, tmp_path):
    # Patch the serialized model to collapse extra whitespace, which is unsupported.
    patched_proto = library.serialized_model_proto().replace(
        b"\x18\x01 \x00", b"\x18\x01 \x01"
    )
    (tmp_path / "other.model").write_bytes(patched_proto)
    with pytest.raises(ValueError, match="not a BPE model"):
        PieceModel.load(str(tmp_path / "other.model"))


def token_spans(library, text):
    """Return each token's character positions by aligning its bytes with those of the space-prefixed text."""
    byte_to_char = [
        position
        for position, character in enumerate(" " + text, -1)
        for _ in character.encode()
    ]
    spans, offset = [], 0
    for token in library.encode(text):
        n_bytes = (
            1
            if library.is_byte(token)
            else len(library.id_to_piece(token).replace("▁", " ").encode())
        )
        spans.append(
            sorted(
                {
                    max(position, 0)
                    for position in byte_to_char[offset : offset + n_bytes]
                }
            )
        )
        offset += n_bytes
    return spans


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_section_token_counts_match_brute_force(spark, model, library, rule):
    rng = random.Random(2)
    texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 100] + [
        "🪤 Unbelievably long words. 1🪤2"
    ] * 20
    sections_per_doc = [
        [(rng.randint(-2, 35), rng.randint(0, 40)) for _ in range(6)] for _ in texts
    ]
    schema = "doc_id int, text string, parts array<struct<start:int,end:int>>"
    docs_df = create_local_df(
        spark, zip(range(len(texts)), texts, sections_per_doc), schema
    ).coalesce(1)
    for row, text, sections in zip(
        collect_sorted_by_id(count_by_section(docs_df, model, "parts", rule)),
        texts,
        sections_per_doc,
        strict=True,
    ):
        spans = token_spans(library, text or "")
        assert row["n_tokens"] == len(spans)
        for actual, (start, end) in zip(row["section_tokens"], sections, strict=True):
            in_section_masks = [
                [start <= position < end for position in span] for span in spans
            ]
            allocators = {
                "first": itemgetter(0),
                "last": itemgetter(-1),
                "share": fmean,
            }
            assert actual["n_tokens"] == pytest.approx(
                sum(map(allocators[rule], in_section_masks))
            )
            assert actual["n_crossing"] == sum(
                any(mask) and not all(mask) for mask in in_section_masks
            )


def test_sentences_cover_text_and_token_counts_sum_to_total(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "One. Two words!\n\nEnd. " * 3_000]
    rows = collect_sorted_by_id(
        count_by_boundary(
            make_documents_df(spark, texts).withColumn("n_tokens", F.lit("old")), model
        )
    )
    for row, text in zip(rows, texts, strict=True):
        sections = row["section_tokens"]
        assert (
            sum(section["n_tokens"] for section in sections)
            == row["n_tokens"]
            == len(library.encode(text or ""))
        )
        assert "".join(
            (text or "")[section["start"] : section["end"]] for section in sections
        ) == (text or "")
    assert [len(rows[i]["section_tokens"]) for i in (0, -1)] == [1, 9_000]
    assert count_by_boundary(make_documents_df(spark, []), model).collect() == []


def test_allocates_tokens_of_concatenated_text_to_fields(spark, model):
    rows = [(0, "A title", "and some words"), (1, None, "more")]
    docs_df = create_local_df(spark, rows, "doc_id int, title string, body string")
    counts = [
        dict(row["field_tokens"])
        for row in collect_sorted_by_id(
            count_by_field(docs_df, model, ["title", "body"], " ")
        )
    ]
    assert counts == [{"title": 2, "body": 3}, {"title": 1, "body": 1}]


def test_null_sections_are_empty_and_unknown_rule_raises(spark, model):
    rows = [(0, "some text", None), (1, "some text", [None, (None, 4), (0, 4)])]
    docs_df = create_local_df(
        spark, rows, "doc_id int, text string, parts array<struct<start:int,end:int>>"
    )
    result_rows = collect_sorted_by_id(count_by_section(docs_df, model, "parts"))
    assert [
        [section["n_tokens"] for section in row["section_tokens"]]
        for row in result_rows
    ] == [[], [0, 0, 1]]
    with pytest.raises(ValueError, match="rule"):
        count_by_section(docs_df, model, "parts", "middle")
