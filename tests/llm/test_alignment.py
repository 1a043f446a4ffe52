import functools
import os
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlabel.llm.alignment.aligner import Aligner
from fundlabel.llm.alignment.corpus import (
    COLUMN_TYPES,
    align_tokens,
    count_pairs,
    score_links,
)
from fundlabel.llm.alignment.spans import (
    DEFAULT_BYTE_LEVEL_MODEL,
    DEFAULT_SENTENCEPIECE_MODEL,
    TokenizerPair,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents_df
from tests.support import collect_sorted_tuples

B_SIZE = 32_000
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0᠎  　​▁'.é日🙂𝔘\x00a7",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a mark ▁ spoils all",
    "<|endoftext|> and <s> are plain",
    " ",
    "ends in space ",
    "𝔘𝔫 the the",
]


@functools.cache
def libraries():
    """Load both tokenizers and the character-to-byte mapping for tokenizer A's vocabulary."""
    tokenizer_a = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_BYTE_LEVEL_MODEL)
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_MODEL
        )
    )
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return (
        tokenizer_a,
        tokenizer_b,
        {chr(byte): byte for byte in range(256)}
        | {chr(256 + n): byte for n, byte in enumerate(remapped_bytes)},
    )


def plain_alignment(text):
    """Compute the reference alignment using only whole-text encodings and token byte lengths."""
    (tokenizer_a, tokenizer_b, char_to_byte), text = libraries(), text or ""
    a_ids, b_ids = tokenizer_a.encode(
        " " + text, add_special_tokens=False
    ).ids, tokenizer_b.encode(text)
    a_bytes = [
        bytes(map(char_to_byte.get, tokenizer_a.id_to_token(token_id)))
        for token_id in a_ids
    ]
    pieces = [
        (tokenizer_b.is_byte(token_id), tokenizer_b.id_to_piece(token_id))
        for token_id in b_ids
    ]
    b_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        a_ids = b_ids = a_bytes = b_bytes = []
    a_ends, b_ends = (
        list(accumulate(map(len, token_bytes))) for token_bytes in (a_bytes, b_bytes)
    )
    links, boundaries, i, j = [], [(0, 0)], 0, 0
    while i < len(a_ids):
        links.append(a_ids[i] * B_SIZE + b_ids[j])
        boundaries += [(i + 1, j + 1)] * (a_ends[i] == b_ends[j])
        i, j = i + (a_ends[i] <= b_ends[j]), j + (b_ends[j] <= a_ends[i])
    groups = [(a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise(boundaries)]
    link_counts = Counter(links)
    return {
        **{"n_a": len(a_ids), "a_ids": a_ids, "a_sizes": list(map(len, a_bytes))},
        **{"n_b": len(b_ids), "b_ids": b_ids, "b_sizes": list(map(len, b_bytes))},
        **{"n_links": len(links), "links": links, "pairs": sorted(link_counts)},
        "pair_links": [link_counts[pair] for pair in sorted(link_counts)],
        "n_groups": len(groups),
        "groups": ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        ),
    }


def reference_scores(alignments):
    """Return the expected (n_best, count_sum) for each alignment."""
    counts = Counter(pair for alignment in alignments for pair in alignment["pairs"])
    max_counts = Counter()
    for pair, count in counts.items():
        max_counts[pair // B_SIZE] = max(max_counts[pair // B_SIZE], count)
    best_pairs = {
        pair for pair, count in counts.items() if count == max_counts[pair // B_SIZE]
    }
    return [
        (
            sum(pair in best_pairs for pair in alignment["links"]),
            sum(map(counts.get, alignment["links"])),
        )
        for alignment in alignments
    ]


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.load()


@pytest.fixture(scope="module")
def forgetful_aligner(tokenizers):
    return Aligner(tokenizers, list(COLUMN_TYPES), remembered_bytes=20_000)


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_alignment_matches_whole_text_alignment(forgetful_aligner, texts):
    assert pa.table(forgetful_aligner.align(pa.array(texts))).to_pylist() == list(
        map(plain_alignment, texts)
    )


def test_tokenizes_trailing_space_when_it_is_the_only_uncached_word(tokenizers):
    aligner = Aligner(tokenizers, list(COLUMN_TYPES))
    for text in ("known", "known "):
        assert pa.table(aligner.align(pa.array([text]))).to_pylist() == [
            plain_alignment(text)
        ]


def test_token_boundaries_inside_multibyte_character_use_decoded_bytes(
    forgetful_aligner,
):
    (row,) = pa.table(forgetful_aligner.align(pa.array(["a𝔘"]))).to_pylist()
    assert (row["a_sizes"], row["b_sizes"], row["n_groups"], row["n_links"]) == (
        [2, 2, 1, 1],
        [2, 1, 1, 1, 1],
        4,
        5,
    )


@pytest.mark.parametrize("broadcast_pairs", [10**6, 0], ids=["broadcast", "joined"])
def test_aligns_counts_and_scores_edge_case_texts(spark, tokenizers, broadcast_pairs):
    docs_df = make_documents_df(spark, TEXTS).withColumns(
        dict.fromkeys(["n_a", "n_best", "pair", "times"], F.lit("mine"))
    )
    aligned_df = align_tokens(docs_df, tokenizers)
    expected = list(map(plain_alignment, TEXTS))
    counts_df = count_pairs(aligned_df, tokenizers)
    rows = collect_sorted_by_id(score_links(aligned_df, counts_df, broadcast_pairs))
    assert [{name: row[name] for name in COLUMN_TYPES} for row in rows] == expected
    assert [(row["n_best"], row["count_sum"]) for row in rows] == reference_scores(
        expected
    )
    assert {(row["pair"], row["times"]) for row in rows} == {("mine", "mine")}
    assert [row["text"] for row in rows if not row["n_a"]] == [
        None,
        "",
        "a mark ▁ spoils all",
    ]
    expected_counts = Counter(
        divmod(pair, B_SIZE) for alignment in expected for pair in alignment["pairs"]
    )
    assert collect_sorted_tuples(counts_df, "a_id", "b_id", "n_documents") == sorted(
        (*ids, count) for ids, count in expected_counts.items()
    )


def test_handles_empty_input_and_empty_pair_counts(spark, tokenizers):
    empty_df, unseen_df = (
        align_tokens(make_documents_df(spark, texts), tokenizers)
        for texts in ([], ["unseen words"])
    )
    counts_df = count_pairs(empty_df, tokenizers)
    assert score_links(empty_df, counts_df).collect() == []
    assert collect_sorted_tuples(
        score_links(unseen_df, counts_df), "n_best", "count_sum"
    ) == [(0, 0)]


def test_rejects_normalizing_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
