"""Helpers for building small test corpora, and pure-Python reference implementations of the text rules."""

import random
import re
import string

from fundlabel.runtime import create_local_df

# Synthetic edge cases: null, empty, non-alphabetic, duplicate, unusual Unicode and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "123 456 !?",
    "one",
    "Twice the SAME text, twice.",
    "Twice the SAME text, twice.",
    "İstanbul ǅ ΟΔΟΣ 日本語のテキスト 🙂\x00 é a b ﻿\U0010ffff",
    "x" * 300_000,
    " ".join(f"w{i % 977}" for i in range(70_000)),
]
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark, texts, ids=None):
    return create_local_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id bigint, text string"
    ).coalesce(2)


def collect_sorted_by_id(table) -> list[dict]:
    """Collect the rows as dicts, sorted by ``doc_id``."""
    return table.toArrow().sort_by("doc_id").to_pylist()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghilmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def random_text(rng: random.Random, vocabulary: list[str], length: int) -> str:
    """Sample ``length`` words from a Zipf distribution, so earlier vocabulary entries are more frequent."""
    return " ".join(
        rng.choices(
            vocabulary, [1 / rank for rank in range(1, len(vocabulary) + 1)], k=length
        )
    )
