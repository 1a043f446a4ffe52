import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlabel.functions.numbers import (
    format_decimal,
    percent_text,
    round_scaled,
    row_mean,
)
from fundlabel.functions.text import whitespace_tokens, word_tokens
from fundlabel.functions.vectors import position_in, string_array_literal, top_index
from fundlabel.runtime import create_local_df
from tests.awkward_tables import DESCRIPTIONS
from tests.support import tokenize


def evaluate(spark, column_fn, values, data_type: str) -> list:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_word_tokens_match_known_examples(spark):
    examples = {
        "ZRV Futuros 2.90%": ["zrv", "futuros"],
        "DP 4M 21Zorv dp _x Ações": ["dp", "zorv", "dp", "ações"],
        "F3_P _Z a_b _tail": ["a_b"],
        "abcdefghijklmno abcdefghijklmnop": ["abcdefghijklmno"],
        "𝐀" * 15 + " " + "𝐁" * 16 + " 𝐂": ["𝐀" * 15],
        "12 3%": [],
        "": [],
        None: [],
    }
    assert evaluate(spark, word_tokens, examples, "string") == list(examples.values())


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text("aZçÉß²½Ⅲ基𝐀ª_ 7٣.\u0301😀\n", max_size=40), min_size=40, max_size=40
    )
)
def test_word_tokens_match_reference_tokenizer(spark, texts):
    texts += DESCRIPTIONS
    assert evaluate(spark, word_tokens, texts, "string") == [
        tokenize(text) for text in texts
    ]


def test_word_tokens_are_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        assert evaluate(spark, word_tokens, ["CRÉDITO"], "string") == [["crédito"]]
    finally:
        locale_class.setDefault(original_locale)


def test_whitespace_tokens_split_only_on_whitespace(spark):
    texts = [" A 2.5%\t1/2 X\n", "\u3000", None]
    assert evaluate(spark, whitespace_tokens, texts, "string") == [
        ["a", "2.5%", "1/2", "x"],
        [],
        [],
    ]


@pytest.mark.parametrize("decimals", [2, 3])
def test_round_scaled_matches_numpy(spark, decimals):
    values = np.arange(2001) / 2000
    rounded = evaluate(
        spark, lambda value: round_scaled(value, decimals), values, "double"
    )
    assert rounded == np.round(values, decimals).tolist()


def test_percent_text_matches_python_formatting(spark):
    ratios = [0.0, 0.041, -0.0025, -1e-9, 0.00125, 0.03125, 0.09375, 123.456]
    assert evaluate(spark, percent_text, [*ratios, None], "double") == [
        *(f"{ratio:.2%}" for ratio in ratios),
        None,
    ]


def test_format_decimal_pads_zeros_and_preserves_nulls(spark):
    texts = evaluate(
        spark, lambda value: format_decimal(value, 4), [0.87, 0.03125, None], "double"
    )
    assert texts == ["0.8700", "0.0312", None]


def test_row_mean_skips_nulls(spark):
    df = create_local_df(
        spark, [(1.0, 2.0), (None, 2.0), (None, None)], "a double, b double"
    )
    assert [row[0] for row in df.select(row_mean("a", "b")).collect()] == [
        1.5,
        2.0,
        None,
    ]


def test_top_index_returns_first_index_on_ties(spark):
    assert evaluate(spark, top_index, [[0.1, 0.4, 0.4], [], None], "array<double>") == [
        1,
        None,
        None,
    ]


def test_array_literals_preserve_arbitrary_strings(spark):
    values = [text for text in DESCRIPTIONS if text is not None]
    assert spark.range(1).select(string_array_literal(values)).first()[0] == values
    positions = evaluate(
        spark,
        lambda value: position_in(values, value),
        [*values, "absent", None],
        "string",
    )
    assert positions == [*range(len(values)), None, None]
