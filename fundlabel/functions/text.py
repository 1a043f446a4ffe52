"""Tokenizers for instrument descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TOKEN_LENGTH = 2
MAX_TOKEN_LENGTH = 15

# A token starts with a letter or non-decimal numeral; subsequent characters may also be underscores.
_TOKEN_START_CHAR = r"[\p{L}\p{Nl}\p{No}]"
_TOKEN_CHAR = r"[\p{L}\p{Nl}\p{No}_]"
# The second alternative consumes an invalid run in full, so that its suffix is not matched as a token.
_TOKEN_OR_RUN_PATTERN = rf"({_TOKEN_START_CHAR}{_TOKEN_CHAR}{{{MIN_TOKEN_LENGTH - 1},{MAX_TOKEN_LENGTH - 1}}}+)(?!{_TOKEN_CHAR})|{_TOKEN_CHAR}++"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules, treating null as empty. Plain ``lower`` depends on the JVM locale."""
    return F.collate(
        F.lower(F.collate(F.coalesce(text, F.lit("")), "UNICODE")), "UTF8_BINARY"
    )


def word_tokens(text: Column | str) -> Column:
    """Extract lowercase words in order: ``"DP 4M 21Zorv _x Ações"`` gives dp, zorv, ações.

    A word is a maximal run of letters, non-decimal numerals and underscores that is 2 to 15 characters long
    and does not start with an underscore. Rates and dates are therefore dropped. Null yields an empty array.
    """
    return F.array_remove(
        F.regexp_extract_all(lower_case(text), F.lit(_TOKEN_OR_RUN_PATTERN), 1), ""
    )


def whitespace_tokens(text: Column | str) -> Column:
    """Lowercase text and split it on Unicode whitespace, preserving rates, dates and punctuation."""
    return F.regexp_extract_all(lower_case(text), F.lit(r"\P{IsWhite_Space}+"), 0)
