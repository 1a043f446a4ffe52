"""Rounding, ratios and display formats for metrics."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_DECIMALS = 2
CONFIDENCE_DECIMALS = 3


def round_scaled(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale in double precision, round half to even, then scale back.

    0.575 rounds to 0.57 here. Spark's ``round`` and ``bround`` use the decimal representation and return 0.58.
    """
    scale = float(10**decimals)
    return F.rint(value * scale) / scale


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning zero on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def row_mean(*columns: str) -> Column:
    """Return the mean across columns, ignoring nulls, or null if all values are null."""
    total = reduce(add, (F.coalesce(column, F.lit(0.0)) for column in columns))
    return F.try_divide(total, F.size(F.array_compact(F.array(*columns))))


def format_decimal(value: Column, decimals: int) -> Column:
    """Format a number with a fixed number of decimal places, e.g. ``0.8700``."""
    return F.when(
        value.isNotNull(),
        F.format_string(f"%.{decimals}f", round_scaled(value, decimals)),
    )


def percent_text(share: Column) -> Column:
    """Format a fraction as a percentage with two decimals, rounding half to even. Negative values keep their sign."""
    return F.concat(
        F.call_function("format_number", share * 100, F.lit("0.00")), F.lit("%")
    )
