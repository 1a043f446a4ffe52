"""Record table operations: filtering rows, decoding and validating codes, and profiling columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.functions.text import lower_case, word_tokens
from fundlabel.schema import ATTRIBUTES, TARGETS, TEXT_COLUMN


def filter_by_value(records: DataFrame, column: str, value: str | int) -> DataFrame:
    """Return the rows where ``column`` exactly equals ``value``, such as a sector, territory or row id."""
    return records.filter(F.col(column) == value)


def filter_by_token(
    records: DataFrame, token: str, text_col: str = TEXT_COLUMN
) -> DataFrame:
    """Return the rows whose text contains the token as a whole word."""
    # The cheap substring check avoids tokenizing most rows.
    return records.filter(
        lower_case(text_col).contains(token)
        & F.array_contains(word_tokens(text_col), token)
    )


def get_first_records(records: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return the first ``n_rows`` rows in ``row_id`` order."""
    return records.orderBy("row_id").limit(n_rows)


def exclude_rows(
    table: DataFrame, excluded: DataFrame, join_key: str = "row_id"
) -> DataFrame:
    """Return the rows whose join key does not occur in ``excluded``."""
    return table.join(
        excluded.select(join_key).filter(F.col(join_key).isNotNull()).distinct(),
        join_key,
        "left_anti",
    )


def with_code_meaning(table: DataFrame, code_lists: DataFrame, field: str) -> DataFrame:
    """Add the ``meaning`` of a coded column; null for a code that is not listed for that field."""
    meanings = code_lists.filter(F.col("field_name") == field).select(
        F.col("code").alias(field), "meaning"
    )
    return table.join(meanings, field, "left")


def decode_codes(
    records: DataFrame, code_lists: DataFrame, fields: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Replace the codes in the given columns with their meanings. Null and unlisted codes become null."""
    decoded = records
    for field in fields:
        decoded = (
            with_code_meaning(decoded, code_lists, field)
            .drop(field)
            .withColumnRenamed("meaning", field)
        )
    return decoded.select(*records.columns)


def find_code_violations(
    records: DataFrame,
    code_lists: DataFrame,
    fields: Sequence[str] = (*ATTRIBUTES, *TARGETS),
) -> DataFrame:
    """Return one row per record and field whose code is ``missing`` or ``unlisted`` for that field."""
    codes = records.unpivot("row_id", list(fields), "field_name", "code")
    violation_type = F.when(F.col("code").isNull(), "missing").otherwise("unlisted")
    violations = codes.join(code_lists, ["field_name", "code"], "left_anti")
    return violations.select(
        "row_id", "field_name", "code", violation_type.alias("problem")
    )


def column_profile(table: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, total row count and non-null count."""
    profiles = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.lit(position).alias("field_no"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("n_filled"),
        )
        for position, (name, data_type) in enumerate(table.dtypes)
    )
    return table.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
