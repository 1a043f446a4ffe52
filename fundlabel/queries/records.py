"""Jobs that explore and profile the training table."""

from pyspark.sql import DataFrame, SparkSession

from fundlabel.operators import records
from fundlabel.operators.impurity import compute_attribute_impurity
from fundlabel.operators.sampling import TEST_FRACTION, with_data_split
from fundlabel.schema import TARGETS, TEXT_COLUMN
from fundlabel.sources.tables import read_table


def preview_records(spark: SparkSession, data_dir: str, n_rows: int = 10) -> DataFrame:
    """Return the first ``n_rows`` records of the training table."""
    return records.get_first_records(
        read_table(spark, data_dir, "fund_records"), n_rows
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table size and each column's data type and non-null count."""
    return records.column_profile(read_table(spark, data_dir, "fund_records"))


def decode_record_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace attribute codes with human-readable descriptions and drop the entity and counterparty codes."""
    deidentified_df = read_table(spark, data_dir, "fund_records").drop(
        "entity_code", "counterparty_code"
    )
    return records.decode_codes(
        deidentified_df, read_table(spark, data_dir, "code_lists")
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coded values that are not allowed by the entry form's code lists."""
    code_lists_df = read_table(spark, data_dir, "code_lists")
    return records.find_code_violations(
        read_table(spark, data_dir, "fund_records"), code_lists_df
    )


def filter_records_by_label(
    spark: SparkSession, data_dir: str, column: str = "sector", label: str = "S122"
) -> DataFrame:
    """Return all records with the given sector or territory label."""
    return records.filter_by_value(
        read_table(spark, data_dir, "fund_records"), column, label
    )


def records_with_token(
    spark: SparkSession, data_dir: str, token: str = "sup"
) -> DataFrame:
    """Return records whose description contains ``token``, along with their labels."""
    return records.filter_by_token(
        read_table(spark, data_dir, "fund_records"), token
    ).select("row_id", TEXT_COLUMN, *TARGETS)


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = 42,
) -> DataFrame:
    """Assign records to a reproducible random train/test split shared by both targets."""
    return with_data_split(
        read_table(spark, data_dir, "fund_records").select("row_id", *TARGETS),
        test_share,
        seed,
    )


def group_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector and territory label impurity for each categorical attribute value."""
    return compute_attribute_impurity(read_table(spark, data_dir, "fund_records"))
