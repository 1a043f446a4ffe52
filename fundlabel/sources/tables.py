"""Read the Parquet tables of a data folder with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from fundlabel.schema import RECORD_COLUMNS, TARGETS, string_fields_ddl

_LABELLED_FIELDS = string_fields_ddl(RECORD_COLUMNS)
_UNLABELLED_FIELDS = string_fields_ddl(
    name for name in RECORD_COLUMNS if name not in TARGETS
)
_FORM_ENTRY_FIELDS = string_fields_ddl(
    name for name in RECORD_COLUMNS if name != "counterparty_code"
)

SCHEMAS = {
    "fund_records": f"row_id bigint, {_LABELLED_FIELDS}",
    "eval_records": f"row_id bigint, {_LABELLED_FIELDS}",
    "pending_records": f"row_id bigint, {_UNLABELLED_FIELDS}",
    "form_entries": f"entry_id bigint, submitted_at timestamp_ntz, {_FORM_ENTRY_FIELDS}",
    "source_files": (
        "file_id bigint, file_name string, channel string, file_format string, "
        "sent_at timestamp_ntz, file_bytes binary"
    ),
    "scored_history": (
        f"row_id bigint, model_name string, data_split string, scored_at timestamp_ntz, {_LABELLED_FIELDS}, "
        "sector_pred string, territory_pred string, sector_confidence double, territory_confidence double"
    ),
    "class_scores": "row_id bigint, target_name string, probabilities array<double>",
    "word_vectors": "token string, vector array<float>",
    "saved_labels": "target_name string, label_code string, label_index int",
    "model_metrics": (
        "line_no bigint, model_name string, "
        "accuracy_territory double, precision_territory double, recall_territory double, "
        "accuracy_sector double, precision_sector double, recall_sector double"
    ),
    "code_lists": "field_name string, code string, meaning string",
    "countries": "country_id bigint, iso_a3 string, country_name string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from the Parquet file or folder ``<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_and_reload_table(table: DataFrame, path: str) -> DataFrame:
    """Write a table to a new Parquet folder and read it back."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
