"""The record schema: column names, their source file headers, and schema validation helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_COLUMN = "description"
TARGETS = ("sector", "territory")
ATTRIBUTES = ("info_type", "instrument_type", "maturity")

# Maps each record column to its header in the CSV files and workbooks that funds submit.
FILE_HEADERS = {
    "entity_code": "CodEntidadeRef",
    "counterparty_code": "CodEntidadeCon",
    "info_type": "TipoInformacao",
    "instrument_type": "TipoInstrumento",
    "description": "DescricaoInstrumento",
    "maturity": "MaturidadeOriginal",
    "sector": "SetorInstitucionalCon",
    "territory": "TerritorioCon",
}
RECORD_COLUMNS = tuple(FILE_HEADERS)

# Institutional sectors of the European System of Accounts.
SECTOR_CODES = tuple(
    "S11 S121 S122 S123 S124 S125 S126 S127 S128 S129 S1311 S1312 S1313 S1314 S14 S15".split()
)


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def prediction_columns(targets: Iterable[str] = TARGETS) -> list[str]:
    """Return the column names added by scoring: all predicted labels, then all confidences."""
    targets = list(targets)
    return [
        f"{target}_{suffix}" for suffix in ("pred", "confidence") for target in targets
    ]


def string_fields_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema string that declares each name as a string column."""
    return ", ".join(f"{name} string" for name in names)


def require_columns(table: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from the DataFrame."""
    existing_columns = set(table.columns)
    missing_columns = [name for name in names if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"Missing required columns: {', '.join(missing_columns)}"
        )


def conform_columns(table: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select the given columns in order and cast them to their types, filling missing columns with null."""
    existing_columns = set(table.columns)
    return table.select(
        *(
            (F.col(name) if name in existing_columns else F.lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in column_types.items()
        )
    )
