"""DuckDB reference query for the CSV export job."""

from fundlabel.schema import RECORD_COLUMNS

_TEXT_COLUMNS = (
    "model_name",
    "data_split",
    *RECORD_COLUMNS,
    "sector_pred",
    "territory_pred",
)

EXPORTED_HISTORY = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}) FROM scored_history
"""
