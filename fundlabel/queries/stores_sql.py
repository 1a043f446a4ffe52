"""DuckDB reference queries for the contents of the training table and the metrics log after an update."""

from fundlabel.queries.common_sql import metrics_log_rows_sql
from fundlabel.schema import RECORD_COLUMNS

EXTENDED_TABLE = f"""
SELECT row_id, entry_id, {", ".join(RECORD_COLUMNS)}
FROM (
    SELECT * FROM fund_records
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(row_id), -1) FROM fund_records) + row_number() OVER (ORDER BY entry_id) AS row_id, *
    FROM (SELECT DISTINCT * FROM form_entries)
)
"""

TABLE_VERSIONS = """
WITH records AS (
    SELECT '' AS arrival, description, territory FROM fund_records
    UNION ALL
    SELECT DISTINCT ON (entry_id) strftime(submitted_at, '%Y-%m'), description, territory FROM form_entries
), versions AS (
    SELECT arrival AS up_to, row_number() OVER (ORDER BY arrival)::INT AS version_no
    FROM (SELECT arrival FROM records UNION SELECT '')
)
SELECT version_no, nullif(up_to, '') AS entry_month, count(arrival) AS n_rows,
       count(DISTINCT description) AS n_descriptions, count(DISTINCT territory) AS n_territories,
       version_no = (SELECT count(*) FROM versions) AS is_current
FROM versions LEFT JOIN records ON arrival <= up_to GROUP BY version_no, up_to
"""

_TEST_METRICS = metrics_log_rows_sql("data_split = 'test'")
_NEXT_LINE_NO_EXPR = "(SELECT coalesce(max(line_no), 0) FROM model_metrics) + row_number() OVER (ORDER BY model_name)"
_COALESCED_METRICS = ", ".join(
    f"coalesce(fresh.{metric}_{target}, logged.{metric}_{target}) AS {metric}_{target}"
    for target in ("territory", "sector")
    for metric in ("accuracy", "precision", "recall")
)

APPENDED_LOG = f"SELECT * FROM model_metrics UNION ALL SELECT {_NEXT_LINE_NO_EXPR}, * FROM {_TEST_METRICS}"

MERGED_LOG = f"""
WITH fresh AS {_TEST_METRICS}
SELECT line_no, model_name, {_COALESCED_METRICS} FROM model_metrics logged LEFT JOIN fresh USING (model_name)
UNION ALL
SELECT {_NEXT_LINE_NO_EXPR}, * FROM fresh ANTI JOIN model_metrics USING (model_name)
"""
