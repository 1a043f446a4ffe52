"""DuckDB reference query for the expected contents of the model store."""

from fundlabel.queries.common_sql import TOKENS

STORED_BUNDLES_SQL = f"""
WITH records AS (
    SELECT 1 AS since, description, sector, territory FROM fund_records
    UNION ALL
    SELECT 2, description, sector, territory FROM form_entries
), occurrences AS (
    SELECT since, unnest({TOKENS}) AS token FROM records
)
SELECT model_name, version_no, is_current,
       (SELECT count(DISTINCT sector) FROM records WHERE since <= version_no)::INT AS n_sectors,
       (SELECT count(DISTINCT territory) FROM records WHERE since <= version_no)::INT AS n_territories,
       (SELECT count(DISTINCT token) FROM occurrences WHERE since <= version_no) AS vocabulary_size,
       (SELECT count(*) FROM pending_records) AS n_scored, 0::BIGINT AS n_changed
FROM (VALUES ('decision_tree', 1, false), ('decision_tree', 2, true), ('logistic', 1, true))
    AS bundles (model_name, version_no, is_current)
"""
