"""DuckDB reference queries for the jobs that inspect the training table."""

from fundlabel.queries.common_sql import LABELLED, TOKENS

RECORDS_PREVIEW = "SELECT * FROM fund_records ORDER BY row_id LIMIT 10"

COLUMN_PROFILE = """
SELECT field_name, (ordinal_position - 1)::INT AS field_no,
       if(columns.data_type = 'VARCHAR', 'string', lower(columns.data_type)) AS data_type,
       (SELECT count(*) FROM fund_records) AS n_rows, n_filled
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM fund_records) ON COLUMNS(*) INTO NAME field_name VALUE n_filled)
JOIN information_schema.columns ON table_name = 'fund_records' AND column_name = field_name
"""

DECODED_RECORDS = """
SELECT row_id, i.meaning AS info_type, t.meaning AS instrument_type, description, m.meaning AS maturity,
       sector, territory
FROM fund_records r
LEFT JOIN code_lists i ON i.field_name = 'info_type' AND i.code = r.info_type
LEFT JOIN code_lists t ON t.field_name = 'instrument_type' AND t.code = r.instrument_type
LEFT JOIN code_lists m ON m.field_name = 'maturity' AND m.code = r.maturity
"""

CODE_VIOLATIONS = """
SELECT row_id, field_name, code, if(code IS NULL, 'missing', 'unlisted') AS problem
FROM (
    SELECT row_id, unnest(['info_type', 'instrument_type', 'maturity', 'sector', 'territory']) AS field_name,
           unnest([info_type, instrument_type, maturity, sector, territory]) AS code
    FROM fund_records
) ANTI JOIN code_lists USING (field_name, code)
"""

RECORDS_FOR_SECTOR = "SELECT * FROM fund_records WHERE sector = 'S122'"

RECORDS_WITH_TOKEN = f"""
SELECT row_id, description, sector, territory FROM fund_records WHERE list_contains({TOKENS}, 'sup')
"""

ATTRIBUTE_IMPURITY = f"""
WITH coded AS (
    SELECT target_name, label, unnest(['info_type', 'instrument_type', 'maturity']) AS field_name,
           unnest([info_type, instrument_type, maturity]) AS code
    FROM {LABELLED}
), shares AS (
    SELECT target_name, field_name, code, label, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY target_name, field_name, code) AS p
    FROM coded WHERE code IS NOT NULL GROUP BY target_name, field_name, code, label
)
SELECT target_name, field_name, code, sum(n)::BIGINT AS n_rows, count(*)::INT AS n_labels,
       first(label ORDER BY n DESC, label) AS majority_label, max(n) AS n_majority,
       1 - sum(p * p) AS gini, 0 - sum(p * ln(p)) AS entropy
FROM shares GROUP BY target_name, field_name, code
"""
