"""DuckDB reference queries for the jobs that count, encode and decode labels."""

from fundlabel.queries.common_sql import LABELLED

LABEL_COUNTS = f"""
SELECT target_name, label, count(*) AS n_rows,
       row_number() OVER (PARTITION BY target_name ORDER BY count(*) DESC, label)::INT AS rank_no
FROM {LABELLED} GROUP BY target_name, label
"""

RARE_LABEL_RECORDS = f"""
SELECT target_name, row_id, label, count(*) OVER (PARTITION BY target_name, label) AS n_rows, description
FROM {LABELLED} QUALIFY n_rows < 10
"""

FIRST_RECORD_PER_LABEL = f"""
SELECT target_name, label, row_number() OVER (PARTITION BY target_name ORDER BY row_id)::INT AS order_no,
       row_id AS first_row_id, description AS first_description
FROM (SELECT * FROM {LABELLED} QUALIFY row_id = min(row_id) OVER (PARTITION BY target_name, label))
"""

LABEL_DICTIONARIES = f"SELECT target_name, label, order_no - 1 AS label_index FROM ({FIRST_RECORD_PER_LABEL})"

ENCODED_LABELS = f"""
WITH dictionary AS ({LABEL_DICTIONARIES})
SELECT row_id, sector, territory, s.label_index AS sector_index, t.label_index AS territory_index
FROM fund_records
LEFT JOIN dictionary s ON s.target_name = 'sector' AND s.label = sector
LEFT JOIN dictionary t ON t.target_name = 'territory' AND t.label = territory
"""

EXTENDED_DICTIONARIES = """
WITH entered AS (
    SELECT entry_id, unnest(['sector', 'territory']) AS target_name, unnest([sector, territory]) AS label_code
    FROM form_entries
), unseen AS (
    SELECT target_name, label_code, row_number() OVER (PARTITION BY target_name ORDER BY min(entry_id)) AS place
    FROM entered ANTI JOIN saved_labels USING (target_name, label_code) GROUP BY target_name, label_code
)
SELECT target_name, label_code, label_index, false AS is_new FROM saved_labels
UNION ALL
SELECT target_name, label_code,
       ((SELECT count(*) FROM saved_labels s WHERE s.target_name = unseen.target_name) + place - 1)::INT, true
FROM unseen
"""

TOP_CLASSES = """
SELECT row_id, target_name, label_index, label_code AS label, confidence
FROM (
    SELECT row_id, target_name, (list_position(probabilities, list_max(probabilities)) - 1)::INT AS label_index,
           round_even(list_max(probabilities) * 1000, 0) / 1000 AS confidence
    FROM class_scores
) LEFT JOIN saved_labels USING (target_name, label_index)
"""
