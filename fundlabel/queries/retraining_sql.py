"""DuckDB reference query for the expected store state at each stage of the failure recovery check."""

STORE_STATE_BY_STAGE = """
SELECT stage,
       (SELECT count(*) FROM fund_records) + runs * (SELECT count(DISTINCT entry_id) FROM form_entries) AS table_rows,
       1 + runs AS table_versions, 1 + runs AS model_versions,
       (SELECT count(*) FROM model_metrics)
           + runs * ('production' NOT IN (SELECT model_name FROM model_metrics))::INT AS log_lines
FROM (VALUES ('start', 0), ('stopped', 0), ('restarted', 1), ('repeated', 1)) AS stages (stage, runs)
"""
