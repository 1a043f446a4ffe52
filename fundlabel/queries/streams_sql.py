"""DuckDB reference queries for the output of the streaming monitors after processing a full table."""

from fundlabel.queries.common_sql import UNPIVOTED_PREDICTIONS, weighted_metrics_sql
from fundlabel.queries.tokens_sql import TOP_TOKENS

TOP_TERRITORY_TOKENS = f"""
SELECT label AS territory, rank_no, token, n FROM ({TOP_TOKENS}) WHERE target_name = 'territory'
"""

MODEL_METRICS = f"SELECT * FROM {weighted_metrics_sql('model_name, target_name')}"

DAILY_QUALITY = f"""
SELECT scored_at::DATE AS scored_on, model_name, target_name, count(*) AS n_scored,
       count(*) FILTER (confidence < 0.5) AS n_unsure, count(actual = predicted) AS n_checked,
       avg((actual = predicted)::INT) AS accuracy
FROM {UNPIVOTED_PREDICTIONS} GROUP BY ALL
"""
