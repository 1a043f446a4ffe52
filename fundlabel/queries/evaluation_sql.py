"""DuckDB reference queries for the model evaluation jobs."""

from fundlabel.queries.common_sql import (
    LABELLED_PREDICTIONS,
    UNPIVOTED_PREDICTIONS,
    TOKENS,
    class_metrics_sql,
    metrics_log_rows_sql,
    weighted_metrics_sql,
)
from fundlabel.schema import SECTOR_CODES

_GROUP_KEYS = "model_name, target_name, data_split"
_SUPPORT_RANK_EXPR = f"row_number() OVER (PARTITION BY {_GROUP_KEYS} ORDER BY support DESC, label)::INT AS rank_no"

PERFORMANCE_TABLE = f"SELECT * FROM {metrics_log_rows_sql()}"

METRICS_BY_SPLIT = f"""
SELECT *, printf('%.4f', round_even(accuracy * 10000, 0) / 10000) AS accuracy_text FROM {weighted_metrics_sql(_GROUP_KEYS)}
"""

METRICS_BY_ENTITY = (
    f"SELECT * FROM {weighted_metrics_sql('model_name, target_name, entity_code')}"
)

CLASS_REPORT = f"""
WITH classes AS (
    SELECT *, if(n_correct = 0, 0, 2 * class_precision * class_recall / (class_precision + class_recall)) AS f1
    FROM {class_metrics_sql(_GROUP_KEYS)}
)
SELECT {_GROUP_KEYS}, 'class' AS row_type, label, class_precision, class_recall, f1, support FROM classes
UNION ALL
SELECT {_GROUP_KEYS}, 'macro', '', avg(class_precision), avg(class_recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY {_GROUP_KEYS}
UNION ALL
SELECT {_GROUP_KEYS}, 'weighted', '', weighted_avg(class_precision, support), weighted_avg(class_recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY {_GROUP_KEYS}
UNION ALL
SELECT {_GROUP_KEYS}, 'accuracy', '', accuracy, accuracy, accuracy, n_rows FROM {weighted_metrics_sql(_GROUP_KEYS)}
"""

CONFUSION_COUNTS = f"SELECT {_GROUP_KEYS}, actual, predicted, count(*) AS n FROM {LABELLED_PREDICTIONS} GROUP BY ALL"

SECTOR_CONFUSION_GRID = f"""
SELECT model_name, data_split, actual,
       {", ".join(f"count(*) FILTER (predicted = '{code}') AS pred_{code.lower()}" for code in SECTOR_CODES)},
       count(*) FILTER (predicted NOT IN {SECTOR_CODES}) AS pred_other
FROM {LABELLED_PREDICTIONS} WHERE target_name = 'sector' GROUP BY ALL
"""

WELL_SUPPORTED_CLASSES = f"""
SELECT {_GROUP_KEYS}, label, round_even(class_precision * 100, 0) / 100 AS class_precision, support, {_SUPPORT_RANK_EXPR}
FROM {class_metrics_sql(_GROUP_KEYS)} WHERE support > 10
"""

FAILING_CLASSES = f"""
SELECT {_GROUP_KEYS}, label, class_precision, class_recall, support,
       (SELECT count(*) FROM fund_records WHERE if(target_name = 'sector', sector, territory) = label)
           AS n_training_rows,
       {_SUPPORT_RANK_EXPR}
FROM {class_metrics_sql(_GROUP_KEYS)} WHERE class_recall < 0.5
"""

ERROR_TOKENS = f"""
SELECT model_name, target_name, actual,
       row_number() OVER (PARTITION BY model_name, target_name, actual ORDER BY n_wrong DESC, token)::INT AS rank_no,
       token, n_wrong, n_all
FROM (
    SELECT model_name, target_name, actual, token, count(*) FILTER (actual <> predicted) AS n_wrong,
           count(*) AS n_all
    FROM (SELECT *, unnest({TOKENS}) AS token FROM {LABELLED_PREDICTIONS}) GROUP BY ALL
) WHERE n_wrong > 0 QUALIFY rank_no <= 5
"""

METRIC_UPLIFT = f"""
WITH measured AS (
    SELECT {_GROUP_KEYS}, unnest(['accuracy', 'precision', 'recall']) AS metric,
           unnest([accuracy, weighted_precision, weighted_recall]) AS score
    FROM {weighted_metrics_sql(_GROUP_KEYS)}
)
SELECT target_name, data_split, metric, base.score AS base_value, candidate.score AS candidate_value,
       (candidate.score - base.score) / nullif(base.score, 0) AS uplift,
       printf('%.2f%%', uplift * 100) AS uplift_text
FROM measured base JOIN measured candidate USING (target_name, data_split, metric)
WHERE base.model_name = 'xg_boost' AND candidate.model_name = 'xg_boost_extra'
"""

BEST_MODELS = """
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY score DESC, line_no)::INT AS rank_no,
       line_no, model_name, score
FROM (
    SELECT line_no, model_name, unnest(['accuracy', 'precision', 'recall']) AS metric,
           round(list_avg(unnest([[accuracy_territory, accuracy_sector], [precision_territory, precision_sector],
                                  [recall_territory, recall_sector]])), 6) AS score
    FROM model_metrics
) WHERE score IS NOT NULL QUALIFY rank_no <= 3
"""

LOW_CONFIDENCE_PREDICTIONS = f"""
SELECT row_id, model_name, target_name, description, actual, predicted, confidence
FROM {UNPIVOTED_PREDICTIONS} WHERE confidence < 0.5
"""

ACCURACY_BY_THRESHOLD = f"""
SELECT model_name, target_name, threshold_pct,
       count(*) FILTER (NOT accepted) AS n_review, count(*) FILTER (accepted) AS n_accepted,
       count(actual) FILTER (accepted) AS n_checked, avg((actual = predicted)::INT) FILTER (accepted) AS accuracy
FROM (
    SELECT *, confidence >= threshold_pct / 100 AS accepted
    FROM (SELECT *, unnest(range(10, 100, 10))::INT AS threshold_pct FROM {UNPIVOTED_PREDICTIONS})
) WHERE predicted IS NOT NULL AND confidence IS NOT NULL GROUP BY ALL
"""

LOWEST_CONFIDENCE = """
SELECT target_name, count(*) AS n_rows, min(top) AS min_confidence, first(row_id ORDER BY top, row_id) AS row_id
FROM (SELECT *, list_max(probabilities) AS top FROM class_scores) WHERE top IS NOT NULL GROUP BY target_name
"""
