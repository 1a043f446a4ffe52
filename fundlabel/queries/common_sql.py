"""SQL fragments shared by the DuckDB reference queries."""

# DuckDB lowercases one character at a time, so the dotted I and the final sigma must be replaced first.
LOWER_DESCRIPTION = r"""lower(regexp_replace(
    replace(coalesce(description, ''), 'İ', 'i' || chr(775)), '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g'
))"""

TOKENS = rf"""list_filter(
    regexp_extract_all({LOWER_DESCRIPTION}, '[\p{{L}}\p{{Nl}}\p{{No}}_]+'),
    lambda run: length(run) BETWEEN 2 AND 15 AND NOT starts_with(run, '_')
)"""

LABELLED = """(
    SELECT 'sector' AS target_name, sector AS label, * FROM fund_records WHERE sector IS NOT NULL
    UNION ALL
    SELECT 'territory', territory, * FROM fund_records WHERE territory IS NOT NULL
)"""

UNPIVOTED_PREDICTIONS = """(
    SELECT 'sector' AS target_name, sector AS actual, sector_pred AS predicted, sector_confidence AS confidence, *
    FROM scored_history
    UNION ALL
    SELECT 'territory', territory, territory_pred, territory_confidence, * FROM scored_history
)"""

LABELLED_PREDICTIONS = f"(SELECT * FROM {UNPIVOTED_PREDICTIONS} WHERE actual IS NOT NULL AND predicted IS NOT NULL)"


def class_metrics_sql(group_keys: str, where: str = "true") -> str:
    """Build a subquery for the counts, precision and recall of each actual or predicted label per group."""
    return f"""(
        SELECT {group_keys}, label,
               count(*) FILTER (actual = label) AS support,
               count(*) FILTER (predicted = label) AS n_predicted,
               count(*) FILTER (actual = predicted) AS n_correct,
               if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision,
               if(support = 0, 0, n_correct / support) AS class_recall
        FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS label FROM {LABELLED_PREDICTIONS} WHERE {where})
        GROUP BY {group_keys}, label
    )"""


def weighted_metrics_sql(group_keys: str, where: str = "true") -> str:
    """Build a subquery for the row count, accuracy and support-weighted precision and recall per group."""
    return f"""(
        SELECT {group_keys}, sum(support)::BIGINT AS n_rows,
               sum(n_correct) / sum(support) AS accuracy,
               sum(class_precision * support) / sum(support) AS weighted_precision,
               sum(n_correct) / sum(support) AS weighted_recall
        FROM {class_metrics_sql(group_keys, where)} GROUP BY {group_keys}
    )"""


def metrics_log_rows_sql(where: str = "true") -> str:
    """Build a subquery with one row per model: rounded accuracy, precision and recall for both targets."""
    metric_exprs = ", ".join(
        f"round_even(max({column}) FILTER (target_name = '{target}') * 100, 0) / 100 AS {metric}_{target}"
        for target in ("territory", "sector")
        for metric, column in [
            ("accuracy", "accuracy"),
            ("precision", "weighted_precision"),
            ("recall", "weighted_recall"),
        ]
    )
    return f"""(
        SELECT model_name, {metric_exprs}
        FROM (SELECT DISTINCT model_name FROM scored_history WHERE {where})
        LEFT JOIN {weighted_metrics_sql("model_name, target_name", where)} USING (model_name)
        GROUP BY model_name
    )"""
