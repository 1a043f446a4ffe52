"""DuckDB reference queries for the feature jobs that do not train a model."""

from fundlabel.queries.common_sql import TOKENS
from fundlabel.queries.labels_sql import ENCODED_LABELS


def _mean_embeddings_sql(table: str) -> str:
    return f"""
    WITH elements AS (
        SELECT row_id, unnest(range(100)) AS axis, unnest(vector)::DOUBLE AS element
        FROM (SELECT row_id, unnest({TOKENS}) AS token FROM {table}) JOIN word_vectors USING (token)
    ), means AS (
        SELECT row_id, max(n) AS n, list(mean ORDER BY axis) AS means
        FROM (SELECT row_id, axis, count(*) AS n, sum(element) / count(*) AS mean FROM elements GROUP BY ALL)
        GROUP BY row_id
    )
    SELECT row_id, coalesce(n, 0)::INT AS n_known,
           coalesce(means, list_transform(range(100), lambda axis: 0::DOUBLE)) AS embedding
    FROM {table} LEFT JOIN means USING (row_id)
    """


def _indicators_sql(table: str) -> str:
    return f"""
    WITH categories AS (
        SELECT list(DISTINCT name ORDER BY name) FILTER (name IS NOT NULL) AS names
        FROM (SELECT unnest({_INDICATOR_NAMES_EXPR}) AS name FROM fund_records)
    )
    SELECT row_id, list_transform(names, lambda name: list_contains(own, name)::INT) AS indicators,
           list_filter(names, lambda name: list_contains(own, name)) AS active_names
    FROM (SELECT row_id, {_INDICATOR_NAMES_EXPR} AS own, (SELECT names FROM categories) AS names FROM {table})
    """


_INDICATOR_NAMES_EXPR = "['info_type_' || info_type, 'instrument_type_' || instrument_type, 'maturity_' || maturity]"

MEAN_EMBEDDINGS = _mean_embeddings_sql("fund_records")

EMBEDDING_COLUMNS = f"""
SELECT row_id, {", ".join(f"embedding[{dim + 1}] AS embedding_{dim}" for dim in range(100))}
FROM ({_mean_embeddings_sql("pending_records")})
"""

ATTRIBUTE_INDICATORS = _indicators_sql("pending_records")

TRAINING_SET = f"""
SELECT row_id, embedding || indicators::DOUBLE[] AS features, sector_index, territory_index
FROM ({MEAN_EMBEDDINGS})
JOIN ({_indicators_sql("fund_records")}) USING (row_id)
JOIN ({ENCODED_LABELS}) USING (row_id)
"""

VOCABULARY_COVERAGE = f"""
WITH occurrences AS (
    SELECT row_id, token, token IN (SELECT token FROM word_vectors) AS is_known
    FROM (SELECT row_id, unnest({TOKENS}) AS token FROM pending_records)
)
SELECT entity_code, count(DISTINCT row_id) AS n_records, count(token) AS n_tokens,
       count(*) FILTER (NOT is_known) AS n_unknown,
       count(DISTINCT token) FILTER (NOT is_known) AS n_distinct_unknown,
       count(DISTINCT row_id) - count(DISTINCT row_id) FILTER (is_known) AS n_blind
FROM pending_records LEFT JOIN occurrences USING (row_id) GROUP BY entity_code
"""
