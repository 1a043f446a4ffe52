"""DuckDB reference queries for the token jobs."""

from fundlabel.queries.common_sql import LABELLED, LOWER_DESCRIPTION, TOKENS

WORD_TOKENS = f"SELECT row_id, {TOKENS} AS tokens FROM fund_records"

WHITESPACE_TOKENS = rf"""
SELECT row_id, regexp_extract_all({LOWER_DESCRIPTION}, '[^\t-\r\x85\p{{Z}}]+') AS tokens FROM pending_records
"""

RANKED_TOKENS = f"""
SELECT target_name, label, token, count(*) AS n,
       row_number() OVER (PARTITION BY target_name, label ORDER BY count(*) DESC, token) AS rank_no
FROM (SELECT target_name, label, unnest({TOKENS}) AS token FROM {LABELLED}) GROUP BY target_name, label, token
"""

TOP_TOKENS = f"SELECT target_name, label, rank_no::INT AS rank_no, token, n FROM ({RANKED_TOKENS}) WHERE rank_no <= 5"

_RANKED_TOKENS_WITH_MEANING = f"({RANKED_TOKENS}) LEFT JOIN code_lists ON field_name = target_name AND code = label"

TERRITORY_TOKENS = f"""
SELECT label AS territory, meaning, token, n FROM {_RANKED_TOKENS_WITH_MEANING} WHERE target_name = 'territory'
"""

SECTOR_TOKENS = f"""
SELECT label AS sector, meaning, token, n, rank_no FROM {_RANKED_TOKENS_WITH_MEANING} WHERE target_name = 'sector'
"""

COUNTRY_TOKENS = f"""
SELECT country_id, iso_a3, country_name, token, n
FROM countries LEFT JOIN ({TERRITORY_TOKENS}) ON territory = iso_a3
"""

COUNTRY_POPUPS = f"""
SELECT country_id, iso_a3, country_name, popup IS NOT NULL AS has_tokens, popup
FROM countries LEFT JOIN (
    SELECT label, coalesce(meaning, label) || ' Top 5:' || chr(10)
                  || string_agg(token || ':' || n || chr(10), '' ORDER BY rank_no) AS popup
    FROM {_RANKED_TOKENS_WITH_MEANING} WHERE target_name = 'territory' AND rank_no <= 5 GROUP BY label, meaning
) ON label = iso_a3
"""

REFRESHED_TOKEN_COUNTS = f"""
WITH records AS (
    SELECT description, sector, territory, false AS is_added FROM fund_records
    UNION ALL
    SELECT DISTINCT ON (entry_id) description, sector, territory, true FROM form_entries
), labelled AS (
    SELECT *, unnest(['sector', 'territory']) AS target_name, unnest([sector, territory]) AS label FROM records
)
SELECT target_name, label, token, count(*) AS n, count(*) FILTER (is_added) AS n_added
FROM (SELECT *, unnest({TOKENS}) AS token FROM labelled WHERE label IS NOT NULL)
GROUP BY target_name, label, token
"""
