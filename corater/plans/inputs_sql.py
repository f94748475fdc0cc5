"""DuckDB SQL reference queries for :mod:`corater.plans.inputs`."""

from corater.plans.common_sql import (
    BUSINESS_PROFILES_CTE,
    HAS_IDS,
    LATEST_RATINGS_CTE,
    RATED_PAIRS_CTE,
    TRAINING_CTE,
    USER_PROFILES_CTE,
)

MATRIX_CARDINALITIES = f"""
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
       count(DISTINCT (user_id, business_id)) AS n_pairs, n_pairs / nullif(n_users * n_businesses, 0) AS density
FROM ratings WHERE {HAS_IDS}
"""

DEGREE_DISTRIBUTION = f"""
WITH {RATED_PAIRS_CTE},
degrees AS (SELECT 'user' AS kind, count(*) AS degree FROM rated GROUP BY user_id
            UNION ALL SELECT 'business', count(*) FROM rated GROUP BY business_id)
SELECT kind, (2 ** floor(log2(degree)))::BIGINT AS degree_from, count(*) AS n_ids,
       sum(degree)::BIGINT AS n_pairs, max(degree) AS max_degree,
       sum(degree * (degree - 1) // 2)::BIGINT AS n_combinations
FROM degrees GROUP BY ALL
"""

BUSINESS_MEANS = f"""
WITH {TRAINING_CTE} SELECT business_id, count(*) AS n_ratings, avg(stars) AS mean_stars FROM training GROUP BY ALL
"""

USER_MEANS = f"""
WITH {TRAINING_CTE} SELECT user_id, count(*) AS n_ratings, avg(stars) AS mean_stars FROM training GROUP BY ALL
"""

USER_HISTORIES = f"""
WITH {TRAINING_CTE}
SELECT user_id, count(*) AS n_ratings, list(struct_pack(business_id, stars) ORDER BY line_no) AS history
FROM training GROUP BY user_id
"""


def _history_pages_query(group_col: str, entry_id_col: str, entries_col: str) -> str:
    return f"""
WITH {LATEST_RATINGS_CTE},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY {group_col} ORDER BY {entry_id_col}) + 999) // 1000 AS page_no,
           count(*) OVER (PARTITION BY {group_col}) AS n_{entries_col}
    FROM latest)
SELECT {group_col}, page_no, n_{entries_col}, list(struct_pack({entry_id_col}, stars) ORDER BY {entry_id_col}) AS {entries_col}
FROM paged GROUP BY ALL
"""


BUSINESS_HISTORIES = _history_pages_query("business_id", "user_id", "raters")
USER_HISTORY_PAGES = _history_pages_query("user_id", "business_id", "businesses")

INPUT_AUDIT = f"""
WITH {USER_PROFILES_CTE}, {BUSINESS_PROFILES_CTE},
inputs AS (
    SELECT 'ratings' AS source, user_id, business_id, stars FROM ratings
    UNION ALL SELECT 'validation_ratings', user_id, business_id, stars FROM validation_ratings
    UNION ALL SELECT 'rating_requests', user_id, business_id, 3 FROM rating_requests)
SELECT table_name, count(source) AS n_rows,
       count(source) FILTER (NOT ({HAS_IDS})) AS n_null_id,
       count(source) FILTER (isfinite(i.stars) IS NOT TRUE) AS n_no_stars,
       count(source) FILTER (isfinite(i.stars) AND i.stars NOT BETWEEN 1 AND 5) AS n_off_scale,
       n_rows - n_null_id - count(DISTINCT (user_id, business_id)) FILTER ({HAS_IDS}) AS n_repeats,
       count(user_id) FILTER (u.line_no IS NULL) AS n_no_user_profile,
       count(business_id) FILTER (b.line_no IS NULL) AS n_no_business_profile
FROM (VALUES ('ratings'), ('validation_ratings'), ('rating_requests')) audited(table_name)
LEFT JOIN inputs i ON source = table_name
LEFT JOIN user_profiles u USING (user_id) LEFT JOIN business_profiles b USING (business_id)
GROUP BY table_name
"""

PROFILE_RECONCILIATION = f"""
WITH {TRAINING_CTE}, {USER_PROFILES_CTE}, {BUSINESS_PROFILES_CTE},
observed AS (
    SELECT 'user' AS kind, user_id AS id, count(*) AS n, avg(stars) AS mean_stars FROM training GROUP BY ALL
    UNION ALL SELECT 'business', business_id, count(*), avg(stars) FROM training GROUP BY ALL),
claimed AS (
    SELECT 'user' AS kind, user_id AS id, review_count, average_stars AS stars, line_no FROM user_profiles
    UNION ALL SELECT 'business', business_id, review_count, stars, line_no FROM business_profiles)
SELECT kind, id,
       CASE WHEN n IS NULL THEN 'profile_only' WHEN line_no IS NULL THEN 'ratings_only' ELSE 'both' END AS presence,
       coalesce(n, 0) AS n_ratings, mean_stars, review_count AS profile_count, stars AS profile_stars,
       coalesce(review_count < n_ratings, false) AS is_stale
FROM observed FULL JOIN claimed USING (kind, id)
"""

MODEL_FEATURES = f"""
WITH {TRAINING_CTE}, {USER_PROFILES_CTE}, {BUSINESS_PROFILES_CTE}
SELECT origin, r.line_no, user_id, business_id,
       [coalesce(u.review_count, 0)::FLOAT, coalesce(u.average_stars, 0)::FLOAT,
        coalesce(b.stars, 0)::FLOAT, coalesce(b.review_count, 0)::FLOAT] AS features,
       r.stars::FLOAT AS label
FROM (SELECT 'train' AS origin, * FROM training
      UNION ALL BY NAME SELECT 'request' AS origin, * FROM rating_requests) r
LEFT JOIN user_profiles u USING (user_id) LEFT JOIN business_profiles b USING (business_id)
"""


def _distinct_ids_cte(first_table: str, second_table: str) -> str:
    selects = (
        f"SELECT '{kind}' AS kind, {kind}_id AS id, {table == first_table} AS in_first FROM {table}"
        for table in (first_table, second_table)
        for kind in ("user", "business")
    )
    return (
        f"mentions AS (SELECT * FROM ({' UNION '.join(selects)}) WHERE id IS NOT NULL)"
    )


ID_DICTIONARY = f"""
WITH {_distinct_ids_cte("ratings", "rating_requests")}
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx,
       bool_or(in_first) AS in_ratings, bool_or(NOT in_first) AS in_requests
FROM mentions GROUP BY kind, id
"""

EXTENDED_ID_DICTIONARY = f"""
WITH {_distinct_ids_cte("ratings", "rating_feed")}
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY NOT bool_or(in_first), id) - 1 AS idx,
       NOT bool_or(in_first) AS is_new
FROM mentions GROUP BY kind, id
"""

ENCODED_RATINGS = f"""
WITH {TRAINING_CTE}
SELECT line_no, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY business_id) - 1 AS business_idx, stars, user_id, business_id
FROM training
"""
