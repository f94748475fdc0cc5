"""DuckDB reference queries that fully recompute the results of :mod:`corater.plans.updates`."""

from corater.plans.common_sql import (
    DELIVERED_LINES_CTE,
    HAS_IDS,
    RATED_PAIRS_CTE,
    TRAINING_CTE,
    RATING_HISTORY_CTE,
    USER_PROFILES_CTE,
    co_ratings,
    neighbour_predictions_cte,
    set_overlaps_cte,
)

MERGED_DELIVERY = f"""
WITH {TRAINING_CTE}, {DELIVERED_LINES_CTE},
earlier AS (SELECT user_id, business_id, arg_max(stars, line_no) AS old_stars FROM training GROUP BY ALL),
delivered AS (
    SELECT user_id, business_id, arg_max(stars, line_no) AS new_stars
    FROM delivered_lines WHERE status = 'ok' GROUP BY ALL)
SELECT user_id, business_id, coalesce(new_stars, old_stars) AS stars, old_stars,
       CASE WHEN old_stars IS NULL THEN 'inserted' WHEN stars <> old_stars THEN 'updated' ELSE 'unchanged' END
           AS outcome
FROM earlier FULL JOIN delivered USING (user_id, business_id)
"""

SIMILAR_PAIR_CHANGES = f"""
WITH {RATED_PAIRS_CTE},
rated_now AS (SELECT * FROM rated UNION SELECT user_id, business_id FROM rating_feed WHERE {HAS_IDS}),
{set_overlaps_cte("earlier", "rated")},
{set_overlaps_cte("later", "rated_now")}
SELECT id_1 AS business_id_1, id_2 AS business_id_2,
       CASE WHEN id_1 IN (SELECT business_id FROM rated) AND id_2 IN (SELECT business_id FROM rated)
            THEN coalesce(earlier.similarity, 0) END AS old_similarity,
       later.similarity AS new_similarity,
       CASE WHEN coalesce(earlier.similarity, 0) < 0.5 THEN 'added' WHEN later.similarity < 0.5 THEN 'removed'
            WHEN earlier.similarity <> later.similarity THEN 'changed' ELSE 'unchanged' END AS outcome
FROM later LEFT JOIN earlier USING (id_1, id_2) WHERE earlier.similarity >= 0.5 OR later.similarity >= 0.5
"""

REFRESHED_PEARSON_WEIGHTS = f"""
WITH {RATING_HISTORY_CTE}, {co_ratings("history")}
SELECT business_id AS business_id_1, neighbour_id AS business_id_2, n_common, correlation AS weight
FROM history_co WHERE business_id < neighbour_id AND n_common >= 3 AND correlation IS NOT NULL
"""

REFRESHED_PREDICTIONS = f"""
WITH {RATING_HISTORY_CTE},
{neighbour_predictions_cte("earlier", "training", "rating_requests")},
{neighbour_predictions_cte("later", "history", "rating_requests")}
SELECT line_no, earlier.user_id, earlier.business_id,
       earlier.prediction AS old_prediction, later.prediction AS new_prediction
FROM earlier JOIN later USING (line_no)
"""

TABLES_OF_USERS_WITH_PROFILES = f"""
WITH {USER_PROFILES_CTE},
remaining AS (SELECT * FROM ratings SEMI JOIN user_profiles USING (user_id) WHERE {HAS_IDS}),
starred AS (SELECT * FROM remaining WHERE isfinite(stars)),
still_rated AS (SELECT DISTINCT user_id, business_id FROM remaining),
{co_ratings("starred")},
{set_overlaps_cte("pairs", "still_rated")}
SELECT 'mean' AS kind, business_id AS business_id_1, business_id AS business_id_2, count(*) AS n, avg(stars) AS value
FROM starred GROUP BY business_id
UNION ALL
SELECT 'similarity', id_1, id_2, n_common, similarity FROM pairs WHERE similarity >= 0.5
UNION ALL
SELECT 'weight', business_id, neighbour_id, n_common, correlation
FROM starred_co WHERE business_id < neighbour_id AND n_common >= 3 AND correlation IS NOT NULL
"""
