"""DuckDB reference queries for the exact results of :mod:`corater.plans.similarity`."""

from corater.plans.common_sql import (
    HAS_IDS,
    LATEST_RATINGS_CTE,
    RATED_PAIRS_CTE,
    set_overlaps_cte,
)

_PAIRS_CTE = f"{RATED_PAIRS_CTE}, {set_overlaps_cte('pairs', 'rated')}"
_SYMMETRIC_PAIRS_CTE = """both_ways AS (
    SELECT id_1 AS id, id_2 AS other, n_common, similarity FROM pairs
    UNION ALL SELECT id_2, id_1, n_common, similarity FROM pairs)"""

SIMILAR_BUSINESS_PAIRS = f"""
WITH {_PAIRS_CTE}
SELECT id_1 AS business_id_1, id_2 AS business_id_2, size_1 AS n_raters_1, size_2 AS n_raters_2,
       n_common, similarity
FROM pairs WHERE similarity >= 0.5
"""

THRESHOLD_SWEEP = f"""
WITH {_PAIRS_CTE}, {_SYMMETRIC_PAIRS_CTE}
SELECT min_percent::INTEGER AS min_percent, count(id) // 2 AS n_pairs, count(DISTINCT id) AS n_businesses
FROM range(10, 101, 10) thresholds(min_percent) LEFT JOIN both_ways ON similarity >= min_percent / 100
GROUP BY ALL
"""

TOP_SIMILAR_BUSINESSES = f"""
WITH {_PAIRS_CTE}, {_SYMMETRIC_PAIRS_CTE}
SELECT id AS business_id, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other)::INTEGER AS rank_no,
       other AS similar_id, n_common, similarity
FROM both_ways QUALIFY rank_no <= 10
"""

NEW_BUSINESS_MATCHES = f"""
WITH {RATED_PAIRS_CTE},
known AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS size FROM rated),
fresh AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS size
    FROM (SELECT DISTINCT user_id, business_id FROM rating_feed ANTI JOIN rated USING (business_id)
          WHERE {HAS_IDS}))
SELECT f.business_id, f.size AS n_raters, k.business_id AS match_id,
       coalesce(count(*) / (f.size + k.size - count(*)), 0) AS similarity
FROM fresh f LEFT JOIN known k USING (user_id)
GROUP BY f.business_id, f.size, k.business_id, k.size
QUALIFY row_number() OVER (PARTITION BY f.business_id ORDER BY similarity DESC, match_id) = 1
"""

SIMILAR_USER_PAIRS = f"""
WITH {RATED_PAIRS_CTE},
regulars AS (SELECT * FROM rated QUALIFY count(*) OVER (PARTITION BY user_id) >= 5),
{set_overlaps_cte("pairs", "regulars", "user_id", "business_id")}
SELECT id_1 AS user_id_1, id_2 AS user_id_2, similarity FROM pairs WHERE similarity >= 0.5
"""

PAIR_AGREEMENT = f"""
WITH {_PAIRS_CTE}, {LATEST_RATINGS_CTE}
SELECT id_1 AS business_id_1, id_2 AS business_id_2, similarity, count(b.stars) AS n_scored,
       avg(a.stars - b.stars) AS mean_gap, avg(abs(a.stars - b.stars)) AS mean_abs_gap
FROM pairs
LEFT JOIN latest a ON a.business_id = id_1
LEFT JOIN latest b ON b.business_id = id_2 AND b.user_id = a.user_id
WHERE similarity >= 0.5 GROUP BY ALL
"""

PAIR_CO_RATINGS = f"""
WITH {_PAIRS_CTE}, {LATEST_RATINGS_CTE}
SELECT id_1 AS business_id_1, id_2 AS business_id_2, a.user_id, a.stars AS stars_1, b.stars AS stars_2
FROM pairs JOIN latest a ON a.business_id = id_1 JOIN latest b ON b.business_id = id_2 AND b.user_id = a.user_id
WHERE similarity >= 0.5
"""

BUSINESS_CLUSTERS = f"""
WITH RECURSIVE {_PAIRS_CTE}, {_SYMMETRIC_PAIRS_CTE},
links AS MATERIALIZED (SELECT id, other FROM both_ways WHERE similarity >= 0.5),
reach(business_id, reached) AS (
    SELECT DISTINCT business_id, business_id FROM rated
    UNION SELECT business_id, other FROM reach JOIN links ON id = reached)
SELECT business_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""
