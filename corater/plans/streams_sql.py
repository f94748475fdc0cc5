"""DuckDB reference queries that compute the final results of :mod:`corater.plans.streams` over the full tables."""

from corater.plans.common_sql import (
    BUSINESS_PROFILES_CTE,
    EVENTS_CTE,
    HAS_IDS,
    TRAINING_CTE,
    USER_PROFILES_CTE,
    neighbour_predictions_cte,
    set_overlaps_cte,
)

_RATED_ON = "make_timestamp(epoch_us(rated_at))::DATE"

INGESTED_EVENTS = f"""
SELECT DISTINCT event_id, user_id, business_id, if(isfinite(f.stars), f.stars, NULL) AS stars, rated_at,
       CASE WHEN NOT ({HAS_IDS}) THEN 'null_id' WHEN isfinite(f.stars) IS NOT TRUE THEN 'bad_stars'
            WHEN rated_at IS NULL THEN 'no_time' ELSE 'ok' END AS status
FROM rating_feed f
"""

CURRENT_RATINGS = f"""
WITH {TRAINING_CTE}, {EVENTS_CTE}
SELECT user_id, business_id, stars, rated_at, event_id
FROM (SELECT * FROM training UNION ALL BY NAME SELECT * FROM feed_events)
QUALIFY row_number() OVER (PARTITION BY user_id, business_id
                           ORDER BY rated_at DESC NULLS LAST, event_id DESC, line_no DESC) = 1
"""

CURRENT_BUSINESS_MEANS = f"""
WITH {TRAINING_CTE}, {EVENTS_CTE}
SELECT business_id, count(*) AS n_ratings, count(event_id) AS n_streamed, avg(stars) AS mean_stars
FROM (SELECT * FROM training UNION ALL BY NAME SELECT * FROM feed_events) GROUP BY business_id
"""

DAILY_RATINGS = f"""
WITH {EVENTS_CTE}
SELECT business_id, {_RATED_ON} AS rated_on, count(*) AS n_ratings, avg(stars) AS mean_stars,
       count(*) FILTER (epoch_us(received_at) - epoch_us(rated_at) > 86400000000) AS n_late
FROM feed_events GROUP BY business_id, rated_on
"""

SIMILAR_PAIRS_IN_FEED = f"""
WITH rated AS (SELECT DISTINCT user_id, business_id FROM rating_feed WHERE {HAS_IDS}),
{set_overlaps_cte("pairs", "rated")}
SELECT id_1 AS business_id_1, id_2 AS business_id_2, similarity FROM pairs WHERE similarity >= 0.5
"""

DAILY_PREDICTION_ERRORS = f"""
WITH {TRAINING_CTE}, {EVENTS_CTE}, {neighbour_predictions_cte("scored", "training", "feed_events")}
SELECT {_RATED_ON} AS rated_on, count(*) AS n,
       count(*) FILTER (segment IN ('both_new', 'new_user', 'new_business')) AS n_cold,
       sqrt(avg((prediction - stars) ** 2)) AS rmse, avg(abs(prediction - stars)) AS mae
FROM scored GROUP BY rated_on
"""

CURRENT_USER_PROFILES = f"""
WITH {USER_PROFILES_CTE} SELECT user_id, review_count, average_stars, n_versions FROM user_profiles
"""

CURRENT_BUSINESS_PROFILES = f"""
WITH {BUSINESS_PROFILES_CTE} SELECT business_id, stars, review_count, n_versions FROM business_profiles
"""

NEIGHBOUR_PREDICTIONS = f"""
WITH {TRAINING_CTE}, {neighbour_predictions_cte("scored", "training", "rating_requests")}
SELECT line_no, user_id, business_id, prediction FROM scored
"""
