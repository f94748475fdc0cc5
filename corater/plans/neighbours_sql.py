"""DuckDB SQL reference queries for :mod:`corater.plans.neighbours`."""

from corater.plans.common_sql import (
    HELD_OUT_CTE,
    TRAINING_CTE,
    request_predictions_cte,
    co_ratings,
    top_neighbours_cte,
    neighbour_candidates_cte,
    neighbour_predictions_cte,
)

_RMSE = "sqrt(avg((prediction - stars) ** 2))"
_MAE = "avg(abs(prediction - stars))"
_IS_COLD_START = "segment IN ('both_new', 'new_user', 'new_business')"

PEARSON_WEIGHTS = f"""
WITH {TRAINING_CTE}, {co_ratings("training")}
SELECT business_id AS business_id_1, neighbour_id AS business_id_2, n_common, correlation AS weight
FROM training_co WHERE business_id < neighbour_id AND n_common >= 3 AND correlation IS NOT NULL
"""

RECOMMENDATIONS = f"""
WITH {TRAINING_CTE}, {co_ratings("training")},
partners AS (
    SELECT * FROM training_co WHERE business_id <> neighbour_id AND n_common >= 3 AND correlation > 0
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY round(correlation, 9) DESC, neighbour_id) <= 15),
scores AS (
    SELECT user_id, neighbour_id AS business_id, sum(correlation * stars) AS score, count(*) AS n_sources
    FROM training_cells JOIN partners USING (business_id) GROUP BY user_id, neighbour_id)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, business_id)::INTEGER AS rank_no,
       business_id, score, n_sources
FROM scores ANTI JOIN training_cells USING (user_id, business_id) QUALIFY rank_no <= 10
"""

RECOMMENDATION_HIT_RATES = f"""
WITH {TRAINING_CTE}, {HELD_OUT_CTE},
liked AS (
    SELECT user_id, business_id FROM held_out ANTI JOIN training USING (user_id, business_id)
    GROUP BY ALL HAVING avg(stars) >= 4),
per_user AS (
    SELECT list_length, user_id, count(*) AS n, count(*) FILTER (rank_no <= list_length) AS hits,
           min(rank_no) FILTER (rank_no <= list_length) AS first_hit
    FROM (SELECT *, unnest([1, 3, 5, 10]) AS list_length FROM liked)
    LEFT JOIN ({RECOMMENDATIONS}) USING (user_id, business_id) GROUP BY list_length, user_id)
SELECT list_length, count(*) AS n_users, sum(n)::BIGINT AS n_liked, sum(hits)::BIGINT AS n_hits,
       avg((hits > 0)::INTEGER) AS hit_rate, n_hits / n_liked AS recall, avg(coalesce(1 / first_hit, 0)) AS mrr
FROM per_user GROUP BY list_length
"""

DENSE_RATING_CORE = f"""
WITH RECURSIVE {TRAINING_CTE},
peeled(step, user_id, business_id, n_before) AS (
    SELECT DISTINCT 0, user_id, business_id, -1::BIGINT FROM training
    UNION ALL
    SELECT step + 1, user_id, business_id, n_now
    FROM (SELECT *, count(*) OVER () AS n_now, count(*) OVER (PARTITION BY user_id) AS of_user,
                 count(*) OVER (PARTITION BY business_id) AS of_business FROM peeled)
    WHERE n_now <> n_before AND of_user >= 5 AND of_business >= 5),
core AS (SELECT * FROM peeled QUALIFY count(*) OVER (PARTITION BY step) = n_before)
SELECT 'user' AS kind, user_id AS id, count(*) AS n_pairs FROM core GROUP BY ALL
UNION ALL SELECT 'business', business_id, count(*) FROM core GROUP BY ALL
"""

REQUEST_PAIR_WEIGHTS = f"""
WITH {TRAINING_CTE}, {neighbour_candidates_cte("training", "rating_requests")}
SELECT DISTINCT business_id, neighbour_id, n_common,
       CASE WHEN n_common < 3 THEN 'mean_gap' WHEN correlation IS NULL THEN 'dropped' ELSE 'pearson' END AS basis,
       if(n_common < 3, gap_weight, correlation) AS weight
FROM training_candidates
"""

TOP_NEIGHBOURS = f"""
WITH {TRAINING_CTE}, {neighbour_candidates_cte("training", "rating_requests")}, {top_neighbours_cte("kept", "training")}
SELECT user_id, business_id, rank_no, neighbour_id, weight, stars FROM kept
"""

COLD_START_PREDICTIONS = f"""
WITH {TRAINING_CTE}, {neighbour_predictions_cte("scored", "training", "rating_requests")}
SELECT line_no, user_id, business_id, segment, prediction FROM scored WHERE {_IS_COLD_START}
"""

JACCARD_PREDICTIONS = f"""
WITH {TRAINING_CTE}, {neighbour_candidates_cte("training", "rating_requests")},
kept AS (
    SELECT *, n_common / (both_sizes - n_common) AS weight FROM training_candidates WHERE n_common > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY weight DESC, neighbour_id) <= 15),
{request_predictions_cte("scored", "training", "rating_requests", "kept")}
SELECT line_no, user_id, business_id, n_neighbours, prediction FROM scored
"""

NEIGHBOUR_ERRORS = f"""
WITH {TRAINING_CTE}, {HELD_OUT_CTE}, {neighbour_predictions_cte("scored", "training", "held_out")}
SELECT coalesce(segment, 'all') AS segment, count(*) AS n, {_RMSE} AS rmse, {_MAE} AS mae,
       count(*) FILTER (round(prediction, 6) NOT BETWEEN 1 AND 5) AS n_off_scale
FROM scored GROUP BY ROLLUP (scored.segment) HAVING n > 0
"""

BASELINE_ERRORS = f"""
WITH {TRAINING_CTE}, {HELD_OUT_CTE},
guesses AS (
    SELECT 'constant' AS predictor, stars, 3.75::DOUBLE AS guess FROM held_out
    UNION ALL SELECT 'global_mean', stars, (SELECT avg(stars) FROM training) FROM held_out
    UNION ALL SELECT 'user_mean', stars, (SELECT avg(stars) FROM training WHERE user_id = h.user_id)
              FROM held_out h
    UNION ALL SELECT 'business_mean', stars, (SELECT avg(stars) FROM training WHERE business_id = h.business_id)
              FROM held_out h)
SELECT predictor, count(stars) AS n, count(stars) - count(guess) AS n_defaulted, {_RMSE} AS rmse, {_MAE} AS mae
FROM (VALUES ('constant'), ('global_mean'), ('user_mean'), ('business_mean')) predictors(predictor)
LEFT JOIN (SELECT *, coalesce(guess, 3.75) AS prediction FROM guesses) USING (predictor)
GROUP BY predictor
"""

_PER_SETTING_QUERY = " UNION ALL ".join(
    f"""(WITH {top_neighbours_cte("kept", "training", k, min_common)}, {request_predictions_cte("scored", "training", "held_out", "kept")}
    SELECT {k} AS n_neighbours, {min_common} AS min_common, count(*) AS n, {_RMSE} AS rmse FROM scored)"""
    for k in (5, 10, 15, 30)
    for min_common in (2, 3, 5)
)

NEIGHBOUR_SETTING_ERRORS = f"""
WITH {TRAINING_CTE}, {HELD_OUT_CTE}, {neighbour_candidates_cte("training", "held_out")}
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), n_neighbours, min_common) = 1 AS is_best
FROM ({_PER_SETTING_QUERY}) WHERE n > 0
"""

_PER_FOLD_QUERY = " UNION ALL ".join(
    f"""(WITH rest AS (SELECT * FROM folded WHERE fold <> {fold}), own AS (SELECT * FROM folded WHERE fold = {fold}),
    {neighbour_predictions_cte("scored", "rest", "own")} SELECT * FROM scored)"""
    for fold in range(5)
)

FOLD_ERRORS = f"""
WITH {TRAINING_CTE},
folded AS (
    SELECT *, ((min(line_no) OVER (PARTITION BY user_id, business_id) % 5 + 5) % 5)::INTEGER AS fold FROM training)
SELECT fold, count(*) AS n, count(*) FILTER ({_IS_COLD_START}) AS n_cold, {_RMSE} AS rmse
FROM ({_PER_FOLD_QUERY}) GROUP BY fold
"""

RANKING_QUALITY = f"""
WITH {TRAINING_CTE}, {HELD_OUT_CTE},
truth AS (SELECT user_id, business_id, avg(stars) AS stars FROM held_out GROUP BY ALL),
{neighbour_predictions_cte("scored", "training", "truth")},
picks AS (
    SELECT user_id, count(*) AS n_businesses,
           first(business_id ORDER BY round(prediction, 9) DESC, business_id) AS top_pick,
           max(stars) - first(stars ORDER BY round(prediction, 9) DESC, business_id) AS regret
    FROM scored GROUP BY user_id HAVING n_businesses > 1),
duels AS (
    SELECT user_id, count(*) FILTER (a.stars > b.stars) AS n_comparable,
           count(*) FILTER (a.stars > b.stars AND round(a.prediction, 9) > round(b.prediction, 9)) AS n_concordant
    FROM scored a JOIN scored b USING (user_id) GROUP BY user_id)
SELECT user_id, n_businesses, n_comparable, n_concordant, top_pick, regret FROM picks JOIN duels USING (user_id)
"""

LOCAL_FAVOURITES = f"""
WITH {TRAINING_CTE},
profiles AS (
    SELECT doc ->> 'business_id' AS business_id, doc
    FROM (SELECT line_no, CASE WHEN json_valid(line) THEN line END::JSON AS doc FROM business_lines)
    WHERE json_type(doc, 'business_id') = 'VARCHAR'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)),
entries AS (
    SELECT DISTINCT business_id, doc ->> 'city' AS city, entry ->> '$' AS category
    FROM (SELECT *, unnest(json_extract(doc, '$.categories[*]')) AS entry FROM profiles)
    WHERE json_type(doc, 'city') = 'VARCHAR' AND json_type(entry) = 'VARCHAR'),
scores AS (
    SELECT business_id, count(*) AS n_ratings, (sum(stars) + 5 * 3.75) / (count(*) + 5) AS score
    FROM training GROUP BY ALL)
SELECT city, category,
       row_number() OVER (PARTITION BY city, category ORDER BY round(score, 9) DESC, business_id)::INTEGER AS rank_no,
       business_id, n_ratings, score
FROM entries JOIN scores USING (business_id) QUALIFY rank_no <= 10
"""
