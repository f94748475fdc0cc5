"""DuckDB SQL reference query for the only result of :mod:`corater.plans.models` that can be expressed in SQL."""

from corater.plans.common_sql import TRAINING_CTE

_ITERATION_CTES = ",\n".join(
    f"""businesses_{iteration} AS MATERIALIZED (
    SELECT business_id, count(*) AS n, sum(residual - bias) / (count(*) + 5) AS bias
    FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY business_id),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, count(*) AS n, sum(residual - bias) / (count(*) + 5) AS bias
    FROM centred JOIN businesses_{iteration} USING (business_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

ADJUSTED_MEANS = f"""
WITH {TRAINING_CTE},
centred AS (SELECT user_id, business_id, stars - avg(stars) OVER () AS residual FROM training),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM training),
{_ITERATION_CTES}
SELECT kind, id, n AS n_ratings, (SELECT avg(stars) FROM training) + bias AS adjusted_mean
FROM (SELECT 'user' AS kind, user_id AS id, n, bias FROM users_10
      UNION ALL SELECT 'business', business_id, n, bias FROM businesses_10)
"""
