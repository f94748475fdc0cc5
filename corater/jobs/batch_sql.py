"""DuckDB SQL for the :mod:`corater.jobs.batch` outputs that need no trained model and have no table query."""

from corater.plans.common_sql import (
    RATED_PAIRS_CTE,
    TRAINING_CTE,
    neighbour_predictions_cte,
)
from corater.plans.similarity_sql import TOP_SIMILAR_BUSINESSES

SHORTLISTS = f"""
WITH {RATED_PAIRS_CTE}, {TRAINING_CTE},
shortlists AS (
    FROM (SELECT user_id, similar_id AS business_id, count(*) AS n_sources
          FROM rated JOIN ({TOP_SIMILAR_BUSINESSES}) USING (business_id) GROUP BY user_id, similar_id)
    ANTI JOIN rated USING (user_id, business_id)),
{neighbour_predictions_cte("answers", "training", "shortlists")}
SELECT user_id, business_id, n_sources, prediction AS cf_prediction FROM answers
"""
