"""Item-based collaborative filtering: predict a rating from the user's ratings of similar businesses.

Every business that the user rated is a candidate neighbour of the requested one. Its weight is the Pearson correlation
of the two if they have enough common raters, and is otherwise derived from the difference between their mean ratings.
The prediction is the weighted mean of the user's ratings over the highest-weighted neighbours. Weights are signed and
predictions are not clamped, so a prediction can fall outside the rating scale.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, try_divide, when

from corater.functions.measures import rounded_sort_key, mean_gap_weight, snap_to_zero
from corater.operators import neighbourhoods
from corater.operators.matrix import (
    NO_NEIGHBOUR_DEFAULT_STARS,
    RatingMatrix,
    cold_start_segment,
    with_cold_start_fallback,
)
from corater.operators.pearson import (
    MIN_COMMON_RATERS,
    compute_correlations,
    compute_history_correlations,
    compute_history_pairs,
)
from corater.operators.ratings import PAIR_KEY, mean_stars
from corater.operators.skew import skew_safe_join, top_k_per_group
from corater.sources.workspace import materialize

N_NEIGHBOURS = 15


@dataclass(frozen=True)
class ItemCF:
    """Item-based collaborative filtering model, consisting of a rating matrix and its hyperparameters.

    Correlations are computed on demand, each only once regardless of how many requests need it.
    """

    matrix: RatingMatrix
    n_neighbours: int = N_NEIGHBOURS
    min_common: int = MIN_COMMON_RATERS

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        n_neighbours: int = N_NEIGHBOURS,
        min_common: int = MIN_COMMON_RATERS,
    ) -> "ItemCF":
        """Build the model from the valid rows of ``ratings``."""
        return cls(RatingMatrix.build(ratings), n_neighbours, min_common)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Append ``segment, n_neighbours, prediction`` to every request. Duplicate pairs are scored only once.

        ``segment`` identifies the rule that was applied: ``neighbours``, ``default`` or a cold-start type.
        """
        indexed_requests = self.matrix.locate(requests)
        return aggregate_predictions(
            indexed_requests,
            self.candidates(indexed_requests),
            requests.columns,
            snap_to_zero(weighted_mean_stars()),
        )

    def explain(self, requests: DataFrame) -> DataFrame:
        """Return the neighbours used for each distinct request, with their ``rank_no``, ``weight`` and ``stars``."""
        indexed_requests = self.matrix.locate(requests)
        neighbours = self.candidates(indexed_requests).join(
            indexed_requests.select("user", "item", *PAIR_KEY).distinct(),
            ["user", "item"],
        )
        neighbours = self.matrix.with_business_id(
            neighbours, "neighbour", "neighbour_id"
        )
        return neighbours.select(
            "user_id", "business_id", "rank_no", "neighbour_id", "weight", "stars"
        )

    def pair_weights(self, requests: DataFrame) -> DataFrame:
        """Return ``n_common``, ``basis`` and ``weight`` for every business-neighbour pair in the requests."""
        known_requests = neighbourhoods.get_known_requests(self.matrix.locate(requests))
        valid_correlation = when(col("n_common") >= self.min_common, col("correlation"))
        pair_stats = compute_history_pairs(known_requests, self.matrix).withColumn(
            "correlation", valid_correlation
        )
        business_means = self.matrix.businesses.select("item", "business_id", "mean")
        enriched_pairs = pair_stats.join(business_means, "item")
        basis = (
            when(col("n_common") < self.min_common, "mean_gap")
            .when(col("correlation").isNull(), "dropped")
            .otherwise("pearson")
        )
        return enriched_pairs.join(
            business_means.toDF("neighbour", "neighbour_id", "neighbour_mean"),
            "neighbour",
        ).select(
            "business_id",
            "neighbour_id",
            "n_common",
            basis.alias("basis"),
            weight(self.min_common).alias("weight"),
        )

    def candidates(
        self, indexed_requests: DataFrame, min_commons: Sequence[int] = ()
    ) -> DataFrame:
        """Return each request's highest-weighted neighbours, with their ``rank_no``, ``weight`` and ``stars``.

        Neighbours are ranked separately for each value in ``min_commons``, which defaults to the model's
        ``min_common``. No value may be lower than the model's.
        """
        min_commons = list(min_commons or [self.min_common])
        k = self.n_neighbours
        known_requests = neighbourhoods.get_known_requests(indexed_requests)
        regular_requests, expensive_requests = neighbourhoods.split_requests_by_users(
            known_requests,
            neighbourhoods.find_expensive_users(
                known_requests, in_lanes_of=self.matrix
            ),
        )
        correlations = materialize(self._along_histories(regular_requests))
        neighbours = neighbourhoods.top_neighbours_from_histories(
            regular_requests, self.matrix, correlations, k, min_commons
        )
        if expensive_requests is None:
            return neighbours
        correlations = materialize(
            self._of_items(expensive_requests.select("item").distinct())
        )
        weighted_candidates = (
            neighbourhoods.with_pair_measures(
                neighbourhoods.candidates_by_link_or_mean(
                    expensive_requests, self.matrix, correlations, k
                ),
                correlations,
            )
            .withColumn("min_common", explode(lit(min_commons)))
            .withColumn("weight", weight(col("min_common")))
        )
        return neighbours.union(
            select_top_neighbours(weighted_candidates, k, "min_common").select(
                *neighbours.columns
            )
        )

    def _along_histories(self, requests: DataFrame) -> DataFrame:
        return compute_history_correlations(requests, self.matrix, self.min_common)

    def _of_items(self, items: DataFrame) -> DataFrame:
        return compute_correlations(self.matrix, self.min_common, items)


def predict_item_cf(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Fit on ``ratings`` with the default settings and score ``requests``; see :meth:`ItemCF.predict`."""
    return ItemCF.fit(ratings).predict(requests)


def predict_cold_starts(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return only the requests with an unseen id, adding ``segment`` and ``prediction`` from mean ratings alone."""
    user_means = mean_stars(ratings, "user_id").select(
        "user_id", col("mean_stars").alias("user_mean")
    )
    business_means = mean_stars(ratings, "business_id").select(
        "business_id", col("mean_stars").alias("mean")
    )
    return (
        skew_safe_join(
            skew_safe_join(requests, user_means, "user_id"),
            business_means,
            "business_id",
        )
        .where(cold_start_segment().isNotNull())
        .select(
            *requests.columns,
            cold_start_segment().alias("segment"),
            with_cold_start_fallback(lit(None)).alias("prediction"),
        )
    )


def weight(min_common: Column | int) -> Column:
    """Return a candidate's correlation if it has at least ``min_common`` common raters, else its mean-gap weight.

    The weight is null for a pair with enough raters but an undefined correlation, so that pair is dropped rather
    than falling back to the means.
    """
    fallback = mean_gap_weight(col("mean"), col("neighbour_mean"))
    return when(col("n_common") >= min_common, col("correlation")).otherwise(fallback)


def select_top_neighbours(
    candidates: DataFrame, k: int, *variant_cols: str
) -> DataFrame:
    """Keep the top ``k`` neighbours by signed weight per request and variant; ties go to the smaller business id."""
    order = [rounded_sort_key(col("weight")).desc(), "neighbour"]
    return top_k_per_group(
        candidates.where(col("weight").isNotNull()),
        ["user", "item", *variant_cols],
        order,
        k,
    )


def weighted_mean_stars(condition: Column | None = None) -> Column:
    """Aggregate the weighted mean of ``stars`` over neighbours matching ``condition``; null if all weights are zero."""
    weight_col = col("weight") if condition is None else when(condition, col("weight"))
    return try_divide(F.sum(weight_col * col("stars")), F.sum(F.abs(weight_col)))


def prediction_with_fallbacks(estimate: Column) -> Column:
    """Return an indexed request's final prediction, applying the default and cold-start fallbacks to ``estimate``."""
    return with_cold_start_fallback(coalesce(estimate, lit(NO_NEIGHBOUR_DEFAULT_STARS)))


def aggregate_predictions(
    indexed_requests: DataFrame,
    neighbours: DataFrame,
    columns: list[str],
    estimate: Column,
) -> DataFrame:
    """Aggregate the selected neighbours and add ``segment, n_neighbours, prediction`` to every indexed request."""
    estimates = neighbours.groupBy("user", "item").agg(
        count("*").cast("int").alias("n_neighbours"), estimate.alias("estimate")
    )
    warm_segment = when(col("estimate").isNull(), "default").otherwise("neighbours")
    return skew_safe_join(indexed_requests, estimates, ["user", "item"]).select(
        *columns,
        coalesce(cold_start_segment(), warm_segment).alias("segment"),
        coalesce("n_neighbours", lit(0)).alias("n_neighbours"),
        prediction_with_fallbacks(col("estimate")).alias("prediction"),
    )
