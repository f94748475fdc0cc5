"""Baseline model that predicts a rating as the global mean plus a user bias and a business bias."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from corater.functions.side_sums import UpdateRule
from corater.operators.alternating import pinned_sides
from corater.operators.matrix import COLD_START_DEFAULT_STARS, RatingMatrix


@dataclass(frozen=True)
class Biases:
    """Fitted biases. ``users`` has columns ``user, n_rated, bias``; ``businesses`` has ``item, n_rated, bias``."""

    global_mean: float
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, matrix: RatingMatrix, n_sweeps: int = 10, damping: float = 5.0
    ) -> "Biases":
        """Fit the biases from zero, alternately solving for businesses and users for ``n_sweeps`` iterations.

        ``damping`` regularises like that many extra ratings at zero bias, shrinking biases based on few ratings.
        """
        if n_sweeps < 1:
            raise ValueError("Fitting biases takes at least one sweep")
        mean_expr = coalesce(
            F.sum("sum_stars") / F.sum("n_ratings"), lit(COLD_START_DEFAULT_STARS)
        )
        (global_mean,) = matrix.cells.agg(mean_expr).first()
        update_rule = UpdateRule(
            terms=lambda n, sum_stars, bias: sum_stars[:, None]
            - n[:, None] * (global_mean + bias),
            solve=lambda n, residual: residual / (n[:, None] + damping),
        )
        with pinned_sides(matrix.cells, "sum_stars") as (user_side, business_side):
            users = user_side.start_from(
                matrix.users.select("user", lit([0.0])).toDF("id", "vector")
            )
            for _ in range(n_sweeps):
                businesses = business_side.solve(users, update_rule)
                users = user_side.solve(businesses, update_rule)

        def extract_biases(solution: DataFrame, key_col: str) -> DataFrame:
            return solution.select("id", "n", col("vector")[0]).toDF(
                key_col, "n_rated", "bias"
            )

        return cls(
            global_mean,
            extract_biases(users, "user"),
            extract_biases(businesses, "item"),
        )

    def adjusted_means(self, matrix: RatingMatrix) -> DataFrame:
        """Return ``kind, id, n_ratings, adjusted_mean``: the global mean plus each user's or business's bias."""
        users = matrix.with_user_id(self.users).select(
            lit("user"), "user_id", "n_rated", "bias"
        )
        businesses = matrix.with_business_id(
            self.businesses, "item", "business_id"
        ).select(lit("business"), "business_id", "n_rated", "bias")
        all_biases = users.union(businesses).toDF("kind", "id", "n_ratings", "bias")
        return all_biases.withColumn(
            "adjusted_mean", self.global_mean + col("bias")
        ).drop("bias")
