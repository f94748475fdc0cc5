"""Exact statistics on the size, skew and data quality of the input tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from corater.functions.validity import has_ids, has_stars, is_out_of_range
from corater.operators.profiles import Profiles
from corater.operators.ratings import (
    PAIR_KEY,
    unpivot_ids,
    distinct_rated_pairs,
    filter_valid_ratings,
)


def compute_cardinalities(ratings: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct user, business and pair counts, and matrix density."""
    counts = (
        ratings.where(has_ids())
        .groupBy(*PAIR_KEY)
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("business_id").alias("n_businesses"),
            count("*").alias("n_pairs"),
        )
    )
    n_cells = col("n_users").cast("double") * col("n_businesses")
    return counts.withColumn("density", try_divide("n_pairs", n_cells))


def compute_degree_histogram(ratings: DataFrame) -> DataFrame:
    """Return a histogram of user and business degrees in power-of-two buckets.

    ``n_combinations`` is the number of unordered pairs a self-join on the id would produce; it is null on
    64-bit overflow.
    """
    degrees = (
        unpivot_ids(distinct_rated_pairs(ratings))
        .groupBy("kind", "id")
        .agg(count("*").alias("degree"))
    )
    decimal_degree = col("degree").cast("decimal(18, 0)")
    return degrees.groupBy(
        "kind", F.expr("shiftleft(1L, length(bin(degree)) - 1)").alias("degree_from")
    ).agg(
        count("*").alias("n_ids"),
        F.sum("degree").alias("n_pairs"),
        F.max("degree").alias("max_degree"),
        (F.sum(decimal_degree * (decimal_degree - 1)) / 2)
        .try_cast("bigint")
        .alias("n_combinations"),
    )


def audit_tables(profiles: Profiles, **tables: DataFrame) -> DataFrame:
    """Return one row of data quality counts per named user-business table. The ``stars`` column is optional."""
    return reduce(
        DataFrame.unionByName,
        (_audit_table(name, df, profiles) for name, df in tables.items()),
    )


def _audit_table(table_name: str, df: DataFrame, profiles: Profiles) -> DataFrame:
    has_stars_column = "stars" in df.columns
    pair_counts = df.groupBy(*PAIR_KEY).agg(
        count("*").alias("n"),
        count_if(~has_stars() if has_stars_column else lit(False)).alias("no_stars"),
        count_if(
            is_out_of_range(col("stars")) if has_stars_column else lit(False)
        ).alias("off_scale"),
    )
    users = profiles.users.select("user_id", lit(True).alias("user_found"))
    businesses = profiles.businesses.select(
        "business_id", lit(True).alias("business_found")
    )
    n_rows = col("n")
    metrics = {
        "n_rows": n_rows,
        "n_null_id": when(~has_ids(), n_rows),
        "n_no_stars": col("no_stars"),
        "n_off_scale": col("off_scale"),
        "n_repeats": when(has_ids(), n_rows - 1),
        "n_no_user_profile": when(
            col("user_id").isNotNull() & col("user_found").isNull(), n_rows
        ),
        "n_no_business_profile": when(
            col("business_id").isNotNull() & col("business_found").isNull(), n_rows
        ),
    }
    return (
        pair_counts.join(users, "user_id", "left")
        .join(businesses, "business_id", "left")
        .agg(
            *(
                coalesce(F.sum(expr), lit(0)).alias(col_name)
                for col_name, expr in metrics.items()
            )
        )
        .select(lit(table_name).alias("table_name"), *metrics)
    )


def reconcile_with_profiles(ratings: DataFrame, profiles: Profiles) -> DataFrame:
    """Compare each id's observed rating count and mean with the values in its profile.

    A profile is stale if its review count is lower than the observed count.
    """
    observed_stats = (
        unpivot_ids(filter_valid_ratings(ratings), "stars")
        .groupBy("kind", "id")
        .agg(count("*").alias("n_ratings"), avg("stars").alias("mean_stars"))
    )

    def select_profile_stats(
        profile_df: DataFrame, kind: str, stars_col: str
    ) -> DataFrame:
        return profile_df.select(
            lit(kind).alias("kind"),
            col(f"{kind}_id").alias("id"),
            col("review_count").alias("profile_count"),
            col(stars_col).alias("profile_stars"),
            lit(True).alias("has_profile"),
        )

    profile_stats = select_profile_stats(
        profiles.users, "user", "average_stars"
    ).unionByName(select_profile_stats(profiles.businesses, "business", "stars"))
    n_ratings = coalesce("n_ratings", lit(0))
    presence = (
        when(col("n_ratings").isNull(), "profile_only")
        .when(col("has_profile").isNull(), "ratings_only")
        .otherwise("both")
    )
    return observed_stats.join(profile_stats, ["kind", "id"], "full").select(
        "kind",
        "id",
        presence.alias("presence"),
        n_ratings.alias("n_ratings"),
        "mean_stars",
        "profile_count",
        "profile_stars",
        coalesce(col("profile_count") < n_ratings, lit(False)).alias("is_stale"),
    )
