"""Queries that profile, validate and encode the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from corater.operators import ids, ratings, sketches, statistics
from corater.operators.profiles import FEATURES, Profiles, feature_array
from corater.sources.dataset import read_table
from corater.sources.sinks import write_table
from corater.sources.stored_tables import AppendTable
from corater.sources.workspace import resolve_output_dir


def read_profiles(spark: SparkSession, data_dir: str) -> Profiles:
    """Read the user and business profiles from ``data_dir``."""
    return Profiles.from_lines(
        read_table(spark, data_dir, "user_lines"),
        read_table(spark, data_dir, "business_lines"),
    )


def matrix_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact size and density of the user-business matrix."""
    return statistics.compute_cardinalities(read_table(spark, data_dir, "ratings"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and business degree distributions, which show data skew and the cost of self-joins."""
    return statistics.compute_degree_histogram(read_table(spark, data_dir, "ratings"))


def business_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating count and mean stars. The mean is the cold-start prediction for new users."""
    return ratings.mean_stars(read_table(spark, data_dir, "ratings"), "business_id")


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count and mean stars. The mean is the cold-start prediction for new businesses."""
    return ratings.mean_stars(read_table(spark, data_dir, "ratings"), "user_id")


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings into a single lookup record, in file order."""
    return ratings.user_histories(read_table(spark, data_dir, "ratings"))


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest rating per business, paginated for histories too large for one record."""
    pages = ratings.paginate_histories(
        read_table(spark, data_dir, "ratings"), "user_id", "business_id"
    )
    return pages.withColumnsRenamed(
        {"n_partners": "n_businesses", "entries": "businesses"}
    )


def business_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's raters and their stars, paginated because one business can have millions."""
    pages = ratings.paginate_histories(
        read_table(spark, data_dir, "ratings"), "business_id", "user_id"
    )
    return pages.withColumnsRenamed({"n_partners": "n_raters", "entries": "raters"})


def audit_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null ids, invalid stars, duplicates and missing profiles per table, as a pre-run data quality check."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("ratings", "validation_ratings", "rating_requests")
    }
    return statistics.audit_tables(read_profiles(spark, data_dir), **tables)


def reconcile_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare profile statistics with the observed ratings to find stale and missing profiles."""
    return statistics.reconcile_with_profiles(
        read_table(spark, data_dir, "ratings"), read_profiles(spark, data_dir)
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree model's training and scoring rows, with float32 ``features`` and ``label`` columns."""
    features = feature_array().alias("features")
    label = col("stars").cast("float").alias("label")
    return _build_feature_rows(spark, data_dir).select(
        "origin", "line_no", *ratings.PAIR_KEY, features, label
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each model feature for training rows and for requests, to detect feature drift."""
    features_df = _build_feature_rows(spark, data_dir).withColumns(
        {name: col(name).cast("float") for name in FEATURES}
    )
    return sketches.approx_quantiles(
        features_df, "origin", FEATURES, (1, 10, 25, 50, 75, 90, 99)
    )


def approx_heavy_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter businesses: all with at least 1/500 of the ratings, and none with less than 1/1000."""
    return sketches.find_heavy_hitter_businesses(read_table(spark, data_dir, "ratings"))


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct raters per business in the training file, the feed and their union, from stored sketches."""
    training_sketches = sketches.build_rater_sketches(
        read_table(spark, data_dir, "ratings"), "stored"
    )
    feed_sketches = sketches.build_rater_sketches(
        read_table(spark, data_dir, "rating_feed"), "feed"
    )
    all_sketches = write_table(
        training_sketches.unionByName(feed_sketches),
        resolve_output_dir(spark, output_dir, "rater_sketches"),
    )
    return sketches.estimate_distinct_raters(all_sketches, ("stored", "feed"))


def id_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write a dictionary that maps every id in the ratings or the requests to a dense index."""
    all_ids = ids.collect_ids_across_tables(
        ratings=read_table(spark, data_dir, "ratings"),
        requests=read_table(spark, data_dir, "rating_requests"),
    )
    return write_table(
        ids.index_ids(all_ids), resolve_output_dir(spark, output_dir, "dictionary")
    )


def extend_id_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the id dictionary from the ratings, then append the feed's new ids without changing existing indexes."""
    dictionary = AppendTable(
        spark,
        resolve_output_dir(spark, output_dir, "growing_dictionary"),
        ids.DICTIONARY_SCHEMA,
    )
    for source in ("ratings", "rating_feed"):
        ids.extend_dictionary(dictionary, read_table(spark, data_dir, source), source)
    return dictionary.read().select(
        "kind", "id", "idx", (col("source") != "ratings").alias("is_new")
    )


def encode_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ratings as an integer-indexed matrix with one dictionary per id kind, then decode the ids again."""
    ratings_df = ratings.filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    dictionary = write_table(
        ids.index_ids(ids.distinct_ids(ratings_df)),
        resolve_output_dir(spark, output_dir, "dictionaries"),
        partition_by="kind",
    )
    for kind in ids.ID_KINDS:
        ratings_df = ids.encode_ids(ratings_df, dictionary, kind)
    ratings_df = write_table(
        ratings_df, resolve_output_dir(spark, output_dir, "matrix")
    )
    for kind in ids.ID_KINDS:
        ratings_df = ids.decode_ids(ratings_df, dictionary, kind)
    return ratings_df.select(
        "line_no", "user_idx", "business_idx", "stars", *ratings.PAIR_KEY
    )


def _build_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    training = ratings.filter_valid_ratings(
        read_table(spark, data_dir, "ratings")
    ).withColumn("origin", lit("train"))
    requests = read_table(spark, data_dir, "rating_requests").withColumn(
        "origin", lit("request")
    )
    return read_profiles(spark, data_dir).add_features(
        training.unionByName(requests, allowMissingColumns=True)
    )
