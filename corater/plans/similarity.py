"""Queries for business similarity by shared raters and user similarity by shared businesses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corater.functions.hashing import MINHASH_FAMILY
from corater.operators import jaccard, minhash
from corater.operators.banding_choice import compare_bandings
from corater.operators.ratings import get_latest_ratings, distinct_rated_pairs
from corater.operators.set_family import SetFamily, as_business_pairs
from corater.sources.dataset import read_table
from corater.sources.sinks import write_table
from corater.sources.workspace import materialize, resolve_output_dir

# Users with shorter rating histories produce a large number of uninformative matches.
MIN_USER_HISTORY = 5


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs whose rater sets have Jaccard similarity of at least 0.5, using MinHash LSH."""
    return as_business_pairs(
        minhash.similar_pairs(_load_rater_sets(spark, data_dir)), "similarity"
    )


def minhash_signatures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each business's MinHash signature with the hash parameters needed to compute compatible signatures."""
    banding = minhash.Banding()
    signatures_df = _build_signatures(spark, data_dir, banding).withColumnRenamed(
        "n_members", "n_raters"
    )
    hash_params = {
        "hash_family": MINHASH_FAMILY,
        "n_hashes": banding.n_hashes,
        "seed": banding.seed,
    }
    output_df = signatures_df.withColumns(
        {name: lit(value) for name, value in hash_params.items()}
    )
    return write_table(
        output_df, resolve_output_dir(spark, output_dir, "signatures")
    ).drop(*hash_params)


def lsh_buckets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an index of the LSH buckets in which two or more businesses collide on a band."""
    banding = minhash.Banding()
    bands_df = minhash.explode_bands(
        materialize(_build_signatures(spark, data_dir, banding)), banding
    )
    index_df = minhash.find_shared_buckets(bands_df, "business_id").select(
        "band", "business_id", "bucket_id", "n_members"
    )
    return write_table(index_df, resolve_output_dir(spark, output_dir, "buckets"))


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all LSH candidate pairs with their exact Jaccard similarity, without applying a threshold."""
    return as_business_pairs(
        minhash.score_candidate_pairs(_load_rater_sets(spark, data_dir)),
        "n_bands",
        "similarity",
    )


def tune_lsh_banding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recall and candidate count across four LSH banding configurations."""
    return compare_bandings(_load_rater_sets(spark, data_dir))


def similar_businesses_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all business pairs with Jaccard similarity of at least 0.5, for use cases that require full recall."""
    pairs_df = jaccard.similar_pairs(_load_rater_sets(spark, data_dir))
    renamed_df = pairs_df.withColumnsRenamed(
        {"size_1": "n_raters_1", "size_2": "n_raters_2"}
    )
    return as_business_pairs(
        renamed_df, "n_raters_1", "n_raters_2", "n_common", "similarity"
    )


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and businesses retained at each similarity threshold from 10% to 100%."""
    sweep_df = jaccard.threshold_sweep(
        _load_rater_sets(spark, data_dir), range(10, 101, 10)
    )
    return sweep_df.withColumnRenamed("n_owners", "n_businesses")


def top_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each business, with no minimum similarity."""
    return jaccard.nearest(_load_rater_sets(spark, data_dir), 10).withColumnRenamed(
        "id", "business_id"
    )


def match_new_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new business in the feed to the existing business with the most similar rater set."""
    return jaccard.match_newcomers(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "rating_feed"),
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose sets of rated businesses have Jaccard similarity of at least 0.5.

    Uses exact search because LSH would hash all raters of a very popular business into the same buckets.
    """
    user_sets = SetFamily.of_users(
        read_table(spark, data_dir, "ratings"), MIN_USER_HISTORY
    )
    pairs_df = jaccard.similar_pairs(user_sets).select("id_1", "id_2", "similarity")
    return pairs_df.toDF("user_id_1", "user_id_2", "similarity")


def similar_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and mean absolute rating difference over the shared raters of each similar business pair."""
    ratings_df = read_table(spark, data_dir, "ratings")
    pairs_df = jaccard.similar_pairs(SetFamily.of_businesses(ratings_df))
    agreement_df = jaccard.rating_agreement(pairs_df, get_latest_ratings(ratings_df))
    return as_business_pairs(
        agreement_df, "similarity", "n_scored", "mean_gap", "mean_abs_gap"
    )


def similar_pair_co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each similar pair's shared raters and both of their ratings, to tell duplicates from chance overlap."""
    ratings_df = read_table(spark, data_dir, "ratings")
    pairs_df = jaccard.similar_pairs(SetFamily.of_businesses(ratings_df))
    return as_business_pairs(
        jaccard.co_ratings(pairs_df, get_latest_ratings(ratings_df)),
        "user_id",
        "stars_1",
        "stars_2",
    )


def similar_business_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses into the connected components of the rater similarity graph."""
    return jaccard.clusters(_load_rater_sets(spark, data_dir)).withColumnRenamed(
        "id", "business_id"
    )


def _load_rater_sets(spark: SparkSession, data_dir: str) -> SetFamily:
    return SetFamily.of_businesses(read_table(spark, data_dir, "ratings"))


def _build_signatures(
    spark: SparkSession, data_dir: str, banding: minhash.Banding
) -> DataFrame:
    return minhash.compute_signatures(
        distinct_rated_pairs(read_table(spark, data_dir, "ratings")),
        ["business_id"],
        "user_id",
        banding,
    )
