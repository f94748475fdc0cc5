"""Queries that run a streaming job over all currently available data in a table.

When rerun with the same ``output_dir``, each query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from corater.operators.profiles import BUSINESS_PROFILE, USER_PROFILE
from corater.operators.stored_item_cf import StoredItemCF
from corater.operators.tree_model import RatingModel
from corater.plans.inputs import read_profiles
from corater.sources import commits, filesystem
from corater.sources.dataset import read_table, stream_table
from corater.sources.workspace import resolve_output_dir
from corater.streaming import feed
from corater.streaming.profiles import UpsertProfiles
from corater.streaming.scoring import ScoreWithModel, ScoreWithNeighbours


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each feed event exactly once, with a status marking it as accepted or giving the quarantine reason."""
    job = feed.IngestRatings(spark, resolve_output_dir(spark, output_dir, "ingest"))
    return job.drain(stream_table(spark, data_dir, "rating_feed"))


def stream_upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest rating for each user-business pair. Late events never overwrite newer ones."""
    ratings_df = read_table(spark, data_dir, "ratings")
    job = feed.UpsertRatings(
        spark, resolve_output_dir(spark, output_dir, "live_ratings"), ratings_df
    )
    return job.drain(stream_table(spark, data_dir, "rating_feed"))


def stream_business_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each business's rating count and mean across the training ratings and the feed."""
    ratings_df = read_table(spark, data_dir, "ratings")
    job = feed.BusinessMeans(
        spark, resolve_output_dir(spark, output_dir, "live_means"), ratings_df
    )
    return job.drain(stream_table(spark, data_dir, "rating_feed"))


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate rating count and mean by business and event date, including late-arriving events."""
    job = feed.DailyRatings(
        spark, resolve_output_dir(spark, output_dir, "daily_ratings")
    )
    return job.drain(stream_table(spark, data_dir, "rating_feed"))


def stream_similar_businesses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the business pairs with similar rater sets in the feed, removing any that fall below the threshold."""
    job = feed.SimilarBusinesses(
        spark, resolve_output_dir(spark, output_dir, "live_pairs")
    )
    return job.drain(stream_table(spark, data_dir, "rating_feed"))


def stream_prediction_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the item-based CF predictor's daily error and cold-start count on incoming ratings."""
    job_folder = resolve_output_dir(spark, output_dir, "daily_errors")
    job = feed.PredictionError(
        spark, job_folder, _open_predictor(job_folder, spark, data_dir)
    )
    return job.drain(stream_table(spark, data_dir, "rating_feed"))


def stream_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest profile from a stream of raw JSON lines."""
    job = UpsertProfiles(
        spark, resolve_output_dir(spark, output_dir, "live_users"), USER_PROFILE
    )
    return job.drain(stream_table(spark, data_dir, "user_lines"))


def stream_business_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each business's latest profile from a stream of raw JSON lines."""
    job = UpsertProfiles(
        spark,
        resolve_output_dir(spark, output_dir, "live_businesses"),
        BUSINESS_PROFILE,
    )
    return job.drain(stream_table(spark, data_dir, "business_lines"))


def stream_score_item_cf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of rating requests with item-based collaborative filtering."""
    job_folder = resolve_output_dir(spark, output_dir, "neighbour_scoring")
    job = ScoreWithNeighbours(
        spark, job_folder, _open_predictor(job_folder, spark, data_dir)
    )
    return job.drain(stream_table(spark, data_dir, "rating_requests"))


def stream_score_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of rating requests with the tree model, training it only if no saved model exists."""
    profiles = read_profiles(spark, data_dir)
    model_path = resolve_output_dir(spark, output_dir, "model")
    if not commits.is_published(spark, model_path):
        RatingModel.fit(read_table(spark, data_dir, "ratings"), profiles).save(
            spark, model_path
        )
    job = ScoreWithModel(
        spark,
        resolve_output_dir(spark, output_dir, "model_scoring"),
        model_path,
        profiles,
    )
    return job.drain(stream_table(spark, data_dir, "rating_requests"))


def _open_predictor(
    job_folder: str, spark: SparkSession, data_dir: str
) -> StoredItemCF:
    return StoredItemCF.open(
        filesystem.join(job_folder, "predictor"), read_table(spark, data_dir, "ratings")
    )
