"""Queries that train, tune, compare and explain the rating models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corater.operators import evaluation, hybrid
from corater.operators.attribution import compute_feature_gains, explain_predictions
from corater.operators.biases import Biases
from corater.operators.cosine_search import find_nearest_by_cosine
from corater.operators.latent import LatentModel
from corater.operators.matrix import RatingMatrix
from corater.operators.ratings import PAIR_KEY, filter_valid_ratings
from corater.operators.tree_model import BinnedRatings, RatingModel
from corater.plans.inputs import read_profiles
from corater.sources.dataset import read_table
from corater.sources.sinks import write_table
from corater.sources.workspace import materialize, resolve_output_dir


def train_rating_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the tree model, then return feature importances and the reloaded model's training RMSE."""
    training = BinnedRatings.build(
        read_table(spark, data_dir, "ratings"), read_profiles(spark, data_dir)
    )
    path = resolve_output_dir(spark, output_dir, "model")
    model = RatingModel.train(training)
    model.save(spark, path)
    reloaded_model = RatingModel.load(spark, path)
    if not reloaded_model.agrees_with(model, training):
        raise RuntimeError(
            f"The model at {path} does not predict what the trained one does"
        )
    gains = compute_feature_gains(spark, path)
    total_gain = sum(gains.values()) or 1.0
    train_metrics = (
        training.n_ratings,
        training.rmse_of_constant(training.mean_stars),
        reloaded_model.rmse_by_tree_count(training)[-1],
    )
    return spark.createDataFrame(
        [
            (feature, gain / total_gain, *train_metrics)
            for feature, gain in gains.items()
        ],
        "feature string, importance double, n_train bigint, mean_rmse double, train_rmse double",
    )


def tune_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree model's training and validation error for each depth and number of trees."""
    ratings = read_table(spark, data_dir, "ratings")
    validation = read_table(spark, data_dir, "validation_ratings")
    return evaluation.tune_trees(ratings, validation, read_profiles(spark, data_dir))


def explain_model_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's features and tree prediction, split into a base value and per-feature contributions."""
    profiles = read_profiles(spark, data_dir)
    path = resolve_output_dir(spark, output_dir, "model")
    RatingModel.fit(read_table(spark, data_dir, "ratings"), profiles).save(spark, path)
    request_features = profiles.add_features(
        read_table(spark, data_dir, "rating_requests")
    )
    return explain_predictions(request_features, path).withColumnRenamed(
        "model_prediction", "prediction"
    )


def compare_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error of the neighbour, tree and hybrid predictors, overall and for cold-start ids."""
    global_mean = evaluation.training_mean(read_table(spark, data_dir, "ratings"))
    return hybrid.compare_predictors(_score_validation(spark, data_dir), global_mean)


def tune_hybrid_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hybrid predictor's validation error for five values of the collaborative filtering weight."""
    return hybrid.sweep_cf_weight(_score_validation(spark, data_dir))


def learn_blend_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn the best blend weight for each level of neighbour support and write the weights to a table."""
    weights = hybrid.learn_cf_weights(_score_validation(spark, data_dir))
    return write_table(weights, resolve_output_dir(spark, output_dir, "blend_weights"))


def predict_adaptive_hybrid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hybrid predictions using a blend weight per neighbour support level, learned on the validation set."""
    validation = filter_valid_ratings(read_table(spark, data_dir, "validation_ratings"))
    scoring_input = read_table(spark, data_dir, "rating_requests").unionByName(
        validation, allowMissingColumns=True
    )
    ratings = read_table(spark, data_dir, "ratings")
    scored = materialize(
        hybrid.predict_hybrid(ratings, scoring_input, read_profiles(spark, data_dir))
    )
    is_request = col("line_no").isNotNull()
    weights = hybrid.learn_cf_weights(scored.where(~is_request))
    weights = write_table(
        weights, resolve_output_dir(spark, output_dir, "blend_weights")
    )
    return hybrid.apply_cf_weights(scored.where(is_request), weights).select(
        "line_no",
        *PAIR_KEY,
        "support",
        "cf_weight",
        "cf_prediction",
        "model_prediction",
        "prediction",
    )


def fit_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and business biases and return the bias-adjusted mean rating for each id."""
    matrix = RatingMatrix.build(read_table(spark, data_dir, "ratings"))
    return Biases.fit(matrix).adjusted_means(matrix)


def predict_latent_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the latent factor model, then use it to score the requests. Profiles are not required."""
    path = resolve_output_dir(spark, output_dir, "factors")
    LatentModel.fit(read_table(spark, data_dir, "ratings")).save(path)
    return LatentModel.load(spark, path).predict(
        read_table(spark, data_dir, "rating_requests")
    )


def latent_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each business's ten nearest neighbours by latent factor cosine similarity, with or without co-raters."""
    factors = LatentModel.fit(read_table(spark, data_dir, "ratings")).businesses.select(
        "business_id", "factors"
    )
    return find_nearest_by_cosine(factors).withColumnRenamed("id", "business_id")


def _score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    validation = filter_valid_ratings(read_table(spark, data_dir, "validation_ratings"))
    return hybrid.predict_hybrid(
        read_table(spark, data_dir, "ratings"),
        validation,
        read_profiles(spark, data_dir),
    )
