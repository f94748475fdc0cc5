"""A registry of tree models that tracks the live model and promotes a retrained one only if it scores better."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by, xxhash64

from corater.functions.measures import rmse
from corater.operators.boosting import TreeSettings
from corater.operators.profiles import Profiles
from corater.operators.ratings import (
    PAIR_KEY,
    filter_valid_ratings,
    filter_valid_events,
    exclude_rated_pairs,
)
from corater.operators.tree_model import RatingModel
from corater.sources import commits, filesystem
from corater.sources.sinks import write_table
from corater.sources.stored_tables import AppendTable
from corater.sources.workspace import materialize

_COMPARISON_SCHEMA = "model string, name string, n_train bigint, n_validation bigint, mean_rmse double, rmse double"


class ModelStore:
    """A directory of immutable models and comparisons, each named by a hash of its inputs.

    Promotion appends a single row to ``switches``, so an interruption at any point leaves one complete model live.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self.spark = spark
        self.folder = directory
        self.switches = AppendTable(
            spark, filesystem.join(directory, "switches"), "number bigint, name string"
        )

    def live_name(self) -> str | None:
        """Return the name of the live model, or None if there is none."""
        return self.switches.read().agg(max_by("name", "number")).first()[0]

    def path(self, name: str) -> str:
        """Return the storage path of the named model."""
        return filesystem.join(self.folder, "models", name)

    def load_live(self) -> RatingModel:
        """Load the live model."""
        if (name := self.live_name()) is None:
            raise FileNotFoundError(f"No model is live in {self.folder}")
        return RatingModel.load(self.spark, self.path(name))

    def put_live(self, name: str) -> None:
        """Promote or roll back to a saved model. Does nothing if it is already live."""
        filesystem.require_files(self.spark, self.path(name))
        if name != self.live_name():
            self.switches.append(
                self.switches.read().agg(
                    count("*").alias("number"), lit(name).alias("name")
                )
            )

    def retrain_and_promote(
        self,
        ratings: DataFrame,
        events: DataFrame,
        holdout: DataFrame,
        profiles: Profiles,
        settings: TreeSettings = TreeSettings(),
    ) -> DataFrame:
        """Compare the model trained on ``ratings`` with a candidate also trained on ``events``; promote the better one.

        Both are evaluated on the holdout pairs absent from their training data, and the candidate must be strictly better.
        Returns ``model, n_train, n_validation, mean_rmse, rmse, is_live``. Saved models and comparisons are reused.
        """
        base_ratings = filter_valid_ratings(ratings).select(*PAIR_KEY, "stars")
        training_sets = {
            "current": base_ratings,
            "candidate": base_ratings.union(
                materialize(filter_valid_events(events))[base_ratings.columns]
            ),
        }
        base_digest = _digest(
            settings, _fingerprint(profiles.users), _fingerprint(profiles.businesses)
        )
        model_names = {
            role: _digest(base_digest, _fingerprint(train_df))
            for role, train_df in training_sets.items()
        }
        for role, name in model_names.items():
            if not commits.is_published(self.spark, self.path(name)):
                RatingModel.fit(training_sets[role], profiles, settings).save(
                    self.spark, self.path(name)
                )
            if not self.switches.exists():
                self.put_live(name)

        comparison_path = filesystem.join(
            self.folder, "comparisons", _digest(model_names, _fingerprint(holdout))
        )
        if not commits.is_published(self.spark, comparison_path):
            validation_df = materialize(
                profiles.add_features(
                    exclude_rated_pairs(
                        filter_valid_ratings(holdout), training_sets["candidate"]
                    )
                )
            )
            metrics = [
                (role, name, *self._errors(name, training_sets[role], validation_df))
                for role, name in model_names.items()
            ]
            current_rmse, candidate_rmse = (row[-1] for row in metrics)
            winner = (
                "candidate"
                if None not in (current_rmse, candidate_rmse)
                and candidate_rmse < current_rmse
                else "current"
            )
            comparison = self.spark.createDataFrame(metrics, _COMPARISON_SCHEMA)
            write_table(
                comparison.withColumn("is_live", col("model") == winner),
                comparison_path,
            )
        comparison = self.spark.read.parquet(comparison_path)
        self.put_live(comparison.where("is_live").first()["name"])
        return comparison.drop("name")

    def _errors(
        self, name: str, train_df: DataFrame, validation_df: DataFrame
    ) -> tuple[int, int, float | None, float | None]:
        n_train, mean = train_df.agg(count("*"), avg("stars")).first()
        scored = RatingModel.load(self.spark, self.path(name)).score(validation_df)
        n_validation, baseline_rmse, model_rmse = scored.agg(
            count("*"), rmse(lit(mean)), rmse(col("model_prediction"))
        ).first()
        return n_train, n_validation, baseline_rmse, model_rmse if n_train else None


def _fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    return str(
        tuple(
            df.agg(count("*"), F.sum(xxhash64(*df.columns).cast("decimal(20)"))).first()
        )
    )


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]
