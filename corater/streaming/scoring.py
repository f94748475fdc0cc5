"""Streaming jobs that score rating requests."""

from pyspark.sql import DataFrame, SparkSession

from corater.operators.item_cf import ItemCF
from corater.operators.profiles import FEATURE_FIELDS, Profiles
from corater.operators.stored_item_cf import StoredItemCF
from corater.operators.tree_model import RatingModel
from corater.sources.dataset import SCHEMAS
from corater.sources.stored_tables import AppendTable
from corater.streaming.job import StreamJob


class ScoreWithNeighbours(StreamJob):
    """Appends an item-based CF prediction for every request."""

    def __init__(
        self, spark: SparkSession, job_dir: str, predictor: ItemCF | StoredItemCF
    ):
        super().__init__(spark, job_dir)
        self.predictor = predictor
        self.table = AppendTable(
            spark,
            self.path("predictions"),
            f"{SCHEMAS['rating_requests']}, prediction double",
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.table.append(self.predictor.predict(batch_df), label)

    def result(self) -> DataFrame:
        return self.table.read()


class ScoreWithModel(StreamJob):
    """Scores every request with a saved tree model and appends the features and prediction."""

    def __init__(
        self, spark: SparkSession, job_dir: str, model_path: str, profiles: Profiles
    ):
        super().__init__(spark, job_dir)
        self.model = RatingModel.load(spark, model_path)
        self.profiles = profiles
        schema = f"{SCHEMAS['rating_requests']}, {FEATURE_FIELDS}, prediction double"
        self.table = AppendTable(spark, self.path("predictions"), schema)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        scored_df = self.model.score(self.profiles.add_features(batch_df))
        self.table.append(
            scored_df.withColumnRenamed("model_prediction", "prediction"), label
        )

    def result(self) -> DataFrame:
        return self.table.read()
