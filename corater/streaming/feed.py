"""Streaming jobs that consume the live rating feed.

None of them sets a watermark: late events are always processed, and redelivered events are never counted twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    unix_micros,
    when,
)

from corater.functions.measures import SECONDS_PER_DAY, utc_day
from corater.functions.validity import event_status, has_ids, has_stars
from corater.operators.evaluation import is_cold
from corater.operators.item_cf import ItemCF
from corater.operators.ratings import (
    PAIR_KEY,
    get_latest_ratings,
    filter_valid_ratings,
    filter_valid_events,
)
from corater.operators.similar_pair_store import SimilarPairStore
from corater.operators.stored_item_cf import StoredItemCF
from corater.sources.dataset import RATING_SCHEMA, SCHEMAS
from corater.sources.stored_tables import AppendTable, KeyedTable
from corater.sources.workspace import materialize
from corater.streaming.job import StreamJob


class IngestRatings(StreamJob):
    """Deduplicates events, appending valid ones to ``accepted`` and invalid ones, with a reason, to ``quarantine``."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.accepted = AppendTable(
            spark, self.path("accepted"), SCHEMAS["rating_feed"]
        )
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), f"{SCHEMAS['rating_feed']}, reason string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["event_id"]).withColumn(
            "reason", event_status()
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.accepted.append(batch_df.where(col("reason") == "ok"), label)
        self.quarantine.append(batch_df.where(col("reason") != "ok"), label)

    def result(self) -> DataFrame:
        events_df = (
            self.accepted.read()
            .withColumn("reason", lit("ok"))
            .unionByName(self.quarantine.read())
        )
        stars = when(has_stars(), col("stars")).alias("stars")
        return events_df.select(
            "event_id", *PAIR_KEY, stars, "rated_at", col("reason").alias("status")
        )


class UpsertRatings(StreamJob):
    """Upserts each user-business pair's latest rating by event time. Stateless, as a redelivery is never newer."""

    def __init__(self, spark: SparkSession, job_dir: str, ratings: DataFrame):
        super().__init__(spark, job_dir)
        self.ratings = ratings
        schema = f"{RATING_SCHEMA}, rated_at timestamp_ltz, event_id bigint"
        self.table = KeyedTable(spark, self.path("ratings"), schema, PAIR_KEY)

    def set_up(self) -> None:
        null_event_cols = {
            "rated_at": lit(None).cast("timestamp_ltz"),
            "event_id": lit(None).cast("bigint"),
        }
        self.table.create(get_latest_ratings(self.ratings).withColumns(null_event_cols))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(event_status() == "ok").select(*self.table.columns)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        version = struct("rated_at", "event_id", "stars")
        incoming_df = materialize(
            batch_df.groupBy(*PAIR_KEY).agg(F.max(version).alias("arrived"))
        )
        stored_events_df = self.table.matching(incoming_df).where(
            col("event_id").isNotNull()
        )
        stored_versions_df = stored_events_df.select(*PAIR_KEY, version.alias("stored"))
        is_newer = col("stored").isNull() | (col("arrived") > col("stored"))
        self.table.merge(
            incoming_df.join(stored_versions_df, PAIR_KEY, "left")
            .where(is_newer)
            .select(*PAIR_KEY, "arrived.*"),
            label=label,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class BusinessMeans(StreamJob):
    """Maintains the rating count and mean per business, initialized from the training ratings."""

    def __init__(self, spark: SparkSession, job_dir: str, ratings: DataFrame):
        super().__init__(spark, job_dir)
        self.ratings = ratings
        schema = "business_id string, n_ratings bigint, n_streamed bigint, sum_stars double, mean_stars double"
        self.table = KeyedTable(spark, self.path("means"), schema, ["business_id"])

    def set_up(self) -> None:
        self.table.create(
            self._totals(filter_valid_ratings(self.ratings), streamed=False).withColumn(
                "mean_stars", _mean_stars_expr()
            )
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_events(stream_df).select("business_id", "stars")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        _upsert_totals(
            self.table,
            self._totals(batch_df, streamed=True),
            label,
            mean_stars=_mean_stars_expr(),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("sum_stars")

    @staticmethod
    def _totals(ratings: DataFrame, streamed: bool) -> DataFrame:
        return ratings.groupBy("business_id").agg(
            count("*").alias("n_ratings"),
            count_if(lit(streamed)).alias("n_streamed"),
            F.sum("stars").alias("sum_stars"),
        )


class DailyRatings(StreamJob):
    """Maintains the rating count and mean per business and UTC event date. Late events update their original date."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = "business_id string, rated_on date, n_ratings bigint, sum_stars double, mean_stars double, n_late bigint"
        self.table = KeyedTable(
            spark, self.path("days"), schema, ["business_id", "rated_on"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay_micros = unix_micros("received_at") - unix_micros("rated_at")
        return filter_valid_events(stream_df).select(
            "business_id",
            utc_day(col("rated_at")).alias("rated_on"),
            "stars",
            (delay_micros > SECONDS_PER_DAY * 1_000_000).alias("is_late"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        totals_df = batch_df.groupBy(*self.table.key).agg(
            count("*").alias("n_ratings"),
            F.sum("stars").alias("sum_stars"),
            count_if("is_late").alias("n_late"),
        )
        _upsert_totals(self.table, totals_df, label, mean_stars=_mean_stars_expr())

    def result(self) -> DataFrame:
        return self.table.read().drop("sum_stars")


class PredictionError(StreamJob):
    """Scores incoming ratings with the item-based CF predictor and maintains RMSE and MAE per UTC event date."""

    def __init__(
        self, spark: SparkSession, job_dir: str, predictor: ItemCF | StoredItemCF
    ):
        super().__init__(spark, job_dir)
        self.predictor = predictor
        schema = "rated_on date, n bigint, n_cold bigint, squared double, absolute double, rmse double, mae double"
        self.table = KeyedTable(spark, self.path("errors"), schema, ["rated_on"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_events(stream_df).select(
            *PAIR_KEY, "stars", utc_day(col("rated_at")).alias("rated_on")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        error = col("prediction") - col("stars")
        totals_df = (
            self.predictor.predict(batch_df)
            .groupBy("rated_on")
            .agg(
                count("*").alias("n"),
                count_if(is_cold()).alias("n_cold"),
                F.sum(error * error).alias("squared"),
                F.sum(F.abs(error)).alias("absolute"),
            )
        )
        n = col("n")
        _upsert_totals(
            self.table,
            totals_df,
            label,
            rmse=sqrt(col("squared") / n),
            mae=col("absolute") / n,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("squared", "absolute")


class SimilarBusinesses(StreamJob):
    """Maintains the exact set of similar business pairs. The store skips known ratings, so replays are idempotent."""

    def __init__(self, spark: SparkSession, job_dir: str, threshold: float = 0.5):
        super().__init__(spark, job_dir)
        self.store = SimilarPairStore(spark, job_dir, threshold)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(has_ids()).select(*PAIR_KEY)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.store.add(batch_df)

    def result(self) -> DataFrame:
        return self.store.pairs.read()


def _mean_stars_expr() -> Column:
    return col("sum_stars") / col("n_ratings")


def _upsert_totals(
    table: KeyedTable, totals_df: DataFrame, label: str, **derived_cols: Column
) -> None:
    """Add a batch's totals to the stored totals by key, recompute the derived columns and upsert the result."""
    totals_df = materialize(totals_df)
    sum_cols = (
        F.sum(name).alias(name) for name in totals_df.columns if name not in table.key
    )
    combined_df = (
        table.matching(totals_df)
        .select(*totals_df.columns)
        .union(totals_df)
        .groupBy(*table.key)
        .agg(*sum_cols)
    )
    table.merge(combined_df.withColumns(derived_cols), label=label)
