"""A persisted table of similar business pairs, updated incrementally as ratings arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from corater.functions.hashing import set_bitmap
from corater.operators import jaccard, overlaps
from corater.operators.pair_table import PairTable
from corater.operators.ratings import PAIR_KEY, distinct_rated_pairs
from corater.operators.set_family import (
    BUSINESS_PAIR_COLUMNS,
    BUSINESS_PAIR_FIELDS,
    SetFamily,
    as_business_pairs,
    jaccard_similarity,
)
from corater.session import run_concurrently
from corater.sources import filesystem
from corater.sources.batch_log import BatchLog
from corater.sources.dataset import REQUEST_SCHEMA
from corater.sources.stored_tables import AppendTable, KeyedTable
from corater.sources.workspace import materialize

# At this many new ratings and this share of the total, a batch yields more candidate pairs than a full search shuffles.
BULK_RATINGS_THRESHOLD = 1000
BULK_SHARE_THRESHOLD = 1 / 64


class SimilarPairStore:
    """Maintains the exact set of business ``pairs`` whose rater sets meet a Jaccard threshold.

    User-business pairs are stored by user in ``log`` and by business in ``raters``; ``summaries`` holds each set's size
    and bitmap. A batch reads its users' histories, and the raters of only those sets that may have become similar.
    """

    def __init__(self, spark: SparkSession, base_path: str, threshold: float = 0.5):
        table_path = partial(filesystem.join, base_path)
        self.spark = spark
        self.threshold = threshold
        self.log = BatchLog(spark, table_path("log"), REQUEST_SCHEMA, PAIR_KEY)
        self.raters = AppendTable(
            spark, table_path("raters"), REQUEST_SCHEMA, bucket_by=["business_id"]
        )
        self.summaries = KeyedTable(
            spark,
            table_path("summaries"),
            "item string, size bigint, bitmap bigint",
            ["item"],
        )
        self.pairs = PairTable(
            spark,
            table_path("pairs"),
            f"{BUSINESS_PAIR_FIELDS}, similarity double",
            BUSINESS_PAIR_COLUMNS,
        )

    def add(self, ratings: DataFrame) -> None:
        """Ingest a batch of ratings, inserting, updating and deleting pairs as needed.

        Sets only grow, so a pair can newly qualify only by gaining a common rater. After the first batch, only the
        pairs linked by a new rating and the stored pairs of sets that grew are scored. For a large batch, a full
        recompute is cheaper; either way, only the differences are written.
        """
        if self.log.entries.exists():
            self.log.take(materialize(distinct_rated_pairs(ratings)), self._apply)
        else:
            self.log.start(distinct_rated_pairs(ratings), self._apply)

    def changes(self) -> DataFrame:
        """Compare the pairs stored after the first batch with the current ones, giving both exact similarities."""
        initial_pairs = self.pairs.as_created().toDF(*BUSINESS_PAIR_COLUMNS, "old")
        current_pairs = self.pairs.read().toDF(*BUSINESS_PAIR_COLUMNS, "new")
        all_pairs = materialize(
            initial_pairs.join(current_pairs, BUSINESS_PAIR_COLUMNS, "full")
        )
        scored_pairs = all_pairs
        for version, raters in (
            ("old", self.raters.as_created()),
            ("new", self.raters.read()),
        ):
            missing_pairs = (
                all_pairs.where(col(version).isNull())
                .select(*BUSINESS_PAIR_COLUMNS)
                .toDF(*overlaps.ITEM_PAIR_COLUMNS)
            )
            below_threshold = overlaps.measure_overlap_from_memberships(
                missing_pairs, raters.toDF("member", "item")
            )
            below_threshold = below_threshold.select(
                *overlaps.ITEM_PAIR_COLUMNS,
                when(least("size_1", "size_2") > 0, jaccard_similarity()),
            )
            scored_pairs = scored_pairs.join(
                below_threshold.toDF(*BUSINESS_PAIR_COLUMNS, f"{version}_below"),
                BUSINESS_PAIR_COLUMNS,
                "left",
            )
        outcome = (
            when(col("old").isNull(), "added")
            .when(col("new").isNull(), "removed")
            .when(col("old") != col("new"), "changed")
            .otherwise("unchanged")
        )
        return scored_pairs.select(
            *BUSINESS_PAIR_COLUMNS,
            coalesce("old", "old_below").alias("old_similarity"),
            coalesce("new", "new_below").alias("new_similarity"),
            outcome.alias("outcome"),
        )

    def _apply(self, new_ratings: DataFrame, label: str) -> None:
        cells = new_ratings.toDF("member", "item")
        summary_deltas = cells.groupBy("item").agg(
            count("*").alias("size"), set_bitmap("member").alias("bitmap")
        )
        aggregations = F.sum("size").alias("size"), bit_or("bitmap").alias("bitmap")
        updated_summaries = (
            self.summaries.matching(cells)
            .union(summary_deltas)
            .groupBy("item")
            .agg(*aggregations)
        )
        writes = partial(self.raters.append, new_ratings, label), partial(
            self.summaries.merge, updated_summaries, label=label
        )
        if label == BatchLog.FIRST_LABEL:
            run_concurrently(
                self.spark, *writes, lambda: self.pairs.create(self._search(cells))
            )
        elif (
            (n_added := new_ratings.count()) >= BULK_RATINGS_THRESHOLD
            and n_added >= BULK_SHARE_THRESHOLD * self.log.entries.rough_count()
        ):
            *_, recomputed_pairs = run_concurrently(
                self.spark, *writes, partial(self._search, self.log.entries.read())
            )
            self.pairs.replace(self.pairs.read(), recomputed_pairs, label)
        else:
            affected_pairs = self.pairs.involving(cells.select("item"))
            *_, stale_pairs = run_concurrently(
                self.spark, *writes, partial(materialize, affected_pairs)
            )
            self.pairs.replace(
                stale_pairs, self._measure_around(cells, stale_pairs), label
            )

    def _search(self, cells: DataFrame) -> DataFrame:
        family = SetFamily.build(cells.toDF("member", "id"))
        return as_business_pairs(
            jaccard.similar_pairs(family, self.threshold), "similarity"
        )

    def _measure_around(
        self, new_cells: DataFrame, stale_pairs: DataFrame
    ) -> DataFrame:
        """Return the pairs that involve an updated set and now meet the threshold."""
        histories = self._histories_of(new_cells)
        is_high_degree = col("degree") >= overlaps.BUSY_DEGREE
        candidate_pairs = (
            new_cells.toDF("member", "grown")
            .join(histories.where(~is_high_degree), "member")
            .where(col("grown") != col("item"))
            .select(least("grown", "item"), greatest("grown", "item"))
        )
        similar_pairs = self._reaching(
            candidate_pairs.union(stale_pairs.select(*BUSINESS_PAIR_COLUMNS))
            .toDF(*overlaps.ITEM_PAIR_COLUMNS)
            .distinct()
        )
        # A high-degree user yields too many candidate pairs, so use a search that can skip that user when pairing sets.
        focus_items = materialize(
            histories.where(is_high_degree)
            .join(new_cells, ["member", "item"])
            .select("item")
            .distinct()
        )
        if not focus_items.isEmpty():
            cells = self._histories_of(materialize(self._members_of(focus_items)))
            cells = materialize(cells.join(self._summaries_of(cells), "item"))
            similar_pairs = similar_pairs.union(
                overlaps.find_pairs_meeting_threshold(
                    cells, self.threshold, focus_items
                ).select(*similar_pairs.columns)
            )
        ordered_ids = least(*overlaps.ITEM_PAIR_COLUMNS), greatest(
            *overlaps.ITEM_PAIR_COLUMNS
        )
        return (
            similar_pairs.select(*ordered_ids, jaccard_similarity())
            .toDF(*self.pairs.columns)
            .distinct()
        )

    def _reaching(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs that meet the threshold. Most are pruned by their sizes and bitmaps alone."""
        pairs = materialize(pairs)
        exploded_items = explode(array(*overlaps.ITEM_PAIR_COLUMNS)).alias("item")
        summaries = self._summaries_of(pairs.select(exploded_items))
        for suffix in ("_1", "_2"):
            pairs = pairs.join(
                summaries.toDF(*(name + suffix for name in summaries.columns)),
                f"item{suffix}",
            )
        candidate_pairs = materialize(
            pairs.where(overlaps.may_meet_threshold(self.threshold)).drop(
                "bitmap_1", "bitmap_2"
            )
        )
        cells = materialize(
            self._members_of(candidate_pairs.select(exploded_items)).join(
                summaries.drop("bitmap"), "item"
            )
        )
        return overlaps.measure_pairs_meeting_threshold(
            candidate_pairs, cells, self.threshold
        )

    def _histories_of(self, members: DataFrame) -> DataFrame:
        rated_pairs = self.log.entries.matching(
            members.select(col("member").alias("user_id"))
        )
        return overlaps.with_degrees(rated_pairs.toDF("member", "item"))

    def _members_of(self, items: DataFrame) -> DataFrame:
        return self.raters.matching(items.toDF("business_id")).toDF("member", "item")

    def _summaries_of(self, df: DataFrame) -> DataFrame:
        return materialize(
            self.summaries.matching(materialize(df.select("item").distinct()))
        )
