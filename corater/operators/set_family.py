"""The rater sets of businesses, or the business sets of users, prepared for similarity search."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, lit, when

from corater.functions.hashing import set_bitmap, set_fingerprint
from corater.functions.measures import jaccard
from corater.operators.numbering import with_surrogate_keys
from corater.operators.ratings import distinct_rated_pairs
from corater.operators.skew import salted_join, skew_safe_join, repartition_evenly
from corater.sources.workspace import materialize

BUSINESS_PAIR_COLUMNS = ["business_id_1", "business_id_2"]
BUSINESS_PAIR_FIELDS = "business_id_1 string, business_id_2 string"
SET_COLUMNS = ("item", "size", "copies", "bitmap")
SET_PAIR_COLUMNS = tuple(
    name + suffix for suffix in ("_1", "_2") for name in SET_COLUMNS
)


@dataclass(frozen=True)
class SetFamily:
    """Sets and their owners. Identical sets are deduplicated to one ``item``, so a search processes each set once.

    ``memberships`` has ``id, member``. ``owners`` has ``id``, a surrogate ``key`` with the same sort order, the
    ``item`` of its set (the smallest key among the set's owners), the set's ``size``, its number of owners
    (``copies``), and a ``bitmap`` of its members that cheaply prunes most dissimilar sets.
    """

    memberships: DataFrame
    owners: DataFrame

    @classmethod
    def build(cls, memberships: DataFrame, min_size: int = 1) -> "SetFamily":
        """Build a family from distinct ``id, member`` rows, excluding sets with fewer than ``min_size`` members."""
        memberships = materialize(memberships)
        summaries = memberships.groupBy("id").agg(
            count("*").alias("size"),
            set_bitmap("member").alias("bitmap"),
            set_fingerprint("member").alias("fingerprint"),
        )
        keyed_summaries = with_surrogate_keys(
            summaries.where(col("size") >= min_size), "key", ordered_by="id"
        )
        duplicate_sets = (
            keyed_summaries.groupBy("size", "fingerprint")
            .agg(F.min("key").alias("item"), count("*").alias("copies"))
            .where(col("copies") > 1)
        )
        owners = skew_safe_join(
            keyed_summaries, duplicate_sets, ["size", "fingerprint"]
        ).select(
            "id",
            "key",
            coalesce("item", "key").alias("item"),
            "size",
            coalesce("copies", lit(1)).alias("copies"),
            "bitmap",
        )
        return cls(memberships, materialize(owners))

    @classmethod
    def of_businesses(cls, ratings: DataFrame) -> "SetFamily":
        """Build the set of raters for each business."""
        return cls.build(distinct_rated_pairs(ratings).toDF("member", "id"))

    @classmethod
    def of_users(cls, ratings: DataFrame, min_size: int = 1) -> "SetFamily":
        """Build the set of rated businesses for each user."""
        return cls.build(distinct_rated_pairs(ratings).toDF("id", "member"), min_size)

    @property
    def sets(self) -> DataFrame:
        """One row per distinct set: the ``id`` of its first owner and the ``SET_COLUMNS``."""
        return self.owners.where(col("key") == col("item")).select("id", *SET_COLUMNS)

    @cached_property
    def cells(self) -> DataFrame:
        """One row per member of each distinct set: the ``SET_COLUMNS`` and ``member``."""
        return materialize(self._cells())

    @cached_property
    def cells_with_degrees(self) -> DataFrame:
        """The cells with each member's ``degree``, as expected by :mod:`corater.operators.overlaps`."""
        degrees = self.memberships.groupBy("member").agg(count("*").alias("degree"))
        return materialize(skew_safe_join(self._cells(), degrees, "member", "inner"))

    @cached_property
    def numbered_cells(self) -> DataFrame:
        """The cells with degrees, using surrogate keys for members and omitting bitmaps to reduce shuffle size."""
        degrees = with_surrogate_keys(
            self.memberships.groupBy("member").agg(count("*").alias("degree")), "number"
        )
        cells = self._cells().join(degrees, "member")
        return materialize(
            cells.select(
                "item", "size", "copies", col("number").alias("member"), "degree"
            )
        )

    def twins(self) -> DataFrame:
        """Return a self-pair for each set that has multiple owners."""
        pair_columns = (col(name[:-2]).alias(name) for name in SET_PAIR_COLUMNS)
        return self.sets.where(col("copies") > 1).select(
            *pair_columns, col("size").alias("n_common")
        )

    def owner_pairs(self, set_pairs: DataFrame) -> DataFrame:
        """Expand set pairs into owner pairs ``id_1 < id_2``, with their sizes and ``similarity``."""
        measure_columns = [
            name for name in set_pairs.columns if name not in SET_PAIR_COLUMNS
        ]

        def join_owners(pairs: DataFrame, suffix: str) -> DataFrame:
            owners = self.owners.select(
                *(col(name).alias(name + suffix) for name in ("item", "copies", "id"))
            )
            return salted_join(
                pairs, owners, [f"item{suffix}"], f"copies{suffix}", f"id{suffix}"
            )

        is_ordered = col("id_1") < col("id_2")
        return (
            join_owners(repartition_evenly(join_owners(set_pairs, "_1")), "_2")
            .where(is_ordered | (col("item_1") != col("item_2")))
            .select(
                least("id_1", "id_2").alias("id_1"),
                greatest("id_1", "id_2").alias("id_2"),
                when(is_ordered, col("size_1"))
                .otherwise(col("size_2"))
                .alias("size_1"),
                when(is_ordered, col("size_2"))
                .otherwise(col("size_1"))
                .alias("size_2"),
                *measure_columns,
                jaccard_similarity().alias("similarity"),
            )
        )

    def _cells(self) -> DataFrame:
        return self.memberships.join(self.sets, "id").select(*SET_COLUMNS, "member")


def jaccard_similarity() -> Column:
    """Return the Jaccard similarity of a set pair."""
    return jaccard(col("n_common"), col("size_1"), col("size_2"))


def n_owner_pairs() -> Column:
    """Return the number of pairs of distinct owners that a set pair expands to."""
    n_same_set_pairs = expr("copies_1 * (copies_1 - 1) div 2")
    return when(col("item_1") == col("item_2"), n_same_set_pairs).otherwise(
        col("copies_1") * col("copies_2")
    )


def as_business_pairs(pairs: DataFrame, *measure_columns: str) -> DataFrame:
    """Rename the id columns of owner pairs to ``BUSINESS_PAIR_COLUMNS``, keeping the given measure columns."""
    return pairs.select("id_1", "id_2", *measure_columns).toDF(
        *BUSINESS_PAIR_COLUMNS, *measure_columns
    )
