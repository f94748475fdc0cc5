"""Cleaning, means and histories of a rating table (``line_no, user_id, business_id, stars``)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    lit,
    max_by,
    sort_array,
    stack,
    struct,
    transform,
    xxhash64,
)

from corater.functions.validity import has_ids, has_stars
from corater.operators.numbering import with_row_numbers
from corater.sources.workspace import materialize

PAIR_KEY = ["user_id", "business_id"]
RATERS_PER_PAGE = 1000


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows that have both ids and finite stars."""
    return ratings.where(has_ids() & has_stars())


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep valid, timestamped ratings, deduplicated by ``event_id``. Supports batch and streaming input."""
    return (
        filter_valid_ratings(events)
        .where(col("rated_at").isNotNull())
        .dropDuplicates(["event_id"])
    )


def distinct_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, business_id`` pairs, whether or not their stars are valid."""
    return ratings.where(has_ids()).select(*PAIR_KEY).distinct()


def exclude_rated_pairs(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Anti-join ``df`` against the much larger ``ratings`` on the pair key.

    Only the key hashes of ``ratings`` are shuffled, except for ratings whose hash also occurs in ``df``.
    """
    key_hash = xxhash64(*PAIR_KEY).alias("key")
    common_hashes = materialize(df.select(key_hash).intersect(ratings.select(key_hash)))
    return df.join(
        ratings.select(*PAIR_KEY, key_hash).join(common_hashes, "key", "left_semi"),
        PAIR_KEY,
        "left_anti",
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to one row per pair, keeping the stars of its last valid line."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(*PAIR_KEY)
        .agg(max_by("stars", "line_no").alias("stars"))
    )


def unpivot_ids(df: DataFrame, *carried: str) -> DataFrame:
    """Unpivot user and business ids into ``kind, id`` rows so that both can be processed in one pass."""
    stacked_ids = stack(lit(2), lit("user"), "user_id", lit("business"), "business_id")
    return df.select(stacked_ids.alias("kind", "id"), *carried).where(
        col("id").isNotNull()
    )


def mean_stars(ratings: DataFrame, id_column: str) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_stars`` per id. Repeated ratings of a pair are not deduplicated."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(id_column)
        .agg(count("*").alias("n_ratings"), avg("stars").alias("mean_stars"))
    )


def user_histories(ratings: DataFrame) -> DataFrame:
    """Return one record per user with all their ratings in file order.

    This is a serving format whose record size grows with the history. No other operator depends on it. Use
    :func:`paginate_histories` if a history may not fit in one record.
    """
    sorted_ratings = sort_array(collect_list(struct("line_no", "business_id", "stars")))
    history = transform(sorted_ratings, lambda rating: rating.dropFields("line_no"))
    return (
        filter_valid_ratings(ratings)
        .groupBy("user_id")
        .agg(count("*").alias("n_ratings"), history.alias("history"))
    )


def paginate_histories(
    ratings: DataFrame,
    group_column: str,
    partner_column: str,
    page_size: int = RATERS_PER_PAGE,
) -> DataFrame:
    """Split each group's latest ratings, sorted by ``partner_column``, into pages of at most ``page_size`` entries.

    Returns ``<group_column>, page_no, n_partners, entries``.
    """
    return (
        with_row_numbers(get_latest_ratings(ratings), [group_column], [partner_column])
        .groupBy(
            group_column,
            ceil(col("position") / page_size).alias("page_no"),
            col("group_size").alias("n_partners"),
        )
        .agg(sort_array(collect_list(struct(partner_column, "stars"))).alias("entries"))
    )
