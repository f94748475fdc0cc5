"""Pearson correlations between businesses, and item-based recommendations built on them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from corater.functions.blocks import correlated_pairs
from corater.functions.hashing import shard_id
from corater.functions.measures import (
    rounded_sort_key,
    deviation,
    pearson,
    snap_to_zero,
)
from corater.functions.votes import best_candidates
from corater.operators import lanes, neighbourhoods, overlaps
from corater.operators.bounded_search import BoundedSearch, best_positive
from corater.operators.heavy_members import HeavyMembers
from corater.operators.matrix import RatingMatrix
from corater.operators.neighbourhoods import compute_history_overlaps
from corater.operators.skew import top_k_per_group
from corater.operators.strips import map_tiles
from corater.sources.workspace import materialize

MIN_COMMON_RATERS = 3
# A longer history would overload its partition, so its votes are shuffled and aggregated by candidate instead.
LONGEST_VOTING_HISTORY = 2**17

_RANKED_SCHEMA = "rank_no int, candidate bigint, score double, n_sources bigint"


def compute_correlations(
    matrix: RatingMatrix,
    min_common: int = MIN_COMMON_RATERS,
    focus_items: DataFrame | None = None,
) -> DataFrame:
    """Return ``low, high, n_common, correlation`` for item pairs with enough common raters, where ``low <= high``.

    Ratings are centered on each business's overall mean, not on the mean over the common raters, so this differs
    from SQL's ``corr``. The correlation is null if all deviations on one side are zero. If ``focus_items`` is given,
    only pairs that involve one of those items are computed.
    """
    return _search(matrix, min_common, focus_items, None)


def compute_history_correlations(
    requests: DataFrame, matrix: RatingMatrix, min_common: int
) -> DataFrame:
    """Like :func:`compute_correlations`, but valid only between each request's business and its user's history.

    ``requests`` must be materialized.
    """
    eligible_dfs = (
        df.where(col("size") >= min_common) for df in (requests, matrix.rater_cells())
    )
    if min_common > 1 and neighbourhoods.should_search_all_pairs(
        *eligible_dfs, min_common
    ):
        return compute_correlations(matrix, min_common)
    return _correlate(
        compute_history_overlaps(
            requests, matrix.rater_cells(_deviation()), min_common, **_product_terms()
        )
    )


def compute_history_pairs(requests: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Pair each request's business with the businesses in its user's history.

    Returns distinct ``item, neighbour, n_common, correlation`` rows. ``requests`` must be materialized.
    """
    sums = neighbourhoods.measure_history_pairs_in_bulk(
        requests, matrix, _deviation(), **_product_terms()
    )
    if sums is None:
        pairs = (
            neighbourhoods.join_full_histories(requests, matrix)
            .select("item", "neighbour")
            .distinct()
        )
        scored_pairs = neighbourhoods.with_pair_measures(
            pairs, materialize(compute_history_correlations(requests, matrix, 1))
        )
        return scored_pairs.drop("low", "high").fillna(0, ["n_common"])
    scored_pairs = sums.select(
        *overlaps.ITEM_PAIR_COLUMNS, "n_common", pearson(*map(col, _product_terms()))
    )
    return scored_pairs.toDF("item", "neighbour", "n_common", "correlation")


def build_weight_table(
    matrix: RatingMatrix, min_common: int = MIN_COMMON_RATERS
) -> DataFrame:
    """Return ``business_id_1 < business_id_2, n_common, weight`` for pairs with a non-null correlation.

    Pairs whose common raters are all heavy users are computed directly by matrix multiplication and never shuffled.
    """
    light_pairs, heavy_users = _correlate_and_split_heavy_users(matrix, min_common)
    weights = to_weight_rows(light_pairs, matrix)
    if heavy_users is None:
        return weights
    strips = heavy_users.strips(matrix.with_business_id(heavy_users.sets, "item", "id"))
    kernel = partial(correlated_pairs, min_common=min_common)
    known_pairs = strips.locate(_symmetrize_weights(light_pairs))
    heavy_pairs = map_tiles(
        strips.on_upper_tiles(),
        kernel,
        "one string, other string, n bigint, weight double",
        known_pairs,
    )
    ordered_ids = least("one", "other"), greatest("one", "other")
    return weights.union(
        heavy_pairs.select(*ordered_ids, "n", snap_to_zero(col("weight")))
    )


def to_weight_rows(pairs: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Convert the output of :func:`compute_correlations` to the schema of :func:`build_weight_table`."""
    with_ids = matrix.with_business_id(
        drop_self_and_null_correlations(pairs), "low", "business_id_1"
    )
    with_ids = matrix.with_business_id(with_ids, "high", "business_id_2")
    return with_ids.select(
        "business_id_1", "business_id_2", "n_common", col("correlation").alias("weight")
    )


def drop_self_and_null_correlations(pairs: DataFrame) -> DataFrame:
    """Filter out self-pairs and pairs with a null correlation."""
    return pairs.where((col("low") != col("high")) & col("correlation").isNotNull())


def find_top_partners(
    matrix: RatingMatrix, k: int, min_common: int = MIN_COMMON_RATERS
) -> DataFrame:
    """Return each item's top ``k`` positive correlations as ``item_1, item_2, weight, rank_no``.

    Ties go to the smaller item. Pairs whose common raters are all heavy users are handled by :class:`BoundedSearch`.
    """
    light_pairs, heavy_users = _correlate_and_split_heavy_users(matrix, min_common)
    return (
        BoundedSearch(heavy_users, _symmetrize_weights(light_pairs), k).partners()
        if heavy_users
        else best_positive(_symmetrize_weights(light_pairs), k)
    )


def recommend(
    matrix: RatingMatrix, n_recommendations: int = 10, n_partners: int = 15
) -> DataFrame:
    """Return each user's top unrated businesses as ``user_id, rank_no, business_id, score, n_sources``.

    Every business the user rated votes for its ``n_partners`` most positively correlated businesses. A vote is the
    correlation times the user's stars. Votes far outnumber ratings, so they are summed and ranked within partitions.
    """
    partners = collect_list(struct("item_2", "weight")).alias("partners")
    candidate_lists = (
        find_top_partners(matrix, n_partners).groupBy("item_1").agg(partners)
    )
    candidate_lists = candidate_lists.select(
        "item_1", "partners.item_2", "partners.weight"
    ).toDF("item", "candidates", "weights")
    is_long_history = col("degree") > LONGEST_VOTING_HISTORY
    has_long_histories = not matrix.users.where(is_long_history).isEmpty()
    candidate_lists = (
        materialize(candidate_lists) if has_long_histories else candidate_lists
    )
    n_partitions = lanes.choose_partition_count(
        candidate_lists.sparkSession, n_partners * matrix.cells.count()
    )
    top_candidates = _top_candidates_in_partitions(
        matrix.users.where(~is_long_history),
        matrix.cells.where(~is_long_history),
        candidate_lists,
        n_partitions,
        n_recommendations,
    )
    if has_long_histories:
        top_candidates = top_candidates.unionByName(
            _top_candidates_by_join(
                matrix,
                matrix.cells.where(is_long_history),
                candidate_lists,
                n_recommendations,
            )
        )
    with_ids = matrix.with_business_id(top_candidates, "candidate", "business_id")
    return with_ids.select("user_id", "rank_no", "business_id", "score", "n_sources")


def _top_candidates_in_partitions(
    users: DataFrame,
    cells: DataFrame,
    candidate_lists: DataFrame,
    n_partitions: int,
    k: int,
) -> DataFrame:
    """Rank each user's top ``k`` candidates within a single partition.

    Histories are partitioned by user. A business's candidate list is sent once to each partition that holds one of
    its raters.
    """
    partition_id = shard_id("user", lit(n_partitions))
    tables = (
        users.select("user", "user_id", array(partition_id).alias("lanes")),
        cells.select("user", "item", "stars", array(partition_id).alias("lanes")),
        candidate_lists.join(
            cells.groupBy("item").agg(collect_set(partition_id).alias("lanes")), "item"
        ),
    )
    schema = StructType(
        [users.schema["user_id"], *StructType.fromDDL(_RANKED_SCHEMA)]
    ).toNullable()
    return lanes.apply_per_partition(
        partial(best_candidates, k=k), schema, n_partitions, *map(lanes.send, tables)
    )


def _top_candidates_by_join(
    matrix: RatingMatrix, cells: DataFrame, candidate_lists: DataFrame, k: int
) -> DataFrame:
    """Join-based equivalent of :func:`_top_candidates_in_partitions`, for histories too long for one task."""
    exploded_candidates = inline(arrays_zip("candidates", "weights")).alias(
        "candidate", "weight"
    )
    scores = (
        cells.join(candidate_lists, "item")
        .select("user", "stars", exploded_candidates)
        .groupBy("user", "candidate")
        .agg(
            F.sum(col("weight") * col("stars")).alias("score"),
            count("*").alias("n_sources"),
        )
        .join(
            cells.select("user", col("item").alias("candidate")),
            ["user", "candidate"],
            "left_anti",
        )
    )
    top_candidates = top_k_per_group(
        scores, ["user"], [rounded_sort_key(col("score")).desc(), "candidate"], k
    )
    return matrix.with_user_id(top_candidates).drop("user")


def _correlate_and_split_heavy_users(
    matrix: RatingMatrix, min_common: int
) -> tuple[DataFrame, HeavyMembers | None]:
    """Return the correlations of pairs with at least one non-heavy common rater, and the heavy users, if any."""
    heavy_users = HeavyMembers.find(matrix.rater_cells(_deviation()), min_common)
    light_pairs = _search(matrix, min_common, None, heavy_users and heavy_users.level)
    return materialize(light_pairs) if heavy_users else light_pairs, heavy_users


def _search(
    matrix: RatingMatrix,
    min_common: int,
    focus_items: DataFrame | None,
    heavy_level: int | None,
) -> DataFrame:
    """Find overlapping item pairs and compute their correlations.

    The search replicates each cell many times, so deviations are computed afterwards from their more compact inputs.
    """

    def deviation_for_side(side: str) -> Column:
        value = col(f"value_{side}")
        return deviation(
            value["stars"],
            value["all_stars"] / (col(f"size_{side}") + value["n_repeats"]),
        )

    cells = matrix.rater_cells(struct("stars", "all_stars", "n_repeats").alias("value"))
    sums = overlaps.find_overlapping_pairs(
        cells,
        min_common,
        focus_items,
        heavy_level,
        **_product_terms(deviation_for_side),
    )
    return _correlate(overlaps.with_unordered_key(sums))


def _symmetrize_weights(pairs: DataFrame) -> DataFrame:
    return overlaps.both_ways(
        pairs.drop("n_common").toDF(*overlaps.ITEM_PAIR_COLUMNS, "weight")
    )


def _deviation() -> Column:
    return deviation(col("stars"), col("mean")).alias("value")


def _product_terms(
    deviation_for_side: Callable[[str], Column] = lambda side: col(f"value_{side}"),
) -> dict[str, Column]:
    x, y = map(deviation_for_side, "12")
    return {"sum_xy": x * y, "sum_xx": x * x, "sum_yy": y * y}


def _correlate(sums: DataFrame) -> DataFrame:
    correlation = pearson(col("sum_xy"), col("sum_xx"), col("sum_yy"))
    return sums.select("low", "high", "n_common", correlation.alias("correlation"))
