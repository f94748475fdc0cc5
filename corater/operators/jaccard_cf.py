"""Item-based collaborative filtering that weights a user's ratings by the Jaccard similarity of rater sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from corater.functions.measures import jaccard
from corater.operators import neighbourhoods, overlaps
from corater.operators.item_cf import (
    N_NEIGHBOURS,
    aggregate_predictions,
    weighted_mean_stars,
)
from corater.operators.matrix import RatingMatrix
from corater.operators.set_family import jaccard_similarity
from corater.operators.skew import top_k_per_group
from corater.sources.workspace import materialize


def predict_jaccard_cf(
    ratings: DataFrame, requests: DataFrame, n_neighbours: int = N_NEIGHBOURS
) -> DataFrame:
    """Append ``segment, n_neighbours, prediction`` to every request.

    Unlike correlations, Jaccard weights are positive, so a prediction stays within the range of the user's ratings.
    """
    matrix = RatingMatrix.build(ratings)
    indexed_requests = matrix.locate(requests)
    known_requests = neighbourhoods.get_known_requests(indexed_requests)
    pairs = neighbourhoods.measure_history_pairs_in_bulk(known_requests, matrix)
    if pairs is None:
        top_neighbours = _top_neighbours_by_join(known_requests, matrix, n_neighbours)
    else:
        links = pairs.where(col("n_common") > 0).select(
            *overlaps.ITEM_PAIR_COLUMNS, "n_common", jaccard_similarity()
        )
        links = links.toDF("item", "neighbour", "n_common", "weight")
        top_neighbours = neighbourhoods.top_neighbours_from_links(
            known_requests, matrix, links, n_neighbours
        )
    return aggregate_predictions(
        indexed_requests, top_neighbours, requests.columns, weighted_mean_stars()
    )


def _top_neighbours_by_join(
    known_requests: DataFrame, matrix: RatingMatrix, k: int
) -> DataFrame:
    """Return the top ``k`` neighbours per request when requests are few or some histories are too long to pair."""
    regular, expensive = neighbourhoods.split_requests_by_users(
        known_requests, _select_users_for_rater_search(known_requests, matrix, k)
    )
    neighbours = _neighbours_from_full_histories(regular, matrix)
    if expensive is not None:
        neighbours = neighbours.unionByName(
            _neighbours_from_common_raters(expensive, matrix, k)
        )
    weighted = neighbours.withColumn(
        "weight", jaccard(col("n_common"), col("size"), col("neighbour_size"))
    )
    return top_k_per_group(weighted, ["user", "item"], [desc("weight"), "neighbour"], k)


def _select_users_for_rater_search(
    known_requests: DataFrame, matrix: RatingMatrix, k: int
) -> DataFrame | None:
    """Return the expensive users for whom a per-rater search yields fewer rows than a full history join, or None."""
    expensive_users = neighbourhoods.find_expensive_users(known_requests)
    if expensive_users is None:
        return None
    search_steps = matrix.cells.select("user", "size").union(
        known_requests.select("user", k * col("size"))
    )
    search_costs = search_steps.groupBy("user").agg(F.sum("size").alias("n_steps"))
    users = materialize(
        expensive_users.join(search_costs, "user").where(col("n_steps") < col("n_rows"))
    )
    return None if users.isEmpty() else users


def _neighbours_from_full_histories(
    requests: DataFrame, matrix: RatingMatrix
) -> DataFrame:
    neighbours = neighbourhoods.join_full_histories(requests, matrix)
    overlap_counts = materialize(
        neighbourhoods.compute_history_overlaps(requests, matrix.rater_cells())
    )
    return neighbourhoods.with_pair_measures(neighbours, overlap_counts).where(
        col("n_common").isNotNull()
    )


def _neighbours_from_common_raters(
    requests: DataFrame, matrix: RatingMatrix, k: int
) -> DataFrame:
    multi_rater_pairs = overlaps.find_overlapping_pairs(
        matrix.rater_cells(), 2, requests.select("item").distinct()
    )
    multi_rater_pairs = materialize(
        overlaps.with_unordered_key(multi_rater_pairs).select("low", "high", "n_common")
    )
    neighbours = neighbourhoods.candidates_by_link_or_size(
        requests, matrix, multi_rater_pairs, k
    )
    return neighbourhoods.with_pair_measures(neighbours, multi_rater_pairs).fillna(
        1, ["n_common"]
    )
