"""Select the rated businesses (candidate neighbours) that must be weighted to answer a request.

By default the candidates are the user's full history, which is weighted and ranked within partitions. For a user with
a very long history and many requests, the cost is the product of the two, so only the neighbours that could rank in
the top ``k`` are generated.

Requests are distinct ``user, degree, item, size, mean`` rows. Neighbour rows add ``neighbour``,
``neighbour_size``, ``neighbour_mean`` and the user's ``stars`` for the neighbour.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    rint,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import StructType

from corater.functions.hashing import shard_id
from corater.functions.neighbour_ranks import (
    heaviest_links,
    heaviest_neighbours,
    to_asking_lanes,
)
from corater.operators import lane_products, lanes, overlaps
from corater.operators.matrix import RatingMatrix
from corater.operators.numbering import with_running_count
from corater.operators.overlaps import ITEM_PAIR_COLUMNS, both_ways, with_unordered_key
from corater.operators.skew import (
    salted_join,
    skew_safe_join,
    repartition_evenly,
    top_k_per_group,
)
from corater.sources.workspace import materialize

# A user is expensive if request count times history length exceeds COSTLY_USER_ROWS. Pruning candidates adds extra
# stages, which pay off once the expensive users together exceed COSTLY_TOTAL_ROWS.
COSTLY_USER_ROWS = 20_000
COSTLY_TOTAL_ROWS = 3_000_000
# Approximate cost of a row that is weighted within a partition and never shuffled, relative to a shuffled row.
RANKED_ROW_COST = 1 / 1024
# Weights are compared at nine decimal places, so means closer than this may produce tied weights.
TIE_TOLERANCE = 1e-8
# Histories with more ratings than this are split across several partitions.
COLLECTED_RATINGS = 2**14

REQUEST_COLUMNS = ["user", "degree", "item", "size", "mean"]
NEIGHBOUR_COLUMNS = ["neighbour", "neighbour_size", "neighbour_mean", "stars"]
RANKED_SCHEMA = "user bigint, item bigint, min_common int, rank_no int, neighbour bigint, stars double, weight double"
_SCAN_KEY = ["user", "direction"]
_STRIDE = 32


def get_known_requests(located_requests: DataFrame) -> DataFrame:
    """Deduplicate and materialize the requests whose user and business both have ratings."""
    return materialize(
        located_requests.select(*REQUEST_COLUMNS)
        .dropna(subset=["user", "item"])
        .distinct()
    )


def join_full_histories(requests: DataFrame, matrix: RatingMatrix) -> DataFrame:
    """Join each request to every business its user rated, including the requested one."""
    return salted_join(
        repartition_evenly(requests),
        _get_histories(matrix),
        ["user"],
        "degree",
        "neighbour",
    ).select(*REQUEST_COLUMNS, *NEIGHBOUR_COLUMNS)


def top_neighbours_from_histories(
    requests: DataFrame,
    matrix: RatingMatrix,
    links: DataFrame,
    k: int,
    min_commons: Sequence[int],
) -> DataFrame:
    """Return the top ``k`` neighbours by weight for each request and ``min_common``, as ``RANKED_SCHEMA`` rows.

    The candidates are those of :func:`join_full_histories`. ``requests`` must be materialized, and ``links`` has
    ``low, high, n_common, correlation``. A business's requests and links go to one partition, or to several if it is
    heavily requested. A history is sent once to each partition that holds a request from its user.
    """
    measures = both_ways(
        links.select("low", "high", "n_common", "correlation").toDF(
            *ITEM_PAIR_COLUMNS, "n", "correlation"
        )
    )
    measures = measures.toDF("item", "neighbour", "n_common", "correlation")
    kernel = partial(heaviest_neighbours, k=k, min_commons=list(min_commons))
    n_rated = (col("size") + col("n_repeats")).alias("n_rated")
    histories = matrix.cells.select(
        "user", "degree", col("item").alias("neighbour"), "stars", "all_stars", n_rated
    )
    return _rank_in_partitions(requests, histories, measures, kernel, RANKED_SCHEMA)


def top_neighbours_from_links(
    requests: DataFrame, matrix: RatingMatrix, links: DataFrame, k: int
) -> DataFrame:
    """Return each request's top ``k`` linked neighbours by weight, as ``user, item, stars, weight`` rows.

    Like :func:`top_neighbours_from_histories`, but limited to the ``item, neighbour, n_common, weight`` rows of ``links``.
    """
    histories = matrix.cells.select(
        "user", "degree", col("item").alias("neighbour"), "stars"
    )
    schema = "user bigint, item bigint, stars double, weight double"
    return _rank_in_partitions(
        requests, histories, links, partial(heaviest_links, k=k), schema
    )


def _rank_in_partitions(
    requests: DataFrame,
    histories: DataFrame,
    measures: DataFrame,
    kernel: Callable,
    schema: str,
) -> DataFrame:
    item_loads = materialize(
        requests.groupBy("item").agg(F.sum("degree").alias("load"))
    )
    n_terms = item_loads.agg(F.sum("load")).first()[0] or 0
    n_partitions = lanes.choose_partition_count(requests.sparkSession, n_terms)
    n_salts = least(
        ceil(4.0 * n_partitions * col("load") / max(1, n_terms)), lit(n_partitions)
    ).cast("int")
    skewed_items = materialize(
        item_loads.select("item", n_salts.alias("width")).where(col("width") > 1)
    )
    base_partition = shard_id("item", lit(n_partitions))
    n_salts = coalesce("width", lit(1))

    routed_requests = requests.join(skewed_items, "item", "left").withColumn(
        "lane", (base_partition + shard_id("user", n_salts)) % n_partitions
    )
    batches = (
        lanes.send(
            routed_requests.select("user", "item", "mean", array("lane").alias("lanes"))
        ),
        _shuffle_histories(histories, routed_requests, n_terms),
        lanes.send(
            measures.join(skewed_items, "item", "left").select(
                *measures.columns,
                _partition_ids_from(base_partition, n_salts, n_partitions),
            )
        ),
    )
    return lanes.apply_per_partition(
        kernel, StructType.fromDDL(schema), n_partitions, *batches
    )


def _shuffle_histories(
    histories: DataFrame, routed_requests: DataFrame, n_terms: int
) -> DataFrame:
    """Return batches that route each user's history to every partition (``lane``) with a request from that user.

    When the requests cover much of the matrix, histories are first grouped by a batched shuffle too. A join would
    shuffle one row per rating and scatter a user's ratings across batches, where they compress poorly.
    """
    n_cells = histories.count()
    if 2 * n_terms < n_cells:
        partitions_by_user = routed_requests.groupBy("user").agg(
            collect_set("lane").alias("lanes")
        )
        return lanes.send(
            skew_safe_join(
                histories.drop("degree"), partitions_by_user, "user", "inner"
            )
        )
    n_partitions = lanes.choose_partition_count(
        histories.sparkSession, lane_products.TERMS_PER_COLLECTED_CELL * n_cells
    )
    base_partition = shard_id("user", lit(n_partitions))
    n_salts = least(ceil(col("degree") / COLLECTED_RATINGS), lit(n_partitions)).cast(
        "int"
    )
    ratings = histories.withColumn(
        "lanes", array((base_partition + shard_id("neighbour", n_salts)) % n_partitions)
    ).drop("degree")
    user_routes = routed_requests.select("user", "degree", "lane").distinct()
    user_routes = user_routes.select(
        "user", "lane", _partition_ids_from(base_partition, n_salts, n_partitions)
    )
    return lanes.reshuffle(
        to_asking_lanes, n_partitions, lanes.send(ratings), lanes.send(user_routes)
    )


def _partition_ids_from(
    base_partition: Column, n_salts: Column, n_partitions: int
) -> Column:
    return transform(
        sequence(base_partition, base_partition + n_salts - 1),
        lambda partition_id: partition_id % n_partitions,
    ).alias("lanes")


def compute_history_overlaps(
    requests: DataFrame, cells: DataFrame, min_common: int = 1, **terms: Column
) -> DataFrame:
    """Compute overlaps for the pairs in :func:`join_full_histories` with at least ``min_common`` common raters.

    The result is a lookup table for :func:`with_pair_measures`. ``requests`` must be materialized, and ``cells`` are
    the matrix's rater cells. The join of requests and histories is many times larger than the matrix, so it is not
    materialized, and only the pairs that may share a high-degree rater are shuffled.
    """
    cells, requests = (df.where(col("size") >= min_common) for df in (cells, requests))
    bitmaps = overlaps.build_high_degree_bitmaps(cells)

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        attribute_columns = (
            col(name).alias(f"{name}_{side}") for name in ("item", "size", "bitmap")
        )
        return df.join(bitmaps, "item").select("member", "degree", *attribute_columns)

    request_side = repartition_evenly(
        prepare_join_side(requests.withColumnRenamed("user", "member"), "1")
    )
    pairs = salted_join(
        request_side, prepare_join_side(cells, "2"), ["member"], "degree", "item_2"
    )
    pairs_to_probe = overlaps.distinct_pairs(
        pairs.where(col("bitmap_1").bitwiseAND(col("bitmap_2")) != 0)
    )
    pair_sums = overlaps.measure_in_bulk(
        pairs_to_probe, requests.select("item").distinct(), cells, **terms
    )
    return pair_sums.where(col("n_common") >= min_common)


def measure_history_pairs_in_bulk(
    requests: DataFrame, matrix: RatingMatrix, *value: Column, **terms: Column
) -> DataFrame | None:
    """Compute overlaps for the distinct pairs in :func:`join_full_histories`.

    The output is that of :func:`corater.operators.overlaps.measure_requested_pairs`. This scans the whole matrix, so
    it returns None unless the materialized ``requests`` cover most of it.
    """
    if not _covers_most_cells(requests, matrix.cells):
        return None
    member_requests = requests.select("item", "size", col("user").alias("member"))
    degrees = matrix.users.select(col("user").alias("member"), "degree")
    return overlaps.measure_requested_pairs(
        member_requests, matrix.rater_cells(*value), degrees, **terms
    )


def should_search_all_pairs(
    requests: DataFrame, cells: DataFrame, min_common: int
) -> bool:
    """Return whether the requests cover enough of a sparse matrix that finding all its linked pairs is cheapest."""
    return _covers_most_cells(requests, cells) and overlaps.is_sparse(cells, min_common)


def with_pair_measures(neighbours: DataFrame, measures: DataFrame) -> DataFrame:
    """Left join the materialized ``measures`` on ``low, high``; its columns are null for unmatched pairs."""
    return with_unordered_key(neighbours, "item", "neighbour").join(
        measures, ["low", "high"], "left"
    )


def find_expensive_users(
    requests: DataFrame, in_lanes_of: RatingMatrix | None = None
) -> DataFrame | None:
    """Materialize the expensive users with their estimated cost, ``n_rows``, or return None if the total is small.

    Pass a matrix as ``in_lanes_of`` to estimate the cost for :func:`top_neighbours_from_histories`. There, only very
    long histories are expensive, and even those cost less than a second search of the matrix as long as they are in
    proportion to its size.
    """
    is_cheap = lit(in_lanes_of is not None) & (
        col("degree") < overlaps.BUSY_DEGREE_IN_LANES
    )
    request_cost = col("degree") * when(is_cheap, RANKED_ROW_COST).otherwise(1.0)
    user_costs = requests.groupBy("user", "degree").agg(
        F.sum(request_cost).alias("n_rows")
    )
    expensive_users = user_costs.where(col("n_rows") > COSTLY_USER_ROWS)
    total_cost, max_degree = expensive_users.agg(
        F.sum("n_rows"), F.max("degree")
    ).first()
    if (total_cost or 0) <= COSTLY_TOTAL_ROWS:
        return None
    if (
        in_lanes_of is not None
        and max(total_cost, max_degree**2)
        <= overlaps.HIGH_DEGREE_TERMS_PER_CELL * in_lanes_of.cells.count()
    ):
        return None
    return materialize(expensive_users.drop("degree"))


def split_requests_by_users(
    requests: DataFrame, users: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split requests into those of all other users and those of ``users``; the latter is None if ``users`` is None."""
    if users is None:
        return requests, None
    flagged_requests = materialize(
        requests.join(
            users.select("user", lit(True).alias("is_listed")), "user", "left"
        )
    )
    return flagged_requests.where(col("is_listed").isNull()).select(
        *REQUEST_COLUMNS
    ), flagged_requests.where("is_listed").select(*REQUEST_COLUMNS)


def candidates_by_link_or_mean(
    requests: DataFrame, matrix: RatingMatrix, links: DataFrame, k: int
) -> DataFrame:
    """Return a superset of each request's top ``k`` neighbours when unlinked pairs are weighted by difference in means.

    ``links`` has the ``low, high`` pairs that are weighted another way. A request's candidates are the businesses
    linked to the requested one, plus those with the closest means above and below it. If that would cover most of
    the history, the full history is used instead.
    """
    partners, partner_counts = _get_partners(links)
    scan_length = k + coalesce("n_partners", lit(0))
    scan_length = when(3 * scan_length < col("degree"), scan_length)
    annotated_requests = materialize(
        requests.join(partner_counts, "item", "left").withColumn("reach", scan_length)
    )
    prunable_requests = annotated_requests.where(col("reach").isNotNull())
    histories = _histories_of(prunable_requests, matrix)
    candidates = (
        _get_linked_neighbours(prunable_requests, partners, histories)
        .union(_find_closest_by_mean(prunable_requests, histories))
        .distinct()
    )
    return join_full_histories(
        annotated_requests.where(col("reach").isNull()).select(*REQUEST_COLUMNS), matrix
    ).union(materialize(candidates))


def candidates_by_link_or_size(
    requests: DataFrame, matrix: RatingMatrix, links: DataFrame, k: int
) -> DataFrame:
    """Return a superset of each request's top ``k`` neighbours by Jaccard similarity.

    Every candidate shares a rater with the requested business. ``links`` has the ``low, high`` pairs with two or more
    common raters. Among businesses that share only one rater, smaller ones are more similar, so the ``k`` smallest in
    the history are selected per rater.
    """
    partners, partner_counts = _get_partners(links)
    histories = _histories_of(requests, matrix)
    raters = matrix.cells.select("item", "size", col("user").alias("rater"))
    histories_with_raters = salted_join(
        histories,
        raters.toDF("neighbour", "neighbour_size", "rater"),
        ["neighbour"],
        "neighbour_size",
        "rater",
    )
    smallest_per_rater = top_k_per_group(
        histories_with_raters, ["user", "rater"], ["neighbour_size", "neighbour"], k
    )
    requests_with_raters = salted_join(
        repartition_evenly(requests), raters, ["item"], "size", "rater"
    )
    size_candidates = skew_safe_join(
        requests_with_raters, smallest_per_rater, ["user", "rater"], "inner"
    )
    link_candidates = _get_linked_neighbours(
        requests.join(partner_counts, "item"), partners, histories
    )
    return link_candidates.union(
        size_candidates.select(*REQUEST_COLUMNS, *NEIGHBOUR_COLUMNS)
    ).distinct()


def _covers_most_cells(requests: DataFrame, cells: DataFrame) -> bool:
    (n_covered,) = requests.select("item", "size").distinct().agg(F.sum("size")).first()
    return 2 * (n_covered or 0) > cells.count()


def _get_histories(matrix: RatingMatrix) -> DataFrame:
    return matrix.cells.select("user", "degree", "item", "size", "mean", "stars").toDF(
        "user", "degree", *NEIGHBOUR_COLUMNS
    )


def _histories_of(requests: DataFrame, matrix: RatingMatrix) -> DataFrame:
    return skew_safe_join(
        _get_histories(matrix).drop("degree"),
        requests.select("user").distinct(),
        "user",
        "left_semi",
    )


def _get_partners(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the links in both directions as ``item, neighbour, n_partners``, and the counts as ``item, n_partners``."""
    partners = both_ways(links.select("low", "high").toDF(*ITEM_PAIR_COLUMNS)).toDF(
        "item", "neighbour"
    )
    partner_counts = materialize(
        partners.groupBy("item").agg(count("*").alias("n_partners"))
    )
    return partners.join(partner_counts, "item"), partner_counts


def _get_linked_neighbours(
    requests: DataFrame, partners: DataFrame, histories: DataFrame
) -> DataFrame:
    linked_requests = repartition_evenly(requests.where(col("n_partners").isNotNull()))
    candidates = salted_join(
        linked_requests, partners, ["item"], "n_partners", "neighbour"
    )
    return candidates.join(histories, ["user", "neighbour"]).select(
        *REQUEST_COLUMNS, *NEIGHBOUR_COLUMNS
    )


def _find_closest_by_mean(requests: DataFrame, histories: DataFrame) -> DataFrame:
    """Return the ``reach`` businesses in the history with the closest means on each side of the request's mean.

    Requests are sorted together with the histories to find where each scan starts. In both directions, businesses
    with equal means are ordered by id, which matches the tie-break for equal weights.
    """
    direction = explode(array(lit(1), lit(-1))).alias("direction")
    entries = requests.select(*REQUEST_COLUMNS, "reach").unionByName(
        histories, allowMissingColumns=True
    )
    signed_mean = col("direction") * coalesce("mean", "neighbour_mean")
    is_history_row = col("neighbour").isNotNull()
    sort_keys = [signed_mean, col("neighbour").asc_nulls_first(), "item"]
    numbered = materialize(
        with_running_count(
            entries.select("*", direction),
            _SCAN_KEY,
            sort_keys,
            is_history_row,
            "place",
        )
    )
    history_rows = numbered.where(is_history_row).select(
        *_SCAN_KEY, "place", *NEIGHBOUR_COLUMNS
    )
    starts = numbered.where(~is_history_row).select(
        *REQUEST_COLUMNS, "direction", "place", "reach"
    )
    near_ties = _find_nearly_tied_runs(history_rows)
    if not near_ties.isEmpty():
        # A business past the end of the scan may have almost the same mean as the last one and win the tie-break on id.
        last_scanned = starts.withColumn("place", col("place") + col("reach")).join(
            history_rows, [*_SCAN_KEY, "place"]
        )
        boundary_ties = last_scanned.withColumn("slot", _mean_bucket()).join(
            near_ties, [*_SCAN_KEY, "slot"]
        )
        starts = starts.union(
            boundary_ties.select(
                *REQUEST_COLUMNS, "direction", "start", least("reach", "length")
            )
        )
    # Force a sort-merge join: the optimizer's size estimate ignores exploded rows, so it might broadcast them.
    return (
        _explode_next_positions(starts)
        .join(history_rows.hint("merge"), [*_SCAN_KEY, "place"])
        .select(*REQUEST_COLUMNS, *NEIGHBOUR_COLUMNS)
    )


def _explode_next_positions(starts: DataFrame) -> DataFrame:
    """Emit one row for each of the ``reach`` positions after ``place``, splitting long ranges across tasks."""
    position = col("place")
    chunks = starts.withColumn("end", position + col("reach"))
    chunks = chunks.withColumn(
        "place", explode(sequence(position + 1, "end", lit(_STRIDE)))
    )
    return repartition_evenly(chunks).withColumn(
        "place", explode(sequence(position, least(position + _STRIDE - 1, "end")))
    )


def _find_nearly_tied_runs(history_rows: DataFrame) -> DataFrame:
    """Find the rare runs of equal means that nearly tie with another run, keyed by their own and adjacent buckets."""
    return materialize(
        history_rows.groupBy(*_SCAN_KEY, "neighbour_mean")
        .agg((F.min("place") - 1).alias("start"), count("*").alias("length"))
        .withColumn(
            "slot",
            explode(array(_mean_bucket() - 1, _mean_bucket(), _mean_bucket() + 1)),
        )
        .withColumn("n_runs", count("*").over(Window.partitionBy(*_SCAN_KEY, "slot")))
        .where(col("n_runs") > 1)
        .select(*_SCAN_KEY, "slot", "start", "length")
    )


def _mean_bucket() -> Column:
    return rint(col("neighbour_mean") / TIE_TOLERANCE)
