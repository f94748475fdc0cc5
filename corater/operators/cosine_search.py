"""Exact k-nearest-neighbour search by cosine similarity for low-dimensional vectors, without comparing all pairs.

Unit vectors are recursively split into equal-count cells along the longest axis of each bounding box, forming a k-d
tree (Friedman, Bentley and Finkel, 1977). Each query first searches its own cell. It then descends the tree, one join
per level, into every box that could contain a point as similar as its current k-th neighbour. The lowest levels are
searched within tasks, so a query is shuffled once per region of cells rather than once per cell.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    element_at,
    expr,
    greatest,
    lit,
    rint,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from corater.functions.kernels import top_k_dot_products
from corater.functions.measures import rounded_sort_key, dot
from corater.operators.numbering import with_row_numbers
from corater.operators.skew import skew_safe_join, shuffle_partitions, top_k_per_group
from corater.sources.workspace import materialize

ROWS_PER_CELL = 1024
BOXES_PER_SPLIT = 4
# A region spans up to LEVELS_PER_REGION levels. The top MIN_JOINED_LEVELS are always joined to yield enough regions.
LEVELS_PER_REGION = 3
MIN_JOINED_LEVELS = 2
# Similarities are compared at nine decimal places, so a value this much lower may still tie.
_TIE_TOLERANCE = 2e-9


def find_nearest_by_cosine(
    vectors: DataFrame, k: int = 10, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours, excluding itself, as ``id, rank_no, similar_id, similarity``.

    ``vectors`` has two columns: a string id and a vector. Similarities are compared at nine decimal places, with ties
    broken by the smaller id. Zero vectors have no direction and are excluded. ``rows_per_cell`` sets the leaf size
    and does not affect the result.
    """
    norm = sqrt(dot(col("vector"), col("vector")))
    unit_vectors = materialize(
        vectors.toDF("id", "vector")
        .withColumn("length", norm)
        .where(col("length") > 0)
        .select(
            "id",
            transform(
                "vector", lambda x: rint(x / col("length") * 1e12) / 1e12 + 0.0
            ).alias("vector"),
        )
    )
    # Query once per distinct unit vector. Only k + 1 duplicates can appear in any result, as a row also matches itself.
    points, levels = _build_tree(
        top_k_per_group(unit_vectors, ["vector"], ["id"], k + 1, "copy_no"),
        rows_per_cell,
    )
    queries = points.where(col("copy_no") == 1).drop("copy_no")
    own_cell_matches = materialize(_best_in_cells(queries, points, k + 1))
    bounds = own_cell_matches.groupBy("id").agg(
        when(count("*") > k, F.min("similarity")).otherwise(-1).alias("bound")
    )

    probes = (
        skew_safe_join(queries, bounds, "id")
        .withColumnRenamed("cell", "home")
        .withColumn("cell", lit(0).cast("bigint"))
    )
    joined_levels = levels[: max(MIN_JOINED_LEVELS, len(levels) - LEVELS_PER_REGION)]
    for level in joined_levels:
        probes = (
            probes.withColumnRenamed("cell", "parent")
            .join(level, "parent")
            .where(_may_reach_bound())
        )
        probes = probes.select("id", "vector", "bound", "home", "cell")
    other_cell_matches = _best_in_cells(
        probes, points, k + 1, BOXES_PER_SPLIT ** (len(levels) - len(joined_levels))
    )

    order = [rounded_sort_key(col("similarity")).desc(), "similar_id"]
    neighbours = top_k_per_group(
        own_cell_matches.union(other_cell_matches), ["id"], order, k + 1
    ).join(queries, "id")
    candidates = skew_safe_join(
        unit_vectors,
        neighbours.select("vector", "similar_id", "similarity"),
        "vector",
        "inner",
    )
    top_k = top_k_per_group(
        candidates.where(col("id") != col("similar_id")), ["id"], order, k
    )
    return top_k.select("id", "rank_no", "similar_id", "similarity")


def _build_tree(
    points: DataFrame, rows_per_cell: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Build the k-d tree.

    Returns the points with their leaf ``cell``, and the bounding boxes (``parent, cell, low, high``) of each level
    below the root.
    """
    points = materialize(points.withColumn("cell", lit(0).cast("bigint")))
    cell_size, n_dims = points.agg(count("*"), F.max(size("vector"))).first()

    def compute_bounding_boxes(df: DataFrame) -> DataFrame:
        low, high = (
            array(*(agg_fn(col("vector")[dim]) for dim in range(n_dims)))
            for agg_fn in (F.min, F.max)
        )
        boxes = df.groupBy("cell").agg(low.alias("low"), high.alias("high"))
        return materialize(
            boxes.withColumn("parent", expr(f"cell div {BOXES_PER_SPLIT}"))
        )

    levels = [compute_bounding_boxes(points)] if cell_size > rows_per_cell else []
    while cell_size > rows_per_cell:
        extents = zip_with("high", "low", lambda high, low: high - low)
        split_axes = levels[-1].select(
            "cell",
            array_position(extents, array_max(extents)).cast("int").alias("axis"),
        )
        ranked = with_row_numbers(
            points.join(split_axes, "cell"),
            ["cell"],
            [element_at("vector", col("axis")), "id"],
        )
        child_cell = expr(
            f"cell * {BOXES_PER_SPLIT} + (position - 1) * {BOXES_PER_SPLIT} div group_size"
        )
        points = materialize(
            ranked.withColumn("cell", child_cell).select(*points.columns)
        )
        levels.append(compute_bounding_boxes(points))
        cell_size /= BOXES_PER_SPLIT
    return points, levels[1:]


def _may_reach_bound() -> Column:
    """Check whether a bounding box could contain a point whose similarity to the query reaches ``bound``.

    For unit vectors, cosine similarity is one minus half the squared Euclidean distance.
    """
    deltas = transform(
        "vector",
        lambda x, dim: greatest(col("low")[dim] - x, x - col("high")[dim], lit(0.0)),
    )
    squared_distance = aggregate(
        deltas, lit(0.0), lambda acc, delta: acc + delta * delta
    )
    return 1 - squared_distance / 2 >= col("bound") - _TIE_TOLERANCE


def _best_in_cells(
    seekers: DataFrame, points: DataFrame, k: int, cells_per_region: int = 1
) -> DataFrame:
    """Return the ``k`` most similar points for each query in ``seekers``, within the region given by its ``cell``.

    A query with a ``bound`` skips its ``home`` cell and prunes the cells and points that cannot reach the bound.
    """

    def search_region(queries: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        if queries.empty:
            return pd.DataFrame()
        targets = targets.sort_values("similar_id")
        query_vecs = np.stack(queries["vector"])
        target_vecs = np.stack(targets["direction"])
        bound, home_cell = (
            np.broadcast_to(queries.get(name, -1), len(queries))
            for name in ("bound", "home")
        )
        matches = []
        for cell, cell_rows in targets.groupby("own_cell").indices.items():
            deltas = query_vecs - query_vecs.clip(
                target_vecs[cell_rows].min(axis=0), target_vecs[cell_rows].max(axis=0)
            )
            query_rows = np.flatnonzero(
                (
                    1 - np.einsum("ij,ij->i", deltas, deltas) / 2
                    >= bound - _TIE_TOLERANCE
                )
                & (home_cell != cell)
            )
            if len(query_rows):
                query_idx, target_idx, cosine = top_k_dot_products(
                    query_vecs[query_rows], target_vecs[cell_rows], k
                )
                meets_bound = cosine >= bound[query_rows[query_idx]] - _TIE_TOLERANCE
                matches.append(
                    (
                        query_rows[query_idx[meets_bound]],
                        cell_rows[target_idx[meets_bound]],
                        cosine[meets_bound].clip(-1, 1),
                    )
                )
        if not matches:
            return pd.DataFrame()
        query_idx, target_idx, cosine = map(np.concatenate, zip(*matches, strict=True))
        order = np.lexsort([target_idx, -np.rint(cosine * 1e9), query_idx])
        top_k = order[
            np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order]) < k
        ]
        ids = queries["id"].array[query_idx[top_k]]
        similar_ids = targets["similar_id"].array[target_idx[top_k]]
        return pd.DataFrame(
            {"id": ids, "similar_id": similar_ids, "similarity": cosine[top_k]}
        )

    region = expr(f"cell div {cells_per_region}")
    targets = points.select(region, "cell", "id", "vector").toDF(
        "target_cell", "own_cell", "similar_id", "direction"
    )
    n_partitions = shuffle_partitions(points)
    return (
        seekers.repartition(n_partitions, "cell")
        .groupBy("cell")
        .cogroup(
            targets.repartition(n_partitions, "target_cell").groupBy("target_cell")
        )
        .applyInPandas(search_region, "id string, similar_id string, similarity double")
    )
