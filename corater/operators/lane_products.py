"""Find pairs of sets with several common members without shuffling the far more numerous pairs with only one.

Each pair is owned by its smaller set, and owners are hash-partitioned using :mod:`corater.operators.lanes`. A member's
list of sets is sent once to each partition that owns one of them. A partition then holds all terms of its pairs, so it
can count and filter them locally. Shuffle size thus scales with the cell count, not with the squared member degrees.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from corater.functions.hashing import shard_id
from corater.functions.owned_pairs import (
    NO_LANE,
    hopeful_pairs,
    in_turn,
    sum_runs,
    to_owning_lanes,
)
from corater.operators import lanes
from corater.sources.workspace import materialize

# A larger set would overload its partition. Such sets are rare, so the terms of their pairs are combined map-side.
LARGEST_OWNER = 2**16
# Sorting a cell into its member's list takes about as much memory as this many terms.
TERMS_PER_COLLECTED_CELL = 4


def estimate_shuffled_entries(
    spark: SparkSession, cells_by_degree: dict[int, int]
) -> float:
    """Estimate the total entries shuffled. A cell goes to half its member's sets, but at most once per partition."""
    n_partitions = spark.sparkContext.defaultParallelism
    while True:
        n_shuffled = sum(
            count * min(degree / 2, n_partitions)
            for degree, count in cells_by_degree.items()
        )
        if (
            n_required := lanes.choose_partition_count(spark, n_shuffled)
        ) <= n_partitions:
            return n_shuffled
        n_partitions = n_required


def compute_pair_products(
    cells: DataFrame,
    n_shuffled: float,
    min_common: int,
    share: float,
    terms: dict[str, Column],
    only_asked: bool = False,
) -> DataFrame:
    """Return distinct pairs of overlapping sets, including self-pairs, with ``n_common`` and the summed ``terms``.

    ``cells`` has ``item, size, member``, ``n_withheld`` (the number of the set's members left out), an ``in_focus``
    flag, a ``value`` if there are terms, and any other set-level columns. Cells are collected per member, so member
    degrees must be bounded.

    The result includes every pair that has a side in focus and whose overlap could reach both ``min_common`` and
    ``share`` of its combined size. It may also include a few false positives. ``only_asked`` additionally requires a
    common member whose value is null on one side.
    """
    set_columns = cells.drop("member", "value").columns
    cell_counts = materialize(cells.groupBy("item").count())
    is_large = col("count") > LARGEST_OWNER
    n_cells, has_large = cell_counts.agg(F.sum("count"), bool_or(is_large)).first()
    n_partitions, n_passes = lanes.count_with_turns(cells.sparkSession, n_shuffled)
    n_member_partitions = lanes.choose_partition_count(
        cells.sparkSession, TERMS_PER_COLLECTED_CELL * (n_cells or 0)
    )
    flagged = cells.withColumn("is_large", lit(False))
    if has_large:
        large_sets = materialize(
            cell_counts.where(is_large).select("item", lit(True).alias("is_large"))
        )
        flagged = cells.join(large_sets, "item", "left").fillna(False, ["is_large"])
    slot = (
        when(col("is_large"), NO_LANE)
        .otherwise(shard_id("item", lit(n_partitions * n_passes)))
        .alias("slot")
    )
    by_member = flagged.select(
        "*", slot, array(shard_id("member", lit(n_member_partitions))).alias("lanes")
    )
    member_lists = lanes.reshuffle(
        partial(to_owning_lanes, n_turns=n_passes),
        n_member_partitions,
        lanes.send(by_member),
    )

    pair_columns = {
        name + side: col(name) for side in ("_1", "_2") for name in set_columns
    }
    value_columns = (
        {"values_1": array("value"), "values_2": array("value")} if terms else {}
    )
    output_columns = {
        **pair_columns,
        "n_common": lit(0).cast("bigint"),
        **value_columns,
    }
    schema = (
        cells.withColumns(output_columns).select(*output_columns).schema.toNullable()
    )
    kernel = partial(
        hopeful_pairs,
        carried=set_columns,
        min_common=min_common,
        share=share,
        only_asked=only_asked,
    )
    pairs = lanes.apply_per_partition(
        kernel,
        schema,
        n_partitions,
        member_lists,
        turns=[partial(in_turn, turn=i) for i in range(n_passes)],
    )
    if terms:
        pairs = _sum_terms_locally(pairs, terms)
    if has_large:
        cooccurrences = _expand_member_pairs(
            flagged.where("is_large"), cells.drop("member").columns
        )
        sums = (F.sum(term).alias(name) for name, term in terms.items())
        pairs = pairs.union(
            cooccurrences.groupBy(*pair_columns).agg(
                F.count("*").alias("n_common"), *sums
            )
        )
    return pairs.where(col("in_focus_1") | col("in_focus_2"))


def _sum_terms_locally(pairs: DataFrame, terms: dict[str, Column]) -> DataFrame:
    """Replace each pair's two value arrays with the summed terms. Its rows are contiguous, so no shuffle is needed."""
    pair_columns = pairs.drop("values_1", "values_2").columns
    cooccurrences = pairs.select(
        *pair_columns,
        posexplode(arrays_zip("values_1", "values_2")).alias("at", "both"),
    )
    cooccurrences = cooccurrences.withColumns(
        {"value_1": col("both.values_1"), "value_2": col("both.values_2")}
    )
    sum_schema = cooccurrences.agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    ).schema
    summands = (
        term.cast(sum_schema[name].dataType).alias(name) for name, term in terms.items()
    )
    rows = cooccurrences.select(
        *pair_columns, *summands, (col("at") + 1 == col("n_common")).alias("is_last")
    )
    return rows.mapInArrow(
        partial(sum_runs, terms=list(terms)), rows.schema.toNullable()
    ).drop("is_last")


def _expand_member_pairs(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Pair each entry of a member's sorted list with itself and every later entry."""
    entry = struct(
        "size", "item", *(name for name in columns if name not in ("size", "item"))
    )
    member_lists = cells.groupBy("member").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    member_lists = member_lists.where(array_contains("entries.in_focus", True))
    left_entries = member_lists.select(
        "entries", posexplode("entries").alias("at", "_1")
    )
    pairs = left_entries.select(
        "_1", explode(F.slice("entries", col("at") + 1, size("entries"))).alias("_2")
    )
    return pairs.select(
        *(
            col(side)[name].alias(name + side)
            for side in ("_1", "_2")
            for name in columns
        )
    )
