"""Aggregate over the common members of set pairs using row-wise sparse matrix multiplication.

Most pairs share only one member, so map-side aggregation before a shuffle by pair would save very little. Instead, each
pair is assigned to one of its sets, its owner, and each member emits one short list of its other sets per owner
(Gustavson, ACM TOMS 1978). The owner's task then holds all terms of its pairs and can sum and filter them without
another shuffle.

A set's ``load`` is the sum of its members' degrees, which equals the total number of terms across its pairs. Pair lists
have the columns ``owner, load, value`` and the parallel arrays ``partners, values``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from corater.operators.skew import shuffle_partitions
from corater.sources.workspace import materialize

# Owners above this load are not collected into one task. Their terms are aggregated map-side and shuffled by pair.
MOST_GATHERED_TERMS = 2**20

_NON_OWNER_LOAD = 2**63 - 1


def compute_set_loads(cells: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return a materialized ``item, load`` table for the sets in ``wanted``."""
    return materialize(
        cells.groupBy("item")
        .agg(F.sum("degree").alias("load"))
        .join(wanted, "item", "left_semi")
    )


def with_entries(cells: DataFrame, loads: DataFrame) -> DataFrame:
    """Replace each cell's ``value`` with an entry, a struct of ``load, item, value``.

    The smaller of a pair's two entries identifies its owner: the set that is in ``loads`` or, if both are, the one
    with the lower load.
    """
    load = coalesce("load", lit(_NON_OWNER_LOAD)).alias("load")
    return cells.join(loads, "item", "left").withColumn(
        "value", struct(load, "item", "value")
    )


def build_member_lists(cells: DataFrame) -> DataFrame:
    """Build the lists that pair each wanted set with every set it shares a member with, including itself.

    ``cells`` must come from :func:`with_entries`. A member's cells are collected into one array, so their number must
    be bounded.
    """
    entries = cells.groupBy("member").agg(
        sort_array(collect_list("value")).alias("entries")
    )
    arrays = entries.select("entries", "entries.item", "entries.value")
    owners = arrays.select("item", "value", posexplode("entries").alias("at", "own"))
    partner_slices = (
        F.slice(name, col("at") + 1, size(name)) for name in ("item", "value")
    )
    return _as_lists(
        owners.where(col("own.load") < _NON_OWNER_LOAD), col("own"), *partner_slices
    )


def build_singleton_lists(cooccurrences: DataFrame) -> DataFrame:
    """Build single-partner lists from one row per pair and common member, with entries in ``value_1, value_2``."""
    owner_entry = least("value_1", "value_2")
    partner_entry = greatest("value_1", "value_2")
    return _as_lists(
        cooccurrences,
        owner_entry,
        array(partner_entry["item"]),
        array(partner_entry["value"]),
    )


def aggregate_pair_lists(
    pair_lists: DataFrame, loads: DataFrame, **terms: Column
) -> DataFrame:
    """Return ``low, high, n_common`` and the sum of each term per pair.

    A term is an expression over ``value_1`` (from ``low``) and ``value_2`` (from ``high``).
    """
    fits_one_task = col("load") <= MOST_GATHERED_TERMS
    sums = _sum_by_pair(
        pair_lists.where(fits_one_task).repartition(
            shuffle_partitions(pair_lists), "owner"
        ),
        terms,
    )
    # Skip the union when possible: its second branch recomputes the lists even if it then filters them all out.
    return (
        sums
        if loads.where(~fits_one_task).isEmpty()
        else sums.union(_sum_by_pair(pair_lists.where(~fits_one_task), terms))
    )


def _as_lists(
    df: DataFrame, own: Column, partners: Column, values: Column
) -> DataFrame:
    pair_lists = df.select(own["item"], own["load"], own["value"], partners, values)
    return pair_lists.toDF("owner", "load", "value", "partners", "values")


def _sum_by_pair(pair_lists: DataFrame, terms: dict[str, Column]) -> DataFrame:
    pair_key = ("owner", "partner")
    is_ordered = col("owner") <= col("partner")
    owner_value = col("value")
    partner_value = col("values")[col("at")]
    value_columns = {
        "value_1": when(is_ordered, owner_value).otherwise(partner_value),
        "value_2": when(is_ordered, partner_value).otherwise(owner_value),
    }
    return (
        pair_lists.select("*", posexplode("partners").alias("at", "partner"))
        .withColumns(value_columns)
        .groupBy(*pair_key)
        .agg(
            count("*").alias("n_common"),
            *(F.sum(term).alias(name) for name, term in terms.items())
        )
        .select(
            least(*pair_key).alias("low"),
            greatest(*pair_key).alias("high"),
            "n_common",
            *terms
        )
    )
