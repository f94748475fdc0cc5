"""Dictionaries (``kind, id, idx``) that map user and business ids onto dense integer ranges."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from corater.operators.numbering import with_row_numbers
from corater.operators.ratings import unpivot_ids
from corater.sources.stored_tables import AppendTable

ID_KINDS = ("user", "business")
DICTIONARY_SCHEMA = "kind string, id string, idx bigint, source string"


def distinct_ids(df: DataFrame) -> DataFrame:
    """Return ``kind, id`` for every distinct user and business in ``df``."""
    return unpivot_ids(df).distinct()


def collect_ids_across_tables(**tables: DataFrame) -> DataFrame:
    """Return the distinct ``kind, id`` across ``tables``, with an ``in_<name>`` presence flag for each table."""
    ids_by_table = (
        unpivot_ids(df).withColumn("source", lit(name)) for name, df in tables.items()
    )
    flags = (bool_or(col("source") == name).alias(f"in_{name}") for name in tables)
    return reduce(DataFrame.unionByName, ids_by_table).groupBy("kind", "id").agg(*flags)


def index_ids(ids: DataFrame) -> DataFrame:
    """Add ``idx``, a zero-based index of each kind's distinct ids, ordered by id so that it is deterministic."""
    other_cols = [name for name in ids.columns if name not in ("kind", "id")]
    numbered = with_row_numbers(ids, ["kind"], ["id"])
    return numbered.select(
        "kind", "id", (col("position") - 1).alias("idx"), *other_cols
    )


def extend_dictionary(dictionary: AppendTable, df: DataFrame, source: str) -> None:
    """Append the ids in ``df`` that are missing from the stored dictionary, continuing each kind's index sequence.

    ``source`` records which table an id first appeared in.
    """
    existing = dictionary.read()
    new_ids = index_ids(distinct_ids(df).join(existing, ["kind", "id"], "left_anti"))
    counts = existing.agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in ID_KINDS)
    ).first()
    offset = when(col("kind") == "user", counts["user"]).otherwise(counts["business"])
    dictionary.append(
        new_ids.withColumns({"idx": col("idx") + offset, "source": lit(source)})
    )


def encode_ids(df: DataFrame, dictionary: DataFrame, kind: str) -> DataFrame:
    """Replace ``<kind>_id`` with ``<kind>_idx``, which is null for ids missing from the dictionary."""
    return df.join(_get_id_mapping(dictionary, kind), f"{kind}_id", "left").drop(
        f"{kind}_id"
    )


def decode_ids(df: DataFrame, dictionary: DataFrame, kind: str) -> DataFrame:
    """Add ``<kind>_id`` by looking up ``<kind>_idx`` in the dictionary."""
    return df.join(_get_id_mapping(dictionary, kind), f"{kind}_idx", "left")


def _get_id_mapping(dictionary: DataFrame, kind: str) -> DataFrame:
    return dictionary.where(col("kind") == kind).select(
        col("id").alias(f"{kind}_id"), col("idx").alias(f"{kind}_idx")
    )
