"""Corpus operators wrapped as pipeline stages, which take documents and return the documents for the next stage.

Each stage reads and returns the five columns of the ``documents`` table and drops any others. Stages do not rely on
unique ids: rows are identified by their location in the input files, so null ids, duplicate ids and duplicate rows
behave as documented below. Input that is not a complete Parquet table is materialized first. Empty input produces
empty output. Stages process each text whole, so the longest text determines memory use: up to about 60x its size, as
documented by each operator.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, rand, struct

from corater.llm import language_id, mixing, packing, simhash
from corater.llm.decisions import build_flag_bitmaps, row_location, with_flags
from corater.llm.exact_dedup import ExactDeduplicator
from corater.llm.tables import (
    DOCUMENT_COLUMNS,
    table_exists,
    read_table,
    get_source_path,
)
from corater.llm.trigram_model import TrigramModel
from corater.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are not confidently identified as a known language.

    Known languages come from the saved model (the ``language_trigrams`` table in ``data_dir``) if it exists, or else
    from the documents' labels. If there are none, all rows are kept. Otherwise null texts and texts without letters are
    dropped, a null ``lang`` or ``source`` only provides less evidence, and duplicate rows are kept or dropped together.
    """
    df = _with_row_location(docs)
    if table_exists(spark, data_dir, "language_trigrams"):
        model = TrigramModel.from_counts(
            read_table(spark, data_dir, "language_trigrams")
        )
    else:
        model = TrigramModel.fit(df)
    if not model.known_languages:
        logging.getLogger(__name__).warning(
            "No language has enough labelled text, so all documents are kept"
        )
        return df.select(*DOCUMENT_COLUMNS)
    predictions_df = language_id.identify_document_languages(
        df.withColumn("doc_id", col("place")), model
    )
    return _drop_rows_by_location(
        df, predictions_df.where(~col("kept")).select(col("doc_id").alias("place"))
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by lowest id.

    Null text is treated as an empty string.
    """
    return (
        ExactDeduplicator.of_rows(_ensure_materialized(docs))
        .update()
        .kept_documents()
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each SimHash group. Null and wordless texts form one group."""
    df = _with_row_location(docs)
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    groups_df = simhash.find_near_duplicates(df.withColumn("doc_id", sort_key))
    return _drop_rows_by_location(
        df, groups_df.where(col("doc_id") != col("component_id")).select("doc_id.place")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the source mix, returning each up to twice with its original id.

    Rows are randomly ordered within each partition so that the two copies of a document are not packed side by side.
    A null or wordless text is returned once per full pass over its source.
    """
    df = _with_row_location(docs)
    copy_flags = {
        f"in_turn_{copy_index}": col("copies") > copy_index
        for copy_index in range(mixing.MAX_REPEATS)
    }
    flagged_df = with_flags(
        df, build_flag_bitmaps(mixing.mix_sources(df, carry=["place"]), **copy_flags)
    )
    sampled_df = flagged_df.withColumn("taken", explode(array(*copy_flags))).where(
        "taken"
    )
    return sampled_df.select(*DOCUMENT_COLUMNS).sortWithinPartitions(rand(0))


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack all rows, and return the sequence pieces with their token ids.

    Null text produces only the end token. Copies of a document share a ``doc_id`` but have different ``row_id`` values.
    """
    return packing.explode_pieces(packing.pack_sequences(docs))


def _ensure_materialized(docs: DataFrame) -> DataFrame:
    return (
        docs if get_source_path(docs) else materialize(docs.select(*DOCUMENT_COLUMNS))
    )


def _with_row_location(docs: DataFrame) -> DataFrame:
    materialized_df = _ensure_materialized(docs)
    return materialized_df.select(
        *DOCUMENT_COLUMNS, row_location(materialized_df).alias("place")
    )


def _drop_rows_by_location(df: DataFrame, locations_df: DataFrame) -> DataFrame:
    return (
        with_flags(df, build_flag_bitmaps(locations_df, dropped=lit(True)))
        .where(~col("dropped"))
        .select(*DOCUMENT_COLUMNS)
    )
