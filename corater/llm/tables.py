"""Schemas and readers for the Parquet tables in a corpus directory."""

from itertools import chain
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from corater.sources import filesystem

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "language_trigrams": "lang string, fold bigint, bucket bigint, n bigint",
    "url_labels": "url string, blocked boolean",
}

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory of files."""
    return filesystem.join(data_dir, f"{name}.parquet")


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional table exists in ``data_dir``."""
    return filesystem.exists(spark, get_table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns in the files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        filesystem.qualify_path(spark, get_table_path(data_dir, name))
    )


def get_source_path(df: DataFrame) -> str | None:
    """Return the source path if ``df`` is a full, untransformed scan of a Parquet file or flat directory, else None."""
    spark, files = df.sparkSession, df.inputFiles()

    def is_source_path(path: str) -> bool:
        return filesystem.exists(spark, path) and df.sameSemantics(
            spark.read.schema(df.schema).parquet(path)
        )

    if not files:
        return None
    parent_dir = files[0].rpartition("/")[0]
    n_visible = sum(
        not name.startswith(("_", "."))
        for name in filesystem.list_names(spark, unquote(parent_dir))
    )
    uris = [
        uri
        for uri, n_files in ((parent_dir, n_visible), (files[0], 1))
        if n_files == len(files)
    ]
    # Two scans compare equal only if their path strings match, so try each form of the path.
    path_variants = (
        (
            unquote(uri),
            filesystem.qualify_path(spark, unquote(uri)),
            unquote(urlsplit(uri).path),
        )
        for uri in uris
    )
    return next(filter(is_source_path, chain.from_iterable(path_variants)), None)
