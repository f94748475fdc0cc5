"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corater.sources import commits, filesystem

RATING_SCHEMA = "user_id string, business_id string, stars double"
REQUEST_SCHEMA = "user_id string, business_id string"
TEXT_LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "ratings": f"line_no bigint, {RATING_SCHEMA}",
    "validation_ratings": RATING_SCHEMA,
    "rating_requests": f"line_no bigint, {REQUEST_SCHEMA}",
    "rating_feed": f"event_id bigint, {RATING_SCHEMA}, rated_at timestamp_ltz, received_at timestamp_ltz",
    "rating_lines": TEXT_LINES_SCHEMA,
    "request_lines": TEXT_LINES_SCHEMA,
    "user_lines": TEXT_LINES_SCHEMA,
    "business_lines": TEXT_LINES_SCHEMA,
}

BYTES_PER_BATCH = 16 * 1024**3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    path = commits.recover_pending_commit(
        spark, filesystem.join(data_dir, f"{table_name}.parquet")
    )
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, splitting any backlog into micro-batches of about ``bytes_per_batch``."""
    return stream_files(
        spark,
        filesystem.join(data_dir, f"{table_name}.parquet"),
        SCHEMAS[table_name],
        bytes_per_batch,
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a single Parquet file, or a directory that may receive new files, as a stream."""
    filesystem.require_files(spark, path)
    if not filesystem.is_directory(spark, path):
        # The file stream source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )
