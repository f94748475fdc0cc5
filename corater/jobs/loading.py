"""Jobs that load a raw text file into a typed table and a quarantine table of rejected lines.

Each job writes ``<output_dir>/table`` and ``<output_dir>/quarantine`` and commits them together.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corater.operators import raw_lines
from corater.operators.profiles import ProfileSchema
from corater.sources import commits, filesystem
from corater.sources.sinks import publish_output
from corater.sources.text_files import read_header, read_lines


def load_ratings(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Load a ratings CSV. Returns every line's ``status`` and, where it is ``'ok'``, its typed fields."""
    classified_df = read_lines(
        spark,
        path,
        partial(raw_lines.classify_rating_lines, header=read_header(spark, path)),
    )
    _write_load_output(
        raw_lines.accepted(classified_df), classified_df, path, output_dir
    )
    return classified_df.drop("rejected_line")


def load_requests(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Load a CSV of pairs to score. Returns the table, with the input order recorded in ``request_no``."""
    classified_df = read_lines(
        spark,
        path,
        partial(raw_lines.classify_request_lines, header=read_header(spark, path)),
    )
    _write_load_output(
        raw_lines.number_requests(raw_lines.accepted(classified_df)),
        classified_df,
        path,
        output_dir,
    )
    return read_load_output(spark, output_dir)


def load_profiles(
    spark: SparkSession, path: str, output_dir: str, profile: ProfileSchema
) -> DataFrame:
    """Load users or businesses from JSON Lines. Returns the table, deduplicated to the last valid line per id."""
    classified_df = read_lines(spark, path, profile.classify)
    _write_load_output(
        profile.latest(classified_df).drop("n_versions"),
        classified_df,
        path,
        output_dir,
    )
    return read_load_output(spark, output_dir)


def read_load_output(
    spark: SparkSession, output_dir: str, part: str = "table"
) -> DataFrame:
    """Read the ``table`` or ``quarantine`` (``file, line_no, reason, line``) output of a load job."""
    return spark.read.parquet(
        filesystem.join(commits.recover_pending_commit(spark, output_dir), part)
    )


def _write_load_output(
    valid_df: DataFrame, classified_df: DataFrame, source_path: str, output_dir: str
) -> None:
    quarantine_df = raw_lines.get_rejected_lines(classified_df).select(
        lit(source_path).alias("file"), "*"
    )

    def write_tables(target_dir: str) -> None:
        valid_df.write.parquet(filesystem.join(target_dir, "table"))
        quarantine_df.write.parquet(filesystem.join(target_dir, "quarantine"))

    publish_output(valid_df.sparkSession, output_dir, write_tables)
