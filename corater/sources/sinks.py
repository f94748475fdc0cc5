"""Writers that publish their output atomically."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corater.sources import commits, filesystem

# Columns of the two CSV outputs. The header has a space after each comma; data rows do not.
SIMILAR_PAIR_COLUMNS = ("business_id_1", "business_id_2", "similarity")
PREDICTION_COLUMNS = ("user_id", "business_id", "prediction")


def publish_output(
    spark: SparkSession, path: str, write_fn: Callable[[str], str | None]
) -> None:
    """Call ``write_fn`` with a staging directory next to ``path``, then commit the result by renaming it.

    ``write_fn`` may return the path of one staged file to publish only that file. Any previous output is archived
    under ``<path>.superseded``, where it can be restored or cleaned up. See :mod:`corater.sources.commits`.
    """
    validate_output_path(spark, path)
    staging_dir = f"{path.rstrip('/')}.writing-{commits.generate_run_id()}"
    fs, hadoop_path = filesystem.locate(spark, staging_dir)
    try:
        staged_path = write_fn(staging_dir) or staging_dir
        filesystem.write_success_marker(spark, staging_dir)
        commits.commit(spark, staged_path, path)
    finally:
        fs.delete(hadoop_path, True)


def validate_output_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` is a non-empty directory without a ``_SUCCESS`` marker."""
    is_complete = filesystem.has_success_marker(
        spark, commits.recover_pending_commit(spark, path)
    )
    if (
        not is_complete
        and filesystem.is_directory(spark, path)
        and filesystem.list_names(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds files that are not the output of an earlier run"
        )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Publish ``df`` as a Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    publish_output(
        spark,
        path,
        lambda staging_dir: df.write.parquet(staging_dir, partitionBy=partition_by),
    )
    return spark.read.schema(df.schema).parquet(path)


def write_similar_pairs(
    pairs_df: DataFrame, path: str, single_file: bool = False
) -> None:
    """Publish similar pairs as CSV, sorted by both business IDs."""
    _write_sorted_csv(
        pairs_df, SIMILAR_PAIR_COLUMNS, SIMILAR_PAIR_COLUMNS[:2], path, single_file
    )


def write_predictions(
    predictions_df: DataFrame, path: str, single_file: bool = False
) -> None:
    """Publish predictions as CSV, sorted by request ``line_no``."""
    _write_sorted_csv(
        predictions_df, PREDICTION_COLUMNS, ["line_no"], path, single_file
    )


def _write_sorted_csv(
    df: DataFrame,
    columns: Sequence[str],
    sort_columns: Sequence[str],
    path: str,
    single_file: bool,
) -> None:
    """Write sorted CSV with headers, as part files ordered by name or, optionally, one file for a small result."""
    spark = df.sparkSession
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*sort_columns)
        if single_file
        else df.orderBy(*sort_columns)
    )
    output_df = sorted_df.select(
        columns[0], *(col(name).alias(f" {name}") for name in columns[1:])
    )

    def write_csv(staging_dir: str) -> str | None:
        output_df.write.csv(
            staging_dir,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        if not single_file:
            return None
        (part_file,) = (
            name
            for name in filesystem.list_names(spark, staging_dir)
            if name.startswith("part-")
        )
        return filesystem.join(staging_dir, part_file)

    publish_output(spark, path, write_csv)
