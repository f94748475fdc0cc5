"""Jobs that archive ratings with their derived tables and erase users from the archive."""

from pyspark.sql import SparkSession

from corater.operators.erasure import RatingArchive
from corater.sources import filesystem
from corater.sources.dataset import read_table
from corater.sources.text_files import read_headed_csv


def archive_ratings(spark: SparkSession, data_dir: str, archive: str) -> None:
    """Archive the ``ratings`` table in ``data_dir`` along with its means, similar pairs and correlations."""
    RatingArchive(spark, archive).create(read_table(spark, data_dir, "ratings"))


def erase_listed_users(spark: SparkSession, archive: str, list_path: str) -> None:
    """Erase the users listed in the first column of a CSV with a header row; see :meth:`RatingArchive.erase`."""
    filesystem.require_files(spark, archive, list_path)
    RatingArchive(spark, archive).erase(
        read_headed_csv(spark, list_path, "user_id string", keep_order=False)
    )
