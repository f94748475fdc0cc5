"""Materialization of intermediate results in the cluster's shared directory.

A DataFrame that is used more than once is written as Parquet under ``spark.checkpoint.dir`` and read back.
Unlike a cache, it survives executor loss and gives the optimizer accurate size statistics: small tables are
broadcast and large ones are shuffled, without join hints that could become wrong as the data grows.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from corater.session import is_local
from corater.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)
_app_scratch_dirs: dict[str, str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="corater-")
    if not sc.getCheckpointDir():
        # MLlib checkpoints here to truncate lineage, but only sees the config if it was set before session startup.
        sc.setCheckpointDir(checkpoint_dir)
    return filesystem.join(checkpoint_dir, "corater")


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return filesystem.join(get_shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def resolve_output_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the output path for ``name``: under ``output_dir`` if given, otherwise a new shared path."""
    return (
        filesystem.join(output_dir, name)
        if output_dir
        else new_shared_path(spark, name)
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing :func:`scratch_scope`, or else the application, exits."""
    return filesystem.join(
        _current_scratch_scope.get() or _get_app_scratch_dir(spark), uuid.uuid4().hex
    )


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet to truncate lineage, and read them back in ``reader`` (default: their own session).

    The files are kept until the enclosing :func:`scratch_scope` exits or, outside a scope, until the application does.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store data materialized inside the block in a new scratch directory, and delete that directory on exit."""
    scratch_dir = new_shared_path(spark, "scratch")
    token = _current_scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _current_scratch_scope.reset(token)
        fs, hadoop_path = filesystem.locate(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _app_scratch_dirs:
        scratch_dir = new_shared_path(spark, "scratch")
        fs, hadoop_path = filesystem.locate(spark, scratch_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _app_scratch_dirs[app_id] = scratch_dir
    return _app_scratch_dirs[app_id]
