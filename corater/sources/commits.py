"""Crash-safe commit protocol: a failure at any point leaves either the old or the new output intact.

Replacing an output takes two renames, so the new output is first renamed to ``<path>.committed``. This commit record
marks it as complete and ready to publish. The writer then finishes the commit or, if it crashed, the next job to
access the path does. Nothing is deleted; the old output is archived under ``<path>.superseded``.
"""

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from corater.sources import filesystem


def generate_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, staged_path: str, path: str) -> None:
    """Publish the fully written file or directory at ``staged_path`` to ``path``."""
    filesystem.move(
        spark, staged_path, _get_commit_record_path(recover_pending_commit(spark, path))
    )
    recover_pending_commit(spark, path)


def recover_pending_commit(spark: SparkSession, path: str) -> str:
    """Complete any pending commit to ``path`` and return ``path`` unchanged."""
    record_path = _get_commit_record_path(path)
    if not filesystem.exists(spark, record_path):
        return path
    backup_path = filesystem.join(f"{path.rstrip('/')}.superseded", generate_run_id())
    try:
        if filesystem.exists(spark, path):
            filesystem.move(spark, path, backup_path)
        filesystem.move(spark, record_path, path)
    except (OSError, Py4JJavaError):
        # If the commit record is gone, a concurrent process has already completed the commit.
        if filesystem.exists(spark, record_path):
            raise
    finally:
        if not filesystem.exists(spark, path) and filesystem.exists(spark, backup_path):
            filesystem.move(spark, backup_path, path)
    return path


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether an output has been committed to ``path``, completing any pending commit first."""
    return filesystem.exists(spark, recover_pending_commit(spark, path))


def _get_commit_record_path(path: str) -> str:
    return f"{path.rstrip('/')}.committed"
