"""Path utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` JVM objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that equivalent paths compare equal."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_metadata(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of a file, or of each entry in a directory."""
    fs, hadoop_path = locate(spark, path)
    return sorted(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in fs.listStatus(hadoop_path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker in a directory if it does not already exist."""
    fs, marker_path = locate(spark, join(folder, SUCCESS_MARKER))
    fs.createNewFile(marker_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains a ``_SUCCESS`` marker."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, source_path = locate(spark, source)
    _, target_path = locate(spark, target)
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def require_files(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing all missing paths, so a job fails before doing any work."""
    missing_paths = [path for path in paths if not exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"Missing input: {', '.join(missing_paths)}")
