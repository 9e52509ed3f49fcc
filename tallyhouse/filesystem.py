"""File operations built on the Hadoop FileSystem API, so they accept any URI that Spark does."""

import logging
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyhouse.reporting import report


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str):
    fs, hadoop_path = _locate(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    return len(_glob_statuses(spark, pattern)) > 0


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path if it exists; otherwise log the missing input and raise FileNotFoundError."""
    if not exists(spark, path):
        report("input_missing", logging.ERROR, path=path)
        raise FileNotFoundError(f"input not found: {path}")
    return path


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories matching a glob pattern."""
    return [status.getPath().getName() for status in _glob_statuses(spark, pattern)]


def list_parent_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the parent directory name of each glob match."""
    return [
        status.getPath().getParent().getName()
        for status in _glob_statuses(spark, pattern)
    ]


def get_last_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching name in sort order, or None, without fetching the other names."""
    statuses = _glob_statuses(spark, pattern)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target path must not already exist."""
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        error_class = FileExistsError if fs.exists(target_path) else OSError
        raise error_class(f"could not move {source} to {target}")


def remove_owned_directory(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory that this run named and created. Never pass a user-supplied path."""
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a metadata file as text."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a metadata file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)
