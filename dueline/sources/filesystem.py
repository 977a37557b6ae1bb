"""Path utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# Spark writes this file to an output folder after all data files have been written.
COMMIT_MARKER = "_SUCCESS"


def _resolve_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` completed successfully."""
    return exists(spark, f"{path}/{COMMIT_MARKER}")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_fs_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)]


def byte_count(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under ``path``."""
    filesystem, hadoop_path = _resolve_fs_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that the caller wrote earlier in this run."""
    filesystem, hadoop_path = _resolve_fs_and_path(spark, path)
    filesystem.delete(hadoop_path, True)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, resolved against Spark's default file system."""
    filesystem, hadoop_path = _resolve_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()
