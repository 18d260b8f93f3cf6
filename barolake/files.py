"""Hadoop FileSystem helpers for HDFS, object stores and local disks."""

from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and host, so it resolves the same everywhere."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it is missing or a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, path: str) -> set[PurePosixPath]:
    """Recursively list the files Spark would read, relative to ``path``, without opening them."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    root = fs.makeQualified(hadoop_path).toUri().getPath()
    file_uris = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).inputFiles()
    return {
        PurePosixPath(unquote(urlsplit(uri).path)).relative_to(root)
        for uri in file_uris
    }


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")
