"""Hadoop FileSystem helpers that work with local paths, HDFS and object stores."""

from contextlib import AbstractContextManager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from cartlake.session import overridden

_MIN_LISTING_TASKS = 8


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the file size in bytes for a percent-encoded URI, as from `DataFrame.inputFiles`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return filesystem.getFileStatus(hadoop_path).getLen()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, such as a completion marker, if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition discovery tasks at the core count or `_MIN_LISTING_TASKS` if higher.

    By default Spark launches a task per directory, which costs far more than the listing itself.
    """
    parallelism = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    return overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
