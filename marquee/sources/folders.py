"""File system helpers that use the Hadoop FileSystem API to support any path Spark can read."""

import re
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the `column=value` partitions directly under `path` without opening any data files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as one `{path,path}` string: thousands of per-entry Py4J calls take seconds.
    child_paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        child_paths
    )
    return sorted(re.findall(f"/{column}=([^/,}}]+)[,}}]", listing))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, creating the target's parent if needed."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file if it does not exist, creating parent directories as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
