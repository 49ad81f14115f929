"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_pattern = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_pattern) or []
    return sorted(match.getPath().toString() for match in matches)


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files and directories that match a glob pattern."""
    fs, hadoop_pattern = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_pattern) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to the target path. Fails if the target is a directory."""
    source_fs, source_path = resolve_hadoop_path(spark, source)
    target_fs, target_path = resolve_hadoop_path(spark, target)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path), target_fs.create(target_path), target_fs.getConf()
    )


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the same format as ``find``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
