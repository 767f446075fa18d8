"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any file system that the session can access.
"""

from __future__ import annotations

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, fetched from the JVM as one string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    if not matches:
        return []
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(matches)
    return sorted(paths.mkString("\0").split("\0"))


def get_file_version(spark: SparkSession, uri: str) -> tuple[str, int, int]:
    """Return the URI, size and modification time of a file listed by `inputFiles`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    status = file_system.getFileStatus(hadoop_path)
    return uri, status.getLen(), status.getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host, for use outside the JVM."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_hadoop_settings(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session's Hadoop settings under `prefix`, with the prefix stripped from keys."""
    return dict(
        spark._jsparkSession.sessionState().newHadoopConf().getPropsWithPrefix(prefix)
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file and its parent directories. The file must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())
