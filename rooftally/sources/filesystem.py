"""Helpers for file metadata and small marker files on any Hadoop-compatible file system."""

import re
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_PATH_DELIMITER = "/\0/"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, path: str, glob: str = "*") -> list[str]:
    """List the names in a directory that match a glob, using a single listing call.

    A file path returns its own name, and a missing path returns an empty list.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    hadoop = spark._jvm.org.apache.hadoop.fs
    paths = hadoop.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path, hadoop.GlobFilter(glob))
    )
    joined = spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray(paths).mkString(
        _PATH_DELIMITER
    )
    return [
        entry.rpartition("/")[2] for entry in joined.split(_PATH_DELIMITER) if entry
    ]


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from a file, or from the first non-empty data file at any depth of a directory.

    Return empty bytes if there is no non-empty data file.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    iterator_stack = (
        [fs.listStatusIterator(hadoop_path)] if fs.exists(hadoop_path) else []
    )
    while iterator_stack:
        if not iterator_stack[-1].hasNext():
            iterator_stack.pop()
        elif (
            (entry := iterator_stack[-1].next())
            .getPath()
            .getName()
            .startswith(("_", "."))
        ):
            continue
        elif entry.isDirectory():
            iterator_stack.append(fs.listStatusIterator(entry.getPath()))
        elif entry.getLen():
            with closing(fs.open(entry.getPath())) as stream:
                return bytes(stream.readNBytes(num_bytes))
    return b""


def uri_to_literal_path(uri: str) -> str:
    """Decode a ``_metadata.file_path`` URI and escape glob characters so that a reader matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names to Python, as ``inputFiles`` would."""
    return len(df._jdf.inputFiles())


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint (path, size, modification time) that changes when the file or directory is rewritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    size_bytes = fs.getContentSummary(hadoop_path).getLength()
    return f"{path} {size_bytes} {fs.getFileStatus(hadoop_path).getModificationTime()}"


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
