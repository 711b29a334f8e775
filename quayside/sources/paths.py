"""Metadata operations on the Hadoop FileSystem that Spark uses for a given path."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def sees_all_names(spark: SparkSession, folder: str) -> bool:
    """Return whether the JVM can list non-ASCII file names. Outside a UTF-8 locale, it silently skips local ones."""
    is_local = qualify_path(spark, folder).startswith("file:")
    return (
        not is_local
        or spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") == "UTF-8"
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def has_children(spark: SparkSession, folder: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, folder)
    return (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


class ReservedPaths:
    """Tracks paths for safe cleanup. Only paths that didn't exist when this instance reserved them can be deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._reserved: set[str] = set()

    def reserve(self, path: str) -> None:
        if not exists(self._spark, path):
            self._reserved.add(path)

    def release(self, path: str) -> None:
        if path in self._reserved:
            file_system, hadoop_path = _resolve_path(self._spark, path)
            file_system.delete(hadoop_path, True)
            self._reserved.remove(path)


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so Spark readers treat them literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
