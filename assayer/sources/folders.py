"""Folder operations and listings for any file system that Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, folder: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a folder. PySpark has no native listing API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, folder: str) -> bool:
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (file_system, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Cannot move {source} to {target}")


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly inside a folder in code point order. A missing folder gives an empty list.

    Names that start with a dot or an underscore are skipped as metadata, as in Spark's readers.
    """
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def has_partition_folders(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains Hive-style ``column=value`` entries."""
    file_system, pattern = _get_fs_and_path(spark, f"{escape_glob(folder)}/*=*")
    return len(file_system.globStatus(pattern)) > 0


def qualify_folder_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path as it appears in Spark's file paths, with a scheme and no trailing slash."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.makeQualified(path).toString().rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
