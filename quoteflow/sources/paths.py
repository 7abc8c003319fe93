"""Path checks on whatever file system a path names (local, HDFS, object store)."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hpath))


def remove_path(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` recursively; callers pass only paths they created."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hpath, True))


def partition_values(spark: SparkSession, path: str, keys: Sequence[str]) -> list[tuple]:
    """Values of the partition columns ``keys`` as text, read from folder names alone."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(path, "/".join(f"{k}=*" for k in keys))
    found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern) or []
    out = []
    for status in found:
        folders = status.getPath().toString().rstrip("/").split("/")[-len(keys):]
        values = [unquote(folder.split("=", 1)[1]) for folder in folders]
        out.append(tuple(None if v == NULL_PARTITION else v for v in values))
    return out


def has_partition(spark: SparkSession, path: str, keys: Sequence[str]) -> bool:
    """True when ``path`` holds a folder for all of ``keys``; the search ends at the first one."""
    sc = spark.sparkContext
    pattern = sc._jvm.org.apache.hadoop.fs.Path(path, f"{keys[0]}=*")
    found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return any(len(keys) == 1 or has_partition(spark, status.getPath().toString(), keys[1:]) for status in found)
