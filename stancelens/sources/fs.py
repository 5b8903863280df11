"""Small file-system queries through Hadoop's FileSystem API.

They work for every scheme the cluster can read (local, HDFS, object
stores), which Python's ``os`` module cannot.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted; empty when nothing matches."""
    fs, p = _fs(spark, pattern)
    statuses = fs.globStatus(p)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses)


def parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]
