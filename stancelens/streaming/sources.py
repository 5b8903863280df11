"""Streaming file sources with declared schemas.

A stream reads every file of a folder whose name matches ``name_glob``, in
arrival order, optionally a few files per micro-batch. Where that is the name of
a table stored as a folder, it reads all the table's part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stancelens import schemas
from stancelens.sources import fs


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    name_glob: str = "*",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    table = f"{folder.rstrip('/')}/{name_glob}"
    if "*" not in name_glob and fs.is_folder(spark, table):
        folder = table
    else:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def comment_stream(spark: SparkSession, folder: str, name_glob: str = "comments*.parquet", **kw) -> DataFrame:
    return file_stream(spark, folder, schemas.CRAWLED_COMMENT_SCHEMA, name_glob, **kw)


def revision_stream(spark: SparkSession, folder: str, name_glob: str = "comment_revisions*.parquet", **kw) -> DataFrame:
    return file_stream(spark, folder, schemas.REVISION_SCHEMA, name_glob, **kw)
