"""Helpers that several training-data operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.session import workspace


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unseen(spark: SparkSession, value: str) -> Column:
    """A secret setting as a column, read from a table of one row.

    A plan shows the values of its expressions, but not those of its tables.
    """
    return spark.createDataFrame(pa.table({"value": [value]})).scalar()


def fold(column: str, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of its id as text, modulo ``folds``.

    A null id counts as the empty text.
    """
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % folds


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the shared checkpoint folder.

    Later reads start from the files there, so lost executors cost a reread and
    not a recomputation. Plans made from the table start anew and know its size.
    """
    spark = df.sparkSession
    folder = workspace(spark, "tables")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def bounded_sample(df: DataFrame, strata: list[str], rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of each stratum, or all of a smaller one.

    Rows are chosen by a hash of ``key``, so the choice doesn't depend on how
    the table is laid out. Only for fitting models with a documented bound.
    """
    sizes = df.groupBy(*strata).count().collect()  # one row for each stratum
    chance = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    keep = F.lit(False)
    for row in (r for r in sizes if r["count"]):  # without strata, an empty table has a count of 0
        same = F.lit(True)
        for name in strata:
            same = same & F.col(name).eqNullSafe(F.lit(row[name]))
        keep = keep | (same & (chance < rows / row["count"]))
    return df.where(keep)


BITMAP_BITS = 26


def bitmap(df: DataFrame, column: str) -> np.ndarray:
    """A fixed-size bitmap (8 MB) of the hashes in a column.

    It is a prefilter for data too large to join: a hash that is in the column
    always finds its bit set. What passes still needs the exact join.
    """
    slot = F.shiftrightunsigned(F.col(column), 64 - BITMAP_BITS)
    words = (
        df.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toPandas()
    )
    out = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True where a hash may be in the column that ``bitmap`` saw."""
    slot = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
