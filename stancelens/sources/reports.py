"""CSV report sink.

Each report is written as a Spark CSV folder with a header row and no index
column, so it can be read back by Spark, pandas or R alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Quotes are doubled, outer spaces kept, and NULL differs from an empty text.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a report as CSV with a header.

    ``single_file`` gathers the rows into one file for reports of bounded
    size (one row per state or day); it shuffles into one partition rather
    than coalescing, so the work that builds the report stays parallel.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report written by :func:`write_csv_report`."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(path)


def write_csv_reports(df: DataFrame, path: str, by: list[str]) -> str:
    """Write one CSV folder (with a header) per value of the ``by`` columns."""
    df.write.mode("errorifexists").partitionBy(*by).options(**CSV_OPTIONS).csv(path)
    return path
