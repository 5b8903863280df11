"""Input readers with declared schemas.

Comments and submissions arrive as JSON lines, annotations as CSV with a
header; stage tables and the bundled example tables are Parquet. The format
follows the file extension unless given. Reading with a declared schema
skips schema inference, prunes unused columns at the scan and ignores extra
fields in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stancelens import schemas


def _format_of(path: str) -> str:
    p = path.rstrip("/").lower()
    for ext, fmt in ((".parquet", "parquet"), (".csv", "csv"), (".json", "json"), (".jsonl", "json")):
        if p.endswith(ext):
            return fmt
    return "parquet"


def read_input(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None, null_value: str | None = None
) -> DataFrame:
    """Read one input with a declared schema; CSV files carry a header row.

    For CSV, ``null_value`` names the text that stands for a missing value;
    by default an empty field is missing, which also reads a quoted empty
    string as missing.
    """
    fmt = fmt or _format_of(path)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
        if null_value is not None:
            reader = reader.option("nullValue", null_value)
    return reader.format(fmt).load(path)


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_crawled_comments(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Every crawled comment version with its crawl bookkeeping."""
    return read_input(spark, path, schemas.CRAWLED_COMMENT_SCHEMA, fmt)


def read_raw_comments(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Only the eight comment columns the stance pipeline uses."""
    return read_input(spark, path, schemas.RAW_COMMENT_SCHEMA, fmt)


def read_submissions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_input(spark, path, schemas.SUBMISSION_SCHEMA, fmt)


def read_evolving_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Submission dumps (JSON lines) whose fields changed over time, with every field.

    All files under ``path`` are read twice: once to find the fields, once for
    the rows. Known fields keep their declared types and come first; the others
    follow with the types found, by name. A field that an object lacks is null.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    known = schemas.SUBMISSION_SCHEMA
    found = reader.json(path).schema
    others = [field for field in found if field.name not in known.names]
    return reader.schema(T.StructType([*known, *others])).json(path)


def read_annotations(spark: SparkSession, path: str, fmt: str | None = None, null_value: str | None = None) -> DataFrame:
    """Hand-made annotations, every column as text exactly as written."""
    return read_input(spark, path, schemas.ANNOTATION_SCHEMA, fmt, null_value)


def read_revisions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_input(spark, path, schemas.REVISION_SCHEMA, fmt)


def read_regions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_input(spark, path, schemas.REGION_SCHEMA, fmt)


class Tables:
    """The named input tables of one folder (``comments.parquet`` and so on)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def comments(self) -> DataFrame:
        return read_crawled_comments(self.spark, self.path("comments"))

    def raw_comments(self) -> DataFrame:
        return read_raw_comments(self.spark, self.path("comments"))

    def submissions(self) -> DataFrame:
        return read_submissions(self.spark, self.path("submissions"))

    def annotations(self) -> DataFrame:
        return read_annotations(self.spark, self.path("annotations"))

    def revisions(self) -> DataFrame:
        return read_revisions(self.spark, self.path("comment_revisions"))

    def regions(self) -> DataFrame:
        return read_regions(self.spark, self.path("us_states"))
