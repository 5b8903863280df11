"""A stored table in hash buckets, of which single ones can be replaced.

Every change writes the new buckets into a folder of its own and then a list of
where each bucket now lies. The change counts once that list is committed, so a
run stopped half-way leaves the table as it was, and buckets that a change
doesn't touch are never written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.session import run_id
from stancelens.sources import fs

BUCKET = "_bucket"


class BucketedTable:
    """Rows dealt into ``buckets`` by a hash of ``key``, under one root folder."""

    def __init__(self, spark: SparkSession, root: str, key: str = "id", buckets: int = 64):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets

    def bucket_of(self, key: Column | str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def places(self) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        lists = fs.glob(self.spark, f"{self.root}/places-*/_SUCCESS")
        return {} if not lists else {r.bucket: r.folder for r in self.spark.read.parquet(fs.parent(lists[-1])).collect()}

    def exists(self) -> bool:
        return bool(fs.glob(self.spark, f"{self.root}/places-*/_SUCCESS"))

    def read(self, only: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        places = self.places()
        folders = [f for b, f in places.items() if only is None or b in only]
        first = fs.parent(fs.glob(self.spark, f"{self.root}/schema-*/_SUCCESS")[-1])
        return self.spark.read.schema(self.spark.read.parquet(first).schema).parquet(*(folders or [first]))

    def dealt(self, rows: DataFrame) -> DataFrame:
        """The rows with their bucket, those of one bucket in one partition."""
        return rows.withColumn(BUCKET, self.bucket_of(self.key)).repartition(BUCKET)

    def upsert(self, rows: DataFrame, only: list[int]) -> None:
        """Put each row in the place of the stored one with its key, or add it.

        ``only`` names the buckets of the rows. Keys are unique in the rows and
        in the table.
        """
        stored = self.read(only)
        both = self.dealt(stored.withColumn("_new", F.lit(False)).unionByName(rows.withColumn("_new", F.lit(True))))
        first = F.row_number().over(Window.partitionBy(BUCKET, self.key).orderBy(F.col("_new").desc()))
        self.replace(both.withColumn("_rank", first).where(F.col("_rank") == 1).drop("_rank", "_new"), only)

    def replace(self, rows: DataFrame, only: list[int] | None = None) -> None:
        """Put ``rows`` in the place of all buckets, or of those in ``only``.

        All rows must belong to the buckets replaced; one without rows is empty
        from then on. Rows that come from :meth:`dealt` aren't shuffled again.
        """
        run = run_id()
        if not self.exists():
            rows.drop(BUCKET).limit(0).write.parquet(f"{self.root}/schema-{run}")
        places = {} if only is None else {b: f for b, f in self.places().items() if b not in only}
        data = f"{self.root}/data-{run}"
        (rows if BUCKET in rows.columns else self.dealt(rows)).write.partitionBy(BUCKET).option("compression", "zstd").parquet(data)
        places |= {int(f.rpartition("=")[2]): f for f in fs.glob(self.spark, f"{data}/{BUCKET}=*")}
        self.spark.createDataFrame(list(places.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{self.root}/places-{run}")
