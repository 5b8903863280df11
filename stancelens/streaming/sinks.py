"""Exactly-once outputs for micro-batch jobs.

Appends go to Spark's file sink, whose commit log makes each micro-batch
visible exactly once, even when a batch is re-run after a restart.

Tables that are replaced as a whole each batch (running aggregates, upserted
tables) are :class:`Snapshots`: batch ``e`` writes version ``e`` into a
fresh attempt folder, and readers take the newest committed attempt of the
newest version. Re-running a batch writes the same version again, so the
result does not change, and nothing is overwritten in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stancelens.sources.stages import StageStore


class Snapshots:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = StageStore(spark, root)

    @staticmethod
    def _name(version: int) -> str:
        return f"v{version:015d}"

    def write(self, version: int, df: DataFrame) -> None:
        path = self.store.new_attempt(self._name(version))
        df.write.mode("errorifexists").parquet(path)

    def versions(self) -> list[int]:
        from stancelens.sources import fs

        hits = fs.glob(self.spark, f"{self.store.root}/v*/attempt-*/_SUCCESS")
        return sorted({int(h.rstrip("/").split("/")[-3][1:]) for h in hits})

    def latest_before(self, version: int) -> int | None:
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def read(self, version: int) -> DataFrame:
        return self.store.load(self._name(version))

    def latest(self) -> DataFrame | None:
        vs = self.versions()
        return self.read(vs[-1]) if vs else None
