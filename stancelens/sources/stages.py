"""Restartable stage storage.

Each stage (a table or a fitted model) lives under ``<root>/<name>/`` as one
or more attempt folders named by a sortable run id. An attempt counts as
saved only once Spark has committed it (its ``_SUCCESS`` marker exists), so
a run stopped half-way through a write leaves an attempt that is ignored,
never a half-read table. Forcing a recompute writes a newer attempt; nothing
is ever deleted or overwritten in place, which keeps reruns safe on any file
system. A saved attempt that cannot be read raises instead of being
replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from stancelens.session import run_id
from stancelens.sources import fs

M = TypeVar("M")


class StageMissingError(RuntimeError):
    """A stage was required (load-only mode) but has never been saved."""


class StageUnreadableError(RuntimeError):
    """A saved stage exists but cannot be read."""


class StageStore:
    """Tables and models saved under one root folder, keyed by stage name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- locating -----------------------------------------------------------
    def stage_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def committed(self, name: str, marker: str = "_SUCCESS") -> str | None:
        """The newest committed attempt of a stage, or None if never saved."""
        hits = fs.glob(self.spark, f"{self.stage_dir(name)}/attempt-*/{marker}")
        if not hits:
            return None
        return fs.parent(hits[-1]) if "/" not in marker else _strip(hits[-1], marker)

    def new_attempt(self, name: str) -> str:
        return f"{self.stage_dir(name)}/attempt-{run_id()}"

    def has(self, name: str) -> bool:
        return self.committed(name) is not None

    # -- tables ---------------------------------------------------------------
    def load(self, name: str) -> DataFrame:
        path = self.committed(name)
        if path is None:
            raise StageMissingError(f"stage {name!r} has not been saved under {self.root}")
        try:
            df = self.spark.read.parquet(path)
            df.schema  # reads the footer now, so a broken stage fails here
        except Exception as exc:  # surfaced with the stage name, never swallowed
            raise StageUnreadableError(f"stage {name!r} at {path} cannot be read: {exc}") from exc
        return df

    def save(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new attempt and return a read of what was written."""
        path = self.new_attempt(name)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.load(name)

    def get_or_compute(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        *,
        force: bool = False,
        load_only: bool = False,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Load a saved stage, else compute it, save it and return the saved copy.

        ``force`` recomputes even when a saved copy exists; ``load_only``
        never computes and raises :class:`StageMissingError` instead.
        """
        if not force and self.has(name):
            return self.load(name)
        if load_only:
            raise StageMissingError(f"stage {name!r} has not been saved under {self.root}")
        return self.save(name, compute(), partition_by)

    # -- models ---------------------------------------------------------------
    def get_or_fit_model(
        self,
        name: str,
        fit: Callable[[], M],
        loader: Callable[[str], M],
        *,
        force: bool = False,
        load_only: bool = False,
    ) -> M:
        """Load a saved MLlib model, else fit it, save it and load it back."""
        path = None if force else self.committed(name, "data/_SUCCESS")
        if path is not None:
            try:
                return loader(path)
            except Exception as exc:
                raise StageUnreadableError(f"model {name!r} at {path} cannot be read: {exc}") from exc
        if load_only:
            raise StageMissingError(f"model {name!r} has not been saved under {self.root}")
        model = fit()
        path = self.new_attempt(name)
        model.save(path)
        return loader(path)


def _strip(path: str, marker: str) -> str:
    suffix = "/" + marker
    return path[: -len(suffix)] if path.endswith(suffix) else fs.parent(path)
