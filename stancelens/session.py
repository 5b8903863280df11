"""Where jobs keep their working files.

Jobs that store stages, models or streaming checkpoints need a folder every
executor can reach. On a cluster that is the shared folder named by the
session's ``spark.checkpoint.dir`` setting; the library never picks a
machine-local folder there. Only a ``local[...]`` session without the setting
gets a temporary folder (one per Spark context), which also becomes the
context's checkpoint folder if it has none.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Temporary roots made for local sessions without the setting, per context.
_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (see the module docstring)."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
            )
        key = id(spark.sparkContext._jsc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="stancelens-")
        root = _LOCAL_ROOTS[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def run_id() -> str:
    """A sortable, unique name for one run's folders."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def workspace(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return "/".join([checkpoint_root(spark), "stancelens", *parts, run_id()])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable (reliable, on the shared folder)."""
    checkpoint_root(spark)
