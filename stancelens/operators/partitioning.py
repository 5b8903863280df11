"""Parallelism guards for CPU-heavy row-wise work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over more partitions only when there are too few.

    Text normalisation costs far more per row than reading, so a few large
    input files must not pin it to a few tasks. On a cluster reading many
    files the scan already has more partitions than task slots and this is
    a no-op, so no shuffle is added there. Spark sorts rows before a
    round-robin repartition, so a retried task sees the same rows.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def right_size(df: DataFrame, rows_per_partition: int = 50_000) -> DataFrame:
    """Coalesce a small table to about ``rows_per_partition`` rows per task.

    Iterative fits run one job per iteration over their input; a
    hand-labelled training table split into many tiny partitions spends
    most of each job on task start-up. Large tables keep their partitions.
    The caller should cache ``df`` first, as this counts it.
    """
    wanted = max(1, -(-df.count() // rows_per_partition))
    return df.coalesce(wanted) if df.rdd.getNumPartitions() > wanted else df
