"""Streaming jobs. Each runs until the available input is consumed
(``availableNow``) or, with ``continuous=True``, keeps running; state and
progress live in the checkpoint folder, so a stopped job restarts where it
left off without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stancelens import schemas
from stancelens.functions import columns as C
from stancelens.operators import prepare
from stancelens.plans.pipeline import score_comments
from stancelens.streaming.sinks import Snapshots


def _finish(query: StreamingQuery, continuous: bool) -> StreamingQuery:
    if not continuous:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _trigger(writer, continuous: bool, interval: str):
    return writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)


def append_to_table(stream: DataFrame, table: str, checkpoint: str, continuous: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, continuous, interval).start(table), continuous)


def ingest_comments(comments: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Kept comments (filters and id clean-up of the batch ingest) appended
    to the kept-comments table. Nothing is dropped for lateness."""
    return append_to_table(prepare.keep_comments(comments), table, checkpoint, **kw)


def score_stream(
    comments: DataFrame,
    vocabulary: CountVectorizerModel,
    models: dict[str, LogisticRegressionModel],
    table: str,
    checkpoint: str,
    **kw,
) -> StreamingQuery:
    """Kept comments scored with saved models, appended to the scored table."""
    scored = score_comments(prepare.keep_comments(comments), vocabulary, models)
    return append_to_table(scored, table, checkpoint, **kw)


def _snapshot_each_batch(snapshots: Snapshots):
    def write(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(batch_id, batch)

    return write


def running_aggregate(
    aggregated: DataFrame, root: str, checkpoint: str, continuous: bool = False, interval: str = "1 minute"
) -> StreamingQuery:
    """Keep the complete result of a streaming aggregation as snapshots.

    Without a watermark every group stays open, so rows arriving late still
    update their own group. Use it for aggregates whose number of groups is
    bounded by the calendar or the key space (days, threads).
    """
    snaps = Snapshots(aggregated.sparkSession, root)
    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_each_batch(snaps))
    )
    return _finish(_trigger(writer, continuous, interval).start(), continuous)


def thread_counts(comments: DataFrame) -> DataFrame:
    """Running ``link_id, n_rows, last_created_utc`` over a comment stream."""
    return comments.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("created_utc").alias("last_created_utc")
    )


def daily_sums(scored: DataFrame, target: str = "dem") -> DataFrame:
    """Running per-day sums behind the daily shares of one target."""
    p, n = schemas.tags_of(target)
    return scored.groupBy(C.utc_day(F.col("created_utc")).alias("date")).agg(
        F.sum(p.pred_column).alias("sum_p"), F.sum(n.pred_column).alias("sum_n"), F.count(F.lit(1)).alias("n")
    )


def daily_shares(sums: DataFrame) -> DataFrame:
    """``date, sentiment_p, sentiment_n`` from a snapshot of :func:`daily_sums`."""
    return sums.select(
        "date", (F.col("sum_p") / F.col("n")).alias("sentiment_p"), (F.col("sum_n") / F.col("n")).alias("sentiment_n")
    ).orderBy("date")


def merge_revisions_stream(
    revisions: DataFrame,
    base: DataFrame,
    root: str,
    checkpoint: str,
    continuous: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Upsert each micro-batch of revisions into the stored comments table.

    Batch ``e`` merges into the newest table version older than ``e`` (the
    starting table when there is none) and writes version ``e``, so a batch
    re-run after a restart reproduces the same version. Revisions for
    unknown comments go to a quarantine snapshot of the same batch.
    """
    spark = revisions.sparkSession
    tables = Snapshots(spark, root + "/table")
    quarantine = Snapshots(spark, root + "/quarantine")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        prev = tables.latest_before(batch_id)
        current = base.withColumns({"body_at": F.col("retrieved_on"), "author_at": F.col("retrieved_on")}) if prev is None else tables.read(prev)
        merged, bad = prepare.merge_revisions(current, batch)
        quarantine.write(batch_id, bad)
        tables.write(batch_id, merged)

    writer = revisions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _finish(_trigger(writer, continuous, interval).start(), continuous)
