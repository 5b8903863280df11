"""Activity, lateness and data-quality summaries over comments and threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.functions import columns as C

DELETED_AUTHOR = "[deleted]"
LATE_AFTER_SECONDS = 30 * 86400


def comment_day(comments: DataFrame) -> DataFrame:
    """``id, created_utc, day``: the UTC calendar day of each row."""
    return comments.select("id", "created_utc", C.utc_day(F.col("created_utc")).alias("day"))


def thread_activity(comments: DataFrame) -> DataFrame:
    """Per thread: comments, distinct non-deleted authors, first and last time."""
    author = F.when(F.col("author") != DELETED_AUTHOR, F.col("author"))
    return comments.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.countDistinct(author).alias("n_authors"),
        F.min("created_utc").alias("first_utc"),
        F.max("created_utc").alias("last_utc"),
    )


def late_arrivals(comments: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per posting day: rows, rows crawled more than the bound after posting,
    and the largest crawl delay -- the lateness a stream must allow for."""
    lateness = F.col("retrieved_on") - F.col("created_utc")
    return comments.groupBy(C.utc_day(F.col("created_utc")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(lateness > late_after_seconds, 1)).alias("n_late"),
        F.max(lateness).alias("max_lateness"),
    )


def orphan_threads(kept: DataFrame, submissions: DataFrame) -> DataFrame:
    """``link_id, n_comments`` of threads that comments name but no submission has.

    Comments are counted per thread first, so only one row per thread meets
    the anti-join with submission ids.
    """
    per_thread = (
        kept.where(F.col("link_id").isNotNull()).groupBy("link_id").agg(F.count(F.lit(1)).alias("n_comments"))
    )
    sub_ids = submissions.select(F.col("id").alias("link_id")).where(F.col("link_id").isNotNull())
    return per_thread.join(sub_ids, "link_id", "left_anti")


def approx_distinct_authors_per_day(comments: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``day, n_authors``: HyperLogLog++ estimate of distinct non-deleted authors.

    ``rsd`` 0.02 keeps the estimate within 5% of the exact count with about
    95% confidence; sketches merge map-side, so no author list is shuffled.
    """
    author = F.when(F.col("author") != DELETED_AUTHOR, F.col("author"))
    return comments.groupBy(C.utc_day(F.col("created_utc")).alias("day")).agg(
        F.approx_count_distinct(author, rsd).cast("long").alias("n_authors")
    )


def approx_score_quantiles_by_day(comments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``day, p50, p90`` of comment scores per UTC day (rank error 1/accuracy)."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (
        comments.where(F.col("score").isNotNull())
        .groupBy(C.utc_day(F.col("created_utc")).alias("day"))
        .agg(q.alias("_q"))
        .select("day", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))
    )


def known_comment_ids(comments: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """The subset of ``ids`` that occurs among comment ids (semi-join)."""
    return comments.select(id_col).join(ids.select(id_col).distinct(), id_col, "left_semi").distinct()
