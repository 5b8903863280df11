"""All stance reports from the scored table in one job.

The suite is one long table ``report, subject, group_key, score, v1, v2``:
top stories per tag with more than 1 and 10 comments, state shares per tag,
and per target the state gap, daily shares, shares by comment score and
thread shares beside the submission score, plus the combined
President-and-Republican values once. One aggregation with grouping sets (by
day, flair, comment score and thread) feeds every report, so the comments are
read once. The suite is written in one pass as CSV partitioned by report and
subject, so each report and subject lands in its own folder with a header row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancelens import schemas
from stancelens.functions import columns as C
from stancelens.functions import text
from stancelens.operators import reports as R
from stancelens.session import ensure_checkpoint_dir
from stancelens.sources import fs
from stancelens.sources.reports import read_csv_report, write_csv_report, write_csv_reports

SUITE_COLUMNS = ["report", "subject", "group_key", "score", "v1", "v2"]


def _row(report: str, subject: str, key: Column, v1: Column, v2: Column | None = None, score: Column | None = None) -> Column:
    return F.struct(
        F.lit(report).alias("report"),
        F.lit(subject).alias("subject"),
        key.cast("string").alias("group_key"),
        (score if score is not None else F.lit(None)).cast("long").alias("score"),
        v1.cast("double").alias("v1"),
        (v2 if v2 is not None else F.lit(None)).cast("double").alias("v2"),
    )


def _all_rows(df: DataFrame, rows: list[Column]) -> DataFrame:
    """Every report row one aggregate feeds, from a single projection of it."""
    return df.select(text.explode_array(F.array(*rows)).alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in SUITE_COLUMNS])


#: What the reports group by; each is a grouping set of its own.
GROUPS = ["date", "author_flair_text", "score", "link_id"]


def group_shares(scored: DataFrame) -> DataFrame:
    """Shares of every tag by each of ``GROUPS``, from one scan.

    ``grouped_by`` names the column that a row's group has its value in; the
    other three are null. Each set has a group for null as well.
    """
    keys = [C.utc_day(F.col("created_utc")).alias("date"), *GROUPS[1:]]
    keyed = scored.select(*keys, *[t.pred_column for t in schemas.TAGS])
    # The id has a bit for each column that a row isn't grouped by.
    every = (1 << len(GROUPS)) - 1
    names = [F.when(F.grouping_id() == every - (1 << i), name) for i, name in enumerate(reversed(GROUPS))]
    return keyed.groupingSets([[g] for g in GROUPS], *GROUPS).agg(F.coalesce(*names).alias("grouped_by"), *R.all_shares())


def report_suite(scored: DataFrame, submissions: DataFrame, regions: DataFrame, bounds: tuple[int, ...] = (1, 10), k: int = 10) -> DataFrame:
    """Every report as rows of one long table (see the module docstring).

    The shares of all groups are stored once. Each kind of group then feeds all
    its reports through one projection that emits every report row of a group;
    states are told from other flairs after the aggregation, when few rows are
    left. The top stories add one top-k pass over the threads.
    """
    tags = list(schemas.TAG_NAMES)
    ensure_checkpoint_dir(scored.sparkSession)
    shares = group_shares(scored).checkpoint()
    by = {g: shares.where(F.col("grouped_by") == g) for g in GROUPS}
    day, by_score, threads = by["date"], by["score"].where("score is not null"), by["link_id"].where("link_id is not null")
    state = R.state_filter(by["author_flair_text"], regions).withColumnRenamed("author_flair_text", "state")
    subs = submissions.select(F.col("id").alias("_sid"), F.col("title"), F.col("score").alias("sub_score"))
    with_subs = threads.join(subs, F.col("link_id") == F.col("_sid"))

    def pn(target: str) -> tuple[Column, Column]:
        return F.col(f"{target}P"), F.col(f"{target}N")

    day_rows = [_row("daily_sentiment", g, F.date_format("date", "yyyy-MM-dd"), *pn(g)) for g in schemas.TARGETS]
    state_rows = [_row("state_sentiment", t, F.col("state"), F.col(t)) for t in tags] + [
        _row("state_sentiment_gap", g, F.col("state"), F.abs(pn(g)[0] - pn(g)[1])) for g in schemas.TARGETS
    ]
    score_rows = [_row("sentiment_by_comment_score", g, F.col("score"), *pn(g)) for g in schemas.TARGETS]
    sub_score = F.col("sub_score")
    thread_rows = [
        _row("sentiment_by_submission_score", g, F.col("link_id"), *pn(g), score=sub_score) for g in schemas.TARGETS
    ] + [_row("combined_sentiment", "all", F.col("link_id"), F.col("combined_pos"), F.col("combined_neg"), score=sub_score)]

    top = R.top_k_per_tag(threads, bounds, k)
    top_rows = subs.join(F.broadcast(top), F.col("_sid") == F.col("link_id")).select(
        F.concat(F.lit("top_stories_"), F.col("more_than").cast("string")).alias("report"),
        F.col("tag").alias("subject"),
        F.col("link_id").alias("group_key"),
        F.lit(None).cast("long").alias("score"),
        F.col("average").cast("double").alias("v1"),
        F.lit(None).cast("double").alias("v2"),
    )
    return reduce(
        DataFrame.unionByName,
        [
            top_rows,
            _all_rows(state, state_rows),
            _all_rows(day, day_rows),
            _all_rows(by_score, score_rows),
            _all_rows(with_subs, thread_rows),
        ],
    )


SUITE_SCHEMA = T.StructType(
    [
        T.StructField("group_key", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("v1", T.DoubleType()),
        T.StructField("v2", T.DoubleType()),
        T.StructField("report", T.StringType()),
        T.StructField("subject", T.StringType()),
    ]
)


def suite_reports(bounds: tuple[int, ...] = (1, 10)) -> list[tuple[str, str]]:
    """Every report of the suite with each of its subjects."""
    per_tag = ["state_sentiment", *[f"top_stories_{n}" for n in bounds]]
    per_target = ["daily_sentiment", "state_sentiment_gap", "sentiment_by_comment_score", "sentiment_by_submission_score"]
    return [
        *[(r, t) for r in per_tag for t in schemas.TAG_NAMES],
        *[(r, t) for r in per_target for t in schemas.TARGETS],
        ("combined_sentiment", "all"),
    ]


def write_report_suite(suite: DataFrame, path: str, bounds: tuple[int, ...] = (1, 10)) -> str:
    """One CSV folder per report and subject (``report=.../subject=...``), with headers.

    A report without rows gets a file with only the header.
    """
    write_csv_reports(suite, path, ["report", "subject"])
    spark = suite.sparkSession
    written = {"/".join(folder.rstrip("/").split("/")[-2:]) for folder in fs.glob(spark, f"{path}/report=*/subject=*")}
    values = T.StructType([f for f in SUITE_SCHEMA if f.name not in ("report", "subject")])
    for report, subject in suite_reports(bounds):
        folder = f"report={report}/subject={subject}"
        if folder not in written:
            write_csv_report(spark.createDataFrame([], values), f"{path}/{folder}")
    return path


def read_report_suite(spark: SparkSession, path: str) -> DataFrame:
    """The suite as written, read back from its CSV folders."""
    return read_csv_report(spark, path, SUITE_SCHEMA).select(*SUITE_COLUMNS)

