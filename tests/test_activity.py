"""Approximate summaries stay within their error bounds of the exact answers."""

import os

from pyspark.sql import functions as F

from stancelens.functions import columns as C
from stancelens.operators import activity


def _comments(spark, folder):
    return spark.read.parquet(os.path.join(folder, "comments.parquet"))


def test_distinct_authors_within_five_percent(spark, data_root):
    c = _comments(spark, os.path.join(data_root, "sf0.01"))
    approx = {r.day: r.n_authors for r in activity.approx_distinct_authors_per_day(c).collect()}
    exact = {
        r.day: r.n
        for r in c.groupBy(C.utc_day(F.col("created_utc")).alias("day"))
        .agg(F.countDistinct(F.when(F.col("author") != "[deleted]", F.col("author"))).alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    misses = [d for d in exact if abs(approx[d] - exact[d]) > 0.05 * exact[d]]
    assert len(misses) <= 0.05 * len(exact)


def test_score_quantiles_within_one_percent_of_rank(spark, data_root):
    c = _comments(spark, os.path.join(data_root, "sf0.01"))
    got = {r.day: (r.p50, r.p90) for r in activity.approx_score_quantiles_by_day(c).collect()}
    scores = {}
    for r in c.select(C.utc_day(F.col("created_utc")).alias("day"), "score").collect():
        scores.setdefault(r.day, []).append(r.score)
    for day, values in scores.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[day]):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_late_arrivals_counts(spark):
    rows = [("a", 0, 10), ("b", 100, 100 + 31 * 86400), ("c", 86400, 86400 + 5)]
    df = spark.createDataFrame(rows, "id string, created_utc long, retrieved_on long")
    got = sorted((str(r.day), r.n_rows, r.n_late, r.max_lateness) for r in activity.late_arrivals(df).collect())
    assert got == [("1970-01-01", 2, 1, 31 * 86400), ("1970-01-02", 1, 0, 5)]
