"""Streaming jobs equal their batch counterparts and survive restarts."""

import os

from stancelens.operators import prepare
from stancelens.streaming import jobs, sources
from stancelens.streaming.sinks import Snapshots


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ingest_equals_batch_and_restart_adds_nothing(spark, small_dir, scratch_dir):
    table, ckpt = scratch_dir + "/t", scratch_dir + "/c"
    for _ in range(2):
        jobs.ingest_comments(sources.comment_stream(spark, small_dir, "comments.parquet"), table, ckpt)
    batch = prepare.keep_comments(spark.read.parquet(os.path.join(small_dir, "comments.parquet")))
    assert _rows(spark.read.parquet(table)) == _rows(batch)


def test_stream_revisions_equal_batch_merge(spark, small_dir, scratch_dir):
    comments = spark.read.parquet(os.path.join(small_dir, "comments.parquet"))
    base = prepare.latest_version(comments).select("id", "body", "author", "score", "retrieved_on", "created_utc", "link_id")
    base.write.parquet(scratch_dir + "/base")
    base = spark.read.parquet(scratch_dir + "/base")
    stream = sources.revision_stream(spark, small_dir, "comment_revisions.parquet")
    jobs.merge_revisions_stream(stream, base, scratch_dir + "/m", scratch_dir + "/c")
    streamed = Snapshots(spark, scratch_dir + "/m/table").latest()
    merged, _ = prepare.merge_revisions(base, spark.read.parquet(os.path.join(small_dir, "comment_revisions.parquet")))
    assert _rows(streamed.select(*base.columns)) == _rows(merged)


def test_revisions_may_arrive_newest_first(spark, scratch_dir):
    base = spark.createDataFrame([("a", "old", "u", 1, 100)], "id string, body string, author string, score long, retrieved_on long")
    newest, older = ("a", None, None, 7, None, 300), ("a", "edited", None, 5, 200, 200)
    for number, row in enumerate([newest, older]):
        feed = spark.createDataFrame([row], "id string, body string, author string, score long, edited long, retrieved_on long")
        feed.coalesce(1).write.parquet(f"{scratch_dir}/in/comment_revisions.parquet/batch={number}")
        stream = spark.readStream.schema(feed.schema).parquet(f"{scratch_dir}/in/comment_revisions.parquet/*")
        jobs.merge_revisions_stream(stream, base, scratch_dir + "/m", scratch_dir + "/c")
    merged = Snapshots(spark, scratch_dir + "/m/table").latest().select(*base.columns)
    assert _rows(merged) == [("a", "edited", "u", 7, 300)]


def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir, scratch_dir):
    whole = spark.read.parquet(os.path.join(small_dir, "comments.parquet"))
    whole.repartition(3).write.parquet(scratch_dir + "/in/comments.parquet")
    jobs.ingest_comments(sources.comment_stream(spark, scratch_dir + "/in", "comments.parquet"), scratch_dir + "/t", scratch_dir + "/c")
    assert _rows(spark.read.parquet(scratch_dir + "/t")) == _rows(prepare.keep_comments(whole))


def test_running_thread_counts_equal_batch(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    root, ckpt = scratch_dir + "/s", scratch_dir + "/c"
    for _ in range(2):
        jobs.running_aggregate(jobs.thread_counts(sources.comment_stream(spark, small_dir, "comments.parquet")), root, ckpt)
    streamed = Snapshots(spark, root).latest()
    batch = spark.read.parquet(os.path.join(small_dir, "comments.parquet")).groupBy("link_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("created_utc").alias("last_created_utc")
    )
    assert _rows(streamed) == _rows(batch)


def test_running_daily_shares_count_late_rows(spark, scratch_dir):
    # Made-up scored rows, written as two files that arrive one per batch;
    # the second file holds a row posted on the first day.
    day1, day2 = 1478649599, 1478649600
    cols = "id string, created_utc long, demP_pred double, demN_pred double"
    spark.createDataFrame([("a", day1, 1.0, 0.0), ("b", day2, 0.0, 1.0)], cols).write.parquet(scratch_dir + "/in/part1")
    spark.createDataFrame([("c", day1, 0.0, 0.0)], cols).write.parquet(scratch_dir + "/in/part2")
    from pyspark.sql import types as T

    schema = T.StructType.fromDDL(cols)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(scratch_dir + "/in/*")
    jobs.running_aggregate(jobs.daily_sums(stream, "dem"), scratch_dir + "/out", scratch_dir + "/ck")
    got = [(str(r.date), r.sentiment_p, r.sentiment_n) for r in jobs.daily_shares(Snapshots(spark, scratch_dir + "/out").latest()).collect()]
    assert got == [("2016-11-08", 0.5, 0.0), ("2016-11-09", 0.0, 1.0)]


def test_stream_scoring_equals_batch_scoring(spark, small_dir, scratch_dir):
    from stancelens.plans.pipeline import Inputs, StancePipeline

    p = StancePipeline(spark, scratch_dir + "/stages", Inputs.from_folder(small_dir))
    batch = p.run()
    vocab, models = p.vocabulary(), p.classifiers()
    for _ in range(2):
        jobs.score_stream(sources.comment_stream(spark, small_dir, "comments.parquet"), vocab, models, scratch_dir + "/t", scratch_dir + "/c")
    assert _rows(spark.read.parquet(scratch_dir + "/t")) == _rows(batch)
