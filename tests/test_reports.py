"""Hand-traced report goldens on a small scored table."""

import pytest
from pyspark.sql import functions as F

from stancelens.operators import reports as R
from stancelens.plans.report_suite import group_shares, read_report_suite, report_suite, suite_reports, write_report_suite

SCORED = [
    ("c1", "Texas", 1478649599, 1, "s1", 1.0, 0.0, 1.0, 0.0, 1.0, 0.0),
    ("c2", "Texas", 1478649600, 1, "s1", 0.0, 1.0, 0.0, 1.0, 0.0, 1.0),
    ("c3", "Ohio", 1478649601, 2, "s1", 1.0, 1.0, 1.0, 0.0, 1.0, 1.0),
    ("c4", "District of Columbia", 1478649602, 150, "s2", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ("c5", None, 1478649603, -1, "s9", 1.0, 0.0, 0.0, 1.0, 0.0, 1.0),
    ("c6", "texas", 1478649604, -1, "s9", 1.0, 0.0, 0.0, 1.0, 0.0, 1.0),
]
SCHEMA = (
    "id string, author_flair_text string, created_utc long, score long, link_id string, "
    "demP_pred double, demN_pred double, gopP_pred double, gopN_pred double, djtP_pred double, djtN_pred double"
)


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(SCORED, SCHEMA)


@pytest.fixture(scope="module")
def subs(spark):
    return spark.createDataFrame([("s1", "First", 10), ("s2", "Second", 10), ("s3", "Third", 7)], "id string, title string, score long")


@pytest.fixture(scope="module")
def regions(spark):
    rows = [("Texas", "TX", "South", True), ("Ohio", "OH", "Midwest", True), ("District of Columbia", "DC", "South", False)]
    return spark.createDataFrame(rows, "name string, code string, census_region string, is_state boolean")


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_daily(scored):
    got = [(str(r.date), r.sentiment_p, round(r.sentiment_n, 9)) for r in R.daily_sentiment(scored, "dem").collect()]
    assert got == [("2016-11-08", 1.0, 0.0), ("2016-11-09", 0.8, 0.4)]


def test_state_and_gap(scored, regions):
    assert _rows(R.state_sentiment(scored, regions, "demP")) == [("Ohio", 1.0), ("Texas", 0.5)]
    assert _rows(R.state_sentiment_gap(scored, regions, "gop")) == [("Ohio", 1.0), ("Texas", 0.0)]


def test_top_stories_limit_before_join(scored, subs):
    assert _rows(R.top_stories(scored, subs, "demP", 1, 10)) == [("s1", "First", round(2 / 3, 9))]
    assert R.top_stories(scored, subs, "demP", 1, 1).count() == 0


def test_score_reports(scored, subs):
    assert _rows(R.sentiment_by_comment_score(scored, "dem")) == [(-1, 1.0, 0.0), (1, 0.5, 0.5), (2, 1.0, 1.0), (150, 1.0, 0.0)]
    assert _rows(R.sentiment_by_score_bucket(scored, "dem", 100)) == [(-100, 1.0, 0.0), (0, round(2 / 3, 9), round(2 / 3, 9)), (100, 1.0, 0.0)]
    assert _rows(R.sentiment_by_submission_score(scored, subs, "dem")) == [("s1", 10, round(2 / 3, 9), round(2 / 3, 9)), ("s2", 10, 1.0, 0.0)]
    assert _rows(R.combined_sentiment(scored, subs)) == [("s1", 10, round(4 / 3, 9), 1.0), ("s2", 10, 0.0, 0.0)]


def test_all_tags_agree_with_single_reports(scored, regions):
    daily = R.all_tags_daily_sentiment(scored)
    single = {str(r.date): r for r in R.daily_sentiment(scored, "dem").collect()}
    for r in daily.where("tag = 'demP'").collect():
        assert round(r.share, 9) == round(single[str(r.day)].sentiment_p, 9)
    states = {(r.state, r.tag): r.share for r in R.all_tags_state_sentiment(scored, regions).collect()}
    assert states[("Texas", "demP")] == 0.5 and states[("Ohio", "demN")] == 1.0


def test_top_stories_all_tags_matches_single(scored, subs):
    all_tags = R.top_stories_all_tags(scored, subs).where("tag = 'demP' AND more_than = 1").select("link_id", "title", "average")
    assert _rows(all_tags) == _rows(R.top_stories(scored, subs, "demP", 1))


def test_report_suite_covers_every_report(scored, subs, regions):
    suite = report_suite(scored, subs, regions)
    reports = {r.report for r in suite.select("report").distinct().collect()}
    assert {"state_sentiment", "state_sentiment_gap", "daily_sentiment", "sentiment_by_comment_score",
            "sentiment_by_submission_score", "combined_sentiment", "top_stories_1"} <= reports
    assert suite.where("report = 'daily_sentiment' AND subject = 'dem'").count() == 2


def test_reports_ignore_partitioning(scored, regions):
    a = _rows(R.state_sentiment(scored, regions, "demP"))
    b = _rows(R.state_sentiment(scored.repartition(5), regions, "demP"))
    assert a == b


def test_report_suite_csv_layout(spark, scored, subs, regions, scratch_dir):
    import os

    from stancelens.plans.report_suite import read_report_suite, write_report_suite

    suite = report_suite(scored, subs, regions)
    path = os.path.join(scratch_dir, "suite")
    write_report_suite(suite, path)
    folder = os.path.join(path, "report=daily_sentiment", "subject=dem")
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    with open(os.path.join(folder, files[0])) as f:
        assert f.readline().strip() == "group_key,score,v1,v2"
    assert _rows(read_report_suite(spark, path)) == _rows(suite)


def test_top_k_per_tag_bounds_and_ties(spark):
    from stancelens import schemas

    rows = [("t1", 2), ("t2", 2), ("t3", 11), ("t4", 1)]
    threads = spark.createDataFrame(
        [(link, n, *[0.5] * len(schemas.TAG_NAMES)) for link, n in rows],
        "link_id string, n_comments long, " + ", ".join(f"{t} double" for t in schemas.TAG_NAMES),
    )
    got = R.top_k_per_tag(threads, (1, 10), k=2).where("tag = 'demP'").collect()
    assert sorted((r.more_than, r.link_id) for r in got) == [(1, "t1"), (1, "t2"), (10, "t3")]


def test_author_profile_and_thread_polarisation(spark):
    tags = ["demP", "demN", "gopP", "gopN", "djtP", "djtN"]
    rows = [
        ("t", "ann", 1.0, 0.0, 0.0, 0.0, 0.0, 1.0),  # likes dem, dislikes djt
        ("t", "ann", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("u", "[deleted]", 0.0, 1.0, 1.0, 0.0, 0.0, 0.0),  # likes gop, dislikes dem
    ]
    scored = spark.createDataFrame(rows, "link_id string, author string, " + ", ".join(f"{t}_pred double" for t in tags))
    assert [tuple(r) for r in R.author_stance_profile(scored).collect()] == [("ann", 2, 1.0, 0.0, 0.0, 0.0, 0.0, 0.5)]
    got = {(r.link_id, r.liked, r.disliked): (r.n_comments, r.share) for r in R.thread_polarisation(scored).collect()}
    assert len(got) == 12
    assert {k: v for k, v in got.items() if v[1]} == {("t", "dem", "djt"): (2, 0.5), ("u", "gop", "dem"): (1, 1.0)}


def test_reports_without_rows_have_a_header(scored, subs, regions, spark, tmp_path):
    suite = report_suite(scored.where("id = 'c5'"), subs, regions)  # no state and no submission
    path = tmp_path / "suite"
    write_report_suite(suite, str(path))
    for report, subject in suite_reports():
        files = list((path / f"report={report}" / f"subject={subject}").glob("*.csv"))
        assert files and all(f.read_text().startswith("group_key,score,v1,v2") for f in files)
    assert _rows(read_report_suite(spark, str(path)).na.fill(0)) == _rows(suite.na.fill(0))


def test_report_suite_reads_the_comments_once(spark, scored, subs, regions, tmp_path):
    path = str(tmp_path / "scored")
    scored.write.parquet(path)
    stored = spark.read.parquet(path)
    shares = group_shares(stored)
    assert shares._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    # Everything else starts from the stored shares.
    assert not [f for f in report_suite(stored, subs, regions).inputFiles() if path in f]
    got = {tuple(r) for r in shares.where("grouped_by = 'link_id'").select("link_id", "n_comments", "demP").collect()}
    assert got == {(r.link_id, r.n, r.p) for r in stored.groupBy("link_id").agg(F.count("*").alias("n"), F.avg("demP_pred").alias("p")).collect()}
