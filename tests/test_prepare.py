"""Ingest filters, id clean-up, labels, joins, versions and revisions."""

from pyspark.sql import functions as F

from stancelens.functions import columns as C
from stancelens.operators import prepare


def test_strip_prefix_goldens(spark):
    df = spark.createDataFrame([("t3_abc",), ("t3_abcdefghijkl",), ("t3_",), (None,)], "v string")
    got = [r.s for r in df.select(C.strip_prefix(F.col("v")).alias("s")).collect()]
    assert got == ["abc", "abcdefghij", "", None]


def test_sarcasm_and_quote_filters(spark):
    bodies = ["sure /s", "see r/science", "a &gt; b", None, "sure /S", "> quoted", "[deleted]", ""]
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "id string, body string")
    kept = prepare.drop_quotes(prepare.drop_sarcasm(df))
    assert sorted(r.body for r in kept.collect()) == sorted(["sure /S", "> quoted", "[deleted]", ""])


def test_binary_label_goldens(spark):
    values = ["1", "-1", "0", None, "1.0", " 1", "+1", "x", "", "n/a", "1,0", "1.9", "-1.0 "]
    expected = [(1, 0), (0, 1), (0, 0), (0, 0), (1, 0), (1, 0), (1, 0), (0, 0), (0, 0), (0, 0), (0, 0), (0, 0), (0, 1)]
    df = spark.createDataFrame([("c", v, v, v) for v in values], "Input_id string, labeldem string, labelgop string, labeldjt string")
    rows = prepare.binary_labels(df).collect()
    assert [(r.demP, r.demN) for r in rows] == expected
    assert all(r.demP + r.demN <= 1 for r in rows)


def test_label_join_multiplies_and_drops(spark):
    kept = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", "y")], "id string, body string")
    ann = spark.createDataFrame(
        [("a", "1", "0", "0"), ("a", "-1", "0", "0"), ("b", "0", "0", "0"), ("gone", "1", "1", "1")],
        "Input_id string, labeldem string, labelgop string, labeldjt string",
    )
    out = prepare.label_comments(kept, ann).collect()
    assert sorted((r.id, r.labeldem) for r in out) == [("a", "-1"), ("a", "1"), ("b", "0"), ("b", "0")]


def test_latest_version_keeps_newest(spark):
    df = spark.createDataFrame(
        [("a", 1, 10), ("a", 2, 20), ("a", 2, 20), ("b", 5, 1)], "id string, retrieved_on long, score long"
    )
    got = sorted((r.id, r.score) for r in prepare.latest_version(df).collect())
    assert got == [("a", 20), ("b", 1)]


def _base(spark):
    return spark.createDataFrame(
        [("a", "old", "u1", 1, 100, 0, "t3_x"), ("b", "keep", "u2", 2, 100, 0, "t3_x")],
        "id string, body string, author string, score long, retrieved_on long, created_utc long, link_id string",
    )


def _revs(spark, rows):
    return spark.createDataFrame(rows, "id string, body string, author string, score long, edited long, retrieved_on long")


def test_merge_revisions_rules(spark):
    revs = _revs(
        spark,
        [
            ("a", "new", None, 5, None, 200),
            ("a", None, "u9", 7, None, 300),
            ("b", "stale", "zz", 9, None, 50),
            ("ghost", "x", "y", 1, None, 400),
        ],
    )
    merged, quarantine = prepare.merge_revisions(_base(spark), revs)
    got = {r.id: r for r in merged.collect()}
    assert (got["a"].body, got["a"].author, got["a"].score, got["a"].retrieved_on) == ("new", "u9", 7, 300)
    assert (got["b"].body, got["b"].score, got["b"].retrieved_on) == ("keep", 2, 100)
    assert [r.id for r in quarantine.collect()] == ["ghost"]
    again, _ = prepare.merge_revisions(merged, revs)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    # arrival order does not matter: merge the feed in two halves, either way round
    first, second = revs.limit(2), revs.subtract(revs.limit(2))
    one, _ = prepare.merge_revisions(prepare.merge_revisions(_base(spark), first)[0], second)
    two, _ = prepare.merge_revisions(prepare.merge_revisions(_base(spark), second)[0], first)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect())) == sorted(map(tuple, merged.collect()))


def test_validate_annotations_reasons(spark):
    comments = spark.createDataFrame([("a",), ("b",)], "id string")
    ann = spark.createDataFrame(
        [("a", "1", " 0", "-1.0"), ("a", "x", "0", "0"), ("b", None, "0", "0"), ("zz", "1", "1", "1")],
        "Input_id string, labeldem string, labelgop string, labeldjt string",
    )
    got = sorted((r.Input_id, r.labeldem, r.reason) for r in prepare.validate_annotations(ann, comments).collect())
    assert got == [("a", "1", None), ("a", "x", "bad_label"), ("b", None, "bad_label"), ("zz", "1", "unknown_comment")]


def test_annotation_conflicts(spark):
    ann = spark.createDataFrame(
        [("a", "1", "0", "0"), ("a", "1.0", "-1", "x"), ("b", "1", "1", "1"), ("b", "1", "1", "1"), ("c", "0", "0", "0")],
        "Input_id string, labeldem string, labelgop string, labeldjt string",
    )
    got = [(r.Input_id, r.n_annotations, r.targets) for r in prepare.annotation_conflicts(ann).collect()]
    assert got == [("a", 2, ["gop"])]


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1478649599,), (1478649600,), (-1,)], "t long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [str(r.d) for r in df.select(C.utc_day(F.col("t")).alias("d")).collect()]
            assert got == ["2016-11-08", "2016-11-09", "1969-12-31"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
