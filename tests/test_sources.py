"""Readers with declared schemas and the CSV report sink."""

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stancelens.operators import prepare
from stancelens.sources import tables
from stancelens.sources.reports import read_csv_report, write_csv_report


def test_json_lines_comments_with_extra_fields(spark, scratch_dir):
    path = os.path.join(scratch_dir, "comments.json")
    rows = [
        {"id": "a", "body": "fine", "author": "u", "author_flair_text": "Ohio", "created_utc": 1, "score": -2,
         "link_id": "t3_abc", "parent_id": "t1_zz", "ups": 7, "edited": False},
        {"id": "b", "body": "lol /s", "author": "v", "created_utc": 2, "score": 3, "link_id": "t3_abc", "parent_id": "t3_abc"},
        {"id": "c", "body": None, "author": "w", "created_utc": 3, "score": 0, "link_id": "t3_q", "parent_id": "t3_q"},
    ]
    with open(path, "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")
    raw = tables.read_raw_comments(spark, path)
    assert raw.columns == ["id", "body", "author", "author_flair_text", "created_utc", "score", "link_id", "parent_id"]
    kept = prepare.keep_comments(raw).collect()
    assert [(r.id, r.link_id, r.parent_id, r.score) for r in kept] == [("a", "abc", "zz", -2)]


def test_csv_annotations_stay_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "labels.csv")
    with open(path, "w") as f:
        f.write("Input_id,labeldem,labelgop,labeldjt\n")
        f.write('a,1.0," 1",x\n')
        f.write("a,1.0, 1,x\n")
        f.write("b,,-1,0\n")
    ann = tables.read_annotations(spark, path)
    assert [f.dataType for f in ann.schema.fields] == [T.StringType()] * 4
    got = [tuple(r) for r in ann.collect()]
    assert got[0] == ("a", "1.0", " 1", "x") and got[1] == got[0] and got[2] == ("b", None, "-1", "0")


def test_csv_report_roundtrip(spark, scratch_dir):
    report = spark.createDataFrame([("Ohio", 1.0 / 3), ("New York", 0.5)], "state string, sentiment double")
    path = os.path.join(scratch_dir, "report")
    write_csv_report(report, path, single_file=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as f:
        assert f.readline().strip() == "state,sentiment"
    schema = T.StructType([T.StructField("state", T.StringType()), T.StructField("sentiment", T.DoubleType())])
    back = read_csv_report(spark, path, schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))


def test_parquet_stage_keeps_nulls_and_text(spark, scratch_dir):
    df = spark.createDataFrame(
        [("a", " padded\t", None), ("b", "", "Été “q”")], "id string, body string, author string"
    ).withColumn("n", F.lit(None).cast("long"))
    df.write.parquet(os.path.join(scratch_dir, "p"))
    back = spark.read.parquet(os.path.join(scratch_dir, "p"))
    assert back.schema == df.schema and sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_csv_report_returns_every_text_unchanged(spark, scratch_dir):
    import csv
    import glob

    from stancelens.sources.reports import read_csv_report, write_csv_report

    titles = ['say "no", twice', "  outer  ", "two\nlines", "", None, "back\\slash"]
    df = spark.createDataFrame(list(enumerate(titles)), "n int, title string")
    write_csv_report(df, scratch_dir + "/r", single_file=True)
    assert {r.n: r.title for r in read_csv_report(spark, scratch_dir + "/r", df.schema).collect()} == dict(enumerate(titles))
    with open(glob.glob(scratch_dir + "/r/*.csv")[0], newline="") as file:
        read = {int(r["n"]): r["title"] for r in csv.DictReader(file)}
    assert [read[n] for n in range(4)] == titles[:4]
