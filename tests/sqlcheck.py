"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["comments", "submissions", "annotations", "comment_revisions", "us_states"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=_key)


def spark_rows(df):
    return df.columns, sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same(df, folder, sql):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(folder, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols]
    assert len(srows) == len(drows)
    for a, b in zip(srows, drows):
        assert a == b
