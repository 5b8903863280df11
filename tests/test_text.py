"""Hand-traced goldens and properties of the text normaliser."""

import json
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stancelens.functions import grams, text
from stancelens.plans.queries import sanitize_file

# body, clean, bigrams, trigrams; unigrams are the clean tokens without marks.
GOLDENS = [
    ["Taxes rose, wages didn't.", "taxes rose , wages didn't .", "taxes_rose wages_didn't", ""],
    ["No way?!", "no way ? !", "no_way", ""],
    ["See [the bill](http://x.org/a) now", "see the bill now", "see_the the_bill bill_now", "see_the_bill the_bill_now"],
    ["read https://a.com/b, then vote", "read then vote", "read_then then_vote", "read_then_vote"],
    ["HTTP://A.COM www.b.org", "http://a.com www.b.org", "http://a.com_www.b.org", ""],
    ["foohttp://a.b bar", "foo bar", "foo_bar", ""],
    ["http://localhost", "http://localhost", "", ""],
    ["$5 (10%)", "5 10", "5_10", ""],
    ["U.S. and/or e-mail", "u.s . and/or e-mail", "and/or_e-mail", ""],
    ["wait...what", "wait...what", "", ""],
    ["a - b", "a - b", "a_- -_b", "a_-_b"],
    ["a & b", "a b", "a_b", ""],
    ['"Stop!" he said', "stop ! he said", "he_said", ""],
    ["[x](a_(b)) y", "x y", "x_y", ""],
    [".*.5", ". . 5", "", ""],
    ["[deleted]", "deleted", "", ""],
    ["dont", "dont", "", ""],
    ["a\tb\nc", "a b c", "a_b b_c", "a_b_c"],
    ["“Été”", "“été”", "", ""],
    ["a_b a b", "a_b a b", "a_b_a a_b", "a_b_a_b"],
    ["...", ". . .", "", ""],
    ["***", "", "", ""],
    ["", "", "", ""],
]


def _unigrams(clean):
    return " ".join(t for t in clean.split(" ") if t and t not in text.MARKS)


def test_sanitize_goldens(spark):
    rows = [(str(i), g[0]) for i, g in enumerate(GOLDENS)] + [("null", None)]
    df = spark.createDataFrame(rows, "id string, body string")
    out = {r["id"]: r for r in text.sanitize(df).collect()}
    for i, (body, clean, bigrams, trigrams) in enumerate(GOLDENS):
        r = out[str(i)]
        assert (r.clean, r.unigrams, r.bigrams, r.trigrams) == (clean, _unigrams(clean), bigrams, trigrams), body
    null = out["null"]
    assert (null.clean, null.unigrams, null.bigrams, null.trigrams) == (None, None, None, None)


def test_feature_terms_goldens(spark):
    cases = {
        "a b c": ["a", "b", "c", "a_b", "b_c", "a_b_c"],
        "No way?!": ["no", "way", "no_way", ""],
        "dont": ["dont", "", ""],
        "...": ["", "", ""],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "body string")
    got = {r.body: r.terms for r in text.feature_terms(df, keep=["body"]).collect()}
    for body, terms in cases.items():
        assert got[body] == terms
    assert got[None] == ["", "", ""]


def test_step_functions(spark):
    df = spark.createDataFrame(
        [("a b c\x1cd",), ("[x](a_(b)) y",), ("go http://a.b, now",), (None,)], "body string"
    )
    rows = df.select(
        text.whitespace_to_space(F.col("body")).alias("ws"),
        text.unwrap_links(F.col("body")).alias("links"),
        text.strip_urls(F.col("body")).alias("urls"),
    ).collect()
    assert rows[0].ws == "a b c d"
    assert rows[1].links == "x) y"
    assert rows[2].urls == "go  now"  # the address and its ending space become one space
    assert rows[3].ws is None and rows[3].links is None and rows[3].urls is None


def test_all_python_whitespace_is_replaced(spark):
    spaces = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    assert len(spaces) == 29
    df = spark.createDataFrame([(spaces,)], "body string")
    assert df.select(text.whitespace_to_space(F.col("body")).alias("t")).first().t == " " * 29


def test_long_adversarial_row_finishes(spark):
    body = "http" * 5000 + " [" * 3000 + " end"
    df = spark.createDataFrame([(body,)], "body string")
    assert text.sanitize(df).first().unigrams.endswith("end")


def test_plan_has_no_python_evaluation(spark):
    df = spark.createDataFrame([("a b",)], "body string")
    plan = text.sanitize(text.feature_terms(df, keep=["body"]).select("body")).select("clean")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


word = st.text(alphabet=st.sampled_from(list("abcxyz-é")), min_size=1, max_size=4)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(word, st.sampled_from([".", ",", "?", "*", "(", "a.b"])), max_size=12))
def test_token_and_ngram_laws(spark, parts):
    body = " ".join(parts)
    df = spark.createDataFrame([(body,)], "body string")
    r = text.sanitize(text.with_tokens(df)).first()
    toks = r.tokens
    for t in toks:
        assert t in text.MARKS or (t[0] not in text.MARKS + text.SYMBOLS and t[-1] not in text.MARKS + text.SYMBOLS)
    # a run of k words between marks gives max(k - n + 1, 0) n-grams
    runs, k = [], 0
    for t in toks + ["."]:
        if t in text.MARKS:
            runs.append(k)
            k = 0
        else:
            k += 1
    n_bi = len(r.bigrams.split(" ")) if r.bigrams else 0
    n_tri = len(r.trigrams.split(" ")) if r.trigrams else 0
    assert n_bi == sum(max(k - 1, 0) for k in runs)
    assert n_tri == sum(max(k - 2, 0) for k in runs)
    assert json.dumps(r.clean) == json.dumps(" ".join(toks))


def test_long_runs_of_openings_take_linear_time(spark):
    import time

    from pyspark.sql import functions as F

    from stancelens.functions import text

    rows = spark.createDataFrame([("[ " * 38_000,), ("http" * 19_000,)], "body string")
    rows.limit(0).select(text.strip_urls(F.col("body"))).collect()
    began = time.time()
    got = [r[0] for r in rows.select(text.strip_urls(F.col("body"))).collect()]
    assert time.time() - began < 10
    assert got == [("[ " * 38_000).strip(), "http" * 19_000]


def test_word_characters_exclude_single_characters_and_no_ranges():
    spaces_marks_and_symbols = {" ", *text.MARKS, *text.SYMBOLS}
    assert set(re.findall(r"\\?(.)", text.WORD_CHAR[2:-1])) == spaces_marks_and_symbols
    ascii_words = [chr(i) for i in range(128) if re.fullmatch(text.WORD_CHAR, chr(i))]
    assert ascii_words == [chr(i) for i in range(128) if chr(i) not in spaces_marks_and_symbols]


def test_term_totals_equal_the_terms_of_each_row(spark):
    bodies = ["a b c. d e f a b", "..,x-y..z!! (q) 'tis", "", " ", None, "***", "?", "é—ü [l](t) http://a.b c", "x" * 3000 + ". y", "a　b _c_ d", "!a ! b"]
    df = spark.createDataFrame([(b, float(i % 2)) for i, b in enumerate(bodies * 3)], "body string, x double")
    want = {}
    for r in text.feature_terms(df).collect():
        for term in set(r.terms):
            n, total, x = want.get(term, (0, 0, 0.0))
            want[term] = (n + 1, total + r.terms.count(term), x + r.x)
    totals = lambda: {r.term: (r.doc_count, r.total_count, r.x) for r in text.term_totals(df, sums=("x",)).collect()}
    assert totals() == want
    # The same from a task that can hold few terms and reads few rows at a time.
    parts = grams.term_totals(df.select("x", text.normalised_text(F.col("body")).alias("t")).coalesce(1), "t", grams.byte_kinds(text.MARKS, text.SYMBOLS), ["x"], held=4, size=8)
    assert {r.term: (r.n, r.m, r.x) for r in parts.groupBy("term").agg(F.sum("doc_count").alias("n"), F.sum("total_count").alias("m"), F.sum("x").alias("x")).collect()} == want
    assert parts.count() > len(want)


def test_scores_add_up_the_weights_of_known_terms(spark):
    bodies = ["a b c. d e f a b", "a\tb\nc\x1cd", "a_b c", "A B", "..", "", None, "é—ü [l](t) http://a.b c", "a\u2003b", "[a\tb](c)"]
    known = ["", "a", "a_b", "a_b_c", "b", "c", "é—ü_l", "never"]
    weights = {"x": np.arange(1.0, 9.0), "y": -(2.0 ** np.arange(8))}
    df = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    found = {r.n: [known.index(t) for t in r.terms if t in known] for r in text.feature_terms(df).collect()}
    got = {r.n: (r.x, r.y) for r in text.term_scores(df, known, weights).collect()}
    assert got == {n: tuple(sum(w[i] for i in places) for w in weights.values()) for n, places in found.items()}
    assert {r.x for r in text.term_scores(df, [], {"x": np.empty(0)}).collect()} == {0.0}


def test_sanitized_files_are_compressed_well(spark, tmp_path):
    spark.createDataFrame([("a", "b c. d")], "id string, body string").write.parquet(str(tmp_path / "in.parquet"))
    got = sanitize_file(spark, str(tmp_path / "in.parquet"), str(tmp_path / "out"), "parquet")
    assert got.first().bigrams == "b_c" and list((tmp_path / "out").glob("*.zstd.parquet"))


def test_a_plain_space_is_not_replaced_by_itself(spark):
    found = F.regexp_count(F.col("x"), F.lit(text.WHITESPACE_CLASS))
    assert [r[0] for r in spark.createDataFrame([("a b c",), ("a\tb\u2003c",)], "x string").select(found).collect()] == [0, 2]


def test_links_and_addresses_are_found_in_every_mix(spark):
    bodies = ["a [b](c) d", "see http://x.y/z now", "[ht](q)tp://x.y/z end", "[a](b) http://x.y/z\u2003end", "plain\ttext", "", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    every_step = F.lower(text.delete_urls(text.prepared_text(F.col("body"))))
    got = df.select(text.normalised_text(F.col("body")).alias("x"), every_step.alias("y")).collect()
    assert [r.x for r in got] == [r.y for r in got]
    assert got[2].x.split() == ["end"]
