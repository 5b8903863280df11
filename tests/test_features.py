"""Term statistics, vocabulary and term counts against brute force."""

from collections import Counter

from pyspark.sql import functions as F

from stancelens.operators import features


def _tokenised(spark, rows):
    return spark.createDataFrame([(str(i), terms) for i, terms in enumerate(rows)], "id string, text array<string>")


def test_min_docs_counts_rows_not_occurrences(spark):
    rows = [["common", "x"] for _ in range(5)] + [["busy"] * 9 for _ in range(4)] + [["", "a"]]
    vocab = {r.term for r in features.vocabulary_table(_tokenised(spark, rows)).collect()}
    assert "common" in vocab and "busy" not in vocab


def test_statistics_match_python(spark):
    rows = [["b", "a", "b", ""], ["a"], [], ["c", "c", "c"], ["a", "b"]]
    got = {r.term: (r.doc_count, r.total_count) for r in features.term_statistics(_tokenised(spark, rows), "text").collect()}
    docs, totals = Counter(), Counter()
    for terms in rows:
        docs.update(set(terms))
        totals.update(terms)
    assert got == {t: (docs[t], totals[t]) for t in totals}


def test_term_counts_match_python(spark):
    rows = [["b", "a", "b"], ["a", "zz"], ["b", "a", "b"]]
    df = _tokenised(spark, rows).withColumn("id", F.lit("same"))
    vocab = spark.createDataFrame([("a",), ("b",)], "term string")
    got = sorted((r.term, r.n) for r in features.term_counts(df, vocab).collect())
    assert got == sorted([("a", 1), ("b", 2), ("a", 1), ("a", 1), ("b", 2)])


def test_vocabulary_model_keeps_empty_term(spark, scratch_dir):
    from pyspark.ml.feature import CountVectorizerModel

    rows = [["", "x"] for _ in range(6)]
    model = features.fit_vocabulary(_tokenised(spark, rows))
    model.save(scratch_dir + "/v")
    assert sorted(CountVectorizerModel.load(scratch_dir + "/v").vocabulary) == ["", "x"]


def test_top_unigrams_exact_counts(spark):
    kept = spark.createDataFrame([("a b b",), ("b, c",), ("...",)], "body string")
    got = [(r.term, r.est_count) for r in features.top_unigrams(kept, 2).collect()]
    assert got == [("b", 3), ("a", 1)]


def test_vocabulary_model_is_made_in_few_calls(spark, monkeypatch):
    from py4j.clientserver import JavaClient
    from pyspark.ml.feature import CountVectorizerModel

    terms = ["", "a\\b", "\u00e9t\u00e9_\U0001f600", *(f"t{i}" for i in range(2000))]
    vocab, calls, send = spark.createDataFrame([(t,) for t in terms], "term string"), [], JavaClient.send_command
    monkeypatch.setattr(JavaClient, "send_command", lambda self, *a, **kw: calls.append(1) or send(self, *a, **kw))
    model = features.vocabulary_model(vocab)
    assert 0 < len(calls) < 1000
    expected = CountVectorizerModel.from_vocabulary(sorted(terms), inputCol="text", outputCol="features")
    rows = _tokenised(spark, [["t5", "", "t5", "\u00e9t\u00e9_\U0001f600"], ["a\\b", "unknown"], []])
    assert model.vocabulary == expected.vocabulary == sorted(terms)
    assert model.transform(rows).collect() == expected.transform(rows).collect()


def test_vocabulary_model_takes_terms_with_line_breaks(spark):
    vocab = spark.createDataFrame([("a\nb",), ("a",), ("",)], "term string")
    assert features.vocabulary_model(vocab).vocabulary == ["", "a", "a\nb"]
