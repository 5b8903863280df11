"""The refreshed scored corpus, stored buckets, thresholds and own targets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stancelens import schemas
from stancelens.operators import classify, prepare
from stancelens.plans import pipeline
from stancelens.plans.own_targets import TargetStudy
from stancelens.plans.refresh import ScoredCorpus
from stancelens.sources.buckets import BucketedTable
from stancelens.sources.tables import Tables


@pytest.fixture(scope="module")
def trained(spark, small_dir, tmp_path_factory):
    p = pipeline.StancePipeline(spark, str(tmp_path_factory.mktemp("stages")), pipeline.Inputs.from_folder(small_dir))
    p.scored()
    return p


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_the_named_buckets_are_replaced(spark, scratch_dir):
    table = BucketedTable(spark, scratch_dir, "id", 4)
    rows = spark.range(40).select(F.col("id").cast("string").alias("id"), F.lit(1).alias("n"))
    table.replace(rows)
    before, own = table.places(), rows.where(table.bucket_of("id") == 2)
    table.replace(own.where("id != '7'").withColumn("n", F.lit(2)), [2])
    after = table.places()
    assert {b for b in before if before[b] != after[b]} == {2}
    changed = {r.id for r in own.collect()} - {"7"}
    assert {r.id: r.n for r in table.read().collect()} == {str(i): 2 if str(i) in changed else 1 for i in range(40) if str(i) in changed or str(i) not in {r.id for r in own.collect()}}
    table.replace(own.limit(0), [2])
    assert 2 not in table.places() and table.read([2]).count() == 0


def test_refreshed_corpus_equals_scoring_all_merged_comments(spark, small_dir, trained, scratch_dir, monkeypatch):
    tables = Tables(spark, small_dir)
    comments, revisions = tables.comments(), tables.revisions()
    some = comments.where("body is not null").orderBy("id").limit(3).select("id", "body", "author", "score", F.lit(None).cast("long").alias("edited"), (F.col("retrieved_on") + 10**9).alias("retrieved_on"))
    edits = some.withColumn("body", F.concat(F.lit("a new text "), F.col("id")))  # made up for the test
    revisions = revisions.unionByName(edits)

    asked = []
    count = lambda kept, *models: (asked.append(kept.count()), pipeline.score_comments(kept, *models))[1]
    monkeypatch.setattr("stancelens.plans.refresh.score_comments", count)
    corpus = ScoredCorpus(spark, scratch_dir, trained.vocabulary(), trained.classifiers(), buckets=8)
    corpus.start(comments, trained.scored_with_keys())
    assert asked == [0]  # every decision was there
    half = F.pmod(F.xxhash64("id", "retrieved_on"), F.lit(2)) == 0
    corpus.refresh(revisions.where(half))
    corpus.refresh(revisions.where(~half))
    latest = prepare.latest_version(comments)
    merged = prepare.merge_revisions(latest, revisions)[0]
    edited = merged.alias("m").join(latest.alias("l"), "id").where("not m.body <=> l.body").count()
    assert 3 <= sum(asked) <= edited + 3  # only new texts were scored

    expected = pipeline.score_comments(prepare.keep_comments(merged), trained.vocabulary(), trained.classifiers())
    assert _rows(corpus.scored()) == _rows(expected.select(*schemas.SCORED_COLUMNS))
    places = corpus.table.places()
    assert corpus.refresh(revisions) == [] and corpus.table.places() == places


def test_stored_corpus_holds_no_texts_and_fetches_those_without_decisions(spark, small_dir, trained, scratch_dir, monkeypatch):
    comments, scored = Tables(spark, small_dir).comments(), trained.scored_with_keys()
    asked = []
    count = lambda kept, *models: (asked.append(kept.count()), pipeline.score_comments(kept, *models))[1]
    monkeypatch.setattr("stancelens.plans.refresh.score_comments", count)
    corpus = ScoredCorpus(spark, scratch_dir, trained.vocabulary(), trained.classifiers(), buckets=8)
    lost = [r.id for r in scored.select("id").distinct().orderBy("id").limit(5).collect()]
    corpus.start(comments, scored.where(~F.col("id").isin(lost)))
    assert asked == [5] and "body" not in corpus.table.read().columns
    expected = pipeline.score_comments(prepare.keep_comments(prepare.latest_version(comments)), trained.vocabulary(), trained.classifiers())
    assert _rows(corpus.scored()) == _rows(expected.select(*schemas.SCORED_COLUMNS))


def test_threshold_counts_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    tags = schemas.TAGS[:3]  # the third has no rows
    rows = [(t.name, int(rng.integers(0, 2)) * (t is tags[0]), float(rng.choice([0.05, 0.1, 0.3, 0.5, 0.95, rng.random()]))) for t in tags[:2] for _ in range(80)]
    got = {(r.tag, r.threshold_pct): tuple(r)[2:] for r in classify.threshold_table(spark.createDataFrame(rows, "tag string, label int, p double"), tags).collect()}
    expected = {}
    for t in tags:
        for percent in range(5, 100, 5):
            own = [(label, p > percent / 100) for name, label, p in rows if name == t.name]
            positive, tp, fp = sum(x for x, _ in own), sum(x and y for x, y in own), sum(y and not x for x, y in own)
            expected[t.name, percent] = (len(own), positive, tp, fp, tp / (tp + fp) if tp + fp else None, tp / positive if positive else None)
    assert got == expected


def test_every_row_is_judged_by_models_of_other_folds(spark, trained):
    training = trained.training()
    judged = classify.held_out_probabilities(classify.with_folds(training, 2), schemas.TAGS[:1])
    fold = classify.fold_of(F.col("id"), 2)
    t = schemas.TAGS[0]
    expected = [row.p for i in (0, 1) for row in classify.probability_of(training.where(fold == i), classify.fit_classifier(training.where(fold != i), t), t).collect()]
    assert np.allclose(sorted(r.p for r in judged.collect()), sorted(expected))


def test_folds_of_one_class_or_one_comment_do_not_fail(spark, trained):
    one_class = trained.training().withColumn("demP", F.lit(0))
    assert {r.p for r in classify.held_out_probabilities(classify.with_folds(one_class, 2), schemas.TAGS[:1]).collect()} == {0.0}
    one_comment = trained.training().withColumn("id", F.lit("x"))
    assert {r.p for r in classify.held_out_probabilities(classify.with_folds(one_comment), schemas.TAGS[:1]).collect()} == {0.0}


def test_own_targets_can_have_any_name_and_number(spark, small_dir, trained, scratch_dir):
    annotations = Tables(spark, small_dir).annotations()
    shares = lambda name, targets: {(r.target, r.date): (r.sentiment_p, r.sentiment_n, r.n_comments) for r in TargetStudy(spark, f"{scratch_dir}/{name}", trained.kept(), annotations, targets).daily_shares().collect()}
    one = shares("one", {"my target. / №1": "labeldem"})
    two = shares("two", {"djt": "labeldjt", "other": "labeldem"})
    flat = lambda days: [x for day in sorted(days) for x in days[day]]
    assert flat({d: v for (t, d), v in two.items() if t == "other"}) == pytest.approx(flat({d: v for (_, d), v in one.items()}))
    days = {r.date: r for r in trained.scored().groupBy(F.to_date(F.timestamp_seconds("created_utc")).alias("date")).agg(F.avg("demP_pred").alias("p"), F.avg("demN_pred").alias("n"), F.count("*").alias("rows")).collect()}
    assert {d for _, d in one} == set(days)
    assert flat({d: v for (_, d), v in one.items()}) == pytest.approx(flat({d: (r.p, r.n, r.rows) for d, r in days.items()}))
    assert shares("none", {}) == {}
