"""Thresholds, AUC, fitted models and round trips."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from stancelens import schemas
from stancelens.functions import text
from stancelens.operators import classify, features


def test_threshold_goldens(spark):
    df = spark.createDataFrame([(0.2,), (0.21,), (0.25,), (0.26,)], "p double")
    pos = [r.d for r in df.select(classify.decision(F.col("p"), schemas.tag("demP")).alias("d")).collect()]
    neg = [r.d for r in df.select(classify.decision(F.col("p"), schemas.tag("demN")).alias("d")).collect()]
    assert pos == [0.0, 1.0, 1.0, 1.0] and neg == [0.0, 0.0, 0.0, 1.0]


def test_auc_is_rank_statistic(spark):
    rng = np.random.default_rng(7)
    scores = rng.integers(0, 10, 200) / 10.0
    labels = (rng.random(200) < 0.3).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "s double, y int")
    n_pos, n_neg, auc = classify.area_under_roc(df, "s", "y")
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert (n_pos, n_neg) == (len(pos), len(neg)) and abs(auc - brute) < 1e-9
    one = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y int")
    assert classify.area_under_roc(one, "s", "y")[2] is None


@pytest.fixture(scope="module")
def training(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(120):
        x = rng.random(4)
        y = int(x[0] > 0.5)
        rows.append((f"r{i}", Vectors.dense(x), y, 0, 1 - y, 0, y, 0))
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("id", T.StringType()), T.StructField("features", VectorUDT())]
        + [T.StructField(t, T.IntegerType()) for t in schemas.TAG_NAMES]
    )
    return spark.createDataFrame(rows, schema)


def test_predictions_equal_dot_product_and_threshold(spark, training):
    tag = schemas.tag("demP")
    model = classify.fit_classifier(training, tag)
    w, b = model.coefficients.toArray(), model.intercept
    out = classify.predict_tag(training, model, tag).collect()
    for r in out:
        p = 1 / (1 + np.exp(-(w @ r.features.toArray() + b)))
        assert r.demP_pred == (1.0 if p > tag.threshold else 0.0)
    assert set(training.columns) | {"demP_pred"} == set(classify.predict_tag(training, model, tag).columns)


def test_separable_set_is_learned(spark, training):
    tag = schemas.tag("gopP")
    model = classify.fit_classifier(training, tag)
    _, _, auc = classify.area_under_roc(classify.probability_of(training, model, tag, "p"), "p", "gopP")
    assert auc > 0.9


def test_single_class_tag_does_not_fail(spark, training):
    model = classify.fit_classifier(training, schemas.tag("demN"))
    preds = classify.predict_tag(training, model, schemas.tag("demN")).select("demN_pred").distinct().collect()
    assert [r.demN_pred for r in preds] == [0.0]


def test_chained_models_do_not_clash(spark, training):
    models = {t: classify.fit_classifier(training, schemas.tag(t)) for t in ("demP", "gopP")}
    out = classify.predict_tags(training, models)
    assert {"demP_pred", "gopP_pred"} <= set(out.columns)


def test_a_decision_is_computed_alone_and_equals_the_threshold(spark, training):
    tag = schemas.tag("gopP")
    model = classify.fit_classifier(training, tag)
    out = classify.predict_tag(training, model, tag)
    assert out._jdf.queryExecution().optimizedPlan().toString().count("UDF(") == 1
    p = classify.probability_of(training, model, tag, "p").select("id", classify.decision(F.col("p"), tag))
    assert sorted(out.select("id", "gopP_pred").collect()) == sorted(p.collect())


def test_save_and_load_keep_predictions(spark, training, scratch_dir):
    tag = schemas.tag("djtP")
    model = classify.fit_classifier(training, tag)
    model.save(scratch_dir + "/m")
    loaded = LogisticRegressionModel.load(scratch_dir + "/m")
    a = [r.djtP_pred for r in classify.predict_tag(training, model, tag).orderBy("id").collect()]
    b = [r.djtP_pred for r in classify.predict_tag(training, loaded, tag).orderBy("id").collect()]
    assert a == b


def test_cross_validation_folds_repeat(spark, training):
    tag = schemas.tag("demP")
    m1, model = classify.cross_validate(training, tag, (1.0,))
    m2, _ = classify.cross_validate(training, tag, (1.0,))
    assert [(m["fold"], m["n_test"]) for m in m1] == [(m["fold"], m["n_test"]) for m in m2]
    assert sum(m["n_test"] for m in m1) == training.count()
    direct = classify.fit_classifier(training, tag)
    assert np.allclose(model.coefficients.toArray(), direct.coefficients.toArray(), atol=1e-6)


def test_fold_metrics_single_class_tag_gives_null_auc(spark, training):
    metrics = classify.fold_metrics(training, schemas.tag("demN"))
    assert len(metrics) == 5 and all(m["auc"] is None for m in metrics)
    assert sum(m["n_test"] for m in metrics) == training.count()


def test_fewer_fits_run_at_once_with_more_features(spark):
    rows = lambda size: spark.createDataFrame([(Vectors.sparse(size, [0], [1.0]),)], ["features"])
    assert classify.fits_at_once(rows(262_144)) == 3
    assert classify.fits_at_once(rows(10)) > 24
    assert classify.fits_at_once(rows(10).limit(0)) >= 1


def test_decisions_on_texts_equal_those_on_counted_terms(spark):
    bodies = ["good good day", "a bad, bad day", "good [day](x) http://a.b/c", "unseen", "", None] * 3
    rows = spark.createDataFrame([(str(i), b, float(i % 3 == 0), float(i % 2)) for i, b in enumerate(bodies)], "id string, body string, demP double, demN double")
    terms = text.feature_terms(rows, out="text")
    vocabulary = features.fit_vocabulary(terms, min_docs=2)
    counted = vocabulary.transform(terms).cache()
    models = {t: classify.fit_classifier(counted, schemas.tag(t)) for t in ("demP", "demN")}
    expected = classify.predict_tags(counted, models).select("id", "demP_pred", "demN_pred")
    decided = classify.decide(rows.select("id", "body"), vocabulary, {f"{t}_pred": m for t, m in models.items()})
    assert sorted(decided.collect()) == sorted(expected.collect())
    assert len({r.demP_pred for r in expected.collect()}) == 2
    plan = decided._jdf.queryExecution().executedPlan().toString()
    assert "UDF" not in plan  # no vector is built for a row
