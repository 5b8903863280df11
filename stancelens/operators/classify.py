"""Per-tag stance classifiers: training, thresholds, evaluation, scoring.

Each tag gets an L2-regularised logistic regression on standardised term
counts (MLlib defaults: intercept, tolerance 1e-6) with its own decision
threshold: a prediction is 1 only if the probability is strictly greater
than 0.2 for positive tags and 0.25 for negative tags. Every model writes
its own prediction, probability and raw-score columns, so models can be
chained over one DataFrame without name clashes. Scoring is narrow: no shuffle.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens import schemas
from stancelens.functions import text
from stancelens.operators.features import FEATURES_COL

REG_PARAM = 1.0
MAX_ITER = 10
N_FOLDS = 5

#: Memory on the driver for all fits that run at the same time. A fit keeps about
#: 40 vectors there: steps and gradients of ten iterations, statistics and sums.
FITS_BYTES = 256 << 20
FIT_VECTORS = 40


def decision(probability: Column, tag: schemas.Tag) -> Column:
    """1.0 when the probability strictly exceeds the tag's threshold, else 0.0."""
    return F.when(probability > F.lit(tag.threshold), 1.0).otherwise(0.0)


def _columns(tag: schemas.Tag) -> dict[str, str]:
    return {
        "predictionCol": tag.pred_column,
        "probabilityCol": f"_{tag.name}_prob",
        "rawPredictionCol": f"_{tag.name}_raw",
    }


def classifier(tag: schemas.Tag, reg_param: float = REG_PARAM, max_iter: int = MAX_ITER) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=FEATURES_COL,
        labelCol=tag.name,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        tol=1e-6,
        threshold=tag.threshold,
        family="binomial",
        **_columns(tag),
    )


def fits_at_once(training: DataFrame) -> int:
    """How many classifiers to fit at a time, by the number of their features."""
    row = training.select(FEATURES_COL).first()
    return max(1, FITS_BYTES // (8 * FIT_VECTORS * max(1, row[0].size if row else 1)))


def fit_classifier(training: DataFrame, tag: schemas.Tag, reg_param: float = REG_PARAM, max_iter: int = MAX_ITER) -> LogisticRegressionModel:
    """Fit one tag's classifier on ``features`` and the tag's 0/1 label column."""
    data = training.select(FEATURES_COL, F.col(tag.name).cast("double").alias(tag.name))
    return classifier(tag, reg_param, max_iter).fit(data)


def predict_tag(df: DataFrame, model: LogisticRegressionModel, tag: schemas.Tag) -> DataFrame:
    """Append ``<tag>_pred`` (0.0 or 1.0); every other column is left as it is."""
    model = model.copy()
    model.setPredictionCol(tag.pred_column)
    # Without these columns the decision is all that is computed for a row.
    model.setProbabilityCol("")
    model.setRawPredictionCol("")
    return model.transform(df)


def predict_tags(df: DataFrame, models: dict[str, LogisticRegressionModel]) -> DataFrame:
    for name, model in models.items():
        df = predict_tag(df, model, schemas.any_tag(name))
    return df


def decide(df: DataFrame, vocabulary: CountVectorizerModel, models: dict[str, LogisticRegressionModel], body_col: str = "body") -> DataFrame:
    """Replace the body by each model's decision on it (0.0 or 1.0), under the model's key.

    The decisions are those of :func:`predict_tag` on the term counts of the
    body, but no counts or vectors are built for a row.
    """
    keep = [c for c in df.columns if c != body_col]
    sums = text.term_scores(df, vocabulary.vocabulary, {name: m.coefficients.toArray() for name, m in models.items()}, body_col)
    decided = lambda name, m: F.when(1 / (1 + F.exp(-(F.col(name) + F.lit(m.intercept)))) > m.getThreshold(), 1.0).otherwise(0.0)
    return sums.select(*keep, *(decided(name, m).alias(name) for name, m in models.items()))


def probability_of(df: DataFrame, model: LogisticRegressionModel, tag: schemas.Tag, out: str = "p") -> DataFrame:
    """Append the model's probability of class 1 as a double column."""
    from pyspark.ml.functions import vector_to_array

    cols = _columns(tag)
    scored = model.copy()
    scored.setProbabilityCol(cols["probabilityCol"])
    scored.setRawPredictionCol(cols["rawPredictionCol"])
    scored.setPredictionCol(cols["predictionCol"])
    t = scored.transform(df)
    return t.withColumn(out, vector_to_array(F.col(cols["probabilityCol"]))[1]).drop(
        cols["probabilityCol"], cols["rawPredictionCol"], cols["predictionCol"]
    )


def area_under_roc(
    df: DataFrame, score_col: str, label_col: str, counts: tuple[int, int] | None = None
) -> tuple[int, int, float | None]:
    """``(n_pos, n_neg, auc)``: the chance a random positive outranks a random
    negative, ties counting one half; ``auc`` is None with only one class.

    Uses MLlib's exact (un-binned) ROC, which sorts the scores across the
    cluster instead of gathering them. ``counts`` (positives, negatives)
    skips the counting pass when the caller already knows them.
    """
    if counts is None:
        row = df.agg(
            F.sum(F.when(F.col(label_col) == 1, 1).otherwise(0)).alias("pos"),
            F.sum(F.when(F.col(label_col) == 0, 1).otherwise(0)).alias("neg"),
        ).first()
        counts = (int(row.pos or 0), int(row.neg or 0))
    n_pos, n_neg = counts
    if n_pos == 0 or n_neg == 0:
        return n_pos, n_neg, None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    data = df.select(F.col(score_col).cast("double").alias(score_col), F.col(label_col).cast("double").alias(label_col))
    return n_pos, n_neg, float(evaluator.evaluate(data))


def fold_of(id_col: Column, n_folds: int = N_FOLDS) -> Column:
    """A row's cross-validation fold, fixed by a hash of its id."""
    return F.pmod(F.xxhash64(id_col), F.lit(n_folds)).cast("int")


def with_folds(training: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Append ``_fold``. Cache the result to serve all tags, folds and fits."""
    return training.withColumn("_fold", fold_of(F.col("id"), n_folds))


def fold_metrics(
    training: DataFrame,
    tag: schemas.Tag,
    reg_params: list[float] | tuple[float, ...] = (REG_PARAM,),
    n_folds: int = N_FOLDS,
    parallelism: int = 4,
) -> list[dict]:
    """Held-out AUC of one tag for each regularisation value and fold.

    One dict per (value, fold): ``tag, reg_param, fold, n_test, auc`` (auc
    None when the held-out fold has one class). Folds come from a hash of
    the id, so reruns agree; the fits run concurrently as separate Spark
    jobs over one cached table: ``training`` itself if it comes from
    :func:`with_folds`.
    """
    shared = "_fold" in training.columns
    data = training if shared else with_folds(training, n_folds).cache()
    try:
        # Size and class mix of every fold in one pass.
        per_fold = {
            r["_fold"]: (int(r.pos), int(r.neg))
            for r in data.groupBy("_fold")
            .agg(
                F.sum(F.when(F.col(tag.name) == 1, 1).otherwise(0)).alias("pos"),
                F.sum(F.when(F.col(tag.name) == 0, 1).otherwise(0)).alias("neg"),
            )
            .collect()
        }
        total = tuple(sum(c[i] for c in per_fold.values()) for i in (0, 1))
        tasks = [(float(r), k) for r in reg_params for k in range(n_folds)]

        def run(task):
            reg, k = task
            pos, neg = per_fold.get(k, (0, 0))
            row = {"tag": tag.name, "reg_param": reg, "fold": k, "n_test": pos + neg, "auc": None}
            # A held-out fold with one class has no AUC, and one holding
            # every row leaves nothing to train on: no fit is needed.
            if pos and neg and (total[0] + total[1] > pos + neg):
                model = fit_classifier(data.where(F.col("_fold") != k), tag, reg)
                test = probability_of(data.where(F.col("_fold") == k), model, tag, "_p")
                _, _, row["auc"] = area_under_roc(test, "_p", tag.name, (pos, neg))
            return row

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(run, tasks))
    finally:
        if not shared:
            data.unpersist()


def held_out_probabilities(folded: DataFrame, tags: tuple[schemas.Tag, ...], parallelism: int = 6) -> DataFrame:
    """``tag``, ``label`` and ``p`` of every row and tag.

    ``folded`` comes from :func:`with_folds` and should be cached. A row's
    probability is that of a classifier trained on the other folds, or 0 if these
    have no rows. Training rows of one class give a constant probability.
    """
    folds = {r["_fold"]: r["count"] for r in folded.groupBy("_fold").count().collect()}
    total = sum(folds.values())

    def judged(task: tuple[int, schemas.Tag]) -> DataFrame:
        fold, t = task
        rows = folded.where(F.col("_fold") == fold)
        if folds[fold] == total:
            rows = rows.withColumn("p", F.lit(0.0))
        else:
            rows = probability_of(rows, fit_classifier(folded.where(F.col("_fold") != fold), t), t)
        return rows.select(F.lit(t.name).alias("tag"), F.col(t.name).cast("int").alias("label"), "p")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(judged, [(fold, t) for fold in folds for t in tags]))
    return reduce(DataFrame.union, parts, folded.sparkSession.createDataFrame([], "tag string, label int, p double"))


def threshold_table(judged: DataFrame, tags: tuple[schemas.Tag, ...], percents: tuple[int, ...] = tuple(range(5, 100, 5))) -> DataFrame:
    """Counts, precision and recall per tag and threshold.

    A row is predicted positive if its probability is strictly above the
    threshold. Rows are counted once by how many thresholds they pass, and the
    counts for each threshold are sums of these. Precision and recall are null
    where there is nothing to divide by.
    """
    steps = F.array(*(F.lit(x / 100) for x in percents))
    passed = F.size(F.filter(steps, lambda step: F.col("p") > step))
    counts = judged.groupBy("tag", passed.alias("passed")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("positive"))
    every = judged.sparkSession.createDataFrame([(t.name, x, i) for t in tags for i, x in enumerate(percents)], "tag string, threshold_pct int, place int")
    above = F.col("passed") > F.col("place")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    table = every.join(counts, "tag", "left").groupBy("tag", "threshold_pct").agg(
        total("n").alias("n_rows"),
        total("positive").alias("n_positive"),
        total(F.when(above, F.col("positive"))).alias("true_positive"),
        total(F.when(above, F.col("n") - F.col("positive"))).alias("false_positive"),
    )
    share = lambda part, whole: F.when(whole > 0, part / whole)
    hits = F.col("true_positive")
    return table.select("*", share(hits, hits + F.col("false_positive")).alias("precision"), share(hits, F.col("n_positive")).alias("recall"))


def cross_validate(
    training: DataFrame,
    tag: schemas.Tag,
    reg_params: list[float] | tuple[float, ...] = (REG_PARAM,),
    n_folds: int = N_FOLDS,
    parallelism: int = 4,
) -> tuple[list[dict], LogisticRegressionModel]:
    """:func:`fold_metrics`, then a refit on all rows with the regularisation
    value of best mean AUC (folds without an AUC are left out of the mean)."""
    metrics = fold_metrics(training, tag, reg_params, n_folds, parallelism)

    def mean_auc(reg: float) -> float:
        vals = [m["auc"] for m in metrics if m["reg_param"] == float(reg) and m["auc"] is not None]
        return sum(vals) / len(vals) if vals else float("-inf")

    best = max(reg_params, key=mean_auc)
    return metrics, fit_classifier(training, tag, best)


def metrics_frame(spark: SparkSession, metrics: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(m["tag"], m["reg_param"], m["fold"], m["n_test"], m["auc"]) for m in metrics],
        "tag string, reg_param double, fold int, n_test bigint, auc double",
    )
