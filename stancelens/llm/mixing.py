"""Document sampling rates that bring domains to target shares of all tokens.

Documents belong to domains to a degree: a naive Bayes classifier, learned from
a table of labelled documents, gives each one's domain probabilities from the
make-up of its text. Projected gradient descent then fits a rate of at least
zero for each document so that the expected tokens of every domain match its
target, by least squares of the relative errors. Only SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.common import read_table, saved

BINS = 12

#: Token shares that the corpus should have by quality label.
QUALITY_TARGETS = {"high": 0.95, "low": 0.05}


def _profile(text: Column, tokens: Column) -> dict[str, Column]:
    """Bins of a text's make-up; each has BINS values from 0."""
    per_word = lambda n, scale: F.least(F.lit(BINS - 1), F.ceil(scale * n / F.greatest(tokens, F.lit(1)))).cast("int")
    return {
        "size": F.least(F.lit(BINS - 1), F.floor(F.log2(tokens + 1))).cast("int"),
        "word_length": per_word(F.length(text), 1),
        "symbols": per_word(F.regexp_count(text, F.lit("[#*$%&|<>!]+")), 10),
        "capitals": per_word(F.regexp_count(text, F.lit("[A-Z]{2,}")), 10),
        "lines": per_word(F.regexp_count(text, F.lit("\n")), 40),
    }


def profiles(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, ``n_tokens`` (words between ASCII white space) and ``bins``."""
    keep = ["doc_id"] if keep is None else keep
    filled = F.coalesce(F.col(text), F.lit(""))
    counted = docs.select(*keep, filled.alias("__text")).withColumn("n_tokens", F.regexp_count("__text", F.lit(r"[^\x20\x09-\x0D]++")).cast("long"))
    bins = [x for x in _profile(F.col("__text"), F.col("n_tokens")).values()]
    return counted.select(*keep, "n_tokens", F.array(*bins).alias("bins"))


def fit_posteriors(described: DataFrame, labels: DataFrame, domains: list[str], key: str = "doc_id", prior: float = 1.0) -> Column | None:
    """The domain probabilities of ``bins`` as an array column, in order of ``domains``.

    ``labels`` has ``key`` and ``domain``; other domains and nulls are ignored.
    Returns None if no labelled document is there to learn from.
    """
    known = described.join(labels.where(F.col("domain").isin(domains)).select(key, "domain").distinct(), key)
    counts = known.select("domain", F.posexplode("bins").alias("feature", "bin")).groupBy("domain", "feature", "bin").count().collect()
    if not counts:
        return None
    features = 1 + max(r["feature"] for r in counts)
    table = np.full((len(domains), features, BINS), prior)
    for r in counts:  # at most domains x features x bins
        table[domains.index(r["domain"]), r["feature"], r["bin"]] += r["count"]
    sizes = table[:, 0].sum(axis=1)
    logs = np.log(table / table.sum(axis=2, keepdims=True))
    score = []
    for k, log in enumerate(logs):
        weights = F.array(*(F.lit(float(x)) for x in log.ravel()))
        place = lambda b, i: F.element_at(weights, i * BINS + b + 1)
        score.append(F.aggregate(F.transform("bins", place), F.lit(float(np.log(sizes[k] / sizes.sum()))), lambda s, x: s + x))
    scores = F.array(*score)
    shifted = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(shifted, lambda x: x / F.aggregate(shifted, F.lit(0.0), lambda s, y: s + y))


def _rate(steps: list[list[float]]) -> Column:
    """The rate of a document after some gradient steps, from its ``share`` array."""
    if not steps:
        return F.lit(1.0)
    numbers = F.array(*(F.array(*(F.lit(x) for x in step)) for step in steps))
    change = lambda step: F.aggregate(F.zip_with("share", step, lambda p, e: p * e), F.lit(0.0), lambda s, x: s + x)
    return F.aggregate(numbers, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - change(step)))


def fit_rates(described: DataFrame, targets: Mapping[str, float], tolerance: float = 1e-3, rounds: int = 60) -> list[list[float]]:
    """Gradient steps that take every rate from 1 to its fitted value.

    ``described`` has ``n_tokens`` and ``share``, in the order of ``targets``.
    A document's rate depends on its shares alone, so documents with equal shares
    are added up once and each round reads only these sums. Rounds end when all
    expected totals are within ``tolerance`` of their targets.
    """
    groups = saved(described.groupBy("share").agg(F.sum("n_tokens").alias("n")))
    goal = np.array(list(targets.values()), dtype=float)
    goal /= goal.sum()
    steps: list[list[float]] = []
    size = None
    for _ in range(rounds):
        expected = [F.sum(F.col("n") * _rate(steps) * F.col("share")[k]).alias(f"k{k}") for k in range(len(goal))]
        row = groups.agg(F.sum("n").alias("n"), *expected).first()
        if not row["n"]:
            break
        totals = np.array(row[1:]) / row["n"]
        size = totals if size is None else size
        error = totals - goal
        if (np.abs(error) <= tolerance * np.maximum(goal, 1e-9)).all():
            break
        steps.append([float(x) for x in error / np.maximum(size, 1e-9)])
    return steps


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], key: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``key``, ``n_tokens``, ``domains`` (probabilities) and ``rate`` of each document.

    Further columns named in ``keep`` follow the key.

    A rate of 2 means to use a document twice, 0.5 to use it with even chances,
    0 to leave it out. ``labels`` gives the ``domain`` of some documents and
    ``targets`` the wanted share of tokens of each domain; the total stays the
    same. Without labelled documents every rate is 1. Null and empty texts have
    no tokens. Repeated rows keep a row each.
    """
    domains = list(targets)
    keep = [key, *(keep or [])]
    described = saved(profiles(docs, text, keep))
    share = fit_posteriors(described, labels, domains, key)
    if share is None:
        return described.select(*keep, "n_tokens", F.lit(None).cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"))
    described = described.withColumn("share", F.transform(share, lambda x: F.round(x, 3)))
    steps = fit_rates(described, targets)
    names = F.array(*(F.lit(d) for d in domains))
    return described.select(*keep, "n_tokens", F.map_from_arrays(names, "share").alias("domains"), _rate(steps).alias("rate"))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The quality labels as domains ``high`` and ``low``."""
    labels = read_table(spark, folder, "labels").where("quality is not null")
    return labels.select("doc_id", F.when(F.col("quality") == 1, "high").otherwise("low").alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling rates of all documents for the target shares by quality."""
    return mix(read_table(spark, folder, "documents"), quality_labels(spark, folder), QUALITY_TARGETS)
