"""Toxic passages as maximal scoring segments of a text.

Every word gets a score: the log-odds of its strongest toxic feature (the word
itself, its first letters, or the pair with the word before it), estimated with
a Dirichlet prior from labelled texts, or a small loss if it has none. A linear
scan then finds all maximal scoring segments. In clean text the scores of such
segments follow an extreme-value law. It turns each segment's score into the
number of equally good segments to expect in a clean text of the same length;
the document's score sums the evidence of all that are rarer than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.common import bounded_sample, fold, read_table, saved
from stancelens.llm.textblocks import BYTE_VALUE, LETTERS, Words, mix, word_blocks

#: Lengths in bytes of the word beginnings that count as features.
PREFIXES = (4, 5, 6)
#: Score of a word without a toxic feature.
DRIFT = -0.25


@dataclass
class ToxicityModel:
    features: np.ndarray  # uint64 hashes, sorted
    log_odds: np.ndarray
    decay: float = 1.0  # of the extreme-value law, for each point of score
    rate: float = 1e-4  # chance segments for each word of clean text
    cut: float = 1.0  # evidence at which a text scores 0.5


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of one kind of feature at a time, with the words that have them."""
    yield words.hash, np.arange(len(words.hash))
    length = words.end - words.start
    for size in PREFIXES:
        at = np.flatnonzero(length > size)
        h = np.full(len(at), size, dtype=np.uint64)
        for i in range(size):
            h = h * np.uint64(0x9E3779B97F4A7C15) + BYTE_VALUE[words.data[words.start[at] + i]]
        yield mix(h), at
    pairs, first = words.shingles(2)
    yield pairs, first + 1


def _texts_by_feature(rows: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    """How many texts have each feature (of those in ``only``, if given)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in word_blocks(batch.column("text"), LETTERS, size=8 << 20):
                text_of = words.text_of().astype(np.uint64)
                for h, at in _features(words):
                    if only is not None:
                        known = np.isin(h, only)
                        h, at = h[known], at[known]
                    h = h[np.unique(mix(h) + text_of[at], return_index=True)[1]]  # once for each text
                    h, n = np.unique(h, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"feature": h.view(np.int64), "n": n})

    return rows.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def _without_copies(rows: DataFrame) -> DataFrame:
    """One text of each label from every group of close copies.

    Copies share their rarest-hashing run of five words at either end of the
    hash range more often than not. Without this, the wording of one text that
    was copied many times would look like a sign of its label.
    """

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = [], []
            for lo, hi, words in word_blocks(batch.column("text"), LETTERS):
                h, first = words.shingles(5)
                cuts = np.searchsorted(first, words.bounds)
                for i in range(hi - lo):
                    own = h[cuts[i] : cuts[i + 1]]
                    own = own if len(own) else words.hash[words.bounds[i] : words.bounds[i + 1]].sum(keepdims=True)
                    low.append(own.min())
                    high.append(own.max())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("text"), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (low, high))],
                names=["label", "text", "low", "high"],
            )

    marked = rows.mapInArrow(ends, f"label {rows.schema['label'].dataType.simpleString()}, text string, low long, high long")
    return marked.dropDuplicates(["label", "low"]).dropDuplicates(["label", "high"]).select("label", "text")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    rows_per_class: int = 4000,
    min_texts: int = 5,
    min_evidence: float = 25.0,
    min_log_odds: float = 3.0,
    prior: float = 0.5,
) -> ToxicityModel:
    """Learn toxic features from texts that ``labels`` marks 1 (toxic) or 0.

    At most about ``rows_per_class`` texts of each class are used, chosen by a
    hash of ``key``; rows without text or label are ignored, and a text with
    several labels counts as toxic if one says so. A feature counts if at least
    ``min_texts`` toxic texts have it, its log-odds reach ``min_log_odds`` and
    the likelihood-ratio statistic of its counts ``min_evidence``. Without labelled texts of
    both classes the model finds nothing.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0))
    chosen = bounded_sample(known, ["label"], rows_per_class, key)  # a few thousand ids and labels
    rows = docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
    rows = saved(_without_copies(rows.select("label", "text")))
    used = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n1, n0 = used.get(1, 0), used.get(0, 0)

    # Candidates come from a bounded number of texts, and so are bounded too.
    toxic = _texts_by_feature(rows.where("label = 1")).where(F.col("n") >= min_texts).toPandas()
    features = toxic["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    features, a = features[order], toxic["n"].to_numpy(np.float64)[order]
    clean = _texts_by_feature(rows.where("label = 0"), features).toPandas()
    b = np.zeros(len(features))
    b[np.searchsorted(features, clean["feature"].to_numpy(np.int64).view(np.uint64))] = clean["n"]

    log_odds = np.log((a + prior) / (n1 - a + prior)) - np.log((b + prior) / (n0 - b + prior))
    both = (a + b) / (n1 + n0)
    term = lambda x, n, p: x * np.log(np.maximum(x, 1e-9) / (n * p)) + (n - x) * np.log(np.maximum(n - x, 1e-9) / np.maximum(n * (1 - p), 1e-9))
    keep = (log_odds >= min_log_odds) & (2 * (term(a, n1, both) + term(b, n0, both)) >= min_evidence)
    return _calibrated(ToxicityModel(features[keep], log_odds[keep]), rows, sizes)


def _calibrated(model: ToxicityModel, rows: DataFrame, sizes: dict[int, int]) -> ToxicityModel:
    """Fit the extreme-value law to the clean texts and the cut to all."""
    found = _segments(rows.select("label", "text"), ["label"], model).select("label", "n_words", F.expr("transform(passages, p -> p.score)").alias("s")).toPandas()
    clean = found[found["label"] == 0]
    chance = np.array([x for s in clean["s"] for x in s])
    decay = (len(chance) + 1) / (chance.sum() + 1 / 0.7)
    model = replace(model, decay=float(decay), rate=float((len(chance) + 0.5) / max(clean["n_words"].sum(), 1)))
    score = np.array([_evidence(model, n, s) for n, s in zip(found["n_words"], found["s"], strict=True)])
    toxic = found["label"].to_numpy() == 1
    weight = np.where(toxic, sizes[1] / max(toxic.sum(), 1), sizes[0] / max((~toxic).sum(), 1))
    levels = np.unique(score)
    cuts = np.append((levels[1:] + levels[:-1]) / 2, levels[-1] + 1)
    errors = [(weight * ((score >= c) != toxic)).sum() for c in cuts]
    return replace(model, cut=float(max(cuts[int(np.argmin(errors))], 1e-3)))


def _evidence(model: ToxicityModel, n_words: int, scores: np.ndarray) -> float:
    """Sum of -log(expected chance segments) over those expected less than once."""
    if not len(scores):
        return 0.0
    return float(np.maximum(model.decay * np.asarray(scores) - np.log(model.rate * max(n_words, 1)), 0).sum())


def maximal_segments(at: np.ndarray, gain: np.ndarray, drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, as (first, last, score).

    ``at`` are the places with a positive score ``gain``, in order; every other
    place scores ``drift`` < 0. Each new place is joined with an earlier segment
    as long as that raises the score of both, which takes linear time in all.
    """
    # First and last place, total before and after, and the last earlier segment
    # with a smaller total before it: following these, no segment is passed twice.
    found: list[list] = []
    total, last = 0.0, -1
    for i, g in zip(at.tolist(), gain.tolist(), strict=True):
        before = total + drift * (i - last - 1)
        total, last = before + g, i
        first, j = i, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            first, _, before, _, back = found[j]
            del found[j:]
            j = back
        found.append([first, i, before, total, j])
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _word_scores(model: ToxicityModel, words: Words) -> np.ndarray:
    scores = np.zeros(len(words.hash))
    if len(model.features):
        top = model.features >> np.uint64(44)
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[top] = True
        for h, at in _features(words):
            some = np.flatnonzero(maybe[h >> np.uint64(44)])
            place = np.minimum(np.searchsorted(model.features, h[some]), len(model.features) - 1)
            hit = model.features[place] == h[some]
            np.maximum.at(scores, at[some[hit]], model.log_odds[place[hit]])
    return scores


def _segments(docs: DataFrame, keep: list[str], model: ToxicityModel) -> DataFrame:
    """``keep`` columns, n_words, evidence and passages of the column ``text``."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("text", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            n_words, evidence, passages = [np.empty(0, np.int64)], [], []
            for lo, hi, words in word_blocks(batch.column("text"), LETTERS):
                scores = _word_scores(model, words)
                hits = np.flatnonzero(scores)
                cuts = np.searchsorted(hits, words.bounds)
                n_words.append(words.n_words)
                for i in range(hi - lo):
                    own, first = hits[cuts[i] : cuts[i + 1]], words.bounds[i]
                    found = maximal_segments(own - first, scores[own]) if len(own) else []
                    evidence.append(_evidence(model, words.bounds[i + 1] - first, np.array([s for _, _, s in found])))
                    passages.append([(words.data[words.start[first + a] : words.end[first + b]].tobytes().decode("utf-8", "replace"), a, b, s) for a, b, s in found])
            columns = [*(batch.column(k) for k in keep), pa.array(np.concatenate(n_words)), pa.array(evidence, pa.float64()), pa.array(passages, pa.list_(passage))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "n_words", "evidence", "passages"])

    schema = f"{fields}, n_words long, evidence double, passages array<struct<text: string, first_word: long, last_word: long, score: double>>"
    return docs.select(*keep, "text").mapInArrow(search, schema)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, ``predicted`` and ``passages`` to the ``keep`` columns.

    ``score`` runs from 0 to 1 and ``predicted`` is 1 from 0.5 on. Passages are
    the maximal scoring segments with their word numbers. A null, empty or
    wordless text scores 0 and has none.
    """
    keep = ["doc_id"] if keep is None else keep
    renamed = docs.select(*keep, F.col(text).alias("__text")).withColumnsRenamed({k: f"__{i}" for i, k in enumerate(keep)}).withColumnRenamed("__text", "text")
    found = _segments(renamed, [f"__{i}" for i in range(len(keep))], model)
    value = F.col("evidence") / (F.col("evidence") + F.lit(model.cut))
    return found.select(*[F.col(f"__{i}").alias(k) for i, k in enumerate(keep)], value.alias("score"), (F.col("evidence") >= model.cut).cast("int").alias("predicted"), "passages")


def fit_on_folder(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> ToxicityModel:
    """The model learned from labelled documents of four of five folds."""
    docs = read_table(spark, folder, "documents") if docs is None else docs
    return fit(docs, read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    return score(docs, fit_on_folder(spark, folder), keep=["doc_id", "held_out"])
