"""Language identification as inference of a mixture of languages.

A text is seen as words drawn from a few languages in unknown proportions.
Each language has a multinomial over hashed byte trigrams, learned from
labelled texts. For a text, expectation-maximisation estimates the
proportions from the likelihoods of its words, and languages whose removal
costs less likelihood than a penalty (half the log of the number of words, as
in the Bayesian information criterion) leave the set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.common import bounded_sample, fold, read_table
from stancelens.llm.textblocks import LETTERS, LOWER, blocks

UNDETERMINED = "und"
GRAM_BITS = 16


@dataclass
class LanguageModel:
    """Log-likelihoods of hashed trigrams: one column for each bucket."""

    languages: list[str]  # sorted
    gram_scores: np.ndarray  # float32, languages x 2 ** GRAM_BITS


def _letters(data: np.ndarray) -> np.ndarray:
    """Bytes with letters in lower case and all others as space.

    Lower case covers ASCII and the accented Latin letters whose UTF-8 form
    starts with the byte C3.
    """
    out = np.where(LETTERS[data], LOWER[data], np.uint8(32))
    accented = np.zeros(len(data), dtype=bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[accented] += 32
    return out


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets at each letter of each word, word starts, text bounds in words."""
    text = _letters(data)
    letter = text != 32
    before = np.zeros(len(text) + 2, dtype=np.uint32)
    before[2:] = text
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    cut = bounds[1:-1]
    cut = cut[cut < len(text)]
    starts[cut[letter[cut]]] = True  # a word never spans two texts
    code = before[2:] | np.where(starts, 32, before[1:-1]) << 8
    first_two = starts.copy()
    first_two[1:] |= starts[:-1]
    code |= np.where(first_two, 32, before[:-2]) << 16
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
    at = np.flatnonzero(letter)
    position = np.concatenate([[0], np.cumsum(letter)])
    word_starts = position[np.flatnonzero(starts)]
    return bucket[at], word_starts, np.searchsorted(word_starts, position[bounds])


def fit(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", rows_per_language: int = 3000, prior: float = 0.1) -> LanguageModel:
    """Learn trigram likelihoods from texts with a label.

    At most about ``rows_per_language`` texts of each language are read, chosen
    by a hash of ``key``; all rows without text or label are ignored. The model
    has a fixed number of buckets for each language.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    rows = bounded_sample(rows, [label], rows_per_language, key).select(F.col(text).alias("text"), F.col(label).alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), dtype=object)
            for lo, hi, data, bounds in blocks(batch.column("text")):
                bucket, word_starts, words = _grams(data, bounds)
                ends = np.append(word_starts, len(bucket))[words]
                for i in range(hi - lo):
                    total = totals.setdefault(labels[lo + i], np.zeros(1 << GRAM_BITS, np.int64))
                    np.add.at(total, bucket[ends[i] : ends[i + 1]], 1)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"label": pa.array([name] * len(at), pa.string()), "bucket": at.astype(np.int32), "n": total[at]})

    counts = rows.mapInArrow(count, "label string, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["label"].unique())
    table = np.full((1 << GRAM_BITS, len(languages)), prior)
    column = counts["label"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    table[counts["bucket"].to_numpy(np.int64), column] += counts["n"].to_numpy(np.float64)
    return LanguageModel(languages, np.ascontiguousarray(np.log(table / table.sum(axis=0)).T.astype(np.float32)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[:, bounds[i]:bounds[i + 1]]; every range has a member."""
    return np.add.reduceat(values, bounds[:-1], axis=1, dtype=np.float64)


def _proportions(likelihood: np.ndarray, bounds: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """EM over the words of every text at once: proportions and log-likelihoods.

    Arrays hold a row for each language, so that each step runs over contiguous
    words.
    """
    n_words = np.diff(bounds)
    share = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for left in range(rounds, -1, -1):
        joint = np.repeat(share, n_words, axis=1)
        joint *= likelihood
        total = joint.sum(axis=0)
        np.maximum(total, np.float32(1e-30), out=total)
        if not left:
            return share, _sums(np.log(total)[None], bounds)[0]
        joint /= total
        share = (_sums(joint, bounds) / n_words).astype(np.float32)
    raise AssertionError("unreachable")


def mixtures(model: LanguageModel, data: np.ndarray, bounds: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Language proportions of each text; all zero for a text without letters."""
    bucket, word_starts, words = _grams(data, bounds)
    texts, k = len(bounds) - 1, len(model.languages)
    out = np.zeros((texts, k))
    if not len(word_starts) or not k:
        return out
    scores = np.stack([np.add.reduceat(row[bucket], word_starts) for row in model.gram_scores])
    scores -= scores.max(axis=0)
    likelihood = np.exp(scores)
    filled = np.flatnonzero(np.diff(words))  # texts with a word
    words = np.append(words[filled], words[-1])
    n_words = np.diff(words)
    penalty = 0.5 * np.log(np.maximum(n_words, 2))
    allowed = np.ones((k, len(filled)), dtype=np.float32)
    share, fit_ = _proportions(likelihood, words, allowed, rounds)

    # No set of two or more fits better than the full one, so where the best
    # single language comes within one penalty of it, that language is the set.
    alone = _sums(np.maximum(scores, np.log(np.float32(1e-30))), words)
    single = alone.max(axis=0) + penalty >= fit_
    share[:, single] = np.arange(k)[:, None] == alone.argmax(axis=0)[single]

    open_ = np.flatnonzero(~single)
    while len(open_):  # else drop the weakest language while the penalised likelihood grows
        trial = allowed[:, open_].copy()
        trial[np.where(trial > 0, share[:, open_], np.inf).argmin(axis=0), np.arange(len(open_))] = 0
        pick = np.concatenate([np.arange(words[i], words[i + 1]) for i in open_])
        sub = np.concatenate([[0], np.cumsum(n_words[open_])])
        new_share, new_fit = _proportions(likelihood[:, pick], sub, trial, rounds)
        better = new_fit + penalty[open_] >= fit_[open_]
        done = open_[better]
        allowed[:, done], share[:, done], fit_[done] = trial[:, better], new_share[:, better], new_fit[better]
        open_ = done[allowed[:, done].sum(axis=0) > 1]
    out[filled] = share.T
    return out


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_mix`` to the ``keep`` columns.

    ``lang_pred`` is the language with the largest proportion (the first by
    name if equal), ``score`` that proportion, ``lang_mix`` all proportions
    above zero. A null text, or one without a letter, is ``und`` with score 0,
    and so is every text if the model has no language.
    """
    keep = ["doc_id"] if keep is None else keep
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*keep, F.col(text).alias("__text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("__letters"))
    schema = source.select(*keep).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            parts = [mixtures(model, data, bounds) for _, _, data, bounds in blocks(batch.column("__text"))]
            share = np.concatenate(parts) if parts else np.zeros((0, len(names) - 1))
            letters = batch.column("__letters").to_numpy(zero_copy_only=False) & (share.sum(axis=1) > 0)
            share[~letters] = 0
            padded = np.column_stack([share, np.zeros(len(share))])
            best = np.where(letters, padded.argmax(axis=1), len(names) - 1)
            mix = [[(names[k], float(row[k])) for k in np.flatnonzero(row > 1e-3)] for row in share]
            columns = [batch.column(i) for i in range(len(keep))] + [
                pa.array(names[best], pa.string()),
                pa.array(np.clip(padded[np.arange(len(best)), best], 0, 1)),
                pa.array(mix, pa.map_(pa.string(), pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "lang_pred", "score", "lang_mix"])

    return source.mapInArrow(predict, f"{fields}, lang_pred string, score double, lang_mix map<string, double>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = fit(docs.where(~F.col("held_out")))
    return identify(docs, model, keep=["doc_id", "held_out"]).select("doc_id", "held_out", "lang_pred", "score", "lang_mix")
