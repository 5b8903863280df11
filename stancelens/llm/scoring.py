"""Language-model scores of documents.

``score`` is the log-probability of a text under a lattice: each word counts with
all its segmentations into the pieces of an existing vocabulary, and as a whole if
training texts have it. Pieces and words are as likely as in the training texts.
``base_score`` is an add-one unigram model over whole words, counted on the
training documents, for comparison.

The corpus has far more distinct words than fit one machine, so words and their
counts meet in hash buckets. Frequent words would overload a bucket; there are
few of them by definition, so their counts go to every task instead. Tokens
travel as packed arrays, one row for a bucket and a block of texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.common import fold, read_table, saved
from stancelens.llm.lattice import count_pieces, learn_pieces, log_probabilities, read_pieces
from stancelens.llm.textblocks import LOWER, NON_SPACE, sums_by_text, word_blocks

#: Words with more than this share of all tokens, at most 65,536, are frequent.
FREQUENT_SHARE = 1 / 65536
_FLUSH = 2_000_000
_BLOCK = 4 << 20
#: Bucket of the counts of vocabulary pieces.
_PIECES = -1


def _buckets(spark: SparkSession) -> int:
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the hashes by bucket, the buckets present and their bounds."""
    bucket = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    present, at = np.unique(bucket[order], return_index=True)
    return order, present, np.append(at, len(hashes))


def _merge(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(hashes):
        return hashes, counts
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    return hashes[first], np.add.reduceat(counts, first)


def _array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All packed arrays of a column in one."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype=dtype)


def count_words(texts: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """Occurrences of every distinct word, packed by hash bucket.

    Rows: ``bucket``, ``hashes`` (sorted), ``counts``, ``tokens``, ``types``. One
    more row, with bucket -1, counts the pieces of all words by their ids.
    """
    buckets = _buckets(texts.sparkSession)

    def packed(hashes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, counts = _merge(hashes, counts)
        order, present, cuts = _by_bucket(hashes, buckets)
        hashes, counts = hashes[order], counts[order]
        cut = lambda x: [x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.RecordBatch.from_pydict({"bucket": present.astype(np.int32), "hashes": pa.array(cut(hashes), pa.binary()), "counts": pa.array(cut(counts), pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        model = read_pieces(vocabulary)
        pieces = np.zeros(model.vocab_size(), np.int64)
        for batch in batches:
            for _, _, words in word_blocks(batch.column(0), NON_SPACE, _BLOCK):
                h, first, n = np.unique(words.hash, return_index=True, return_counts=True)
                data = LOWER[words.data].tobytes()
                spans = zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)
                pieces += count_pieces(model, [data[a:b].decode() for a, b in spans], n)
                hashes, counts = np.concatenate([hashes, h]), np.concatenate([counts, n])
                if len(hashes) > _FLUSH:
                    hashes, counts = _merge(hashes, counts)
                    if len(hashes) > _FLUSH // 2:
                        yield from packed(hashes, counts)
                        hashes, counts = hashes[:0], counts[:0]
        if len(hashes):
            yield from packed(hashes, counts)
        ids = np.flatnonzero(pieces)
        if len(ids):
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([_PIECES], pa.int32()), "hashes": [ids.astype(np.uint64).tobytes()], "counts": [pieces[ids].tobytes()]})

    def merge(table: pa.Table) -> pa.Table:
        hashes, counts = _merge(_array(table["hashes"], np.uint64), _array(table["counts"], np.int64))
        return pa.table({"bucket": table["bucket"][:1], "hashes": [hashes.tobytes()], "counts": [counts.tobytes()], "tokens": [int(counts.sum())], "types": [len(hashes)]})

    rows = texts.select(text).mapInArrow(count, "bucket int, hashes binary, counts binary")
    return rows.groupBy("bucket").applyInArrow(merge, "bucket int, hashes binary, counts binary, tokens long, types long")


def _frequent(counts: DataFrame, above: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the words that occur more than ``above`` times."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, n = _array(batch.column("hashes"), np.uint64), _array(batch.column("counts"), np.int64)
            yield pa.RecordBatch.from_pydict({"hash": hashes[n > above].view(np.int64), "n": n[n > above]})

    found = counts.select("hashes", "counts").mapInArrow(pick, "hash long, n long").toPandas()
    hashes = found["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["n"].to_numpy(np.int64)[order]


def _look_up(hashes: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each hash among the sorted keys, or 0."""
    if not len(keys):
        return np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[at] == hashes, values[at], 0)


def score(docs: DataFrame, training: Column, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document; word counts come from rows where ``training`` holds.

    Words end at ASCII white space, A-Z count as a-z, and each text ends with an
    end token. Returns the id, ``n_tokens``, ``n_known`` (tokens that training
    texts have), ``train_tokens``, ``base_score`` and ``score`` (both log10). A
    null text is an empty one. Rows may repeat. ``docs`` should read a stored
    table, so that a task that runs again sees the same rows.
    """
    spark = docs.sparkSession
    with open(vocabulary, "rb") as file:
        model = file.read()
    train = docs.where(training)
    every = saved(count_words(train, model, text))
    counts = every.where(F.col("bucket") != _PIECES)
    ends = train.count()
    seen = np.zeros(read_pieces(model).vocab_size(), np.int64)
    for row in every.where(F.col("bucket") == _PIECES).collect():
        seen[np.frombuffer(row["hashes"], np.uint64).astype(np.int64)] = np.frombuffer(row["counts"], np.int64)
    pieces = spark.sparkContext.broadcast(learn_pieces(model, seen, ends))
    sums = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("n"), F.coalesce(F.sum("types"), F.lit(0)).alias("v")).first()
    tokens, types = sums["n"] + ends, sums["v"] + (ends > 0)
    frequent = spark.sparkContext.broadcast(_frequent(counts, tokens * FREQUENT_SHARE))
    unit = float(np.log10(tokens + types + 1))
    # Training texts have a new word about as often as they have distinct ones,
    # so that is the weight of the segmentations beside the count of the word.
    new = float(types + 1)

    def likely(n: np.ndarray, lattice: np.ndarray) -> np.ndarray:
        """log10 probability of words by their counts and their segmentations."""
        with np.errstate(divide="ignore"):
            return (np.logaddexp(np.log(n), np.log(new) + lattice.astype(np.float64)) - np.log(tokens + new)) / np.log(10)

    buckets = _buckets(spark)
    kind = docs.schema[doc_id].dataType.simpleString()

    # Every block of texts sends one row with its ids and sums so far (bucket
    # below 0) and one row for each bucket with its less frequent words.
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        keys, values = frequent.value
        for batch in batches:
            for lo, hi, words in word_blocks(batch.column(1), NON_SPACE, _BLOCK):
                uniq, first, of = np.unique(words.hash, return_index=True, return_inverse=True)
                known = _look_up(uniq, keys, values)
                lattice = log_probabilities(pieces.value, LOWER[words.data], words.start[first], words.end[first]).astype(np.float32)
                n = known[of]
                base = sums_by_text(np.log10(n + 1.0), words.bounds) + np.log10(ends + 1.0)
                total = sums_by_text(likely(known, lattice)[of], words.bounds) + likely(np.array([ends]), np.array([pieces.value.end]))
                known_tokens = sums_by_text((n > 0).astype(np.int64), words.bounds) + (ends > 0)
                rare = np.flatnonzero(n == 0)
                text = words.text_of()[rare].astype(np.uint32)
                order, present, cuts = _by_bucket(words.hash[rare], buckets)
                hashes, text = words.hash[rare][order], text[order]
                segmented = lattice[of][rare][order]
                cut = lambda x: [x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                one, rows = len(present), len(present) + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.append(present.astype(np.int32), -1 - block % buckets).astype(np.int32)),
                        pa.array(np.full(rows, block)),
                        pa.array([*cut(hashes), None], pa.binary()),
                        pa.array([*cut(text), None], pa.binary()),
                        pa.array([None] * one + [known_tokens.astype(np.int64).tobytes()], pa.binary()),
                        pa.array([None] * one + [base.tobytes()], pa.binary()),
                        pa.array([None] * one + [(words.n_words + 1).astype(np.int64).tobytes()], pa.binary()),
                        pa.array([*cut(segmented), total.tobytes()], pa.binary()),
                        pa.array([None] * one + [batch.column(0)[lo:hi].to_pylist()], pa.list_(batch.schema.field(0).type)),
                    ],
                    names=names,
                )
                block += 1

    names = ["bucket", "block", "hashes", "texts", "known", "base", "n", "total", "ids"]
    schema = f"bucket int, block long, hashes binary, texts binary, known binary, base binary, n binary, total binary, ids array<{kind}>"

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        """Sum what the words of one bucket add to each text."""
        if key[0].as_py() < 0:
            return table.drop_columns(["bucket", "hashes", "counts"])
        held = table.filter(pa.compute.is_valid(table["counts"]))
        keys, values = _array(held["hashes"], np.uint64), _array(held["counts"], np.int64)
        asked = table.filter(pa.compute.is_null(table["counts"]))
        out: dict[str, list] = {"block": asked["block"].to_pylist(), "texts": [], "known": [], "base": [], "total": []}
        for hashes, texts, segmented in zip(*(asked[c].to_pylist() for c in ("hashes", "texts", "total")), strict=True):
            n = _look_up(np.frombuffer(hashes, np.uint64), keys, values)
            text, of = np.unique(np.frombuffer(texts, np.uint32)[n > 0], return_inverse=True)
            lattice = np.frombuffer(segmented, np.float32)[n > 0]
            n = n[n > 0]
            more = likely(n, lattice) - likely(np.zeros(len(n)), lattice)
            out["total"].append(np.bincount(of, weights=more, minlength=len(text)).astype(np.float64).tobytes())
            out["texts"].append(text.tobytes())
            out["known"].append(np.bincount(of, minlength=len(text)).astype(np.int64).tobytes())
            out["base"].append(np.bincount(of, weights=np.log10(n + 1.0), minlength=len(text)).astype(np.float64).tobytes())
        rows = len(out["block"])
        types = {"block": pa.int64(), "texts": pa.binary(), "known": pa.binary(), "base": pa.binary(), "total": pa.binary()}
        result = pa.table({k: pa.array(v, types[k]) for k, v in out.items()})
        for name in ("n", "ids"):
            result = result.append_column(name, pa.nulls(rows, table.schema.field(name).type))
        return result.select([c for c in table.column_names if c in result.column_names])

    def finish(table: pa.Table) -> pa.Table:
        own = table.filter(pa.compute.is_valid(table["n"]))
        known, base, total = _array(own["known"], np.int64).copy(), _array(own["base"], np.float64).copy(), _array(own["total"], np.float64).copy()
        added = table.filter(pa.compute.is_null(table["n"]))
        text = _array(added["texts"], np.uint32)
        known += np.bincount(text, weights=_array(added["known"], np.int64), minlength=len(known)).astype(np.int64)
        base += np.bincount(text, weights=_array(added["base"], np.float64), minlength=len(base))
        total += np.bincount(text, weights=_array(added["total"], np.float64), minlength=len(total))
        n = _array(own["n"], np.int64)
        ids = own["ids"].combine_chunks().flatten()
        return pa.table({"id": ids, "n_tokens": n, "n_known": known, "base_score": base - n * unit, "score": total})

    sent = docs.select(doc_id, text).mapInArrow(send, schema)
    both = sent.unionByName(counts.select("bucket", "hashes", "counts"), allowMissingColumns=True)
    parts = both.groupBy("bucket").applyInArrow(answer, f"block long, texts binary, known binary, base binary, n binary, total binary, ids array<{kind}>")
    done = parts.groupBy("block").applyInArrow(finish, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return done.select(F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Scores of every document; six of seven folds are the training texts.

    ``vocabulary`` is a SentencePiece model file, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = fold("doc_id", 7) == 2
    scored = score(read_table(spark, folder, "documents"), ~held_out, vocabulary)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
