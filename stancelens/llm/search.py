"""Ranked lexical search of many queries at once over deduplicated word bags.

A document is reduced to the words that the queries use: how often it has each of
them, and a length factor. Documents alike in both get the same score for every
query. They form one class, found by a hash and confirmed by comparing the bags
themselves, which is scored once. The best classes of each query are then
expanded to their documents, in the order of their ids.

Scores follow BM25 in whole numbers: a word's weight times its saturated count in
the document, summed over the distinct words of the query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.llm.common import read_table, saved
from stancelens.llm.textblocks import ALPHANUMERIC, word_blocks

#: Words of queries, counted for each query, that one pass over the documents looks
#: for. It bounds what is sent to every executor: 16 bytes a word, and 16 for each
#: of the best classes of a query.
PASS_WORDS = 250_000
#: Scores that a task holds at a time.
_SCORES = 4_000_000
#: Stands for a missing id, which comes last.
_NO_ID = (1 << 63) - 1


@dataclass
class Queries:
    """Distinct words of some queries and which queries have them."""

    words: np.ndarray  # uint64 hashes, sorted
    bounds: np.ndarray  # queries[bounds[w]:bounds[w + 1]] have word w
    queries: np.ndarray
    count: int
    weight: np.ndarray  # of each word


def query_words(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    """``query`` and ``word`` (a hash), once for each word of a query.

    Rows with the same id make one query.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, words in word_blocks(batch.column(1), ALPHANUMERIC):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(lo + words.text_of())), pa.array(words.hash.view(np.int64))], names=["query", "word"])

    return queries.select(query_id, text).mapInArrow(split, f"query {queries.schema[query_id].dataType.simpleString()}, word long").distinct()


def bags(docs: DataFrame, doc_id: str, text: str, words: np.ndarray) -> DataFrame:
    """``id``, ``n`` (all words) and ``bag`` of each document.

    The bag has the number of each of the given words that the text holds and how
    often it does, as pairs of 32-bit numbers. It is null without any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        maybe = np.zeros(1 << 22, bool)
        maybe[known >> np.uint64(42)] = True
        for batch in batches:
            n, found = [np.empty(0, np.int64)], []
            for lo, hi, own in word_blocks(batch.column(1), ALPHANUMERIC):
                at = np.flatnonzero(maybe[own.hash >> np.uint64(42)])
                place = np.minimum(np.searchsorted(known, own.hash[at]), len(known) - 1)
                hit = known[place] == own.hash[at]
                pair, times = np.unique((own.text_of()[at[hit]] << 32) + place[hit], return_counts=True)
                packed = np.stack([pair & 0xFFFFFFFF, times], axis=1).astype(np.uint32)
                cuts = np.searchsorted(pair >> 32, np.arange(hi - lo + 1))
                n.append(own.n_words)
                found += [packed[a:b].tobytes() if a < b else None for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(n)), pa.array(found, pa.binary())], names=["id", "n", "bag"])

    return docs.select(doc_id, text).mapInArrow(count, f"id {docs.schema[doc_id].dataType.simpleString()}, n long, bag binary")


def _document_frequency(found: DataFrame, size: int) -> np.ndarray:
    """How many documents have each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32)[::2], minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": some, "df": total[some]})

    rows = found.select("bag").where("bag is not null").mapInArrow(count, "word long, df long").groupBy("word").agg(F.sum("df").alias("df")).toPandas()
    df = np.zeros(size, np.int64)
    df[rows["word"].to_numpy(np.int64)] = rows["df"]
    return df


def _class_scores(classes: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The k best classes of each task for each query, of equal ones the first."""
    shared = classes.sparkSession.sparkContext.broadcast(queries)

    def best(query, score, least, key):
        order = np.lexsort((key, least, -score, query))
        ordered = query[order]
        top = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]
        return [query[top], score[top], least[top], key[top]]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        held = [np.empty(0, np.int64)] * 4
        bar = np.zeros(q.count, np.int64)  # what a class must reach to be among the best so far
        step = max(1, _SCORES // max(q.count, 1))
        for batch in batches:
            key, m, least = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            every = batch.column(3).to_pylist()
            for at in range(0, len(every), step):
                part = every[at : at + step]
                pairs = np.frombuffer(b"".join(part), np.uint32).reshape(-1, 2).astype(np.int64)
                row = np.repeat(np.arange(len(part)), [len(b) // 8 for b in part])
                word, tf = pairs[:, 0], pairs[:, 1]
                gain = q.weight[word] * (1_000_000_000 * tf // (1000 * tf + 8 * m[at + row]))
                fan = q.bounds[word + 1] - q.bounds[word]
                score = np.zeros(len(part) * q.count)
                for lo, hi in _pieces(fan, _SCORES):
                    own = fan[lo:hi]
                    inside = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
                    to = q.queries[np.repeat(q.bounds[word[lo:hi]], own) + inside]
                    # Sums stay far below 2 ** 53, so doubles hold them exactly.
                    score += np.bincount(np.repeat(row[lo:hi], own) * q.count + to, np.repeat(gain[lo:hi], own), len(score))
                score = score.reshape(len(part), q.count).astype(np.int64)
                i, query = np.nonzero((score > 0) & (score >= bar))
                new = [query, score[i, query], least[at + i], key[at + i]]
                held = best(*(np.concatenate(x) for x in zip(held, new, strict=True)))
                full, times = np.unique(held[0], return_counts=True)
                last = np.searchsorted(held[0], full, side="right") - 1
                bar[full[times == k]] = held[1][last[times == k]]
        yield pa.RecordBatch.from_pydict(dict(zip(("query", "score", "least", "key"), held, strict=True)))

    return classes.select("key", "m", "least", "bag").mapInArrow(search, "query long, score long, least long, key long")


def _pieces(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring sizes that sum up to about ``limit``."""
    total = np.cumsum(sizes)
    lo = 0
    while lo < len(sizes):
        hi = max(lo + 1, int(np.searchsorted(total, (total[lo - 1] if lo else 0) + limit, side="right")))
        yield lo, hi
        lo = hi


def rank(queries: DataFrame, docs: DataFrame, query_id: str = "item_id", doc_id: str = "doc_id", text: str = "text", k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score``: the best ``k`` documents of each query.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z in
    lower case. Documents without a word of the query aren't listed. Equal scores
    go by ascending id, a missing one last. Rows of ``queries`` with the same id
    make one query; repeated documents keep a place each. Document ids are whole
    numbers.
    """
    spark = docs.sparkSession
    asked = saved(query_words(queries, query_id, text))
    passes = -(-asked.count() // PASS_WORDS)
    result = None
    for i in range(passes):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i)
        found = _rank_pass(part, docs, doc_id, text, k)
        result = found if result is None else result.union(found)
    kinds = {"query": queries.schema[query_id].dataType, "id": docs.schema[doc_id].dataType}
    if result is None:
        result = spark.createDataFrame([], f"query {kinds['query'].simpleString()}, rank int, id {kinds['id'].simpleString()}, score long")
    return result.toDF(query_id, "rank", doc_id, "score")


def _rank_pass(asked: DataFrame, docs: DataFrame, doc_id: str, text: str, k: int) -> DataFrame:
    """``rank`` for the queries of some (``query``, ``word``) rows, PASS_WORDS or so."""
    spark = docs.sparkSession
    pairs = asked.toArrow().combine_chunks()
    ids = pairs.column("query").combine_chunks().dictionary_encode(null_encoding="encode")
    words, word = np.unique(pairs.column("word").to_numpy().view(np.uint64), return_inverse=True)
    order = np.argsort(word, kind="stable")

    found = saved(bags(docs, doc_id, text, words))
    n_docs, n_words = found.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in _document_frequency(found, len(words)).tolist()]
    table = Queries(words, np.searchsorted(word[order], np.arange(len(words) + 1)), ids.indices.to_numpy()[order].astype(np.int64), len(ids.dictionary), np.array(weight, np.int64))

    # 90 times the length against the mean; decimals leave room for any product.
    m = F.expr(f"10 + (cast(90 * n as decimal(19)) * cast({n_docs} as decimal(19))) div cast({max(n_words, 1)} as decimal(19))")
    found = found.where("bag is not null").withColumn("m", m).withColumn("key", F.xxhash64("m", "bag"))
    same = ["key", "m", "bag"]  # the hash is confirmed by the bag itself
    least = F.coalesce(F.min("id").cast("long"), F.lit(_NO_ID)).alias("least")
    classes = found.groupBy(*same).agg(least)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "least", "key")
    won = saved(_class_scores(classes, table, k).withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k).drop("place"))

    members = found.join(F.broadcast(won.select("key").distinct()), "key")
    members = members.withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy(F.asc_nulls_last("id")))).where(F.col("place") <= k)
    members = members.withColumn("least", F.coalesce(F.min("id").over(Window.partitionBy(*same)).cast("long"), F.lit(_NO_ID)))
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(ids.dictionary)), pa.int64()), "name": ids.dictionary}))
    listed = won.join(members.select("key", "least", "id"), ["key", "least"])
    listed = listed.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))).where(F.col("rank") <= k)
    return listed.join(names, "query").select(F.col("name").alias("query"), "rank", "id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank(read_table(spark, folder, "benchmark"), read_table(spark, folder, "documents"))


_TERMS = r"""unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

BENCHMARK_SEARCH_SQL = f"""
WITH words AS (SELECT doc_id, {_TERMS} FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
totals AS (SELECT count(*) AS n_docs, CAST(sum(n) AS BIGINT) AS n_words FROM lengths),
items AS (SELECT DISTINCT item_id, {_TERMS} FROM benchmark),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM items) GROUP BY ALL),
weights AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM counts, totals GROUP BY term),
scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // n_words)))) AS BIGINT) AS score
  FROM items JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY item_id, doc_id),
ranked AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score FROM scores WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 10
"""
