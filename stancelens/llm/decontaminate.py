"""Benchmark passages in training documents, found by winnowing.

Both sides are reduced to fingerprints: of every few neighbouring word k-grams
the one with the smallest hash. Any shared run of ``window`` words then has a
fingerprint in common. Equal fingerprints are joined and each hit is extended
over its neighbouring words, which confirms or refutes it and gives its exact
extent. Items shorter than a window are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.common import bitmap, in_bitmap, read_table, saved
from stancelens.llm.textblocks import ALPHANUMERIC, Words, mix, word_blocks

WINDOW = 13
GRAM = 9
#: Fingerprints of items that are sent to every executor (about 200 bytes each); more are joined by a shuffle.
BROADCAST_PRINTS = 200_000


def _winnow(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints (hash, first word) that every run of ``window`` words shares."""
    h, first = words.shingles(gram)
    span = window - gram + 1  # k-grams in a window
    n = len(h) - span + 1
    if n <= 0:
        return h[:0], first[:0]
    least = h[:n].copy()
    for i in range(1, span):
        np.minimum(least, h[i : i + n], out=least)
    whole = first[span - 1 :] - first[:n] == span - 1  # the window lies within one text
    chosen = np.zeros(len(h), dtype=bool)
    for i in range(span):
        chosen[i : i + n] |= (h[i : i + n] == least) & whole
    return h[chosen], first[chosen]


def _context(words: Words, first: np.ndarray, size: int, reach: int) -> np.ndarray:
    """Hashes of the words around each hit, 0 beyond the ends of its text."""
    text = np.searchsorted(words.bounds, first, side="right") - 1
    at = first[:, None] + np.arange(-reach, size + reach)
    inside = (at >= words.bounds[text][:, None]) & (at < words.bounds[text + 1][:, None])
    return np.where(inside, words.hash[np.clip(at, 0, len(words.hash) - 1)], np.uint64(0))


def _fingerprints(words: Words, window: int, gram: int, lengths: list[int], whole_only: bool) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """(hashes, first words, words in the gram, words of context on each side)."""
    yield *_winnow(words, window, gram), gram, window - gram
    for size in lengths:  # items of fewer words than a window
        h, first = words.shingles(size)
        if whole_only:
            text = np.searchsorted(words.bounds, first, side="right") - 1
            own = words.n_words[text] == size
            h, first = h[own], first[own]
        yield mix(h + np.uint64(size)), first, size, 0


_HIT = pa.struct([("fp", pa.int64()), ("at", pa.int64()), ("size", pa.int32()), ("around", pa.list_(pa.int64()))])
_HIT_DDL = "array<struct<fp: bigint, at: bigint, size: int, around: array<bigint>>>"


def _marked(rows: DataFrame, window: int, gram: int, lengths: list[int], bits: np.ndarray | None) -> DataFrame:
    """``id``, copy key, n_words and fingerprints of each row of (id, text)."""
    shared = None if bits is None else rows.sparkSession.sparkContext.broadcast(bits)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, keys, hits = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], []
            for lo, hi, words in word_blocks(batch.column("text"), ALPHANUMERIC):
                own: list[list] = [[] for _ in range(hi - lo)]
                for h, first, size, reach in _fingerprints(words, window, gram, lengths, bits is None):
                    if shared is not None:
                        maybe = in_bitmap(shared.value, h)
                        h, first = h[maybe], first[maybe]
                    if len(h):
                        text = np.searchsorted(words.bounds, first, side="right") - 1
                        around = _context(words, first, size, reach).view(np.int64)
                        for t, f, a, w in zip(text.tolist(), h.view(np.int64).tolist(), (first - words.bounds[text]).tolist(), around, strict=True):
                            own[t].append((f, a, size, w))
                hits += own
                n_words.append(words.n_words)
                order = mix(words.hash + np.arange(len(words.hash), dtype=np.uint64) - np.repeat(words.bounds[:-1], words.n_words).astype(np.uint64))
                cum = np.concatenate([np.zeros(1, np.uint64), np.cumsum(order)])
                keys.append(cum[words.bounds[1:]] - cum[words.bounds[:-1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(n_words)), pa.array(hits, pa.list_(_HIT))],
                names=["id", "copy", "n_words", "hits"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text").mapInArrow(mark, f"id {kind}, copy long, n_words long, hits {_HIT_DDL}")


def _reach(side: str) -> str:
    """SQL counting equal words next to a hit's k-gram, up to the first difference."""
    return f"aggregate({side}, struct(0 as n, true as going), (s, same) -> struct(s.n + int(s.going and same), s.going and same), s -> s.n)"


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = WINDOW,
    gram: int = GRAM,
    percent: int = 5,
) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, without regard
    to ASCII case. A passage is ``window`` consecutive words of an item, or all
    words of a shorter one. Returns a row for each document: the id, ``copy`` (a
    hash of its words), ``n_words``, ``n_hit`` (its words inside such passages),
    ``item_ids`` (the items they come from, sorted as text) and
    ``contaminated``: there is a hit, and at least ``percent`` of 100 words are
    hit. Null and empty texts have no words; repeated rows keep a row each;
    items without id count for hits but aren't listed.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    short = _marked(items, window, gram, [], None).where((F.col("n_words") > 0) & (F.col("n_words") < window))
    lengths = sorted(r["n_words"] for r in short.select("n_words").distinct().collect())  # each below window
    prints = _marked(items, window, gram, lengths, None).select(F.col("id").alias("item"), F.explode("hits").alias("h"))
    prints = saved(prints.select("item", F.col("h.fp").alias("fp"), F.col("h.around").alias("item_words")).distinct())
    bits = bitmap(prints, "fp")
    small = prints.count() <= BROADCAST_PRINTS

    # Each document gives one row without a hit, so all stay in the result.
    rows = _marked(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), window, gram, lengths, bits)
    rows = rows.select("id", "copy", "n_words", F.explode(F.expr(f"concat(array(cast(null as {_HIT_DDL[6:-1]})), hits)")).alias("h"))
    rows = rows.select("id", "copy", "n_words", "h.at", "h.size", F.col("h.around").alias("doc_words"), F.coalesce("h.fp", F.xxhash64("id", "copy")).alias("fp"))
    found = (
        rows.join(F.broadcast(prints) if small else prints, "fp", "left")
        .withColumn("same", F.expr("if(size(doc_words) = size(item_words), zip_with(doc_words, item_words, (x, y) -> x = y and x != 0), null)"))
        .withColumn("side", F.expr("cast((size(doc_words) - size) / 2 as int)"))
        .withColumn("left", F.expr(_reach("reverse(slice(same, 1, side))")))
        .withColumn("right", F.expr(_reach("slice(same, side + size + 1, side)")))
        .withColumn("hit", F.expr(f"same is not null and left + size + right >= least({window}, size(same))"))
        .where("at is null or hit")
    )
    covered = "aggregate(array_sort(spans), struct(0L as n, -1L as upto), (s, x) -> struct(s.n + greatest(x.last - greatest(x.first - 1, s.upto), 0L) as n, greatest(s.upto, x.last) as upto), s -> s.n)"
    return (
        found.groupBy("id", "copy", "n_words")
        .agg(
            F.count(F.when(F.col("at").isNull(), 1)).alias("rows"),
            F.collect_set(F.expr("if(hit, struct(at - left as first, at + size + right - 1 as last), null)")).alias("spans"),
            F.array_sort(F.collect_set(F.expr("if(hit, item, null)"))).alias("item_ids"),
        )
        .select(F.col("id").alias(doc_id), "copy", "n_words", F.expr(covered).alias("n_hit"), "item_ids", F.explode(F.expr("sequence(1L, rows)")).alias("row"))
        .drop("row")
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
