"""Groups of documents that share most of their word n-grams, found exactly.

Each document is the set of its n-grams. Two sets link when their Jaccard
similarity reaches a threshold, so they differ in few members for their size.
The universe of n-gram hashes is cut into more segments than such a pair can
have differences, for each band of set sizes. By the pigeonhole principle linked
sets then agree on some whole segments, and agreeing segments are what is
joined. Six things keep that join small without losing a link:

* Equal sets form one class, which takes part once.
* A set of which too many members occur in no other can't link, and goes first.
* There are some segments more than needed, so a linked pair agrees on several.
  Each set can leave out that many of its most common segments.
* Of the sets that agree on a segment, a few leaders are compared with all
  others first. What that connects needs no more comparisons among itself; the
  rest goes on with eight times as many leaders, those in the smallest groups
  first, so that a large group of linked sets is never compared within.
* Of each set there is a sketch of 512 bits, which tells that many pairs differ
  too much. Only the other pairs leave the join, to be verified on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancelens.llm.common import bitmap, in_bitmap, read_table, saved
from stancelens.llm.graph import components
from stancelens.llm.textblocks import NON_SPACE, mix, word_blocks

_BAND = 1.5
_SPARE = 1.3
_SIG_BYTES = 5
_HELD = 3_000_000
_SKETCH = [f"s{i}" for i in range(8)]


def _edges(percent: int, largest: int = 1 << 40) -> list[int]:
    """Sizes at which bands start; smaller sets only link when equal.

    The least change is one more member, and a set of ``size`` members links to
    one of size + 1 from percent / (100 - percent) members on.
    """
    edges = [-(-percent // (100 - percent))]
    while edges[-1] < largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * _BAND)))
    return edges


def _sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for lo, hi, words in word_blocks(column, NON_SPACE):
        h, first = words.shingles(n)
        cuts = np.searchsorted(first, words.bounds)
        for i in range(hi - lo):
            if cuts[i] < cuts[i + 1]:
                yield np.unique(h[cuts[i] : cuts[i + 1]])
            else:  # fewer words than an n-gram: all of them as one
                few = words.hash[words.bounds[i] : words.bounds[i + 1]]
                yield mix(np.array([mix(few + np.arange(len(few), dtype=np.uint64)).sum() + np.uint64(len(few))], np.uint64)) if len(few) else few


def _class_of(members: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(np.array([mix(members).sum() + np.uint64(len(members))], np.uint64)).view(np.int64)[0])


def set_classes(docs: DataFrame, doc_id: str, text: str, n: int) -> DataFrame:
    """``id``, ``size`` and ``cls`` of each document; equal sets share a class."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _class_of(s)) for s in _sets(batch.column(1), n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.int64()), pa.array([x for _, x in found], pa.int64())], names=["id", "size", "cls"])

    return docs.select(doc_id, text).mapInArrow(name, f"id {docs.schema[doc_id].dataType.simpleString()}, size long, cls long")


def _signatures(members: np.ndarray, percent: int, edges: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(band, least agreement, segment hashes) for each band a set takes part in.

    The band of a pair is that of its smaller set. A set of ``size`` members can
    differ from a linked one in at most size * (100 - percent) / percent.
    """
    size = len(members)
    own = int(np.searchsorted(edges, size, side="right")) - 1
    for band in (own, own - 1):
        if band < 0 or (band < own and 100 * (edges[own] - 1) < percent * size):
            continue
        largest = edges[band + 1] - 1
        apart = lambda x: x * (100 - percent) // percent
        segments = int(_SPARE * apart(largest)) + 2
        segment = (members >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        place, content = segment[starts], np.add.reduceat(mix(members), starts)
        agree = segments - apart(min(size, largest)) - (segments - len(starts))
        if agree < 1:  # too many segments are empty, so these count as well
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), place)
            place, content = np.append(place, empty), np.append(content, np.zeros(len(empty), np.uint64))
        yield band, max(agree, 1), mix(content + mix(place * np.uint64(1024) + np.uint64(band)))


def _agreeing(docs: DataFrame, text: str, n: int, percent: int) -> DataFrame:
    """(``sig``, ``cls``, ``band``, ``agree``) of segments that several classes have."""
    # A task holds the segments of one bucket.
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = _edges(percent)

    def pack(held: list) -> Iterator[pa.RecordBatch]:
        cls = np.array([x[0] for x in held], np.int64)
        note = np.array([x[1] << 24 | min(x[2], (1 << 24) - 1) for x in held], np.uint32)
        sizes = [len(x[3]) for x in held]
        sig = np.concatenate([x[3] for x in held])
        of = np.repeat(np.arange(len(held)), sizes)
        bucket = (sig >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)
        order = np.argsort(bucket, kind="stable")
        sig, of, bucket = sig[order], of[order], bucket[order]
        present, at = np.unique(bucket, return_index=True)
        rows = []
        for b, lo, hi in zip(present, at, np.append(at[1:], len(sig)), strict=True):
            owner, count = np.unique(of[lo:hi], return_counts=True)
            low = sig[lo:hi].view(np.uint8).reshape(-1, 8)[:, :_SIG_BYTES]
            rows.append((int(b), cls[owner].tobytes(), note[owner].tobytes(), count.astype(np.uint32).tobytes(), low.tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.binary()] * 4), strict=True)], names=["bucket", "cls", "note", "count", "sigs"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held, size = [], 0
        for batch in batches:
            for members in _sets(batch.column(0), n):
                if len(members) < edges[0] or (cls := _class_of(members)) in seen:
                    continue
                seen.add(cls)
                for band, agree, sig in _signatures(members, percent, edges):
                    held.append((cls, band, agree, sig))
                    size += len(sig)
                if size > _HELD // 4:
                    yield from pack(held)
                    held, size = [], 0
        if held:
            yield from pack(held)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pass on what several classes share. Of a segment that many classes
        have, one entry stays in memory, whatever their number."""
        sig, cls, note = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
        told = [np.empty(0, bool)]
        size = kept = 0

        def sort_out() -> pa.RecordBatch:
            nonlocal size, kept
            s, c, m, t = (np.concatenate(x) for x in (sig, cls, note, told))
            order = np.lexsort((~t, c, s))
            s, c, m, t = s[order], c[order], m[order], t[order]
            new = np.append(True, (s[1:] != s[:-1]) | (c[1:] != c[:-1])) if len(s) else t
            s, c, m, t = s[new], c[new], m[new], t[new]
            first = np.flatnonzero(np.append(True, s[1:] != s[:-1])) if len(s) else np.empty(0, np.int64)
            many = np.diff(np.append(first, len(s))) > 1
            shared = np.repeat(many, np.diff(np.append(first, len(s))))
            out = shared & ~t
            result = pa.RecordBatch.from_pydict({"sig": s[out].view(np.int64), "cls": c[out], "band": (m[out] >> 24).astype(np.int32), "agree": (m[out] & 0xFFFFFF).astype(np.int32)})
            sig[:], cls[:], note[:], told[:] = [s[first]], [c[first]], [m[first]], [t[first] | many]
            size = kept = len(first)
            return result

        for batch in batches:
            for b, c, m, k, low in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                k = np.frombuffer(k, np.uint32)
                wide = np.zeros((int(k.sum()), 8), np.uint8)
                wide[:, :_SIG_BYTES] = np.frombuffer(low, np.uint8).reshape(-1, _SIG_BYTES)
                sig.append(wide.view(np.uint64).ravel() | np.uint64(b) << np.uint64(8 * _SIG_BYTES))
                cls.append(np.repeat(np.frombuffer(c, np.int64), k))
                note.append(np.repeat(np.frombuffer(m, np.uint32), k))
                told.append(np.zeros(len(wide), bool))
                size += len(wide)
                if size > kept + _HELD:
                    yield sort_out()
        yield sort_out()

    sent = docs.select(text).mapInArrow(send, "bucket int, cls binary, note binary, count binary, sigs binary")
    return sent.repartitionById(buckets, F.col("bucket")).mapInArrow(meet, "sig long, cls long, band int, agree int").distinct()


def _rarest(shared: DataFrame) -> DataFrame:
    """Leave out the most common segments of each set that it can do without.

    A linked pair agrees on at least ``agree`` segments. If each set keeps all
    but ``agree - 1`` of its shared segments, the most common left out first in
    the same order everywhere, the pair still has one in common.
    """
    common = shared.groupBy("sig").agg(F.count("*").alias("df"))
    of_set = Window.partitionBy("cls", "band")
    ranked = shared.join(common, "sig").withColumn("n", F.count("*").over(of_set)).where("n >= agree")
    return ranked.withColumn("rank", F.row_number().over(of_set.orderBy("df", "sig"))).where("rank <= n - agree + 1").select("sig", "cls")


def _sketch(members: np.ndarray) -> np.ndarray:
    """Whether an odd number of members falls on each of 512 bits, as 8 longs.

    Where the sketches of two sets differ, so do the sets: the number of bits
    that differ is never above the number of members that only one set has.
    """
    bits = 64 * len(_SKETCH)
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(percent: int) -> Column:
    """False for pairs ``l`` and ``r`` whose sizes or sketches rule out a link.

    Linked sets differ in at most (100 - percent) / (100 + percent) of the sum of
    their sizes.
    """
    x, y = F.col("l.size"), F.col("r.size")
    apart = sum((F.bit_count(F.col(f"l.{s}").bitwiseXOR(F.col(f"r.{s}"))) for s in _SKETCH), F.lit(0))
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((100 + percent) * apart <= (100 - percent) * (x + y))


def _members(docs: DataFrame, text: str, n: int, wanted: DataFrame) -> DataFrame:
    """``cls``, ``members``, ``size`` and sketch of the wanted classes."""
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(wanted, "cls"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = []
            for members in _sets(batch.column(0), n):
                cls = _class_of(members)
                if len(members) and cls not in seen and in_bitmap(bits.value, np.array([cls], np.int64).view(np.uint64))[0]:
                    seen.add(cls)
                    found.append((cls, members))
            sketches = np.array([_sketch(m) for _, m in found], np.int64).reshape(-1, len(_SKETCH))
            yield pa.RecordBatch.from_pydict(
                {
                    "cls": pa.array([c for c, _ in found], pa.int64()),
                    "members": pa.array([m.view(np.int64) for _, m in found], pa.list_(pa.int64())),
                    "size": pa.array([len(m) for _, m in found], pa.int64()),
                    **{name: sketches[:, i] for i, name in enumerate(_SKETCH)},
                }
            )

    columns = ["members", "size", *_SKETCH]
    schema = f"cls long, members array<long>, size long, {', '.join(f'{s} long' for s in _SKETCH)}"
    found = docs.select(text).mapInArrow(pick, schema).join(wanted, "cls", "left_semi")
    return found.groupBy("cls").agg(*(F.first(c).alias(c) for c in columns))


def _linkable(members: DataFrame, percent: int) -> DataFrame:
    """Classes of which at least ``percent`` of 100 members occur in others.

    No other can link, as a linked set has that share of its members in a single
    other one. Sets that only share a passage, however many they are, mostly go
    here, before any two are compared. What goes can leave members of the rest
    alone, so this is repeated for as long as it removes a tenth of the sets.
    """
    left, before = members, members.count()
    while True:
        alone = left.select("cls", F.explode("members").alias("member")).groupBy("member").agg(F.count("*").alias("sets"), F.first("cls").alias("cls"))
        own = alone.where("sets = 1").groupBy("cls").agg(F.count("*").alias("own"))
        out = own.join(left.select("cls", "size"), "cls").where(f"100 * own > {100 - percent} * size").select("cls")
        left = saved(left.join(out, "cls", "left_anti"))
        after = left.count()
        if 10 * (before - after) <= before:
            return left
        before = after


def class_components(docs: DataFrame, text: str, n: int, percent: int) -> DataFrame:
    """(``node``, ``component``) for every class that links to another one."""
    left = saved(_rarest(saved(_agreeing(docs, text, n, percent))))
    members = _linkable(saved(_members(docs, text, n, left.select("cls").distinct())), percent)
    left = left.join(members.select("cls"), "cls", "left_semi")
    links = groups = tried = None
    leaders = 4
    while True:
        grouped = left.withColumns({"component": F.col("cls"), "weight": F.lit(1)})
        if groups is not None:
            weights = groups.groupBy("component").agg(F.count("*").alias("weight"))
            found = groups.withColumnRenamed("node", "cls").join(weights, "component")
            grouped = left.join(found, "cls", "left").withColumns({"component": F.coalesce("component", "cls"), "weight": F.coalesce("weight", F.lit(1))})
        open_ = grouped.groupBy("sig").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("sig")
        grouped = saved(grouped.join(open_, "sig", "left_semi").join(members.drop("members"), "cls"))
        if grouped.isEmpty():
            break
        # Once the small components have led, a single one is left, which ends the segment.
        rank = F.row_number().over(Window.partitionBy("sig").orderBy("weight", "cls"))
        lead = saved(grouped.withColumn("rank", rank).where(F.col("rank") <= leaders).drop("rank"))
        met = (F.col("l.sig") == F.col("r.sig")) & (F.col("l.component") != F.col("r.component")) & _may_link(percent)
        pairs = grouped.alias("l").join(lead.alias("r"), met).select(F.least("l.cls", "r.cls").alias("a"), F.greatest("l.cls", "r.cls").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = saved(pairs)
        both = pairs.join(members.select(F.col("cls").alias("a"), F.col("members").alias("x")), "a").join(members.select(F.col("cls").alias("b"), F.col("members").alias("y")), "b")
        exact = f"100 * common >= {percent} * (size(x) + size(y) - common)"
        new = both.withColumn("common", F.size(F.array_intersect("x", "y"))).where(exact).select("a", "b")
        links = saved(new if links is None else links.union(new))
        tried = pairs if tried is None else tried.union(pairs)
        groups = components(links)
        left = grouped.join(lead.select("sig", "cls"), ["sig", "cls"], "left_anti").select("sig", "cls")
        leaders *= 8
    return groups if groups is not None else left.select(F.col("cls").alias("node"), F.col("cls").alias("component")).limit(0)


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Words end at ASCII white space and A-Z count as a-z. A document's set has
    its distinct runs of ``n`` words, or all its words as one run if there are
    fewer. Documents link when their sets have at least ``percent`` of 100
    members of their union in common; ``component_id`` is the smallest id that
    links lead to. Documents without words, or with a null text, link with none.
    Repeated rows keep a row each.
    """
    named = saved(set_classes(docs, doc_id, text, n))
    groups = class_components(docs, text, n, percent)
    classes = named.where("size > 0").groupBy("cls").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    classes = classes.join(groups.withColumnRenamed("node", "cls"), "cls", "left").where("copies > 1 or component is not null")
    classes = classes.withColumn("component", F.coalesce("component", "cls"))
    first = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    shared = classes.join(first, "component").select("cls", "component_id")
    return named.join(shared, (named["cls"] == shared["cls"]) & (named["size"] > 0), "left").select(
        F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents."""
    return similar_groups(read_table(spark, folder, "documents"))
