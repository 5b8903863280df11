"""Near copies by SimHash fingerprints that differ in few bits, found exactly.

A fingerprint has 64 bits. Each is the majority vote of the text's word runs,
so similar texts differ in few of them. Bits that go together are grouped into
four partitions. By the generalised pigeonhole principle, two fingerprints that
differ in at most ``d`` bits lie within threshold t(i) in some partition i if
the sum of all t(i) + 1 is d + 1. Partitions get unequal thresholds: dynamic
programming picks those with the fewest candidates, as counted in the data.

A fingerprint is filed under its bits in a partition, once for each choice of
t(i) bits to ignore, and those filed alike are compared in full. Where very many
are, the remaining bits are divided in the same way, so no group is compared
whole and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.common import read_table, saved
from stancelens.llm.graph import components

BITS, PARTS = 64, 4
#: Fingerprints filed alike that are compared with each other; more are divided.
BUCKET = 1000
#: Work of filing a fingerprint once, in comparisons of two.
FILING = 20
_PIECE = 1 << 16


def fingerprint(text: bytes | None, n: int = 4, seed: int = 42) -> int:
    """Majority of each bit over the XXH64 hashes of all runs of ``n`` words.

    Words end at ASCII white space, A-Z count as a-z, and repeated runs count
    again. Fewer words make one run; none, or no text, give 0. A tie gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps[n - 1 :], len(line)]
    votes, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), _PIECE):
        piece = [digest(line[a:b], seed) for a, b in zip(starts[at:], ends[at : at + _PIECE], strict=False)]
        votes += np.unpackbits(np.array(piece, np.uint64).view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends)).view(np.int64)[0])


def with_fingerprints(docs: DataFrame, doc_id: str, text: str, n: int = 4) -> DataFrame:
    """``id`` and ``code``, the fingerprint as a signed long, of each document."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), n) for t in batch.column(1).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], names=["id", "code"])

    return docs.select(doc_id, text).mapInArrow(vote, f"id {docs.schema[doc_id].dataType.simpleString()}, code long")


def _bits(codes: np.ndarray) -> np.ndarray:
    """A row of 0 and 1 for each code; bit b stands in column b."""
    return np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _correlations(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of every two bits over all fingerprints."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            x = _bits(batch.column("code").to_numpy(zero_copy_only=False)).astype(np.int64)
            total, rows = total + x.T @ x, rows + len(x)
        cells = np.append(total.ravel(), rows)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(cells)), "n": cells})

    found = prints.select("code").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cells = found.set_index("cell")["n"].reindex(range(BITS * BITS + 1), fill_value=0).to_numpy(np.float64)
    both, rows = cells[:-1].reshape(BITS, BITS), max(cells[-1], 1)
    p = np.diag(both) / rows
    spread = np.sqrt(p * (1 - p))
    scale = np.outer(spread, spread)
    return np.divide(np.abs(both / rows - np.outer(p, p)), scale, out=np.zeros_like(both), where=scale > 0)


def partitions(correlation: np.ndarray) -> list[list[int]]:
    """Equal groups of bits that go together, each grown from its best bit."""
    left, groups = set(range(BITS)), []
    while left:
        group: list[int] = []
        while len(group) < BITS // PARTS:
            near = lambda b, to=tuple(group or left): (correlation[b, list(to)].sum(), -b)
            group.append(max(left, key=near))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _mask(bits) -> int:
    """The bits as a signed 64-bit number."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _part_counts(prints: DataFrame, groups: list[list[int]]) -> np.ndarray:
    """How many fingerprints have each value in each partition: 65,536 counts each."""
    parts = F.array(*(F.struct(F.lit(i).alias("part"), F.col("code").bitwiseAND(F.lit(_mask(g))).alias("value")) for i, g in enumerate(groups)))
    found = prints.select(F.explode(parts).alias("p")).groupBy("p.part", "p.value").count().toPandas()
    counts = np.zeros((PARTS, 1 << (BITS // PARTS)))
    bits = _bits(found["value"].to_numpy(np.int64))
    for i, group in enumerate(groups):
        own = (found["part"] == i).to_numpy()
        counts[i, bits[own][:, group] @ (1 << np.arange(len(group)))] = found["count"][own]
    return counts


def _cost(counts: np.ndarray, threshold: int) -> float:
    """Comparisons and filings that a partition's threshold takes."""
    if threshold < 0:
        return 0.0
    total = 0.0
    for ignored in combinations(range(BITS // PARTS), threshold):
        alike = counts
        for bit in reversed(ignored):
            alike = alike.reshape(-1, 2, 1 << bit).sum(axis=1)
        alike = alike.ravel()
        total += float(alike @ alike - alike.sum()) / 2 + FILING * float(counts.sum())
    return total


def thresholds(counts: np.ndarray, distance: int) -> list[int]:
    """Thresholds of least cost whose sum of t + 1 is ``distance`` + 1.

    -1 leaves a partition out. More than two ignored bits never pay.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in counts:
        costs = [_cost(part, t) for t in range(-1, 3)]
        sums: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more, extra in enumerate(costs):
                new = (cost + extra, [*chosen, more - 1])
                if used + more <= distance + 1 and new < sums.get(used + more, (np.inf, [])):
                    sums[used + more] = new
        best = sums
    return best[distance + 1][1]


def filing_masks(prints: DataFrame, distance: int) -> list[int]:
    """The sets of bits under which every fingerprint is filed."""
    groups = partitions(_correlations(prints))
    chosen = thresholds(_part_counts(prints, groups), distance)
    return [_mask(set(g) - set(ignored)) for g, t in zip(groups, chosen, strict=True) if t >= 0 for ignored in combinations(g, t)]


def _links(entries: DataFrame, distance: int) -> DataFrame:
    """(``a``, ``b``) that connect all linked codes which are filed alike."""

    def compare(mask: np.ndarray, value: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        start = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])))
        end = np.repeat(np.append(start[1:], len(code)), np.diff(np.append(start, len(code))))
        at, a, b = np.arange(len(code)), [], []
        for step in range(1, len(code)):
            at = at[at + step < end[at]]
            if not len(at):
                break
            near = at[np.bitwise_count(code[at] ^ code[at + step]) <= distance]
            a.append(near)
            b.append(near + step)
        a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (a, b))
        root = np.arange(len(code))
        while len(a) and (root[a] != root[b]).any():  # one link for each code is enough
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], least)
            np.minimum.at(root, root[b], least)
            root = root[root]
        linked = np.flatnonzero(root != np.arange(len(code)))
        return pa.RecordBatch.from_pydict({"a": code[root[linked]].view(np.int64), "b": code[linked].view(np.int64)})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 2 + [np.empty(0, np.uint64)]
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            held = [np.concatenate([h, x.view(h.dtype)]) for h, x in zip(held, new, strict=True)]
            if not len(held[0]):
                continue
            last = int(np.flatnonzero((held[0] == held[0][-1]) & (held[1] == held[1][-1]))[0])
            if last:  # the last group may go on in the next batch
                yield compare(*(h[:last] for h in held))
                held = [h[last:] for h in held]
        if len(held[0]):
            yield compare(*held)

    filed = entries.select("mask", "value", "code").repartition("mask", "value").sortWithinPartitions("mask", "value")
    return filed.mapInArrow(search, "a long, b long").distinct()


def _divided(mask: int, distance: int) -> list[int]:
    """``mask`` with each of distance + 1 equal parts of the other bits.

    Codes that agree on the mask and differ in at most ``distance`` bits agree on
    one of these parts as well.
    """
    inside = [b for b in range(BITS) if mask >> b & 1]
    rest = [b for b in range(BITS) if not mask >> b & 1]
    return [_mask([*inside, *rest[i :: distance + 1]]) for i in range(distance + 1)]


def fingerprint_links(prints: DataFrame, distance: int = 4, bucket: int = BUCKET) -> DataFrame:
    """(``a``, ``b``) that connect all distinct codes linked by any chain.

    Codes link when they differ in at most ``distance`` bits. Of the links among
    codes filed alike only as many are returned as connect them.
    """
    spark = prints.sparkSession
    masks = filing_masks(prints, distance)
    entries = prints.select("code", F.explode(F.array(*map(F.lit, masks))).alias("mask")).withColumn("value", F.expr("code & mask"))
    links = None
    while True:
        open_bits = BITS - F.bit_count("mask")  # with few of them there can't be many codes
        large = saved(entries.groupBy("mask", "value").count().where((F.col("count") > bucket) & (open_bits > 2 * distance + 2)).select("mask", "value"))
        few = entries.join(large, ["mask", "value"], "left_anti") if (more := not large.isEmpty()) else entries
        new = _links(few, distance)
        links = saved(new if links is None else links.union(new))
        if not more:
            return links
        used = [r["mask"] for r in large.select("mask").distinct().collect()]  # bounded by the number of masks
        parts = F.broadcast(spark.createDataFrame([(m, x) for m in used for x in _divided(m, distance)], "mask long, part long"))
        inner = entries.join(large, ["mask", "value"], "left_semi").join(parts, "mask")
        entries = saved(inner.select("code", F.col("part").alias("mask"), F.expr("code & part").alias("value")).distinct())


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Fingerprints (16 hexadecimal digits) link when they differ in at most
    ``distance`` bits, and ``component_id`` is the smallest id that links lead
    to. Texts without words, null ones too, have fingerprint 0 and link like any
    other. Repeated rows keep a row each; a null id names no group unless all of
    its ids are null.
    """
    named = saved(with_fingerprints(docs, doc_id, text, n))
    prints = saved(named.groupBy("code").agg(F.min("id").alias("least")))
    groups = components(fingerprint_links(prints, distance)).withColumnRenamed("node", "code")
    placed = prints.join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))
    first = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    shared = placed.join(first, "component").select("code", "component_id")
    return named.join(shared, "code").select(F.col("id").alias(doc_id), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with close fingerprints."""
    return fingerprint_groups(read_table(spark, folder, "documents"))
