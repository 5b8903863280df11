"""Tokens and n-grams of normalised texts, for whole Arrow batches at once.

:mod:`stancelens.functions.text` says what a token and an n-gram are. This module
finds them with NumPy in the UTF-8 bytes of a column, which takes a fraction of
the time that regular expressions and array functions need for each row. Batches
are cut into blocks of whole texts, so memory follows the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
#: So many terms stay in memory at a time.
HELD_TERMS = 1 << 20
#: Known terms are looked up by so many leading bits of their hashes.
LEADING_BITS = 20
_WORD, _SPACE, _MARK, _SYMBOL = range(4)


def byte_kinds(marks: tuple[str, ...], symbols: tuple[str, ...], spaces: str = " ") -> np.ndarray:
    """What each byte is: a space, a mark, a symbol or part of a word."""
    kinds = np.full(256, _WORD, np.uint8)
    kinds[[ord(c) for c in spaces]] = _SPACE
    kinds[[ord(c) for c in marks]] = _MARK
    kinds[[ord(c) for c in symbols]] = _SYMBOL
    return kinds


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in parts with about ``size`` bytes of text."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, lo = np.cumsum(length + 1), 0
        while lo < batch.num_rows:
            before = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def _cut(data: np.ndarray, start: np.ndarray, end: np.ndarray, closed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``data[start:end]`` and where each begins.

    Where ``closed`` holds, the last byte of ``data`` follows.
    """
    length = end - start
    more = 0 if closed is None else closed.astype(np.int64)
    at = np.zeros(len(start) + 1, np.int64)
    np.cumsum(length + more, out=at[1:])
    index = np.repeat(start - at[:-1], length + more) + np.arange(at[-1])
    if closed is not None:
        index[at[1:][closed] - 1] = len(data) - 1
    return data[index], at


def _strings(data: np.ndarray, at: np.ndarray) -> pa.Array:
    at = pa.array(at).cast(pa.int32())  # fails if one text gives more than 2 GB
    return pa.StringArray.from_buffers(len(at) - 1, at.buffers()[1], pa.py_buffer(data))


@dataclass
class Spans:
    """Pieces ``data[start:end]`` in the order of their texts.

    ``bounds[i]:bounds[i + 1]`` are those of text i; the last byte of ``data`` is a space.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def tokens_and_grams(texts: pa.Array, kinds: np.ndarray) -> tuple[Spans, list[Spans]]:
    """All tokens of normalised texts, and their unigrams, bigrams and trigrams."""
    texts = texts.cast(pa.large_string())
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, raw = texts.buffers()
    rows = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8)[rows[0] : rows[-1]] if raw is not None else np.empty(0, np.uint8)
    rows = rows - rows[0]
    kind = kinds[data]

    # A word runs from the first to the last word character of its chunk.
    parts = np.zeros(len(data) + 1, np.int32)
    parts[:-1] = kind == _SPACE
    np.add.at(parts, rows[:-1], 1)
    chunk = np.cumsum(parts[:-1])
    inside = np.flatnonzero(kind == _WORD)
    new = np.diff(chunk[inside], prepend=-1, append=-1) != 0
    first, last = inside[new[:-1]], inside[new[1:]] + 1
    marks = np.flatnonzero(kind == _MARK)
    if len(first):
        before = np.searchsorted(first, marks, side="right") - 1
        marks = marks[(before < 0) | (marks >= last[before])]
    begins = np.zeros(len(data), bool)
    begins[first] = begins[marks] = True
    start = np.flatnonzero(begins)
    word = kind[start] == _WORD
    end = start + 1
    end[word] = last
    bounds = np.searchsorted(start, rows)
    tokens = Spans(np.append(data, np.uint8(32)), start, end, bounds)

    # All words with "_" after each: an n-gram is one piece of that.
    chain, at = _cut(np.append(data, np.uint8(95)), first, last, np.ones(len(first), bool))
    chain, begin, stop = np.append(chain, np.uint8(32)), at[:-1], at[1:] - 1
    place = np.flatnonzero(word)
    row = np.searchsorted(bounds, place, side="right")
    next_to = (np.diff(place) == 1) & (np.diff(row) == 0)
    grams, heads = [], np.arange(len(first))
    for n in (1, 2, 3):
        if n > 1:
            heads = heads[heads < len(first) - n + 1]
            heads = heads[next_to[heads + n - 2]]
        grams.append(Spans(chain, begin[heads], stop[heads + n - 1], np.searchsorted(row[heads], np.arange(1, len(rows) + 1))))
    return tokens, grams


def terms(grams: list[Spans]) -> tuple[pa.Array, np.ndarray]:
    """The feature terms of all texts in one array, and the bounds of each text."""
    counts = np.stack([np.diff(g.bounds) for g in grams], axis=1)
    slots = np.zeros(counts.size + 1, np.int64)
    np.cumsum(np.maximum(counts, 1).ravel(), out=slots[1:])
    start, end = np.zeros(slots[-1], np.int64), np.zeros(slots[-1], np.int64)
    for k, g in enumerate(grams):
        to = np.repeat(slots[k:-1:3] - g.bounds[:-1], counts[:, k]) + np.arange(len(g.start))
        start[to], end[to] = g.start, g.end
    return _strings(*_cut(grams[0].data, start, end)), slots[::3]


class KnownTerms:
    """Finds which of a list of terms each n-gram is, without making its string.

    The hash of a piece of text follows from running sums over all bytes. Only
    n-grams with the hash of a known term are then compared with it.
    """

    def __init__(self, terms_: list[str]):
        self.terms = pa.array(terms_, pa.large_string())
        different, (_, offsets, raw) = len(pc.unique(self.terms)), self.terms.buffers()
        at = np.frombuffer(offsets, np.int64)[: len(terms_) + 1] if terms_ else np.zeros(1, np.int64)
        data = np.frombuffer(raw, np.uint8)[: at[-1]] if raw is not None else np.empty(0, np.uint8)
        for seed in count():  # until no two terms share a hash
            rng = np.random.default_rng(seed)
            self.values = rng.integers(0, 1 << 64, 256, np.uint64)
            self.base = int(rng.integers(0, 1 << 63)) * 2 + 1
            self.up = self.down = np.ones(1, np.uint64)
            hashes = self._hashes(data, at[:-1], at[1:])
            if len(np.unique(hashes)) == different:
                break
        # In the order of their hashes, with the first one for each value of the leading bits.
        order = np.argsort(hashes)
        self.hashes, self.terms, self.order = hashes[order], self.terms.take(pa.array(order)), order
        self.first = np.append(np.searchsorted(self.hashes, np.arange(1 << LEADING_BITS, dtype=np.uint64) << np.uint64(64 - LEADING_BITS)), len(order))

    def _hashes(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            powers = lambda x: np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(len(data), x, np.uint64)]))
            self.up, self.down = powers(self.base), powers(pow(self.base, -1, 1 << 64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return (sums[end] - sums[start]) * self.down[start]

    def _with_hash(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes a known term has, and where that lies."""
        lead = (hashes >> np.uint64(64 - LEADING_BITS)).astype(np.int64)
        at, last = self.first[lead], self.first[lead + 1]
        hit, left = np.zeros(len(hashes), bool), np.flatnonzero(at < last)
        while len(left):
            same = self.hashes[at[left]] == hashes[left]
            hit[left[same]] = True
            left = left[~same]
            at[left] += 1
            left = left[at[left] < last[left]]
        return np.flatnonzero(hit), at[hit]

    def occurrences(self, grams: list[Spans]) -> tuple[np.ndarray, np.ndarray]:
        """The text and the place in the list for each feature term that is known."""
        data, texts = grams[0].data, np.arange(len(grams[0].bounds) - 1)
        none = [texts[np.diff(g.bounds) == 0] for g in grams]  # these have an empty term
        row = np.concatenate([*(np.repeat(texts, np.diff(g.bounds)) for g in grams), *none])
        empty = np.zeros(sum(map(len, none)), np.int64)
        start, end = (np.concatenate([*x, empty]) for x in ([g.start for g in grams], [g.end for g in grams]))
        hit, place = self._with_hash(self._hashes(data, start, end))
        pieces = _strings(*_cut(data, start[hit], end[hit])).cast(pa.large_string())
        same = pc.equal(pieces, self.terms.take(pa.array(place))).to_numpy(zero_copy_only=False)
        return row[hit][same], self.order[place[same]]


def term_scores(df: DataFrame, column: str, kinds: np.ndarray, terms_: list[str], weights: dict[str, np.ndarray]) -> DataFrame:
    """All columns but ``column``, the last, and the summed weights of its feature terms.

    The weights of a text are added in the order of ``terms_``, each times the
    number of its occurrences, so the sums don't depend on the layout of the table.
    """
    names = list(weights)
    shared = df.sparkSession.sparkContext.broadcast((terms_, list(weights.values())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tables = KnownTerms(shared.value[0]), shared.value[1]
        size = max(1, len(known.terms))
        for block in blocks(batches, column):
            row, place = known.occurrences(tokens_and_grams(block[column], kinds)[1])
            once, times = np.unique(row * size + place, return_counts=True)
            row, place = np.divmod(once, size)
            sums = [pa.array(np.bincount(row, weights=times * w[place], minlength=block.num_rows).astype(float)) for w in tables]
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], *sums], names=[*block.schema.names[:-1], *names])

    new = T.StructType([*df.schema.fields[:-1], *(T.StructField(name, T.DoubleType()) for name in names)])
    return df.mapInArrow(run, new)


def term_totals(df: DataFrame, column: str, kinds: np.ndarray, sums: list[str], held: int = HELD_TERMS, size: int = BLOCK_BYTES) -> DataFrame:
    """Totals of each feature term over parts of the table.

    ``term``, ``doc_count`` (rows with it), ``total_count`` and, for each column in
    ``sums``, its sum over the rows with the term. A term has a row for every part
    of the table that it occurs in, so these still need adding up.
    """
    merged = [("doc_count", "sum"), ("total_count", "sum"), *((c, "sum") for c in sums)]

    def add_up(parts: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(parts).group_by("term", use_threads=False).aggregate(merged)
        return table.rename_columns([c.removesuffix("_sum") for c in table.column_names]).select(["term", *(c for c, _ in merged)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for block in blocks(batches, column, size):
            found, bounds = terms(tokens_and_grams(block[column], kinds)[1])
            found = found.dictionary_encode()
            code, types = found.indices.to_numpy().astype(np.int64), len(found.dictionary)
            once = np.unique(np.repeat(np.arange(block.num_rows), np.diff(bounds)) * types + code)
            row, term = np.divmod(once, types)
            part = {"term": found.dictionary, "doc_count": np.bincount(term, minlength=types), "total_count": np.bincount(code, minlength=types)}
            for c in sums:
                part[c] = np.bincount(term, weights=block[c].to_numpy(zero_copy_only=False)[row], minlength=types)
            parts.append(pa.table(part))
            rows += types
            if rows > held:
                parts = [add_up(parts)]
                rows = parts[0].num_rows
                if rows > held // 2:
                    yield from parts[0].to_batches(max_chunksize=1 << 16)
                    parts, rows = [], 0
        if parts:
            yield from add_up(parts).to_batches(max_chunksize=1 << 16)

    new = T.StructType().add("term", "string").add("doc_count", "long").add("total_count", "long")
    for c in sums:
        new = new.add(c, "double")
    return df.mapInArrow(run, new)
