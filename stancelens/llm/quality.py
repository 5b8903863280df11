"""Text quality rules, applied cheapest rejection first.

Each rule looks at the texts that no earlier rule has rejected. A sample tells
how long a rule takes for a text and how many it rejects, and the rules run in
the order of rejections for the time spent. The order changes the work, never
the verdict: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.common import read_table
from stancelens.llm.textblocks import (
    BYTE_VALUE_CASED,
    LETTERS,
    NON_SPACE,
    blocks,
    byte_set,
    mix,
    sums_by_text,
    word_blocks,
    words_of,
)

SYMBOLS = byte_set(b"#*$%&|<>")
NOT_NEWLINE = ~byte_set(b"\n")
#: All bytes but those that continue a character.
CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])
UPPER = byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes a string column and returns True for texts to reject."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


def measures(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text; words end at ASCII white space.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside three-word windows that occur more than
    once in the text.
    """
    out: dict[str, list[np.ndarray]] = {k: [np.empty(0, np.int64)] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    for _, _, words in word_blocks(column, NON_SPACE, values=BYTE_VALUE_CASED):
        out["n_words"].append(words.n_words)
        out["word_chars"].append(sums_by_text(CHARACTER[words.data] & NON_SPACE[words.data], words.text_bounds))
        out["n_symbols"].append(sums_by_text(SYMBOLS[words.data], words.text_bounds))

        lines = words_of(words.data, words.text_bounds, NOT_NEWLINE, BYTE_VALUE_CASED)
        filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
        text = lines.text_of()[filled]
        key = mix(lines.hash[filled]) + text.astype(np.uint64)
        again = np.ones(len(key), dtype=np.int64)
        again[np.unique(key, return_index=True)[1]] = 0
        out["n_dup_lines"].append(np.bincount(text, weights=again, minlength=len(words.n_words)).astype(np.int64))

        h, first = words.shingles(3)
        key = mix(h) + words.text_of()[first].astype(np.uint64)
        order = np.argsort(key)
        equal = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(key), dtype=bool)
        twice[order[1:][equal]] = True
        twice[order[:-1][equal]] = True
        repeated = np.zeros(len(words.hash), dtype=np.int64)
        for i in range(3):
            repeated[first[twice] + i] = 1
        out["n_repeat_words"].append(sums_by_text(repeated, words.bounds))
    return {k: np.concatenate(v) for k, v in out.items()}


def _share(part: np.ndarray, whole: np.ndarray, among: np.ndarray | None = None) -> Callable[[pa.Array], np.ndarray]:
    """The share of ``part`` bytes among ``whole`` bytes of each text."""

    def of(column: pa.Array) -> np.ndarray:
        shares = [np.empty(0)]
        for _, _, data, bounds in blocks(column):
            shares.append(sums_by_text(part[data], bounds) / np.maximum(sums_by_text(whole[data], bounds), 1))
        return np.concatenate(shares)

    return of


_letters, _upper, _symbols = _share(LETTERS, NON_SPACE), _share(UPPER, LETTERS), _share(SYMBOLS, NON_SPACE)


def _repeated(column: pa.Array) -> np.ndarray:
    m = measures(column)
    return 100 * m["n_repeat_words"] > 45 * m["n_words"]


#: Rules for prose in any language that separates words.
PROSE_RULES = [
    Rule("few_letters", lambda c: _letters(c) < 0.75),
    Rule("many_symbols", lambda c: _symbols(c) > 0.05),
    Rule("upper_case", lambda c: _upper(c) > 0.5),
    Rule("repeated_text", _repeated),
]


def ordered(rules: list[Rule], sample: pa.Array) -> list[Rule]:
    """``rules`` by rejected texts for each second spent, most first."""
    worth = []
    for rule in rules:
        began = time.perf_counter()
        rejected = int(rule.rejects(sample).sum())
        worth.append((rejected + 0.5) / (time.perf_counter() - began + 1e-6))
    return [rule for _, rule in sorted(zip(worth, rules, strict=True), key=lambda x: -x[0])]


def first_rejection(rules: list[Rule], column: pa.Array, open_: np.ndarray) -> np.ndarray:
    """Number of the rule that rejects each text, or -1; only ``open_`` texts are judged."""
    found = np.full(len(column), -1)
    left = np.flatnonzero(open_)
    for number, rule in enumerate(rules):
        if not len(left):
            break
        rejected = rule.rejects(column.take(pa.array(left)))
        found[left[rejected]] = number
        left = left[~rejected]
    return found


def sampled(docs: DataFrame, text: str, rows: int, longest: int) -> pa.Array:
    """``rows`` texts from anywhere in the table, or all if there are fewer.

    None has more than ``longest`` bytes, which bounds what the driver gets.
    """
    short = docs.select(F.col(text).alias("text")).where(F.octet_length("text") <= longest)
    return pa.array(short.orderBy(F.rand(0)).limit(rows).toPandas()["text"], pa.string())


def judge(
    docs: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    rules: list[Rule] | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    sample_rows: int = 500,
    sample_longest: int = 20_000,
) -> DataFrame:
    """Measures and verdict for each document, with the ``keep`` columns.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` of 100 words repeated; the cascade of ``rules`` judges
    the others. A null text counts as empty. ``sample_rows`` texts of at most
    ``sample_longest`` bytes set the order of the rules and nothing else.
    """
    keep = ["doc_id"] if keep is None else keep
    rules = PROSE_RULES if rules is None else rules
    source = docs.select(*keep, F.col(text).alias("__text"))
    rules = ordered(rules, sampled(source, "__text", sample_rows, sample_longest))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            m = measures(column)
            failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
            verdict = first_rejection(rules, column, ~failed)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(x) for x in m.values()), pa.array(failed), pa.array(~failed & (verdict < 0))],
                names=[*keep, *m, "base_failed", "kept"],
            )

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return source.mapInArrow(apply, f"{fields}, {counts}, base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(read_table(spark, folder, "documents"))
