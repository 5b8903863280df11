"""Misspelt and variant words, grouped under the common form they come from.

Two words are near if one inserted, deleted or replaced character leads from one
to the other. The longer word contributes two disjoint chunks, its first and its
last half, and one edit leaves at least one of them whole. The other word then
has that chunk as a gram, moved by one place at most. The same holds for the two
halves of what is left, so a chunk is joined together with one of these: that
makes keys of three quarters of a word, which few other words have. The positional
grams of the other word are joined with them, and every pair found is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancelens.llm.common import saved
from stancelens.llm.textblocks import LOWER, Words, blocks, byte_set, words_of

#: Letters as single Latin-1 bytes: ASCII ones and U+00C0 to U+00FF.
LATIN_LETTERS = byte_set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(0xC0, 0x100)))
_BLOCK = 4 << 20


def latin_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Runs of Latin letters in UTF-8 texts, with one byte for each character.

    In the data of the result, A-Z are in lower case, other ASCII characters and
    U+00C0 to U+00FF keep their numbers, and bytes of further ones are 0.
    """
    lead = data == 0xC3  # followed by the character's number less 0x40
    after = np.append(False, lead[:-1])[: len(data)]
    single = np.where(after, data + np.uint8(0x40), np.where(data < 0x80, LOWER[data], np.uint8(0)))
    place = np.append(0, np.cumsum(~lead))
    return words_of(single[~lead], place[bounds], LATIN_LETTERS)


def word_counts(docs: DataFrame, text: str = "text", least: int = 7) -> DataFrame:
    """``word`` and ``n``: how often each word of ``least`` or more letters occurs.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF, of which only A-Z
    are put in lower case. A null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in blocks(batch.column(0), _BLOCK):
                words = latin_words(data, bounds)
                long = np.flatnonzero(words.end - words.start >= least)
                _, first, n = np.unique(words.hash[long], return_index=True, return_counts=True)
                raw, at = words.data.tobytes().decode("latin-1"), long[first]
                found = [raw[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": n.astype(np.int64)})

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pieces(size: str) -> str:
    """SQL for an array of what one edit can leave of a word, as ``side`` and ``gram``.

    ``size`` is the length of the longer of two words and sets that of all pieces:
    a half, and half of the rest.
    """
    half = f"int({size} div 2)"
    quarter = f"int(({size} - {half}) div 2)"
    ends = [(f"{half} + {quarter}", "0"), (half, quarter), (quarter, half), ("0", f"{half} + {quarter}")]
    return ", ".join(f"struct({size} as size, {side} as side, concat(left(word, {a}), right(word, {b})) as gram)" for side, (a, b) in enumerate(ends))


def near_pairs(words: DataFrame) -> DataFrame:
    """(``a``, ``n_a``, ``b``, ``n_b``), once for every two words one edit apart.

    ``words`` has distinct values of ``word``, of at least two characters, and
    their numbers ``n``. A chunk can only stand at the start or at the end of the
    other word or of its rest, so that word's grams at these places are joined,
    for a longer word of its own length and for one of a character more.
    """
    longer = words.select("word", "n", F.expr(f"inline(array({_pieces('length(word)')}))")).alias("x")
    other = words.select("word", "n", F.expr(f"inline(array({_pieces('length(word)')}, {_pieces('(length(word) + 1)')}))")).alias("y")
    alike = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("size", "side", "gram")]
    once = F.expr("length(x.word) > length(y.word) or x.word < y.word")
    met = longer.join(other, [*alike, once, F.expr("levenshtein(x.word, y.word, 1) = 1")])
    return met.select(F.col("x.word").alias("a"), F.col("x.n").alias("n_a"), F.col("y.word").alias("b"), F.col("y.n").alias("n_b")).distinct()


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word.

    ``form`` is the most frequent near word (of equal ones the first in code
    point order) if it occurs at least ``times`` as often as the word, else null.
    ``root`` is where following the forms ends, the word itself without one.
    ``n_near`` counts the near words, and ``form_n`` is the form's ``n``.
    """
    pairs = near_pairs(words)
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a")).toDF("word", "own", "near", "near_n")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    form = F.when(-F.col("best.rank") >= times * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n")))
    rows = saved(words.join(best, "word", "left").withColumn("f", form).select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "f.form", "f.form_n"))

    # Each step leads to a much more frequent word, so chains are short, and each
    # round doubles how far a word looks.
    roots = saved(rows.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_groups(docs: DataFrame, text: str = "text", least: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """``variants`` of the words of all texts that occur at least ``min_count`` times."""
    words = saved(word_counts(docs, text, least).where(F.col("n") >= min_count))
    return variants(words, times)
