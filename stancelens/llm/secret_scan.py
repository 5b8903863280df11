"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings. Other candidates are judged by two Markov models of
characters, one of random strings and one of ordinary words and identifiers:
where the first explains a string much better than the second, it is reported
too. Only SQL functions are used.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancelens.llm.common import bounded_sample, read_table
from stancelens.llm.matches import cut, restore

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
#: Known forms in the order in which spans at the same place are listed: what
#: to search for, and the least length of the match (for assign: of its value).
FORMS = {
    "assign": (_ASSIGN, 8),
    "access": (r"AKIA[A-Z0-9]++", 16),
    "hex": (r"[0-9a-f]{32,}+", 32),
}
RANDOM = "random"

#: Characters of candidates; the models know pairs of them.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Length from which a string can be told from a word at all.
LEAST = 12
_CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{{{LEAST},}}+"
_BLOCK = 256


def _starts(lengths: str) -> str:
    """SQL for the running sums before each element of an array of lengths.

    Sums run within blocks first, since growing one array element by element
    takes time with the square of its size.
    """
    run = lambda items, at: f"aggregate({items}, struct(cast({at} as bigint) as at, cast(array() as array<bigint>) as done), (s, x) -> struct(s.at + x as at, array_append(s.done, s.at) as done), s -> s.done)"
    block = f"slice({lengths}, b * {_BLOCK} + 1, {_BLOCK})"
    sums = f"transform(sequence(0, (size({lengths}) - 1) div {_BLOCK}), b -> aggregate({block}, 0L, (s, x) -> s + x))"
    return f"flatten(transform({run(sums, '0')}, (first, b) -> {run(block, 'first')}))"


def _with_spans(docs: DataFrame, text: str, name: str, pattern: str, least: int, order: int, where: Column, kind: str | None = None) -> DataFrame:
    """Add ``name``: structs of start, order, end, kind and found for the matches."""
    pieces, starts = f"__{name}_pieces", f"__{name}_starts"
    docs = docs.withColumn(pieces, F.when(where, F.transform(cut(F.col(text), pattern), restore)))
    docs = docs.withColumn(starts, F.expr(_starts(f"transform({pieces}, x -> cast(length(x) as bigint))")))
    docs = docs.withColumn(
        name,
        F.expr(f"""coalesce(filter(transform({pieces}, (x, i) -> struct({starts}[i] as start, {order} as ord, {starts}[i] + length(x) as end, '{kind or name}' as kind, if(i % 2 = 1, x, null) as found)), p -> p.found is not null), array())"""),
    )
    enough = (lambda p: F.length(F.regexp_extract(p["found"], pattern, 1)) >= least) if name == "assign" else (lambda p: F.length(p["found"]) >= least)
    return docs.withColumn(name, F.filter(name, enough)).drop(pieces, starts)


def _pairs(strings: DataFrame) -> np.ndarray:
    """Counts of neighbouring characters in the column ``s``, by place in ALPHABET."""
    size = len(ALPHABET)
    code = F.expr(f"explode(transform(sequence(1, length(s) - 1), i -> (instr('{ALPHABET}', substr(s, i, 1)) - 1) * {size} + instr('{ALPHABET}', substr(s, i + 1, 1)) - 1))")
    counts = np.zeros(size * size)
    for row in strings.where(f"length(s) > 1 and s rlike '^[{ALPHABET}]+$'").select(code.alias("pair")).groupBy("pair").count().collect():
        counts[row["pair"]] = row["count"]
    return counts.reshape(size, size)


def _chances(pairs: np.ndarray, prior: float) -> np.ndarray:
    """Chance of a character after another, from counts of both together.

    Where a character is rare, the next one's overall frequency counts as well.
    """
    overall = (pairs.sum(axis=0) + prior) / (pairs.sum() + prior * len(pairs))
    return (pairs + prior * len(pairs) * overall) / (pairs.sum(axis=1, keepdims=True) + prior * len(pairs))


def fit_log_ratios(random: DataFrame, ordinary: DataFrame, prior: float = 0.5) -> list[float]:
    """Log-likelihood ratio of each pair of characters, row by row of ALPHABET.

    Both samples have a string column ``s``. ``prior`` is the weight of what the
    models assume about a pair that they haven't seen.
    """
    chances = [_chances(_pairs(sample), prior) for sample in (random, ordinary)]
    return [round(float(x), 3) for x in (np.log(chances[0]) - np.log(chances[1])).ravel()]


def labelled_strings(docs: DataFrame, text: str = "text", key: str = "doc_id", rows: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Random and ordinary strings from a sample of about ``rows`` texts.

    The known forms label random strings. Ordinary ones are words of texts
    without any of them, from a tenth of the sample. The bound only limits what
    the models learn from.
    """
    known = F.coalesce(F.col("t").rlike("|".join(pattern for pattern, _ in FORMS.values())), F.lit(False))
    texts = bounded_sample(docs.select(key, F.col(text).alias("t")), [], rows, key)
    values = F.expr("regexp_extract_all(t, '[A-Za-z0-9+/_=-]{16,}', 0)")
    words = F.expr("regexp_extract_all(t, '[A-Za-z0-9_-]{6,}', 0)")
    return (
        texts.where("t rlike '[0-9]'").where(known).select(F.explode(values).alias("s")).where("s rlike '[0-9]' and s rlike '[A-Za-z]'"),
        texts.where(F.pmod(F.xxhash64(key), F.lit(10)) == 0).where(~known).select(F.explode(words).alias("s")).distinct(),
    )


def find_secrets(docs: DataFrame, log_ratios: list[float], text: str = "text", least_ratio: float = 15.0) -> DataFrame:
    """Add ``base`` and ``added``: arrays of spans with start, end, kind and text.

    Places count characters, and ends are exclusive. ``base`` has the known
    forms in order; ``added`` has strings of LEAST or more characters, one a letter
    at least, that overlap none of those and whose log-likelihood ratio is at
    least ``least_ratio``. A null text has no secrets. The known forms also stand
    in a column each (``assign``, ``access`` and ``hex``); these five names
    replace columns so called.
    """
    source = F.col(text)
    # A cheap sign that a text may have the form comes before its pattern.
    signs = {"assign": source.contains("=") | source.contains(":"), "access": source.contains("AKIA"), "hex": F.lit(True)}
    for order, (name, (pattern, least)) in enumerate(FORMS.items()):
        docs = _with_spans(docs, text, name, pattern, least, order, signs[name] & source.rlike(pattern))
    docs = docs.withColumn("base", F.array_sort(F.concat(*FORMS)))

    size = len(ALPHABET)
    table = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast("array<double>")
    code = lambda c: F.instr(F.lit(ALPHABET), c)
    written = lambda found: F.when(F.upper(found) == found, F.lower(found)).otherwise(found)  # words in capitals are words
    ratio = lambda found: F.aggregate(
        F.split(written(found), ""),
        F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last")),
        lambda s, c: F.struct((s["sum"] + F.when(s["last"] > 0, F.element_at(table, (s["last"] - 1) * size + code(c))).otherwise(0.0)).alias("sum"), code(c).alias("last")),
        lambda s: s["sum"],
    )
    # Few texts have such a string, and only those are cut at their candidates.
    some = F.exists(F.regexp_extract_all(source, F.lit(_CANDIDATE), F.lit(0)), lambda found: ratio(found) >= least_ratio)
    docs = _with_spans(docs, text, "__random", _CANDIDATE, LEAST, len(FORMS), some, RANDOM)
    new = F.filter("__random", lambda p: ~F.exists("base", lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"])))
    return docs.withColumn("added", F.filter(new, lambda p: ratio(p["found"]) >= least_ratio)).drop("__random")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as counts, a digest and places."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_log_ratios(*labelled_strings(docs)))
    return found.select(
        "doc_id",
        *(F.size(name).cast("long").alias(f"n_{name}") for name in FORMS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )
