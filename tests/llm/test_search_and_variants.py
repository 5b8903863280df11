"""Ranked search, fingerprint groups and spelling variants against brute force."""

import re
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from stancelens.llm import fingerprints, graph, search, spelling

DOCS = "doc_id long, text string"
# Made up for the test: odd texts that every operator has to take.
ODD = [None, "", " \n\t ", "one", "One", "é" * 9, "a b c a b c a b c", "x " * 70_000, "\x00\x01 b", "same text here", "same text here"]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _mixed_texts(seed, count=60):
    rng = np.random.default_rng(seed)
    vocabulary = [f"word{i}" for i in range(40)]
    return [" ".join(rng.choice(vocabulary, rng.integers(1, 60))) for _ in range(count)]


def test_search_equals_its_sql(spark, monkeypatch):
    texts = [*ODD, *_mixed_texts(1), *(["copy of word1 word2"] * 30)]
    docs = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    items = pd.DataFrame({"item_id": [1, 2, 2, 3, 4, 5], "text": ["word1 WORD2 é", "word3 word3", "word4", None, "nowhere", "One same x"]})
    expected = sorted(duckdb.sql(search.BENCHMARK_SEARCH_SQL.replace("FROM documents", "FROM docs").replace("FROM benchmark", "FROM items")).fetchall())
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("score", F.lit("of another kind"))
    queries = spark.createDataFrame(list(items.itertuples(index=False, name=None)), "item_id long, text string")
    assert sorted(map(tuple, search.rank(queries, rows).collect())) == expected
    monkeypatch.setattr(search, "PASS_WORDS", 5)  # two passes
    monkeypatch.setattr(search, "_SCORES", 8)  # and small steps
    assert sorted(map(tuple, search.rank(queries, rows).collect())) == expected


def test_search_without_queries_or_documents(spark):
    docs, items = spark.createDataFrame([(1, "a")], DOCS), spark.createDataFrame([("q", "a"), (None, "a")], "item_id string, text string")
    assert search.rank(items.limit(0), docs).collect() == []
    assert search.rank(items, docs.limit(0)).collect() == []
    assert {(r.item_id, r.rank, r.doc_id) for r in search.rank(items, docs.union(docs)).collect()} == {(q, n, 1) for q in ("q", None) for n in (1, 2)}


def _fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(max(1, len(words) - n + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(codes, distance):
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= distance
    root = np.arange(len(codes))
    while True:
        least = np.array([root[row].min() for row in near])
        if (least == root).all():
            return root.tolist()
        root = least


def test_fingerprint_groups_equal_brute_force(spark):
    texts = [*ODD, *_mixed_texts(2, 20)]
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(300)]
    for edits in range(12):  # near copies, ever further from their source
        copy = list(base)
        for at in rng.integers(0, 300, edits):
            copy[at] = f"x{at}"
        texts.append(" ".join(copy))
    codes = np.array([_fingerprint(t) for t in texts], np.uint64)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.fingerprint_groups(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert got == {i: (f"{c:016x}", r) for i, (c, r) in enumerate(zip(codes.tolist(), _components(codes, 4), strict=True))}


def test_close_fingerprints_are_found_in_crowded_groups(spark):
    """All codes differ from one in a few of 20 bits, so most are filed alike."""
    rng = np.random.default_rng(4)
    codes = np.unique([0x0123456789ABCDEF ^ sum(1 << 3 * int(b) for b in rng.choice(20, rng.integers(3, 12), replace=False)) for _ in range(500)]).astype(np.uint64)
    prints = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    groups = graph.components(fingerprints.fingerprint_links(prints, 2, bucket=60))
    got = {}
    for node, component in groups.collect():
        got.setdefault(component, set()).add(node)
    root = _components(codes, 2)
    assert {frozenset(g) for g in got.values()} == {frozenset(codes.view(np.int64)[np.array(root) == r].tolist()) for r in root if root.count(r) > 1}


def test_thresholds_leave_no_pair_out_and_avoid_crowded_bits():
    crowded, even = np.zeros(1 << 16), np.full(1 << 16, 4.0)
    crowded[0] = even.sum()
    chosen = fingerprints.thresholds(np.array([crowded, even, even, even]), 4)
    assert sum(t + 1 for t in chosen) == 5 and chosen[0] == -1


def test_no_documents_have_no_fingerprints(spark):
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], DOCS)).collect() == []


def _variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", _lower(t)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        a, b = sorted((a, b), key=len)
        at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return a[at + (len(a) == len(b)) :] == b[at + 1 :]

    beside = {a: [b for b in counts if near(a, b)] for a in counts}
    form = {}
    for a, words in beside.items():
        best = min(words, key=lambda w: (-counts[w], w), default=None)
        form[a] = best if best and counts[best] >= 10 * counts[a] else None
    root = {}
    for a in counts:
        root[a] = a
        while form[root[a]]:
            root[a] = form[root[a]]
    return {a: (form[a], root[a], n, len(beside[a]), counts.get(form[a])) for a, n in counts.items()}


def test_spelling_variants_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = ["Committee " * 3000, "comittee " * 250, "comitteé, " * 20, "comiteé-" * 2, "straße÷x" * 3, "strassen streets " * 2, *ODD]
    for word in ("aaaaaaaa", "abababab", "aaaabbbb", "überfluß"):
        letters = list(word)
        for _ in range(60):
            copy = list(letters)
            for _ in range(rng.integers(0, 3)):
                at = rng.integers(0, len(copy))
                copy[at : at + rng.integers(0, 2)] = list(rng.choice(["", "a", "b", "ÿ"], 1))
            texts.append(f"{''.join(copy)} " * int(rng.choice([1, 2, 30])))
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_groups(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert got == _variants(texts)
    assert got["comiteé"][:2] == ("comitteé", "committee")


@pytest.mark.parametrize("texts", [[], [None], ["", "short words only"]])
def test_texts_without_long_words_have_no_variants(spark, texts):
    assert spelling.spelling_groups(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect() == []
