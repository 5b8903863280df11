"""Measures, models and filters against brute force and made-up texts."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stancelens.llm import decontaminate, language, lattice, quality, scoring, textblocks, toxicity

DOCS = "doc_id long, text string"
# Made up for the test: odd texts that every operator has to take.
ODD = [None, "", " \n\t ", "one", "é" * 5, "a b c a b c a b c", "x " * 30_000, "\x00\x01 b", "same text here", "same text here"]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS)


def test_words_equal_a_plain_split():
    texts = ["a b", None, "", "c", " dd  e\n", "Ä ä A"]
    blocks = list(textblocks.word_blocks(pa.array(texts), textblocks.NON_SPACE))
    words = blocks[0][2]
    assert words.n_words.tolist() == [2, 0, 0, 1, 2, 3]
    assert len(set(words.hash.tolist())) == 7  # "a" and "A" are one word, "Ä" and "ä" are two


def _quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_brute_force(spark):
    texts = [*ODD, "l1 a\nl1 a\n\n\nl2", "# * | text"]
    got = {r.doc_id: tuple(r)[1:6] for r in quality.judge(_docs(spark, texts)).collect()}
    assert got == {i: _quality(t) for i, t in enumerate(texts)}


def test_rule_order_does_not_change_the_verdict():
    texts = pa.array(["### " * 60, "GOOD " * 60, "word other " * 40, "plain words of some text " * 3])
    every = np.ones(len(texts), dtype=bool)
    one = quality.first_rejection(quality.PROSE_RULES, texts, every) >= 0
    two = quality.first_rejection(quality.PROSE_RULES[::-1], texts, every) >= 0
    assert one.tolist() == two.tolist()


def _contamination(text, items, window=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        size = min(window, len(own))
        runs = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


def test_contamination_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["alpha", "beta", "gamma", "delta"]
    items = [(f"i{n}", " ".join(rng.choice(vocabulary, n))) for n in (1, 3, 12, 13, 14, 20, 40)] + [("none", None), ("blank", "?!")]
    texts = [*ODD, *(" ".join(rng.choice(vocabulary, 60)) + " " + items[k][1].upper() for k in range(7))]
    got = decontaminate.contamination(_docs(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == {i: _contamination(t, items) for i, t in enumerate(texts)}


def test_contamination_keeps_repeated_rows_and_takes_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], DOCS)
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.contamination(rows, nothing).count() == 3
    assert decontaminate.contamination(rows.limit(0), nothing).count() == 0


def test_language_of_whole_and_mixed_texts(spark):
    # Made-up words: one language is written with vowels, the other without.
    rng = np.random.default_rng(1)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(40))
    known = [(i, text("aeiou") if i % 2 else text("bcdfg"), "v" if i % 2 else "c") for i in range(40)]
    model = language.fit(spark.createDataFrame(known, DOCS + ", lang string"))
    texts = [text("aeiou"), text("bcdfg"), text("aeiou") + " " + text("bcdfg") + " " + text("bcdfg"), None, "12 !"]
    got = {r.doc_id: r for r in language.identify(_docs(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["v", "c", "c", "und", "und"]
    assert got[2].score == pytest.approx(2 / 3, abs=0.05)


def _all_segments(scores):
    """Maximal scoring segments by their definition: the best one, then both sides."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    _, _, i, j = best
    return [*_all_segments(scores[:i]), (i, j - 1), *((a + j, b + j) for a, b in _all_segments(scores[j:]))]


def test_segments_equal_their_definition():
    rng = np.random.default_rng(5)
    for _ in range(60):
        scores = np.where(rng.random(30) < 0.3, rng.uniform(0.3, 3, 30), -0.7)
        at = np.flatnonzero(scores > 0)
        got = [(a, b) for a, b, _ in toxicity.maximal_segments(at, scores[at], -0.7)]
        assert got == _all_segments(scores.tolist())


def test_toxic_words_are_learned(spark):
    # Made up for the test: "zzbad..." words mark the toxic texts.
    rng = np.random.default_rng(2)
    vocabulary = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(300)]
    plain = lambda: " ".join(rng.choice(vocabulary, 60))
    texts = [plain() + (f" zzbad{'rstuvwx'[i % 7]}er" * 2 if i % 4 == 0 else "") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit(_docs(spark, texts), labels)
    new = _docs(spark, [plain() + " zzbadly zzbadser", plain(), None, ""])
    assert [r.predicted for r in toxicity.score(new, model).orderBy("doc_id").collect()] == [1, 0, 0, 0]
    assert toxicity.score(new, toxicity.fit(new, labels.limit(0))).where("score > 0").count() == 0


def test_lattice_sums_all_segmentations():
    scores = {bytes([b]): -9.0 for b in range(256)} | {b" a": -1.0, b"ab": -2.0, b" ab": -3.0, b"b": -1.5}
    model = lattice.PieceModel(scores, -1.0, 3, lattice._tables(scores))

    def by_hand(rest):
        return 1.0 if not rest else sum(math.exp(scores[rest[:k]]) * by_hand(rest[k:]) for k in range(1, len(rest) + 1) if rest[:k] in scores)

    data = np.frombuffer(b"ababc", np.uint8)
    got = lattice.log_probabilities(model, data, np.array([0, 2]), np.array([2, 5]))
    assert got == pytest.approx([math.log(by_hand(b" ab")), math.log(by_hand(b" abc"))], rel=1e-5)


def test_word_model_equals_brute_force(spark):
    texts = [*ODD, "A b", "unseen words"]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r for r in scoring.score(_docs(spark, texts), F.col("doc_id") != 11, vocabulary).collect()}
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    counts = Counter(w for t in texts[:11] for w in split(t))
    total = sum(counts.values()) + len(counts) + 1
    for i, t in enumerate(texts):
        assert (got[i].n_tokens, got[i].n_known) == (len(split(t)), sum(counts[w] > 0 for w in split(t)))
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in split(t)))


def test_scores_of_new_texts_are_as_likely_as_their_words(spark):
    # Texts made up for the test; every seventh is kept from training.
    nouns, verbs = ["harbour", "engine", "village", "teacher", "orchard"], ["repairs", "visits", "describes", "admires"]
    texts = [f"the {nouns[i % 5]} {verbs[i % 4]} the old {nouns[i // 5 % 5]} near the river {i % 3} times" for i in range(210)]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = scoring.score(_docs(spark, texts), F.col("doc_id") % 7 != 2, vocabulary).where("doc_id % 7 = 2").collect()
    assert len(rows) == 30 and all(math.isfinite(r.score) and 1.05 * r.base_score < r.score < 0 for r in rows)


def test_without_training_texts_scores_are_finite(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = scoring.score(_docs(spark, ["a b", None, "漢字" * 40]), F.lit(False), vocabulary).collect()
    assert len(got) == 3 and all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_digest_of_no_items(spark):
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]


def test_the_sample_for_the_order_of_rules_is_bounded(spark):
    docs = spark.range(1000).select(F.when(F.col("id") % 2 == 0, F.repeat(F.lit("é"), 60)).otherwise(F.col("id").cast("string")).alias("text"))
    found = quality.sampled(docs, "text", 20, 100).to_pylist()  # 60 characters of two bytes are too long
    assert len(found) == 20 and all(len(x) < 5 for x in found)
    assert max(map(int, found)) > 500  # not the first rows
    assert len(quality.sampled(docs.limit(0), "text", 20, 100)) == 0
