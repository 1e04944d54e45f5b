import os
import random
import string
import unicodedata
from collections import Counter
from math import log2, sqrt

import pytest
import samples
from conftest import data_dir

from rowtide.llm.quality import judge_quality, language_references, measure, with_distance


def counts(text):
    ws = samples.words(text)
    runs = [tuple(ws[i:i + 3]) for i in range(len(ws) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if samples.words(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(ws), sum(map(len, ws)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(spark):
    rows = samples.documents()
    rows += [(5000, "a b #c\na b #c\n\n\nx <y>\na b #c", "en", "s", 1), (5001, "ö\x85ö |\r\n|\n", "en", "s", 1)]
    got = samples.table(judge_quality(samples.frame(spark, rows)),
                        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "plain_failed")
    want = []
    for doc_id, text, *_ in rows:
        c = counts(text)
        want.append((doc_id, *c, c[0] < 50 or 100 * c[4] > 50 * c[0]))
    assert got == sorted(want, key=repr)


def jensen_shannon(p, q):
    half = lambda x, y: x * log2(2 * x / (x + y)) / 2 if x else 0
    return sqrt(max(0, sum(half(x, y) + half(y, x) for x, y in zip(p, q))))


def class_shares(text):
    of = lambda c: ("space" if c in " \t\n\x0b\x0c\r" else "symbol" if c in "#*$%&|<>" else "upper" if unicodedata.category(c) == "Lu"
                    else "digit" if c in string.digits else "stop" if c in ".,;:!?'\"()-" else "rest")
    n = Counter(map(of, text))
    return [n[c] / len(text) for c in ("space", "symbol", "upper", "digit", "stop", "rest")]


def test_distance_equals_brute_force_in_many_languages(spark):
    rows = [r for r in samples.documents() if samples.words(r[1])]
    docs = samples.frame(spark, rows)
    own = language_references(docs)
    # Made up for this test: 250 languages, each with common words of its own.
    refs = [dict(r, lang=f"l{i}", words={w if i % 3 else f"{w}'\\{i}": q / (1 + i % 7) for w, q in r["words"].items()})
            for i, r in enumerate(own * (250 // len(own) + 1))]
    index = {w for r in refs for w in r["words"]}
    got = {r.doc_id: r for r in with_distance(measure(docs), refs).collect()}
    for doc_id, text, *_ in rows[:40]:
        words = samples.words(text)
        n = Counter(w for w in words if w in index)
        rest = 1 - sum(n.values()) / len(words)
        distance = lambda r: (jensen_shannon(class_shares(text), r["classes"]) + jensen_shannon(
            [rest, *[n[w] / len(words) for w in index]],
            [1 - sum(r["words"].values()), *[r["words"].get(w, 0) for w in index]])) / 2
        assert got[doc_id].distance == pytest.approx(min(map(distance, refs)), abs=1e-6)


def test_text_unlike_any_language_fails(spark):
    rows = samples.documents()
    junk = " ".join(f"{i}$$%%%{i * 7}&&" for i in range(300))  # made up for this test
    rows.append((9000, junk, "en", "s", 1))
    kept = {r.doc_id: r.kept for r in judge_quality(samples.frame(spark, rows)).collect()}
    assert not kept[9000]
    long = [r[0] for r in rows if len(set(samples.words(r[1]))) > 90 and r[0] != 9000]
    assert all(kept[i] for i in long)


def test_labelled_junk_fails_and_clean_prose_stays(spark):
    docs = samples.corpus(spark, "sf0.01")
    if docs is None:
        pytest.skip("TEST_DATA_DIR is not set")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(data_dir("sf0.01"), "labels.parquet")).collect()}
    rng = random.Random(6)
    # Random letters spaced like words, made up for this test.
    noise = [" ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randrange(2, 10))) for _ in range(n))
             for n in (100, 200, 400, 1000)]
    made = samples.frame(spark, [(-1 - i, t, "en", "s", 1) for i, t in enumerate(noise)])
    both = docs.select("doc_id", "text", "lang").union(made.select("doc_id", "text", "lang"))
    judged = [r for r in judge_quality(both).collect() if not r.plain_failed]
    assert not any(r.kept for r in judged if r.doc_id < 0)
    kept = lambda quality: [r.kept for r in judged if labels.get(r.doc_id) == quality]
    assert len(kept(0)) > 10 and sum(kept(0)) == 0
    assert sum(kept(1)) >= 0.99 * len(kept(1))


def test_empty_table(spark):
    assert judge_quality(samples.frame(spark, samples.documents()).limit(0)).count() == 0
