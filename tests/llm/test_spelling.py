import random
import re
from collections import Counter

import samples

from rowtide.llm.spelling import group_spellings, near_words

LOWER = {c: c + 32 for c in range(65, 91)}


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(texts, length, count, ratio):
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= length and k >= count}
    near = {w: [v for v in n if one_edit_apart(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted(((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n), key=repr)


def texts():
    """Few letters, so that words are often one edit apart, and a chain of ever more frequent ones."""
    rng = random.Random(2)
    made = [" ".join("".join(rng.choices("abÀàB", k=rng.randrange(1, 6))) for _ in range(300)) for _ in range(10)]
    chain = " ".join(["aaaaaaaa"] * 1 + ["aaaaaaab"] * 5 + ["aaaaaabb"] * 25 + ["aaaaabbb"] * 125 + ["aaaabbbb"] * 625)
    return [*made, chain, None, "", " 12 ", "x" * 50_000, "é😀É×÷", *["tie Tie tye"] * 5]


def test_equals_brute_force(spark):
    docs = samples.frame(spark, [(i, t, "en", "s", 0) for i, t in enumerate(texts())])
    for length, count, ratio in ((1, 1, 5), (3, 5, 2), (6, 5, 5)):
        got = samples.table(group_spellings(docs, length, count, ratio), "word", "form", "root", "n", "n_near", "form_n")
        assert got == brute_force(texts(), length, count, ratio)


def test_chain_leads_to_its_end(spark):
    docs = samples.frame(spark, [(1, texts()[10], "en", "s", 0)])
    assert {r.root for r in group_spellings(docs, 6, 1, 5).collect()} == {"aaaabbbb"}


def test_neighbours_count_once_despite_double_letters(spark):
    words = spark.createDataFrame([("aab", 2), ("ab", 1), ("aaab", 3), ("zzzz", 0)], "word string, rank long")
    assert samples.table(near_words(words), "rank", "n_near", "best") == [(1, 1, 2), (2, 2, 1), (3, 1, 2)]


def test_empty_table(spark):
    assert group_spellings(samples.frame(spark, [(1, "a", "en", "s", 0)]).limit(0)).count() == 0
