import random
import re

import numpy as np
import samples

from rowtide.llm.personal_data import (
    KINDS, LABELS, Field, Words, find_known, find_personal_data, label_chances, learn_field, mask_personal_data,
)

PATTERNS = [
    re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else (2 * v) // 10 + (2 * v) % 10 for i, v in enumerate(values)) % 10 == 0


def brute_force(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in pattern.finditer(text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if [True, kind != 1 or all(int(p) < 256 for p in m[0].split(".")), 14 <= len(digits) <= 19 and luhn(digits),
                    10 <= len(digits) <= 15][kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


# All personal data below are made up for these tests.
def phone(rng):
    return f"({rng.randrange(200, 999)}) 555-{rng.randrange(10000):04}"


def texts(n=400):
    rng = random.Random(3)
    bits = ["a.b@c.de", "a@b", "@", "x@y.z_w@v.uu", "%@a..b", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "1.1.1.0001", "4111 1111 1111 1111",
            "4111-1111-1111-1112", "+1 (640) 555-0953", "+1-2", "+49 30 1234567", "+", "(", "12", "2024", "é😀", "word", "\n", "...", "--"]
    return ["".join(rng.choice(bits) + rng.choice(["", " ", " ", ", "]) for _ in range(rng.randrange(14))) for _ in range(n)]


def prose(rng, n):
    return [w.translate(str.maketrans("0123456789", "aeioutnrsl")) for w in samples.prose(rng, n)]


def corpus():
    """Prose with complete personal data and with other numbers."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = prose(rng, 30)
        words[rng.randrange(30)] = rng.choice([f"+1 {phone(rng)}", f"ann{rng.randrange(99)}@mail.example.com", f"10.0.{rng.randrange(256)}.7",
                                               str(rng.randrange(1900, 2030)), f"{rng.randrange(50)}%"])
        rows.append((i, " ".join(words), "en", "s", 0))
    return rows


def test_complete_data_equal_brute_force(spark):
    for text in texts(3000):
        assert find_known(text) == brute_force(text), text
    rows = [*samples.documents(n=20), *[(2000 + i, t, "en", "s", 0) for i, t in enumerate(texts(100))]]
    docs = samples.frame(spark, rows)
    found = sorted((r.doc_id, [(s.start, KINDS.index(s.kind), s.end) for s in r.spans if s.known])
                   for r in find_personal_data(docs, learn_field(docs)).collect())
    assert found == sorted((r[0], brute_force(r[1])) for r in rows)


def test_time_grows_with_the_text():
    for text in ("9" * 300_000, "a" * 300_000 + "@", "a@" * 100_000, "1." * 100_000, "+1 " * 100_000):
        find_known(text)


def test_incomplete_data_are_found_by_shape_and_by_repeats(spark):
    rng = random.Random(9)
    made = []
    for i in range(40):
        known, plain = phone(rng), prose(rng, 200)
        made.append((1000 + i, " ".join([f"call {known} now", *plain]), "en", "s", 0))
    repeated = " ".join(["write to mary.smith77@mail.example.com", *prose(rng, 300), "or as mary.smith77 there"])
    made.append((2000, repeated, "en", "s", 0))
    made += [(3000 + i, " ".join([*prose(rng, 20), str(1990 + i), f"{i}%"]), "en", "s", 0) for i in range(30)]
    field = learn_field(samples.frame(spark, corpus()))
    found = {r.doc_id: [(r2.kind, r2.start, r2.end) for r2 in r.spans if not r2.known]
             for r in find_personal_data(samples.frame(spark, made), field).collect()}
    assert sum(found[1000 + i] == [("phone", 5, 19)] for i in range(40)) >= 36
    at = repeated.rindex("mary")
    assert found[2000] == [("email", at, at + 12)]
    assert not any(found[3000 + i] for i in range(30))


def test_messages_give_exact_chances_on_a_tree():
    rng = np.random.default_rng(1)
    words = Words()
    words.add(0, "1 2 3 x 1234567 y 555-4567", [])
    words.skip = words.skip[:1]
    assert words.chain == [(0, 1), (1, 2)] and not words.skip
    words.skip = [(2, 3), (3, 4)]
    k = len(LABELS)
    symmetric = lambda a: a + a.T
    field = Field({"any": rng.normal(size=k), "digits 1": rng.normal(size=k), "digits 7": rng.normal(size=k)},
                  symmetric(rng.normal(size=(k, k))), symmetric(rng.normal(size=(k, k))))
    own = [field.of_shape(s, False, False) for s in words.shapes]
    joint = np.zeros((k,) * 5)
    for i in range(5):
        joint += own[i].reshape([k if d == i else 1 for d in range(5)])
    for links, pair in ((words.chain, field.chain), (words.skip, field.skip)):
        for i, j in links:
            joint += pair.reshape([k if d in (i, j) else 1 for d in range(5)])
    joint = np.exp(joint - joint.max())
    want = [joint.sum(axis=tuple(d for d in range(5) if d != i)) / joint.sum() for i in range(5)]
    assert np.allclose(label_chances(words, field, rounds=200), want, atol=0.01)


def test_masking_keeps_the_rest(spark):
    rows = [*samples.documents(n=10), (900, "to a.b@c.de or +1 (640) 555-0953.", "en", "s", 0)]
    docs = samples.frame(spark, rows)
    field = learn_field(docs)
    out = mask_personal_data(docs, field)
    assert out.columns == docs.columns and out.count() == len(rows)
    assert out.where("doc_id = 900").first().text == "to <email> or <phone>."
    assert samples.table(out.where("doc_id <> 900"), "text") == samples.table(docs.where("doc_id <> 900"), "text")


def test_empty_table(spark):
    docs = samples.frame(spark, corpus()).limit(0)
    assert find_personal_data(docs, learn_field(docs)).count() == 0
