import random

import numpy as np
import pytest
import samples
import xxhash

from rowtide.llm.components import components
from rowtide.llm.simhash import allocate, correlated_parts, drop_near_duplicates, near_duplicates, near_links


def plain_fingerprint(text, k=3):
    ws = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    ws = samples.words(ws)
    shingles = [" ".join(ws[i:i + k]) for i in range(max(1, len(ws) - k + 1))] if ws else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, vertices):
    name = {v: v for v in vertices}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def brute_force(rows):
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows]
    near = [(i, j) for i, (_, a) in enumerate(prints) for j, (_, b) in enumerate(prints[:i]) if (a ^ b).bit_count() <= 3]
    name = groups(near, range(len(rows)))
    least = {}
    for i, (doc_id, _) in enumerate(prints):
        least[name[i]] = min(least.get(name[i], doc_id), doc_id)
    return sorted((doc_id, f, least[name[i]]) for i, (doc_id, f) in enumerate(prints))


def test_equals_brute_force(spark):
    rows = samples.documents(n=200)
    rows += [(7000 + i, rows[30][1] + f" tail{i}", "en", "s", 1) for i in range(30)]
    got = sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicates(samples.frame(spark, rows)).collect())
    want = brute_force(rows)
    assert got == want
    assert len({w[2] for w in want}) < len(want) - 20


def test_one_document_of_each_group_stays(spark):
    rows = samples.documents()
    docs = samples.frame(spark, rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({w[2] for w in brute_force(rows)})


def test_unrelated_texts_stay_whatever_their_ids(spark):
    rng = random.Random(3)
    texts = [" ".join(samples.prose(rng, 80)) for _ in range(6)]
    assert len({plain_fingerprint(t) for t in texts}) == 6
    rows = [(doc_id, t, "en", "s", 1) for doc_id, t in zip([None, None, None, 5, 5, 5], texts)]
    rows += [(None, texts[0], "en", "s", 1), (5, texts[3], "en", "s", 1)]
    kept = drop_near_duplicates(samples.frame(spark, rows)).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_no_link_is_missed(spark, distance):
    rng = random.Random(distance)
    seen = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        seen |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 8))) for _ in range(10)}
    signed = sorted(int(np.uint64(x).astype(np.int64)) for x in seen)
    df = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    got = {(r.a, r.b) for r in near_links(df, distance).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance}


def test_thresholds_cover_the_distance():
    together = np.full((64, 64), 250.0) + 250 * np.eye(64)
    for n in (10**3, 10**7, 10**10):
        for m in (1, 2, 3, 4, 5):
            parts = correlated_parts(1000, together, m)
            assert sorted(b for p in parts for b in p) == list(range(64))
            _, thresholds = allocate(n, np.full(64, 0.5), parts, 3)
            assert sum(t + 1 for t in thresholds) == 4


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(200) if i % 67] + [(1000, 5), (-3, 1000)]
    random.Random(2).shuffle(links)
    got = {r.vertex: r.root for r in components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    want = groups(links, {v for link in links for v in link})
    assert got == {v: r for v, r in want.items() if v != r}


def test_empty_table(spark):
    assert near_duplicates(samples.frame(spark, samples.documents()).limit(0)).count() == 0
