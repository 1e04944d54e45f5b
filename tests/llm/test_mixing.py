from collections import Counter, defaultdict

import pytest
import samples

from rowtide.llm.mixing import mix_sources, queue_sources, running_total, source_targets


def shares(sizes, weights, budget, repeats):
    """Fills sources up by weight, one overfull source at a time."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    rest, left, target = set(names), budget * sum(sizes.values()), {}
    while rest:
        level = left / sum(weight[s] for s in rest)
        over = [s for s in rest if weight[s] * level > repeats * sizes[s]]
        if not over:
            return target | {s: weight[s] * level for s in rest}
        for s in over:
            target[s] = repeats * sizes[s]
            left -= target[s]
            rest.remove(s)
    return target


@pytest.mark.parametrize("budget", [0.3, 1.5, 1.9, 2.0])
def test_targets(spark, budget):
    sizes = {"b": 100, "a": 5000, "é": 70, None: 900, "c": 0, "Z": 40, "d": 2000}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df, [3, 1, 2], budget, 2).collect()}
    assert got == pytest.approx(shares(sizes, [3, 1, 2], budget, 2))


def test_queue_meets_targets(spark):
    rows = samples.documents()
    docs = samples.frame(spark, rows)
    queue = queue_sources(docs).collect()
    size = Counter()
    for _, text, _, source, _ in rows:
        size[source] += len(samples.words(text))
    want = shares(size, [3, 1, 2], 1.5, 2)
    source = {r[0]: r[3] for r in rows}
    taken = defaultdict(int)
    for r in queue:
        assert 0 <= sum(r.servings) <= 2 * r.size
        assert r.source_size == size[source[r.doc_id]]
        taken[source[r.doc_id]] += sum(r.servings)
    assert len(queue) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sorted(queue_sources(docs.repartition(5)).collect()) == sorted(queue)


def test_mixed_rows(spark):
    rows = [(i, " ".join(["word"] * (i % 7 + 1)) + f" {i}", "en", "ab"[i % 3 == 0], 0) for i in range(200)]
    mixed = mix_sources(samples.frame(spark, rows))
    assert mixed.columns == samples.frame(spark, rows).columns
    got = Counter()
    for r in mixed.collect():
        got[r.source] += len(r.text.split())
    size = Counter()
    for _, text, _, source, _ in rows:
        size[source] += len(text.split())
    want = shares(size, [3, 1, 2], 1.5, 2)
    assert all(abs(got[s] - want[s]) <= 1 for s in want)


def test_running_total_over_slices(spark):
    df = spark.range(1000).selectExpr("id % 3 k", "id / 1000 place", "id v")
    got = running_total(df, ["k"], ["place"], df["place"], 17, "v").collect()
    for k in range(3):
        total = 0
        for r in sorted((r for r in got if r.k == k), key=lambda r: r.v):
            total += r.v
            assert r.total == total


def test_empty_table(spark):
    docs = samples.frame(spark, samples.documents()).limit(0)
    assert queue_sources(docs).count() == 0
    assert mix_sources(docs).count() == 0
