import numpy as np
import pytest
import samples

from rowtide.llm.substring_dedup import remove_repeats, window_hashes


def brute_force(rows, length):
    first = {}
    key = lambda doc_id: float("-inf") if doc_id is None else doc_id
    for doc_id, text, *_ in rows:
        ws = samples.words(text)
        for i in range(len(ws) - length + 1):
            w = tuple(ws[i:i + length])
            first[w] = min(first.get(w, float("inf")), key(doc_id))
    found = []
    for doc_id, text, *_ in rows:
        ws, gone = samples.words(text), set()
        for i in range(len(ws) - length + 1):
            if first[tuple(ws[i:i + length])] < key(doc_id):
                gone.update(range(i, i + length))
        found.append((doc_id, len(ws), len(gone), " ".join(w for i, w in enumerate(ws) if i not in gone)))
    return sorted(found, key=repr)


def found(df):
    return sorted(((r.doc_id, r.n_words, sum(x["end"] - x["start"] for x in r.removed), r.kept_text)
                   for r in df.collect()), key=repr)


@pytest.mark.parametrize("length", [1, 13])
def test_equals_brute_force(spark, length):
    rows = samples.documents()
    rows += [(None, rows[20][1], "en", "s", 1), (2**62 + 1, rows[21][1], "en", "s", 1), (2**62, rows[21][1], "en", "s", 1)]
    assert found(remove_repeats(samples.frame(spark, rows), length)) == brute_force(rows, length)


def test_intervals_are_maximal(spark):
    for r in remove_repeats(samples.frame(spark, samples.documents())).collect():
        ends = [x for i in r.removed for x in (i["start"], i["end"])]
        assert ends == sorted(set(ends))


def test_window_hashes():
    codes = np.random.default_rng(1).integers(0, 2**63, 50).astype(np.uint64)
    codes[30:40] = codes[5:15]
    h = window_hashes(codes, 10)
    assert h[30] == h[5] and len(set(h.tolist())) == len(h) - 1
    assert len(window_hashes(codes[:9], 10)) == 0


def test_corpus(spark):
    docs = samples.corpus(spark)
    if docs is None:
        pytest.skip("TEST_DATA_DIR is not set")
    rows = [tuple(r) for r in docs.collect()]
    assert found(remove_repeats(docs)) == brute_force(rows, 13)


def test_empty_table(spark):
    assert remove_repeats(samples.frame(spark, samples.documents()).limit(0)).count() == 0
