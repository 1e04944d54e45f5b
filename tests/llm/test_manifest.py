import hashlib

import pytest
import samples

from rowtide.llm.manifest import DOCUMENT_COLUMNS, build_manifest, verify_documents


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in
                    (dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row))[c] for c in DOCUMENT_COLUMNS)])


def tree(digests, fanout):
    """The root, and for each leaf the digests left and right of its way up."""
    proofs, under = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(at, min(at + fanout, len(digests))) for at in range(0, len(digests), fanout)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    proofs[i].append(("".join(digests[j] for j in run if j < k), "".join(digests[j] for j in run if j > k)))
        digests, under = [joined(*[digests[k] for k in run]) for run in runs], [[i for k in run for i in under[k]] for run in runs]
    return digests[0], proofs


def brute_force(rows, fanout=3):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    of = {s: sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in of[s]], fanout) for s in sources}
    root, tops = tree([trees[s][0] for s in sources], fanout)
    return sorted(((r[0], leaf(r), trees[s][0], root, tuple(proof + top)) for s, top in zip(sources, tops)
                   for r, proof in zip(of[s], trees[s][1])), key=repr)


def plain(manifest):
    return sorted(((r.doc_id, r.leaf.hex(), r.subroot.hex(), r.root.hex(), tuple((s.left.hex(), s.right.hex()) for s in r.proof))
                   for r in manifest.collect()), key=repr)


@pytest.mark.parametrize("fanout", [2, 3, 5])
def test_equals_brute_force(spark, fanout):
    rows = [*samples.documents(n=60), (None, None, None, None, None), (None, "x", None, "alone", 1), (7, "", "", "", 0)]
    assert plain(build_manifest(samples.frame(spark, rows), fanout=fanout)) == brute_force(rows, fanout)


def test_few_documents(spark):
    for rows in ([], [(1, "a", "en", "s", 1)], [(1, "a", "en", "s", 1), (2, "b", "en", None, 1)]):
        assert plain(build_manifest(samples.frame(spark, rows))) == (brute_force(rows) if rows else [])


def test_verification_finds_what_changed(spark):
    rows = [*samples.documents(n=40), (None, "no id", None, "s", 1), (500, "one", "en", "a", 3), (500, "two", "en", "b", 3)]
    manifest = build_manifest(samples.frame(spark, rows))
    assert all(r.verified and r.folded_root == r.root for r in verify_documents(samples.frame(spark, rows), manifest).collect())

    gone, changed = rows[3][0], rows[4][0]
    now = [(r[0], (r[1] or "") + "!", *r[2:]) if r[0] == changed else r for r in rows if r[0] != gone and r[1] != "two"]
    out = verify_documents(samples.frame(spark, now), manifest)
    assert out.count() == len(rows)
    two = bytes.fromhex(leaf(rows[-1]))
    for r in out.collect():
        assert r.verified == (r.doc_id not in (gone, changed) and r.leaf != two)
        assert (r.folded_root is None) == (r.doc_id == gone)
