"""Every core query against the sequential model, on the smallest tables and
on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

import model as M
from conftest import CLOCK_US, data_dir
from helpers import rows, sort
from rowtide.plans import batch as B
from rowtide.plans import reports as R

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    d = data_dir(request.param)
    feed = M.read_rows(os.path.join(d, "change_feed.parquet"))
    target = M.read_rows(os.path.join(d, "sample_details.parquet"))
    events = M.accepted(feed)
    sess = M.sessions(events)
    changes = M.changes(sess)
    return dict(dir=d, feed=feed, target=target, events=events, sessions=sess, changes=changes)


def test_filter_transactional(spark, case):
    got = rows(B.filter_transactional(spark, case["dir"]))
    want = sort((e["topic"], e["partition"], e["offset"], e["timestamp"], e["tx_id"], e["kind"])
                for e in case["events"])
    assert got == want


def test_rejected_records(spark, case):
    got = rows(R.rejected_records(spark, case["dir"]))
    want = sort((e["topic"], e["partition"], e["offset"], e["timestamp"], e["reason"])
                for e in M.records(case["feed"]) if e["reason"] is not None)
    assert got == want
    accepted = {(e["topic"], e["partition"], e["offset"]) for e in case["events"]}
    assert not accepted & {g[:3] for g in got}


def test_classified_events(spark, case):
    got = rows(B.classified_events(spark, case["dir"]))
    want = sort((e["topic"], e["partition"], e["offset"], e["timestamp"], e["tx_id"], e["kind"], e["event_key"],
                 e["first_name"], e["last_name"], e["info_id"], e["parent_key"], e["info"]) for e in case["events"])
    assert got == want


def test_tx_sessions(spark, case):
    got = rows(B.tx_sessions(spark, case["dir"]))
    want = sort((s["tx_id"], s["session_start"], s["session_end"], s["events"], s["parent_upserts"],
                 s["child_upserts"], s["parent_deletes"], s["child_deletes"], s["markers"]) for s in case["sessions"])
    assert got == want


def test_last_event_per_kind(spark, case):
    got = rows(B.last_event_per_kind(spark, case["dir"]))
    want = []
    for s in case["sessions"]:
        for k in ("parent_upsert", "child_upsert", "parent_delete", "child_delete"):
            e = s[k]
            if e is not None:
                want.append((s["tx_id"], s["session_start"], k, e["topic"], e["partition"], e["offset"]))
    assert got == sort(want)


def test_route_changes(spark, case):
    got = rows(B.route_changes(spark, case["dir"]))
    want = sort((c["tx_id"], c["session_start"], c["session_end"], c["emit_idx"], c["action"], c["sample_id"],
                 c["first_name"], c["last_name"], c["info_id"], c["info"]) for c in case["changes"])
    assert got == want


def test_resolve_keys(spark, case):
    got = rows(B.resolve_upsert_key(spark, case["dir"]))
    want = []
    for s in case["sessions"]:
        pu, cu = s["parent_upsert"], s["child_upsert"]
        if pu is None:
            continue
        if pu["event_key"] is not None:
            want.append((s["tx_id"], s["session_start"], pu["event_key"], pu["key_source"]))
        elif cu is not None and cu["parent_key"] is not None:
            want.append((s["tx_id"], s["session_start"], cu["parent_key"], "child"))
        else:
            want.append((s["tx_id"], s["session_start"], 0, "none"))
    assert got == sort(want)
    got = rows(B.resolve_delete_key(spark, case["dir"]))
    want = []
    for s in case["sessions"]:
        pd = s["parent_delete"]
        if pd is not None:
            k = pd["event_key"] if pd["event_key"] is not None else 0
            want.append((s["tx_id"], s["session_start"], k, k > 0))
    assert got == sort(want)


def test_session_audit(spark, case):
    got = rows(B.session_audit(spark, case["dir"]))
    want = []
    for s in case["sessions"]:
        cu = s["child_upsert"]
        no_upsert = s["parent_upsert"] is None and (cu is None or cu["parent_key"] is None)
        delete_only = s["parent_upserts"] + s["child_upserts"] == 0 and s["parent_deletes"] + s["child_deletes"] > 0
        want.append((s["tx_id"], s["session_start"], s["session_end"], s["events"], no_upsert, delete_only))
    assert got == sort(want)


def test_apply_ordered(spark, case):
    got = rows(B.apply_ordered(spark, case["dir"]))
    table = M.apply(case["target"], case["changes"], CLOCK_US)
    want = sort((r["sample_id"], r["first_name"], r["last_name"], r["info_id"], r["info"], r["updated_at"])
                for r in table.values())
    assert got == want


def test_upsert_and_delete_parts(spark, case):
    ups = [c for c in case["changes"] if c["action"] == "upsert"]
    table = M.apply(case["target"], ups, CLOCK_US)
    want = sort((r["sample_id"], r["first_name"], r["last_name"], r["info_id"], r["info"], r["updated_at"])
                for r in table.values())
    assert rows(B.upsert_keep_existing(spark, case["dir"])) == want
    dels = {c["sample_id"] for c in case["changes"] if c["action"] == "delete"}
    want = sort((r["sample_id"], r["first_name"], r["last_name"], r["info_id"], r["info"], r["updated_at"])
                for r in case["target"] if r["sample_id"] not in dels)
    assert rows(B.delete_by_key(spark, case["dir"])) == want


def test_touch_updated_at(spark, case):
    table = M.apply(case["target"], case["changes"], CLOCK_US)
    last = {}
    for c in case["changes"]:
        last.setdefault(c["sample_id"], []).append(c["action"])
    want = []
    before = {r["sample_id"]: r for r in case["target"]}
    for k, r in table.items():
        acts = last.get(k, [])
        touched = "upsert" in acts[(len(acts) - 1 - acts[::-1].index("delete")) if "delete" in acts else 0:]
        want.append((k, CLOCK_US if touched else before[k]["updated_at"], touched))
    assert rows(B.touch_updated_at(spark, case["dir"])) == sort(want)


def test_key_versions(spark, case):
    versions = []
    M.apply(case["target"], case["changes"], CLOCK_US, versions)
    counter = Counter()
    want = []
    for c, after in versions:
        counter[c["sample_id"]] += 1
        vals = tuple(after[v] if after else None for v in M.VALUES)
        want.append((c["tx_id"], c["session_start"], c["emit_idx"], c["action"], c["sample_id"],
                     counter[c["sample_id"]], after is not None, *vals))
    assert rows(B.key_versions(spark, case["dir"])) == sort(want)


def test_parse_and_tag(spark, case):
    parsed = []
    for r in M.dedupe(case["feed"]):
        v = M.parse(M.decode(r["value"]))
        if v is not None:
            op = v.get("op") if isinstance(v.get("op"), str) else None
            parsed.append((r, v, op))
    got = rows(B.parse_json(spark, case["dir"]))
    want = sort((r["topic"], r["partition"], r["offset"], r["timestamp"], op,
                 tuple(sorted(v.keys(), key=lambda s: s.encode("utf-8")))) for r, v, op in parsed)
    assert got == want
    got = rows(B.tag_table(spark, case["dir"]))
    want = sort((r["topic"], r["partition"], r["offset"], r["topic"].rstrip(".").split(".")[-1])
                for r, _, _ in parsed)
    assert got == want


def test_extract_tx_id_and_counts(spark, case):
    items = []
    for r in M.dedupe(case["feed"]):
        v, op, tx, _, _ = M.classify(r)
        if v is not None:
            items.append((r, op, tx))
    got = rows(B.extract_tx_id(spark, case["dir"]))
    assert got == sort((r["topic"], r["partition"], r["offset"], op, tx) for r, op, tx in items)
    counts = Counter((r["topic"], r["topic"].rstrip(".").split(".")[-1], op) for r, op, _ in items)
    assert rows(R.change_counts(spark, case["dir"])) == sort((*k, n) for k, n in counts.items())


def _image_fields(case, fields):
    out = []
    for r in M.dedupe(case["feed"]):
        if not (r["topic"].endswith(".Samples") or r["topic"].endswith(".SamplesAdditionalInfo")):
            continue
        v = M.parse(M.decode(r["value"]))
        if v is None:
            continue
        for image in ("before", "after"):
            img = M.get(v, image)
            if not isinstance(img, dict):
                continue
            for f in fields:
                x = M.get(img, f)
                if x is not M.ABSENT:
                    out.append((r, image, f, x))
    return out


def test_coerce_long(spark, case):
    want = sort((r["topic"], r["partition"], r["offset"], image, f, M.kind(x), M.coerce_key(x), M.coerce_lenient(x))
                for r, image, f, x in _image_fields(case, ("id", "Id", "SampleId")))
    assert rows(B.coerce_long(spark, case["dir"])) == want


def test_coerce_text(spark, case):
    fields = ("PatientFirstName", "patientFirstName", "PatientLastName", "patientLastName", "AdditionalInformation")
    want = sort((r["topic"], r["partition"], r["offset"], image, f, M.text(x, "null"), M.text(x, ""))
                for r, image, f, x in _image_fields(case, fields))
    assert rows(B.coerce_text(spark, case["dir"])) == want


def test_classify_families(spark, case):
    parent, child, marker = [], [], []
    for r in M.dedupe(case["feed"]):
        v, op, tx, k, img = M.classify(r)
        if v is None:
            continue
        t = r["topic"]
        if t.endswith(".Samples") and k in ("parent_upsert", "parent_delete") and isinstance(img, dict):
            parent.append((t, r["partition"], r["offset"], k, tuple(sorted(img, key=lambda s: s.encode()))))
        if t.endswith(".SamplesAdditionalInfo") and k in ("child_upsert", "child_delete") and isinstance(img, dict):
            child.append((t, r["partition"], r["offset"], k))
        if t.endswith(".transaction"):
            marker.append((t, r["partition"], r["offset"], tx, k))
    assert rows(B.classify_parent(spark, case["dir"])) == sort(parent)
    assert rows(B.classify_child(spark, case["dir"])) == sort(child)
    assert rows(B.classify_tx_marker(spark, case["dir"])) == sort(marker)


def test_split_and_displaced(spark, case):
    by_tx = defaultdict(list)
    for s in case["sessions"]:
        by_tx[s["tx_id"]].append(s)
    want = []
    for tx, ss in by_tx.items():
        if len(ss) < 2:
            continue
        ss.sort(key=lambda s: s["session_start"])
        pauses = [b["session_start"] - a["session_end"] for a, b in zip(ss, ss[1:])]
        want.append((tx, len(ss), sum(s["events"] for s in ss), ss[0]["session_start"],
                     max(s["session_end"] for s in ss), max(pauses) // 1000))
    assert rows(R.split_transactions(spark, case["dir"])) == sort(want)
    want = []
    for s in case["sessions"]:
        cs = [s["parent_upserts"], s["child_upserts"], s["parent_deletes"], s["child_deletes"]]
        if max(cs) > 1:
            keys = {e["event_key"] for e in s["members"] if e["kind"] == "parent_upsert" and e["event_key"] is not None}
            want.append((s["tx_id"], s["session_start"], *cs, sum(cs) - sum(1 for c in cs if c), len(keys)))
    assert rows(R.displaced_events(spark, case["dir"])) == sort(want)


def test_fold_anomalies(spark, case):
    unpaired, zero, suppressed = [], [], []
    for s in case["sessions"]:
        pu, cu, pd, cd = s["parent_upsert"], s["child_upsert"], s["parent_delete"], s["child_delete"]
        if pu is not None:
            key = pu["event_key"]
            src = pu["key_source"]
            if key is None:
                key, src = ((cu["parent_key"], "child") if cu is not None and cu["parent_key"] is not None
                            else (0, "none"))
            if cu is not None and cu["parent_key"] is not None and cu["parent_key"] != key:
                unpaired.append((s["tx_id"], s["session_start"], key, cu["parent_key"], cu["info_id"]))
            if key == 0:
                zero.append((s["tx_id"], s["session_start"], 0, src))
        if pd is not None and cd is not None and cd["parent_key"] is not None:
            dk = pd["event_key"] if pd["event_key"] is not None else 0
            suppressed.append((s["tx_id"], s["session_start"], cd["parent_key"], dk, dk > 0))
    for c in case["changes"]:
        if c["action"] == "upsert" and c["sample_id"] == 0 and not (
                c["emit_idx"] == 0 and any(z[:2] == (c["tx_id"], c["session_start"]) for z in zero)):
            zero.append((c["tx_id"], c["session_start"], c["emit_idx"], "parent_key"))
    assert rows(R.unpaired_child_merges(spark, case["dir"])) == sort(unpaired)
    assert rows(R.key_zero_upserts(spark, case["dir"])) == sort(zero)
    assert rows(R.suppressed_child_deletes(spark, case["dir"])) == sort(suppressed)


def test_stale_child_moves(spark, case):
    want = []
    for e in case["events"]:
        if e["kind"] != "child_upsert" or e["op"] != "u":
            continue
        before = M.get(e["value"], "before")
        if not isinstance(before, dict):
            continue
        old = M.coerce_key(M.get(before, "SampleId"))
        if old is not None and e["parent_key"] is not None and old != e["parent_key"]:
            want.append((e["topic"], e["partition"], e["offset"], e["tx_id"], e["info_id"], old, e["parent_key"]))
    assert rows(R.stale_child_moves(spark, case["dir"])) == sort(want)


def test_tx_completeness(spark, case):
    ends, received = {}, Counter()
    for r in M.dedupe(case["feed"]):
        v, op, tx, k, img = M.classify(r)
        if v is None:
            continue
        if r["topic"].endswith(".transaction") and k == "tx_end":
            key = (r["timestamp"], r["partition"], r["offset"])
            if tx not in ends or key > ends[tx][0]:
                n = M.get(v, "event_count")
                ends[tx] = (key, n if isinstance(n, int) and not isinstance(n, bool) else None)
        if r["topic"] in M.TOPICS and k in ("parent_upsert", "parent_delete", "child_upsert", "child_delete") \
                and isinstance(img, dict):
            received[tx] += 1
    want = sort((tx, n, received[tx], n is not None and n == received[tx]) for tx, (_, n) in ends.items())
    assert rows(R.tx_completeness(spark, case["dir"])) == want


def test_tx_completeness_parses_the_feed_once(spark, case):
    plan = R.tx_completeness(spark, case["dir"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_hot_keys_and_heavy_keys(spark, case):
    per = Counter(c["sample_id"] for c in case["changes"])
    ups = Counter(c["sample_id"] for c in case["changes"] if c["action"] == "upsert")
    top = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    want = [(i + 1, k, n, ups[k], n - ups[k]) for i, (k, n) in enumerate(top)]
    assert rows(R.hot_keys(spark, case["dir"])) == sort(want)
    total = sum(per.values())
    got = dict(rows(R.approx_heavy_keys(spark, case["dir"])))
    for k, n in per.items():
        if n / total >= 0.01:
            assert abs(got[k] - n / total) <= 0.1 * n / total
        if n / total < 0.009:
            assert k not in got


def test_hourly_volume_and_latency(spark, case):
    vol = Counter((e["timestamp"] // 3_600_000_000 * 3_600_000_000, e["topic"], e["kind"]) for e in case["events"])
    assert rows(R.hourly_change_volume(spark, case["dir"])) == sort((*k, n) for k, n in vol.items())
    want = sort((c["tx_id"], c["session_start"], c["emit_idx"], 5000,
                 (c["session_end"] - c["session_start"]) // 1000 + 5000) for c in case["changes"])
    assert rows(R.change_latency(spark, case["dir"])) == want


def test_target_diff_and_orphans(spark, case):
    before = {r["sample_id"]: r for r in case["target"]}
    after = M.apply(case["target"], case["changes"], CLOCK_US)
    want = []
    for k in set(before) | set(after):
        b, a = before.get(k), after.get(k)
        if b is None:
            want.append((k, "inserted"))
        elif a is None:
            want.append((k, "deleted"))
        elif any(b[v] != a[v] for v in M.VALUES):
            want.append((k, "updated"))
        elif b["updated_at"] != a["updated_at"]:
            want.append((k, "touched"))
    assert rows(B.target_diff(spark, case["dir"])) == sort(want)
    want = sort((k, r["info_id"], r["info"], k in before) for k, r in after.items()
                if r["first_name"] is None and r["last_name"] is None)
    assert rows(B.orphan_target_rows(spark, case["dir"])) == want


def test_field_profile(spark, case):
    images, keyed = Counter(), Counter()
    for s in case["sessions"]:
        pu, cu = s["parent_upsert"], s["child_upsert"]
        if pu is None:
            continue
        src = pu["key_source"] or ("child" if cu is not None and cu["parent_key"] is not None else "none")
        for f in set(pu["image"]):
            images[f] += 1
            keyed[f] += f == src
    assert rows(R.field_profile(spark, case["dir"])) == sort((f, n, keyed[f]) for f, n in images.items())
