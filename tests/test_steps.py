"""Single steps of the sync, each compared with the rows of the sequential model."""

from __future__ import annotations

import os

import pytest

import model as M
from conftest import data_dir
from helpers import rows, sort
from rowtide.plans import batch as B

RECORD = ("topic", "partition", "offset")
CHANGE = ("tx_id", "session_start", "sample_id")


@pytest.fixture(scope="module")
def case():
    folder = data_dir("odd")
    feed = M.read_rows(os.path.join(folder, "change_feed.parquet"))
    events = M.accepted(feed)
    return dict(dir=folder, feed=feed, events=events, sessions=M.sessions(events))


def picked(items, names):
    assert items
    return sort([i[n] for n in names] for i in items)


def changes_where(case, keep):
    return [c for s in case["sessions"] if keep(s) for c in M.changes([s])]


def test_decode_envelope(spark, case):
    want = [(*(r[c] for c in RECORD), r["timestamp"], M.decode(r["value"])) for r in case["feed"]]
    assert rows(B.decode_envelope(spark, case["dir"])) == sort(want)


def test_project_child(spark, case):
    names = (*RECORD, "kind", "info_id", "parent_key", "info")
    want = [e for e in case["events"] if e["kind"] in ("child_upsert", "child_delete")]
    assert rows(B.project_child(spark, case["dir"]), names) == picked(want, names)


def test_project_parent(spark, case):
    names = (*RECORD, "first_name", "last_name")
    want = [e for e in case["events"] if e["kind"] == "parent_upsert"]
    assert rows(B.project_parent(spark, case["dir"]), names) == picked(want, names)


def test_merge_parent_child(spark, case):
    names = (*CHANGE, *M.VALUES)
    want = [c for c in changes_where(case, lambda s: s["parent_upsert"]) if c["emit_idx"] == 0]
    assert rows(B.merge_parent_child(spark, case["dir"]), names) == picked(want, names)


def test_child_only_upsert(spark, case):
    names = (*CHANGE, "info_id", "info")
    want = [c for c in changes_where(case, lambda s: not s["parent_upsert"]) if c["emit_idx"] == 0]
    assert rows(B.child_only_upsert(spark, case["dir"]), names) == picked(want, names)


def test_parent_delete(spark, case):
    want = [c for c in changes_where(case, lambda s: True) if c["action"] == "delete"]
    assert rows(B.parent_delete(spark, case["dir"]), CHANGE) == picked(want, CHANGE)


def test_child_delete_patch(spark, case):
    want = [c for c in changes_where(case, lambda s: True) if c["emit_idx"] == 1 and c["action"] == "upsert"]
    assert rows(B.child_delete_patch(spark, case["dir"]), CHANGE) == picked(want, CHANGE)
