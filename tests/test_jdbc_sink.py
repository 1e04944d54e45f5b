"""The relational sink's batching, retries and transaction, against a
recording stand-in for a DB-API connection (no database is started).

The stand-in keeps its log in files, because executors run the staging
writes in other Python processes.
"""

from __future__ import annotations

import json
import os

import pytest

from conftest import data_dir
from helpers import rows
from rowtide.operators import apply as A
from rowtide.plans import batch as B
from rowtide.sinks import jdbc


class Recorder:
    """Writes every statement it is given to ``log_dir`` (made up for tests)."""

    def __init__(self, log_dir, fail_first=0, done_batches=()):
        self.log_dir = log_dir
        self.fail_first = fail_first
        self.done = set(done_batches)

    def __call__(self):
        return _Conn(self)


class _Conn:
    def __init__(self, rec):
        self.rec = rec
        self.last = None
        self.broken = False

    def cursor(self):
        return self

    def _log(self, kind, sql, params):
        path = os.path.join(self.rec.log_dir, f"{os.getpid()}.jsonl")
        with open(path, "a") as f:
            f.write(json.dumps({"kind": kind, "sql": sql, "params": params}, default=str) + "\n")

    def executemany(self, sql, seq):
        if self.broken:
            raise RuntimeError("the transaction is aborted until a rollback")
        flag = os.path.join(self.rec.log_dir, "failures")
        n = int(open(flag).read()) if os.path.exists(flag) else 0
        if n < self.rec.fail_first:
            with open(flag, "w") as f:
                f.write(str(n + 1))
            self.broken = True
            raise OSError("transient failure")
        self._log("many", sql, [list(r) for r in seq])

    def execute(self, sql, params=()):
        self.last = (sql, params)
        self._log("one", sql, list(params))

    def fetchone(self):
        return (1 if self.last and self.last[1] and self.last[1][0] in self.rec.done else 0,)

    def commit(self):
        self._log("commit", "", [])

    def rollback(self):
        self.broken = False
        self._log("rollback", "", [])

    def close(self):
        pass


def read_log(log_dir):
    out = []
    for name in sorted(os.listdir(log_dir)):
        if name.endswith(".jsonl"):
            out += [json.loads(line) for line in open(os.path.join(log_dir, name))]
    return out


def test_stage_rows_batches_and_retries(tmp_path):
    rec = Recorder(str(tmp_path), fail_first=2)
    target = jdbc.JdbcTarget(connect=rec, batch_size=50, flush_ms=10_000)
    n = jdbc.stage_rows(((i,) * len(jdbc.STAGE_COLUMNS) for i in range(120)), target)
    assert n == 120
    sizes = [len(e["params"]) for e in read_log(str(tmp_path)) if e["kind"] == "many"]
    assert sizes == [50, 50, 20]


def test_stage_rows_gives_up_after_the_retries(tmp_path):
    rec = Recorder(str(tmp_path), fail_first=10)
    target = jdbc.JdbcTarget(connect=rec, retries=3)
    with pytest.raises(OSError):
        jdbc.stage_rows([(1,) * len(jdbc.STAGE_COLUMNS)], target)


def test_net_changes_equal_ordered_application(spark):
    folder = data_dir("sf0.001")
    changes = B.changes_of(spark, folder)
    target = B.T.target_table(spark, folder)
    net = jdbc.net_changes(changes)
    # Applying the net change of each key to the stored table gives the
    # same table as applying every change in order.
    as_changes = net.selectExpr(
        "sample_id", "'delete' AS action", "CAST(NULL AS STRING) AS first_name", "CAST(NULL AS STRING) AS last_name",
        "CAST(NULL AS BIGINT) AS info_id", "CAST(NULL AS STRING) AS info",
        "false AS set_first_name", "false AS set_last_name", "false AS set_info_id", "false AS set_info",
        "named_struct('i', 0) AS change_ord", "is_delete AS keep").where("keep").drop("keep").unionByName(
        net.where("has_upsert").selectExpr(
            "sample_id", "'upsert' AS action", "first_name", "last_name", "info_id", "info",
            "set_first_name", "set_last_name", "set_info_id", "set_info", "named_struct('i', 1) AS change_ord"))
    assert rows(A.apply_changes(target, as_changes)) == rows(B.apply_ordered(spark, folder))


def test_batch_transaction(spark, tmp_path):
    folder = data_dir("sf0.001")
    rec = Recorder(str(tmp_path))
    target = jdbc.JdbcTarget(connect=rec)
    assert jdbc.write_changes(B.changes_of(spark, folder), 7, target, "2026-03-09 00:00:00")
    log = read_log(str(tmp_path))
    staged = sum(len(e["params"]) for e in log if e["kind"] == "many")
    assert staged == jdbc.net_changes(B.changes_of(spark, folder)).count()
    stmts = [e["sql"].split()[0] for e in log if e["kind"] == "one"]
    assert stmts[-5:] == ["SELECT", "DELETE", "MERGE", "INSERT", "DELETE"]
    assert log[-1]["kind"] == "commit"


def test_replayed_batch_is_skipped(spark, tmp_path):
    folder = data_dir("sf0.001")
    rec = Recorder(str(tmp_path), done_batches={7})
    target = jdbc.JdbcTarget(connect=rec)
    assert not jdbc.write_changes(B.changes_of(spark, folder), 7, target, "2026-03-09 00:00:00")
    assert not any(e["sql"].startswith("MERGE") for e in read_log(str(tmp_path)))
