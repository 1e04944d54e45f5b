"""The sync into a relational table, against a stand-in that keeps the sink's
committed statements in a file and works out the table from them."""

from __future__ import annotations

import fcntl
import os
import pickle

import pytest

import model as M
from conftest import CLOCK, CLOCK_US
from helpers import rows, sort
from rowtide.sinks import jdbc
from rowtide.spec import TARGET_COLUMNS, VALUE_COLUMNS


class Ledger:
    """A made-up database: transactions, in the order of their commits.

    With ``fail_at``, the statement that begins so fails the first time.
    """

    def __init__(self, path, fail_at=None):
        self.path, self.fail_at = path, fail_at

    def __call__(self):
        return Connection(self)

    def append(self, statements):
        with open(self.path, "ab") as f:
            fcntl.flock(f, fcntl.LOCK_EX)
            pickle.dump(statements, f)

    def transactions(self):
        if os.path.exists(self.path):
            with open(self.path, "rb") as f:
                while f.peek(1):
                    yield pickle.load(f)

    def tables(self, stored=()):
        """The target table, the staged rows and the finished batches."""
        table, staged, done = {r["sample_id"]: dict(r) for r in stored}, {}, []
        for sql, args in (s for t in self.transactions() for s in t):
            if sql.startswith("INSERT INTO sample_details_staging"):
                assert "ON CONFLICT (batch_id, sample_id) DO NOTHING" in sql and len(args) <= 50
                for r in args:
                    staged.setdefault(r[:2], dict(zip(jdbc.STAGE_COLUMNS, r)))
            elif sql.startswith("INSERT INTO sample_details_batches"):
                done.append(args[0])
            elif sql.startswith("DELETE FROM sample_details_staging"):
                staged = {k: r for k, r in staged.items() if k[0] != args[0]}
            elif sql.startswith("DELETE FROM sample_details "):
                for k, r in staged.items():
                    if k[0] == args[0] and r["is_delete"]:
                        table.pop(k[1], None)
            elif sql.startswith("MERGE INTO sample_details "):
                for k, r in staged.items():
                    if k[0] == args[0] and r["has_upsert"]:
                        old = table.get(k[1], dict.fromkeys(VALUE_COLUMNS))
                        new = {c: r[c] if r["set_" + c] else old[c] for c in VALUE_COLUMNS}
                        table[k[1]] = dict(new, sample_id=k[1], updated_at=CLOCK_US)
            else:
                raise AssertionError(sql)
        return table, staged, done


class Connection:
    def __init__(self, ledger):
        self.ledger, self.open, self.found = ledger, [], None

    def cursor(self):
        return self

    def execute(self, sql, args=()):
        if sql.startswith("SELECT"):
            self.found = self.ledger.tables()[2].count(args[0])
            return
        failed = self.ledger.path + ".failed"
        if self.ledger.fail_at and sql.startswith(self.ledger.fail_at) and not os.path.exists(failed):
            open(failed, "w").close()
            raise OSError("the connection was lost")
        self.open.append((sql, args))

    def executemany(self, sql, args):
        self.open.append((sql, args))

    def fetchone(self):
        return (self.found,)

    def commit(self):
        self.ledger.append(self.open)
        self.open = []

    def rollback(self):
        self.open = []

    def close(self):
        pass


def stored_rows(folder):
    return M.read_rows(os.path.join(folder, "sample_details.parquet"))


def plain(table):
    return sort([r[c] for c in TARGET_COLUMNS] for r in table.values())


def test_a_task_that_runs_twice_stages_each_key_once(tmp_path):
    ledger = Ledger(str(tmp_path / "log"))
    target = jdbc.JdbcTarget(ledger)
    # Made up for the test: new names for 70 samples.
    staged = [(3, key, False, True, "Ann", "Lee", None, None, True, True, False, False) for key in range(70)]
    jdbc.stage_rows(staged, target)
    jdbc.stage_rows(staged[:60], target)
    assert len(ledger.tables()[1]) == 70
    assert jdbc.commit_batch(target, 3, CLOCK)
    assert not jdbc.commit_batch(target, 3, CLOCK)
    table, left, done = ledger.tables()
    assert sorted(table) == list(range(70)) and not left and done == [3]
