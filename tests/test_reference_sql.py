"""Queries whose result plain SQL can state, compared with that SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from conftest import data_dir
from helpers import rows
from rowtide.plans import batch as B
from rowtide.plans import reports as R

TABLES = ("change_feed", "sample_details", "consumer_offsets", "capture_tables")
CASES = [
    (B.scan_topics, B.SCAN_TOPICS_SQL),
    (B.dedupe_feed, B.DEDUPE_FEED_SQL),
    (R.offset_ranges, R.OFFSET_RANGES_SQL),
    (R.consumer_lag, R.CONSUMER_LAG_SQL),
    (R.resume_offsets, R.RESUME_OFFSETS_SQL),
    (R.late_records, R.LATE_RECORDS_SQL),
]


def _micros(v):
    if isinstance(v, dt.datetime):
        return int(v.timestamp()) * 1_000_000 + v.microsecond
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = [tuple(_micros(v) for v in r) for r in con.execute(sql).fetchall()]
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_sql(spark, folder, fn, sql):
    d = data_dir(folder)
    assert rows(fn(spark, d)) == duck(d, sql)
