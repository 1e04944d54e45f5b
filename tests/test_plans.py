"""Shapes of the physical plans that matter on a large cluster: filters and
column pruning reach the scan, and every aggregation over a possibly hot key
combines partially before its shuffle."""

from __future__ import annotations

import pytest

from conftest import data_dir
from rowtide.plans import batch as B
from rowtide.plans import reports as R


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_topic_filter_and_pruning_reach_the_scan(spark, folder):
    p = plan(B.filter_transactional(spark, folder))
    assert "PushedFilters: [In(topic" in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "key#" not in scan and "timestampType" not in scan


def test_sessions_combine_before_each_shuffle(spark, folder):
    p = plan(B.route_changes(spark, folder))
    # Level 1 (transaction and time bucket) and level 2 (session window) both
    # aggregate partially before their exchange.
    assert p.count("partial_max") >= 2
    assert "MergingSessions" in p


def test_apply_combines_the_hot_key_before_the_shuffle(spark, folder):
    p = plan(B.apply_ordered(spark, folder))
    lines = p.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(sample_id" in line]
    assert exchanges
    below = "\n".join(lines[exchanges[0]:])
    assert "partial_max" in below


def test_late_records_window_is_chunked(spark, folder):
    p = plan(R.late_records(spark, folder))
    assert "_chunk" in p


def test_kept_events_read_the_feed_once(spark, folder):
    p = B.last_event_per_kind(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert p.count("Relation [") == 1
