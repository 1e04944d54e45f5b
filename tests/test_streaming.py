"""The streaming sync against the batch result, over a feed split into
many files so that it runs in many micro-batches."""

from __future__ import annotations

import datetime
import json
import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from helpers import rows
from pyspark.sql import functions as F
from rowtide.plans import batch as B
from rowtide.sources import feed as FD
from rowtide.sources import tables as T
from rowtide.streaming import continuous as C

HOURS = 24


@pytest.fixture(scope="module")
def split_feed(scratch_dir):
    """The feed cut into files of ``HOURS`` hours of arrival time, oldest
    first (file modification times follow the arrival order)."""
    folder = data_dir("sf0.001")
    t = pq.read_table(os.path.join(folder, "change_feed.parquet"))
    micros = pc.cast(pc.cast(t.column("timestamp"), "timestamp[us]"), "int64")
    bucket = pc.divide(micros, HOURS * 3_600_000_000)
    out = os.path.join(scratch_dir, "split_feed")
    os.makedirs(out)
    stamp = time.time() - 10_000
    for i, b in enumerate(sorted(set(bucket.to_pylist()))):
        path = os.path.join(out, f"part-{i:04d}.parquet")
        pq.write_table(t.filter(pc.equal(bucket, b)), path)
        os.utime(path, (stamp + i, stamp + i))
    return folder, out


def _tables(folder):
    return os.path.join(folder, "change_feed.parquet"), os.path.join(folder, "sample_details.parquet")


def test_continuous_runs_take_up_open_transactions(spark, split_feed, scratch_dir):
    folder, _ = split_feed
    feed, job = os.path.join(scratch_dir, "daily_feed"), os.path.join(scratch_dir, "daily_job")
    whole, target = FD.read_feed(spark, _tables(folder)[0]), T.read_target(spark, _tables(folder)[1])
    days = [r[0] for r in whole.select(F.to_date("timestamp")).distinct().orderBy(F.to_date("timestamp")).collect()]
    read = 0
    for day in days:
        whole.where(F.to_date("timestamp") == F.lit(day)).coalesce(1).write.mode("append").parquet(feed)
        got = C.keep_in_sync(spark, FD.read_feed_stream(spark, feed), target, job, trigger="0 seconds",
                             until_read=True, final=day == days[-1])
        assert got["dropped_by_watermark"] == 0
        read += got["input_rows"]
    assert read == whole.count() + 1  # and a heartbeat at the end
    assert rows(C.synced_table(spark, job)) == rows(B.apply_ordered(spark, folder))
    assert rows(C.synced_table(spark, job, version=0)) == rows(target)
