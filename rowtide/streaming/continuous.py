"""Keeps the target current from a feed that goes on growing, as stored files or in a database.

All that a job must remember lies in one folder: read positions, open sessions,
and the versions of the table. Each run continues where the last one ended,
whether that was an end of input, a new release or a lost machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import spec as S
from rowtide.operators.changes import route_changes
from rowtide.sinks.jdbc import JdbcTarget, jdbc_sink_fn
from rowtide.sources import feed as FD
from rowtide.streaming import sync as ST

# Later than any record, so that a heartbeat at this time closes every session.
END_OF_TIME = "9999-01-01 00:00:00"


def keep_in_sync(spark: SparkSession, feed: DataFrame, target: DataFrame, job_dir: str, spec: S.FeedSpec = S.LAB_FEED,
                 clock=None, lateness: str = "30 minutes", trigger: str = "10 seconds", until_read: bool = False,
                 final: bool = False) -> dict:
    """Applies the transactions of ``feed`` to the job's table as they close.

    ``feed`` is any stream with the broker's seven columns: landed files or a live
    broker, but always the same one for a ``job_dir``. ``target`` is the table to
    begin with, read by the first run only. A micro-batch starts at every
    ``trigger`` interval. The run lasts until it is stopped, or with ``until_read``
    until it has read all that there is. Transactions that may go on stay open
    then, and the next run takes them up. A ``final`` run closes them too;
    nothing may follow it.

    Returns the number of records read, and of those dropped for arriving more
    than ``lateness`` after later ones. ``synced_table`` reads the result.
    """
    run = ST.StreamRun(spark, job_dir)
    return _follow(run, feed, ST.apply_batch_fn(run, target, clock), spec, lateness, trigger, until_read, final)


def keep_database_in_sync(spark: SparkSession, feed: DataFrame, database: JdbcTarget, job_dir: str,
                          spec: S.FeedSpec = S.LAB_FEED, clock=None, lateness: str = "30 minutes",
                          trigger: str = "10 seconds", until_read: bool = False, final: bool = False) -> dict:
    """``keep_in_sync`` for a table in a relational database, which exists already.

    Each micro-batch reaches the table in one transaction, together with a mark in
    the progress table. A batch that runs again after a failure is thereby known.
    Each ``job_dir`` needs a progress and a staging table of its own, as both number batches.
    """
    run = ST.StreamRun(spark, job_dir)
    return _follow(run, feed, jdbc_sink_fn(database, route_changes, clock), spec, lateness, trigger, until_read, final)


def _follow(run: ST.StreamRun, feed: DataFrame, sink, spec: S.FeedSpec, lateness: str, trigger: str, until_read: bool,
            final: bool) -> dict:
    """Hands the closed sessions of ``feed`` to ``sink``, from where the last run ended."""
    spark = run.spark
    run.ensure_control()
    records = feed.select(*FD.FEED_COLUMNS).unionByName(FD.read_feed_stream(spark, run.control))
    name = f"rowtide_continuous_{uuid.uuid4().hex[:8]}"
    counter = ST.DropCounter(name)
    spark.streams.addListener(counter)
    query = (
        ST.session_stream(records, spec, lateness).writeStream.queryName(name).outputMode("append")
        .option("checkpointLocation", run.checkpoint("continuous"))
        .foreachBatch(sink).trigger(processingTime=trigger).start()
    )
    try:
        if until_read or final:
            query.processAllAvailable()
            if final:
                run.write_heartbeat(F.lit(END_OF_TIME).cast("timestamp"))
                query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()
        for p in query.recentProgress:
            counter.add(p)
        spark.streams.removeListener(counter)
    return {"input_rows": counter.input_rows, "dropped_by_watermark": counter.dropped}


def synced_table(spark: SparkSession, job_dir: str, version: int | None = None) -> DataFrame:
    """The table of a job, as its last run or an earlier ``version`` left it."""
    return ST.StreamRun(spark, job_dir).table.read(version)
