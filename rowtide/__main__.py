"""Command line: run a job over a folder of landed tables.

    python -m rowtide sync   --tables DIR [--clock TS]   # versioned batch sync
    python -m rowtide hourly --tables DIR [--clock TS]   # hourly batches
    python -m rowtide stream --tables DIR [--clock TS]   # streaming sync to the end of input
    python -m rowtide follow --tables DIR --job DIR      # keep a table in sync with a growing feed
    python -m rowtide report NAME --tables DIR --out DIR # write a report table as Parquet

``follow`` runs until it is stopped, and continues there when it is started again
with the same ``--job`` folder. It reads landed files, or a broker named by
``--kafka`` (from the positions of ``--group`` on its first run).

Other written tables go under ``spark.checkpoint.dir`` (pass it with
``--conf spark.checkpoint.dir=...`` to spark-submit, or set it in the
session defaults).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rowtide import spec as S
from rowtide.plans import batch, mirror, reports, strict, sync
from rowtide.sources import feed as FD
from rowtide.sources import tables as T
from rowtide.streaming import continuous
from rowtide.streaming import sync as stream_sync

REPORTS = {
    "rejected_records": reports.rejected_records,
    "change_counts": reports.change_counts,
    "tx_sessions": batch.tx_sessions,
    "route_changes": batch.route_changes,
    "key_versions": batch.key_versions,
    "target_diff": batch.target_diff,
    "hot_keys": reports.hot_keys,
    "offset_ranges": reports.offset_ranges,
    "consumer_lag": reports.consumer_lag,
    "late_records": reports.late_records,
    "reconcile_target": mirror.reconcile_target,
    "sample_notes": mirror.sample_notes,
    "source_history": mirror.source_history,
    "field_changes": mirror.field_changes,
    "strict_rejected_keys": strict.strict_rejected_keys,
}


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="rowtide")
    ap.add_argument("command", choices=["sync", "hourly", "stream", "follow", "report"])
    ap.add_argument("name", nargs="?", help="report name (for the report job)")
    ap.add_argument("--tables", required=True, help="folder of change_feed, sample_details, ... (Parquet)")
    ap.add_argument("--clock", default=None, help="timestamp stamped on upserted rows (default: run start)")
    ap.add_argument("--out", default=None, help="output folder of a report")
    ap.add_argument("--job", default=None, help="folder that keeps positions, open transactions and the table (follow)")
    ap.add_argument("--trigger", default="10 seconds", help="time between micro-batches (follow)")
    ap.add_argument("--until-read", action="store_true", help="stop once all that is there has been read (follow)")
    ap.add_argument("--final", action="store_true", help="also apply transactions still open; nothing may follow (follow)")
    ap.add_argument("--kafka", default=None, metavar="SERVERS", help="read this broker, not landed files (follow)")
    ap.add_argument("--group", default="lab-sync", help="consumer group whose commits a broker is first read from")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"rowtide-{args.command}").getOrCreate()
    if args.command == "sync":
        df = sync.sync_batch(spark, args.tables, clock=args.clock)
    elif args.command == "hourly":
        df = sync.incremental_apply(spark, args.tables, clock=args.clock)
    elif args.command == "stream":
        df = stream_sync.stream_sync(spark, args.tables, clock=args.clock)
    elif args.command == "follow":
        if not args.job:
            ap.error("follow needs --job")
        if args.kafka:
            resume = reports.resume_offsets(spark, args.tables).where(F.col("group_id") == args.group)
            feed = FD.read_kafka_stream(spark, args.kafka, S.LAB_FEED.topics, FD.kafka_starting_offsets(resume))
        else:
            feed = FD.read_feed_stream(spark, stream_sync.source_path(T.table_path(args.tables, "change_feed")))
        counts = continuous.keep_in_sync(spark, feed, T.target_table(spark, args.tables), args.job, clock=args.clock,
                                         trigger=args.trigger, until_read=args.until_read, final=args.final)
        print(f"{counts['input_rows']} records read, {counts['dropped_by_watermark']} dropped as late")
        df = continuous.synced_table(spark, args.job)
    else:
        if args.name not in REPORTS or not args.out:
            ap.error(f"report needs --out and one of: {', '.join(sorted(REPORTS))}")
        df = REPORTS[args.name](spark, args.tables)
        df.write.mode("overwrite").parquet(args.out)
    print(f"{args.command}: {df.count()} rows")


if __name__ == "__main__":
    main()
