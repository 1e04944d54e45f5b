"""Feed diagnostics: rejected records, traffic, anomalies of the fold rules,
offsets and lateness, and approximate summaries.

All are distributed aggregations over the feed or its derived tables; none
collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide import spec as S
from rowtide.functions import json as J
from rowtide.operators import changes as C
from rowtide.operators import events as E
from rowtide.operators import sessions as SS
from rowtide.plans import batch as B
from rowtide.sources import feed as FD
from rowtide.sources import tables as T

_MS = 1000

# The same results stated in SQL (DuckDB dialect, tables registered as views under
# their names); the tests compare the queries with them.
OFFSET_RANGES_SQL = """
SELECT topic, "partition",
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS repeats,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM change_feed
GROUP BY topic, "partition"
"""

_CURRENT_COMMITS_SQL = """
cur AS (
  SELECT group_id, topic, "partition", committed_offset, committed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                      ORDER BY committed_at DESC, committed_offset DESC) AS rn
        FROM consumer_offsets)
  WHERE rn = 1)
"""

CONSUMER_LAG_SQL = """
WITH """ + _CURRENT_COMMITS_SQL + """,
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM change_feed GROUP BY topic, "partition"),
offs AS (SELECT DISTINCT topic, "partition", "offset" FROM change_feed)
SELECT cur.group_id, cur.topic, cur."partition", cur.committed_offset, cur.committed_at,
       ends.end_offset, ends.end_offset - cur.committed_offset AS lag,
       (SELECT count(*) FROM offs o
        WHERE o.topic = cur.topic AND o."partition" = cur."partition"
          AND o."offset" >= cur.committed_offset) AS records_behind
FROM cur LEFT JOIN ends ON ends.topic = cur.topic AND ends."partition" = cur."partition"
"""

RESUME_OFFSETS_SQL = """
WITH """ + _CURRENT_COMMITS_SQL + """,
bounds AS (SELECT topic, "partition", min("offset") AS mn, max("offset") AS mx
           FROM change_feed GROUP BY topic, "partition"),
gt AS (SELECT DISTINCT group_id, topic FROM consumer_offsets)
SELECT gt.group_id, b.topic, b."partition", cur.committed_offset AS start_offset,
       CASE WHEN cur.committed_offset IS NULL THEN 'missing'
            WHEN cur.committed_offset < b.mn OR cur.committed_offset > b.mx + 1 THEN 'out_of_range'
            ELSE 'ok' END AS status
FROM gt JOIN bounds b ON b.topic = gt.topic
LEFT JOIN cur ON cur.group_id = gt.group_id AND cur.topic = b.topic AND cur."partition" = b."partition"
"""

LATE_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_feed),
w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM d)
SELECT topic, "partition", "offset", "timestamp",
       CAST(floor((epoch_us(prev) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM w
WHERE prev IS NOT NULL AND epoch_us(prev) - epoch_us("timestamp") > 0
"""


def _ms(us):
    return F.floor(us / F.lit(_MS)).cast("bigint")


# ---------------------------------------------------------------- rejected records and traffic

def rejected_records(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Every skipped record of the subscribed topics with its first reason.

    The quarantine table is written (overwritten as a whole) under the shared
    folder, then read back.
    """
    recs = E.records(T.feed_table(spark, tables_dir), spec)
    rej = E.rejected(recs)
    out = quarantine_dir or T.job_dir(spark, "rejected_records", tables_dir)
    rej.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received traffic by topic, table name and op text (repeats once)."""
    p = E.parsed_records(T.feed_table(spark, tables_dir), classify=False).select(
        "topic", "partition", "offset", E.table_name(F.col("topic")).alias("table_name"),
        F.col("op_text").alias("op"),
    ).dropDuplicates(FD.RECORD_ID)
    return p.groupBy("topic", "table_name", "op").agg(F.count(F.lit(1)).alias("records"))


def hourly_change_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events per UTC hour (of their own timestamp), topic and kind."""
    ev = B.events_of(spark, tables_dir)
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    return ev.groupBy(hour.alias("hour"), "topic", "kind").agg(F.count(F.lit(1)).alias("events"))


# ---------------------------------------------------------------- fold anomalies

def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names of the parent images that sessions keep, and how often each
    alias supplied the key."""
    def extra(v, img):
        return {"image_fields": J.object_keys(img)}

    sess = B.sessions_of(spark, tables_dir, parent_extra=["image_fields"], extra=extra)
    key, source = SS.upsert_key(sess)
    kept = sess.where(F.col("pu").isNotNull()).select(
        source.alias("key_source"), F.explode(F.col("pu")["image_fields"]).alias("field_name")
    )
    return kept.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("images"),
        F.count(F.when(F.col("key_source") == F.col("field_name"), 1)).alias("key_sessions"),
    )


def split_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that the idle gap cut into several sessions."""
    s = SS.session_counts(B.sessions_of(spark, tables_dir))
    w = Window.partitionBy("tx_id").orderBy("session_start")
    s = s.withColumn("_pause", F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(w)))
    g = s.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").cast("bigint").alias("events"),
        F.min("session_start").alias("first_start"), F.max("session_end").alias("last_end"),
        _ms(F.max("_pause")).alias("max_pause_ms"),
    )
    return g.where(F.col("sessions") >= 2)


def displaced_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions where a later event of a kind displaced an earlier one."""
    ev = T.materialize(B.events_of(spark, tables_dir))
    sess = SS.tx_sessions(ev)
    counts = ["parent_upserts", "child_upserts", "parent_deletes", "child_deletes"]
    kinds = sum((F.col(c) > 0).cast("bigint") for c in counts)
    total = sum(F.col(c) for c in counts)
    multi = sess.where(F.greatest(*[F.col(c) for c in counts]) > 1).select(
        "tx_id", "session_start", *counts, (total - kinds).alias("displaced")
    )
    # Sessions come from all events; only then keep the parent upserts.
    pu = SS.label_sessions(ev, S.LAB_FEED).where(F.col("kind") == S.PARENT_UPSERT)
    keys = pu.groupBy("tx_id", "session_start").agg(F.countDistinct("event_key").alias("parent_keys"))
    out = multi.join(keys, ["tx_id", "session_start"], "left")
    return out.select(
        "tx_id", "session_start", *counts, "displaced",
        F.coalesce(F.col("parent_keys"), F.lit(0)).cast("bigint").alias("parent_keys"),
    )


def unpaired_child_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose upsert attached a note of another sample."""
    sess = B.sessions_of(spark, tables_dir)
    key, _ = SS.upsert_key(sess)
    cu = F.col("cu")
    return sess.where(
        F.col("pu").isNotNull() & cu.isNotNull() & cu["parent_key"].isNotNull() & (cu["parent_key"] != key)
    ).select("tx_id", "session_start", key.alias("sample_id"), cu["parent_key"].alias("child_parent_key"),
             cu["info_id"].alias("info_id"))


def key_zero_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts written under key 0 because no usable key was found."""
    sess = B.sessions_of(spark, tables_dir)
    ch = C.route_changes(sess).where((F.col("action") == C.UPSERT) & (F.col("sample_id") == 0))
    _, source = SS.upsert_key(sess)
    src = sess.select("tx_id", "session_start", F.when(F.col("pu").isNotNull(), source).alias("_src"))
    j = ch.join(src, ["tx_id", "session_start"])
    ks = F.when((F.col("emit_idx") == 0) & F.col("_src").isNotNull(), F.col("_src")).otherwise(F.lit("parent_key"))
    return j.select("tx_id", "session_start", "emit_idx", ks.alias("key_source"))


def suppressed_child_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose child delete was dropped because a parent was deleted."""
    sess = B.sessions_of(spark, tables_dir)
    key = SS.delete_key(sess)
    cd = F.col("cd")
    return sess.where(F.col("pd").isNotNull() & cd["parent_key"].isNotNull()).select(
        "tx_id", "session_start", cd["parent_key"].alias("child_parent_key"),
        key.alias("delete_key"), (key > 0).alias("delete_emitted"),
    )


def stale_child_moves(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """Note updates that move a note to another sample."""

    def extra(v, img):
        return {
            "_before_obj": J.is_object(J.field_sql(v, "before")),
            "_old_key": J.coerce_key(J.field_sql(v, "before", spec.child_parent_field)),
        }

    ev = B.events_of(spark, tables_dir, spec, extra=extra)
    m = ev.where(
        (F.col("kind") == S.CHILD_UPSERT) & (F.col("op") == "u") & F.col("_before_obj")
        & F.col("_old_key").isNotNull() & F.col("parent_key").isNotNull()
        & (F.col("_old_key") != F.col("parent_key"))
    )
    return m.select("topic", "partition", "offset", "tx_id", "info_id",
                    F.col("_old_key").alias("old_sample_id"), F.col("parent_key").alias("new_sample_id"))


def tx_completeness(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """Announced event count of each ended transaction against the data
    events received for it."""
    cnt = J.field_sql("_v", "event_count")
    # What a record counts as is worked out before repeats go, which keeps the filters
    # on it above the parse: below, each would parse every value again.
    recs = E.parsed_records(T.feed_table(spark, tables_dir), spec).selectExpr(
        *FD.RECORD_ID, "timestamp", "tx_id",
        f"endswith(topic, {J.lit(spec.marker_suffix)}) AND kind <=> '{S.TX_END}' AS ends",
        f"topic IN ({J.lit(spec.parent_topic)}, {J.lit(spec.child_topic)}) AND coalesce(kind IN {tuple(S.DATA_KINDS)}, false)"
        f" AND coalesce({J.is_object_sql('image')}, false) AS is_data",
        f"CASE WHEN schema_of_variant({cnt}) IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') "
        f"THEN try_variant_get({cnt}, '$', 'bigint') END AS expected",
    ).dropDuplicates(FD.RECORD_ID)
    marker = "named_struct('timestamp', timestamp, 'partition', partition, 'offset', offset, 'expected', expected)"
    return recs.groupBy("tx_id").agg(
        F.expr(f"max(CASE WHEN ends THEN {marker} END) AS m"), F.count_if("is_data").alias("received"),
    ).where("m IS NOT NULL").selectExpr(
        "tx_id", "m.expected AS expected", "received", "coalesce(m.expected = received, false) AS complete")


def hot_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` target keys with the most changes (a distributed top-k)."""
    ch = B.changes_of(spark, tables_dir)
    per = ch.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("action") == C.UPSERT, 1)).alias("upserts"),
        F.count(F.when(F.col("action") == C.DELETE, 1)).alias("deletes"),
    )
    top = per.orderBy(F.desc("changes"), F.asc("sample_id")).limit(k)
    w = Window.orderBy(F.desc("changes"), F.asc("sample_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sample_id", "changes", "upserts", "deletes")


def change_latency(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """How long after its transaction's first event each change is issued,
    given that a session closes one gap after its last event."""
    ch = B.changes_of(spark, tables_dir, spec)
    gap = F.lit(spec.gap_ms).cast("bigint")
    return ch.select(
        "tx_id", "session_start", "emit_idx", gap.alias("hold_ms"),
        (_ms(F.unix_micros("session_end") - F.unix_micros("session_start")) + gap).alias("latency_ms"),
    )


# ---------------------------------------------------------------- offsets and lateness

def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, distinct records, repeats and gaps per topic partition."""
    feed = T.feed_table(spark, tables_dir)
    g = feed.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.countDistinct("offset").alias("records"), F.count(F.lit(1)).alias("_rows"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
    )
    return g.select(
        "topic", "partition", "min_offset", "max_offset", "records",
        (F.col("_rows") - F.col("records")).alias("repeats"),
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "first_ts", "last_ts",
    )


def current_commits(offsets: DataFrame) -> DataFrame:
    """The newest commit per group and partition (ties: greater offset)."""
    return offsets.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("c")
    ).select("group_id", "topic", "partition", F.col("c.committed_offset").alias("committed_offset"),
             F.col("c.committed_at").alias("committed_at"))


def partition_bounds(feed: DataFrame) -> DataFrame:
    return feed.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")
    )


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group's current commit trails the end of each partition."""
    feed = T.feed_table(spark, tables_dir)
    cur = current_commits(T.offsets_table(spark, tables_dir))
    ends = partition_bounds(feed)
    offs = feed.select("topic", "partition", "offset").distinct()
    behind = offs.join(T.small_side(cur.select("group_id", "topic", "partition", "committed_offset")),
                       ["topic", "partition"])
    behind = behind.where(F.col("offset") >= F.col("committed_offset")).groupBy(
        "group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("records_behind"))
    j = cur.join(ends, ["topic", "partition"], "left").join(behind, ["group_id", "topic", "partition"], "left")
    end = (F.col("max_offset") + 1)
    return j.select(
        "group_id", "topic", "partition", "committed_offset", "committed_at",
        end.alias("end_offset"), (end - F.col("committed_offset")).alias("lag"),
        F.coalesce(F.col("records_behind"), F.lit(0)).cast("bigint").alias("records_behind"),
    )


def resume_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a restarted consumer of each group would begin on each partition
    of the topics it has committed on, and whether it can."""
    feed = T.feed_table(spark, tables_dir)
    offsets = T.offsets_table(spark, tables_dir)
    cur = current_commits(offsets)
    bounds = partition_bounds(feed)
    group_topics = offsets.select("group_id", "topic").distinct()
    grid = group_topics.join(bounds, "topic")
    j = grid.join(cur.select("group_id", "topic", "partition", "committed_offset"),
                  ["group_id", "topic", "partition"], "left")
    start = F.col("committed_offset")
    status = (
        F.when(start.isNull(), "missing")
        .when((start < F.col("min_offset")) | (start > F.col("max_offset") + 1), "out_of_range")
        .otherwise("ok")
    )
    return j.select("group_id", "topic", "partition", start.alias("start_offset"), status.alias("status"))


def late_records(spark: SparkSession, tables_dir: str, threshold_ms: int = 0, chunk: int = 65536) -> DataFrame:
    """Records that arrived behind a newer record of their partition.

    Lateness needs the running maximum timestamp by offset within a topic
    partition, and one partition may hold a large share of the feed. So the
    running maximum is a two-level scan: per offset chunk a maximum (an
    aggregate), a window over the chunk maxima of a partition, and a window
    inside each chunk.
    """
    feed = FD.dedupe_feed(T.feed_table(spark, tables_dir).select("topic", "partition", "offset", "timestamp"))
    feed = feed.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk)))
    cm = feed.groupBy("topic", "partition", "_chunk").agg(F.max("timestamp").alias("_cmax"))
    wp = Window.partitionBy("topic", "partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    cm = cm.select("topic", "partition", "_chunk", F.max("_cmax").over(wp).alias("_prev"))
    wc = Window.partitionBy("topic", "partition", "_chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    x = feed.join(cm, ["topic", "partition", "_chunk"]).withColumn(
        "_before", F.greatest(F.max("timestamp").over(wc), F.col("_prev"))
    )
    late_us = F.unix_micros("_before") - F.unix_micros("timestamp")
    x = x.where(F.col("_before").isNotNull() & (late_us > F.lit(int(threshold_ms) * 1000)))
    return x.select("topic", "partition", "offset", "timestamp", _ms(late_us).alias("lateness_ms"))


# ---------------------------------------------------------------- approximate summaries

def approx_distinct_keys_hourly(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Changes per UTC hour of session end, and a HyperLogLog++ estimate of
    the distinct keys they touch."""
    ch = B.changes_of(spark, tables_dir)
    hour = F.timestamp_micros(F.floor(F.unix_micros("session_end") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    return ch.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("sample_id", rsd).cast("double").alias("approx_keys"),
    )


def session_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quantiles of session size and duration from a mergeable quantile sketch."""
    s = SS.session_counts(B.sessions_of(spark, tables_dir))
    m = s.select(
        F.explode(F.array(
            F.struct(F.lit("events").alias("metric"), F.col("events").cast("double").alias("x")),
            F.struct(F.lit("duration_ms").alias("metric"),
                     _ms(F.unix_micros("session_end") - F.unix_micros("session_start")).cast("double").alias("x")),
        )).alias("m")
    ).select("m.metric", "m.x")
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    g = m.groupBy("metric").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"), F.max("x").alias("max"))
    return g.select("metric", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "max")


def approx_heavy_keys(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Keys that receive at least ``share`` of all changes.

    Counts per key combine map-side (a hot key costs one partial row per map
    task), so the shares here are exact. The total is one row, broadcast
    against the per-key counts.
    """
    ch = T.materialize(B.changes_of(spark, tables_dir))
    per = ch.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n")).withColumn("_one", F.lit(1))
    total = ch.agg(F.count(F.lit(1)).alias("total")).withColumn("_one", F.lit(1))
    j = per.join(F.broadcast(total), "_one")
    est = (F.col("n") / F.col("total")).alias("est_share")
    return j.select("sample_id", est).where(F.col("est_share") >= F.lit(share))
