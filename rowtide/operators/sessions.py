"""Transaction sessions: events of one transaction id with no idle pause
longer than the gap.

Sessions are built in two aggregation levels so that no task ever holds a
whole transaction, however large:

1. ``groupBy(tx_id, bucket)`` where a bucket is a gap-wide slice of time.
   All events of one bucket lie within one gap of each other, so they belong
   to one session. Every aggregate is a min, max, count or sum, so this
   level combines map-side before its shuffle; a bulk edit of millions of
   rows leaves one partial row per bucket and map task.
2. The bucket summaries are merged into sessions with a dynamic
   ``session_window`` whose window is ``[first, last + gap)``: two summaries
   chain exactly when the pause between them is at most the gap.

Per session only the last event of each data kind is kept (a ``max`` over a
struct led by the arrival order), never a list of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide import spec as S
from rowtide.operators.events import ord_struct

SESSION_KEY = ["tx_id", "session_start"]

_SLOTS = {
    S.PARENT_UPSERT: ("pu", ["event_key", "key_source", "first_name", "last_name"]),
    S.CHILD_UPSERT: ("cu", ["info_id", "parent_key", "info"]),
    S.PARENT_DELETE: ("pd", ["event_key"]),
    S.CHILD_DELETE: ("cd", ["info_id", "parent_key"]),
}
_COUNTS = {
    S.PARENT_UPSERT: "parent_upserts",
    S.CHILD_UPSERT: "child_upserts",
    S.PARENT_DELETE: "parent_deletes",
    S.CHILD_DELETE: "child_deletes",
}


_ORD = "named_struct('ts', timestamp, 'topic', topic, 'partition', partition, 'offset', offset)"


def _slot(kind: str, cols: list[str], extra: list[str]) -> str:
    fields = [f"'o', {_ORD}", "'topic', topic", "'partition', partition", "'offset', offset"]
    fields += [f"'{c}', {c}" for c in cols]
    if kind == S.PARENT_UPSERT:
        fields += [f"'{c}', {c}" for c in extra]
    return f"CASE WHEN kind = '{kind}' THEN named_struct({', '.join(fields)}) END"


def _interval_us(us: Column) -> Column:
    """A CalendarInterval of ``us`` microseconds."""
    secs = (us.cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(18,6)")
    return F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0), secs)


def session_aggregates(parent_extra: list[str] | None = None) -> list[Column]:
    """Aggregates of one session over its events: bounds, counts, the
    greatest arrival order and the four kept slots. All combine partially."""
    extra = list(parent_extra or [])
    aggs = [
        "min(timestamp) AS session_start",
        "max(timestamp) AS session_end",
        "count(1) AS events",
        f"max({_ORD}) AS last_ord",
        f"count(CASE WHEN kind IN ('{S.TX_END}', '{S.TX_OTHER}') THEN 1 END) AS markers",
    ]
    for kind, name in _COUNTS.items():
        aggs.append(f"count(CASE WHEN kind = '{kind}' THEN 1 END) AS {name}")
    for kind, (slot, cols) in _SLOTS.items():
        aggs.append(f"max({_slot(kind, cols, extra)}) AS {slot}")
    return [F.expr(a) for a in aggs]


def tx_sessions(events: DataFrame, spec: S.FeedSpec = S.LAB_FEED, parent_extra: list[str] | None = None) -> DataFrame:
    """One row per transaction session.

    Columns: ``tx_id, session_start, session_end, events`` and the per-kind
    counts, ``last_ord`` (greatest arrival order), and the kept slots ``pu``,
    ``cu``, ``pd``, ``cd`` (last event of each data kind, or NULL).
    ``parent_extra`` names event columns carried in the parent-upsert slot.
    """
    gap_us = spec.gap_us
    # Level 1: gap-wide buckets, combined map-side.
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(gap_us)).alias("_bucket")
    level1 = events.groupBy("tx_id", bucket).agg(*session_aggregates(parent_extra)).withColumnRenamed(
        "session_start", "_first").withColumnRenamed("session_end", "_last")

    # Level 2: chain bucket summaries whose pause is at most the gap.
    width = _interval_us(F.unix_micros("_last") - F.unix_micros("_first") + F.lit(gap_us))
    sums = ["events", "markers", *list(_COUNTS.values())]
    maxes = ["last_ord", *[s for s, _ in _SLOTS.values()]]
    out = level1.groupBy("tx_id", F.session_window("_first", width).alias("_w")).agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
        *[F.max(c).alias(c) for c in maxes],
    )
    return out.drop("_w")


def single_event_sessions(events: DataFrame) -> DataFrame:
    """Each event as a session of its own, with the columns of :func:`tx_sessions`.

    A narrow transformation, so a snapshot of a whole database isn't shuffled
    to find out that its rows stand alone.
    """
    return events.selectExpr(
        "tx_id", "timestamp AS session_start", "timestamp AS session_end", "CAST(1 AS BIGINT) AS events",
        f"CAST(kind IN ('{S.TX_END}', '{S.TX_OTHER}') AS BIGINT) AS markers",
        *[f"CAST(kind = '{kind}' AS BIGINT) AS {name}" for kind, name in _COUNTS.items()],
        f"{_ORD} AS last_ord", *[f"{_slot(kind, cols, [])} AS {slot}" for kind, (slot, cols) in _SLOTS.items()])


def session_buckets(events: DataFrame, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """Map each ``(tx_id, bucket)`` that holds events to its session start.

    A bucket is gap-wide, so a transaction has at most one bucket row per gap
    of wall time however many events it holds: the window below sorts bucket
    summaries, never events. Events are then labelled by an equi-join on
    ``(tx_id, bucket)``, which spreads a large transaction over many tasks.
    """
    gap_us = spec.gap_us
    b = events.groupBy(
        "tx_id", F.floor(F.unix_micros("timestamp") / F.lit(gap_us)).alias("_bucket")
    ).agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.max(ord_struct()).alias("_lo"))
    w = Window.partitionBy("tx_id").orderBy("_first")
    prev_last = F.lag("_last").over(w)
    starts = F.when(
        prev_last.isNull() | (F.unix_micros("_first") - F.unix_micros(prev_last) > F.lit(gap_us)), F.col("_first")
    )
    b = b.withColumn("_start", starts).withColumn(
        "session_start", F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ws = Window.partitionBy("tx_id", "session_start")
    return b.select("tx_id", "_bucket", "session_start", F.max("_lo").over(ws).alias("session_last_ord"))


def label_sessions(events: DataFrame, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """Events with the ``session_start`` and the greatest arrival order
    (``session_last_ord``) of the session they belong to."""
    gap_us = spec.gap_us
    m = session_buckets(events, spec)
    e = events.withColumn("_bucket", F.floor(F.unix_micros("timestamp") / F.lit(gap_us)))
    return e.join(m, ["tx_id", "_bucket"]).drop("_bucket")


def session_counts(sessions: DataFrame) -> DataFrame:
    """The public session table: identity, bounds and per-kind counts."""
    return sessions.select(
        "tx_id", "session_start", "session_end", "events",
        "parent_upserts", "child_upserts", "parent_deletes", "child_deletes", "markers",
    )


def last_event_per_kind(sessions: DataFrame) -> DataFrame:
    """One row per (session, data kind) that occurs, with the kept event."""
    kept = F.array(*[
        F.when(F.col(slot).isNotNull(), F.struct(
            F.lit(kind).alias("kind"), F.col(slot)["topic"].alias("topic"),
            F.col(slot)["partition"].alias("partition"), F.col(slot)["offset"].alias("offset")))
        for kind, (slot, _) in _SLOTS.items()])
    return sessions.select("tx_id", "session_start", F.inline(F.filter(kept, lambda e: e.isNotNull())))


def upsert_key(sessions: DataFrame) -> tuple[Column, Column]:
    """Key written by the session's parent upsert and where it came from.

    The first usable alias of the kept parent image, else the kept child's
    parent reference, else 0.
    """
    pu, cu = F.col("pu"), F.col("cu")
    key = F.coalesce(pu["event_key"], cu["parent_key"], F.lit(0).cast("bigint"))
    source = F.coalesce(
        pu["key_source"], F.when(cu["parent_key"].isNotNull(), F.lit("child")), F.lit("none")
    )
    return key, source


def delete_key(sessions: DataFrame) -> Column:
    """Key of the kept parent delete: ``id`` or ``Id`` only, else 0."""
    return F.coalesce(F.col("pd")["event_key"], F.lit(0).cast("bigint"))


def resolve_upsert_key(sessions: DataFrame) -> DataFrame:
    key, source = upsert_key(sessions)
    return sessions.where(F.col("pu").isNotNull()).select(
        "tx_id", "session_start", key.alias("sample_id"), source.alias("key_source")
    )


def resolve_delete_key(sessions: DataFrame) -> DataFrame:
    key = delete_key(sessions)
    return sessions.where(F.col("pd").isNotNull()).select(
        "tx_id", "session_start", key.alias("sample_id"), (key > 0).alias("usable")
    )


def session_audit(sessions: DataFrame) -> DataFrame:
    """Event count per session, and flags for sessions that upsert nothing."""
    no_upsert = F.col("pu").isNull() & (F.col("cu").isNull() | F.col("cu")["parent_key"].isNull())
    delete_only = (
        (F.col("parent_upserts") + F.col("child_upserts") == 0)
        & (F.col("parent_deletes") + F.col("child_deletes") > 0)
    )
    return sessions.select(
        "tx_id", "session_start", "session_end", "events",
        no_upsert.alias("no_upsert"), delete_only.alias("delete_only"),
    )
