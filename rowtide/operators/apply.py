"""Applying changes to the keyed target table.

Row-at-a-time application is replaced by one aggregation per key that gives
the same table. Upserts are partial, so "latest row per key" would be
wrong. Instead, per key:

* ``D``, the order of the last delete, and ``U``, of the last upsert;
* per value column, the last non-NULL value with its order.

If there is a delete, the stored row and every value older than ``D`` are
gone; the key survives only if an upsert follows ``D``, and a column keeps
its last non-NULL value only if that value is newer than ``D``. (If the last
non-NULL value is older than ``D``, no value after ``D`` exists.) Without a
delete, each column is its last non-NULL value, else the stored one.

Every aggregate is a ``max``, so it combines map-side: a hot key that takes
a tenth of all changes leaves one partial row per map task. The stored table
joins the same aggregation as a union, so the whole application costs a
single shuffle on the key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.operators.changes import DELETE, UPSERT
from rowtide.spec import TARGET_COLUMNS, VALUE_COLUMNS

TARGET_SCHEMA = (
    "sample_id bigint, first_name string, last_name string, info_id bigint, info string, updated_at timestamp"
)


CLOCK_CONF = "rowtide.clock"


def clock_column(clock) -> Column:
    """The run clock as a timestamp column.

    ``None`` means the run's start, unless the session pins the clock with the
    ``rowtide.clock`` setting (for reproducible reruns).
    """
    if clock is None:
        spark = SparkSession.getActiveSession()
        pinned = spark.conf.get(CLOCK_CONF, None) if spark is not None else None
        if not pinned:
            return F.current_timestamp()
        clock = pinned
    if isinstance(clock, Column):
        return clock
    if isinstance(clock, _dt.datetime):
        return F.lit(clock).cast("timestamp")
    return F.lit(str(clock)).cast("timestamp")


def is_set(c: str) -> Column:
    """Whether an upsert writes column ``c``: its value is not NULL.

    Strict-mode changes carry an explicit ``set_<c>`` flag instead, so that
    they can write a NULL (clear a column).
    """
    return F.col("set_" + c)


def with_set_flags(changes: DataFrame) -> DataFrame:
    """Add ``set_<c>`` flags where missing: partial upserts write non-NULLs."""
    for c in VALUE_COLUMNS:
        if "set_" + c not in changes.columns:
            changes = changes.withColumn("set_" + c, F.col(c).isNotNull())
    return changes


def _agg_columns(is_up: Column, is_del: Column, co: Column) -> list[Column]:
    """Per-key aggregates: last delete and upsert order, and per column the
    last written value with its order. Expects ``action``, ``change_ord`` and
    the ``set_<c>`` flags."""
    aggs = [
        f"max(CASE WHEN action = '{DELETE}' THEN change_ord END) AS _D",
        f"max(CASE WHEN action = '{UPSERT}' THEN change_ord END) AS _U",
    ]
    for c in VALUE_COLUMNS:
        aggs.append(f"max(CASE WHEN action = '{UPSERT}' AND set_{c} THEN named_struct('o', change_ord, 'v', {c}) END)"
                    f" AS _v_{c}")
    return [F.expr(a) for a in aggs]


def _alive() -> Column:
    """Whether a key has a row after its last change."""
    return F.expr("CASE WHEN _D IS NULL THEN _B IS NOT NULL OR _U IS NOT NULL ELSE coalesce(_U > _D, false) END")


def _final_columns(clock: Column) -> list[Column]:
    cols = [F.col("sample_id")]
    for c in VALUE_COLUMNS:
        cols.append(F.expr(
            f"CASE WHEN _D IS NULL THEN CASE WHEN _v_{c} IS NOT NULL THEN _v_{c}.v ELSE _B.{c} END "
            f"WHEN _v_{c}.o > _D THEN _v_{c}.v END AS {c}"
        ))
    touched = F.expr("_U IS NOT NULL AND (_D IS NULL OR _U > _D)")
    cols.append(F.when(touched, clock).otherwise(F.col("_B.updated_at")).alias("updated_at"))
    return cols


def apply_changes(target: DataFrame, changes: DataFrame, clock=None) -> DataFrame:
    """The table that applying ``changes`` one by one in ``change_ord`` leaves.

    ``changes`` needs ``sample_id, action, change_ord`` and the four value
    columns; ``target`` has the six target columns and is unique on
    ``sample_id``.
    """
    clk = clock_column(clock)
    flags = ["set_" + c for c in VALUE_COLUMNS]
    base = target.select(
        "sample_id",
        F.struct(*[F.col(c) for c in (*VALUE_COLUMNS, "updated_at")]).alias("_B"),
        F.lit(None).cast("string").alias("action"),
        *[F.lit(None).cast(t).alias(c) for c, t in zip(VALUE_COLUMNS, ("string", "string", "bigint", "string"))],
        *[F.lit(None).cast("boolean").alias(f) for f in flags],
        F.lit(None).alias("change_ord"),
    )
    ch = with_set_flags(changes).select(
        "sample_id",
        F.lit(None).cast(base.schema["_B"].dataType).alias("_B"),
        "action", *VALUE_COLUMNS, *flags, "change_ord",
    )
    base = base.withColumn("change_ord", F.lit(None).cast(ch.schema["change_ord"].dataType))
    both = base.unionByName(ch)
    co = F.col("change_ord")
    is_up = F.col("action") == UPSERT
    is_del = F.col("action") == DELETE
    agg = both.groupBy("sample_id").agg(F.max("_B").alias("_B"), *_agg_columns(is_up, is_del, co))
    return agg.where(_alive()).select(*_final_columns(clk))


def per_key_changes(changes: DataFrame) -> DataFrame:
    """The per-key aggregates of a batch of changes (one row per key)."""
    co = F.col("change_ord")
    return with_set_flags(changes).groupBy("sample_id").agg(
        *_agg_columns(F.col("action") == UPSERT, F.col("action") == DELETE, co))


def net_changes(changes: DataFrame, ord_of: Column) -> DataFrame:
    """The same effect as ``changes`` in at most one delete and one upsert per key.

    The delete comes first. The upsert has the values that no later delete removed.
    ``ord_of`` gives the new ``change_ord``; it may use ``step``, 0 for a delete and 1
    for an upsert.
    """
    kept = {c: f"(_v_{c} IS NOT NULL AND (_D IS NULL OR _v_{c}.o > _D))" for c in VALUE_COLUMNS}
    delete = [f"CASE WHEN false THEN _v_{c}.v END AS {c}, false AS set_{c}" for c in VALUE_COLUMNS]
    upsert = [f"CASE WHEN {k} THEN _v_{c}.v END AS {c}, {k} AS set_{c}" for c, k in kept.items()]
    row = lambda action, step, values: f"struct('{action}' AS action, {step} AS step, {', '.join(values)})"
    steps = (f"array(CASE WHEN _D IS NOT NULL THEN {row(DELETE, 0, delete)} END, "
             f"CASE WHEN _U IS NOT NULL AND (_D IS NULL OR _U > _D) THEN {row(UPSERT, 1, upsert)} END)")
    net = per_key_changes(changes).selectExpr("sample_id", f"inline(array_compact({steps}))")
    return net.withColumn("change_ord", ord_of).drop("step")


def apply_net(target: DataFrame, net: DataFrame, clock=None, part: str | None = None) -> DataFrame:
    """:func:`apply_changes` for the aggregates of :func:`per_key_changes`.

    ``part`` names a column of both tables that follows from the key and by which
    the result is to be written: rows are then dealt by it, and only once.
    """
    keys = ["sample_id", *([part] if part else [])]
    stored = target.select(*keys, F.struct(*[F.col(c) for c in (*VALUE_COLUMNS, "updated_at")]).alias("_B"))
    both = stored.unionByName(net, allowMissingColumns=True)
    both = both.repartition(part) if part else both
    agg = both.groupBy(*keys).agg(F.max("_B").alias("_B"), *[F.max(c).alias(c) for c in net.columns if c not in keys])
    return agg.where(_alive()).select(*_final_columns(clock_column(clock)), *keys[1:])


def upsert_keep_existing(target: DataFrame, changes: DataFrame, clock=None) -> DataFrame:
    """Apply only the upserts: insert new keys, overwrite non-NULL columns."""
    return apply_changes(target, changes.where(F.col("action") == UPSERT), clock)


def delete_by_key(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows of ``target`` whose key no delete change names.

    A left anti join; AQE broadcasts the distinct delete keys when they turn
    out small at run time and shuffles both sides otherwise.
    """
    keys = changes.where(F.col("action") == DELETE).select("sample_id").distinct()
    return target.join(keys, "sample_id", "left_anti").select(*TARGET_COLUMNS)


def touch_updated_at(target: DataFrame, changes: DataFrame, clock=None) -> DataFrame:
    """Per surviving key, whether an upsert reached it after its last delete,
    and the resulting ``updated_at``."""
    applied = apply_changes(target, changes, clock)
    keys = changes.groupBy("sample_id").agg(
        F.max(F.when(F.col("action") == DELETE, F.col("change_ord"))).alias("_D"),
        F.max(F.when(F.col("action") == UPSERT, F.col("change_ord"))).alias("_U"),
    )
    touched = F.coalesce(F.col("_U").isNotNull() & (F.col("_D").isNull() | (F.col("_U") > F.col("_D"))), F.lit(False))
    return applied.join(keys, "sample_id", "left").select("sample_id", "updated_at", touched.alias("touched"))


def key_versions(target: DataFrame, changes: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """The target row each change leaves behind, in change order per key.

    A parallel prefix scan, so a hot key never sorts all its changes in one
    task: changes are cut into time chunks per key; each chunk is summarised
    by the same ``max`` aggregates as :func:`apply_changes`; a window over
    the (few) chunk summaries of a key gives the state before each chunk; a
    window within each chunk finishes the scan.
    """
    chunk_us = int(chunk_seconds) * 1_000_000
    co = F.col("change_ord")
    is_up = F.col("action") == UPSERT
    is_del = F.col("action") == DELETE
    ch = with_set_flags(changes).withColumn("_chunk", F.floor(F.unix_micros(co["o"]["ts"]) / F.lit(chunk_us)))
    summ = ch.groupBy("sample_id", "_chunk").agg(F.count(F.lit(1)).alias("_n"), *_agg_columns(is_up, is_del, co))
    wk = Window.partitionBy("sample_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    state_cols = ["_D", "_U", *["_v_" + c for c in VALUE_COLUMNS]]
    prefix = summ.select(
        "sample_id", "_chunk",
        F.coalesce(F.sum("_n").over(wk), F.lit(0)).alias("_before"),
        *[F.max(c).over(wk).alias("_p" + c) for c in state_cols],
    )
    base = target.select("sample_id", F.struct(*[F.col(c) for c in VALUE_COLUMNS]).alias("_B"))
    prefix = prefix.join(base, "sample_id", "left")
    x = ch.join(prefix, ["sample_id", "_chunk"])
    wc = Window.partitionBy("sample_id", "_chunk").orderBy(co).rowsBetween(Window.unboundedPreceding, 0)
    D = F.greatest(F.max(F.when(is_del, co)).over(wc), F.col("_p_D"))
    U = F.greatest(F.max(F.when(is_up, co)).over(wc), F.col("_p_U"))
    x = x.select(
        "*",
        D.alias("_rD"), U.alias("_rU"),
        *[F.greatest(
            F.max(F.when(is_up & is_set(c), F.struct(co.alias("o"), F.col(c).alias("v")))).over(wc),
            F.col("_p_v_" + c),
        ).alias("_r_" + c) for c in VALUE_COLUMNS],
        (F.col("_before") + F.row_number().over(Window.partitionBy("sample_id", "_chunk").orderBy(co))).alias("_ver"),
    )
    rD, rU, B = F.col("_rD"), F.col("_rU"), F.col("_B")
    present = F.when(rD.isNull(), B.isNotNull() | rU.isNotNull()).otherwise(rU.isNotNull() & (rU > rD))
    vals = []
    for c in VALUE_COLUMNS:
        v = F.col("_r_" + c)
        val = F.when(rD.isNull(), F.when(v.isNotNull(), v["v"]).otherwise(B[c])).when(v["o"] > rD, v["v"])
        vals.append(F.when(present, val).alias(c))
    return x.select(
        "tx_id", "session_start", "emit_idx", "action", "sample_id",
        F.col("_ver").cast("int").alias("version"), present.alias("present"), *vals,
    )
