"""Writing changes to a relational table through a DB-API connection.

Each micro-batch is reduced to one net change per key (see
:func:`net_changes`), so the database sees set-based work instead of one
statement per event:

1. Executors insert the net changes into a staging table, in statement
   batches of ``batch_size`` rows that are also flushed at least every
   ``flush_ms``; a failed batch is retried up to ``retries`` times. The table
   is unique on ``(batch_id, sample_id)`` and ignores repeats, because Spark may
   run a task twice, and a repeated task stages the same rows.
2. The driver commits, in one retried transaction, the deletes, the upsert
   of the staged rows, a progress mark for the batch id and the removal of
   its staging rows. A batch whose progress mark exists is skipped, so a
   replayed micro-batch leaves the table as it is.

The connection comes from the caller: ``connect`` is a picklable callable
returning a DB-API connection (credentials stay with the caller). The
statements use PostgreSQL syntax; ``upsert_sql`` replaces the default upsert.
``create_statements`` gives the two tables that the sink needs beside the target.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.apply import _agg_columns, clock_column, with_set_flags
from rowtide.operators.changes import DELETE, UPSERT
from rowtide.spec import VALUE_COLUMNS

STAGE_COLUMNS = (
    "batch_id", "sample_id", "is_delete", "has_upsert", "first_name", "last_name", "info_id", "info",
    "set_first_name", "set_last_name", "set_info_id", "set_info",
)


@dataclass(frozen=True)
class JdbcTarget:
    connect: Callable[[], object]
    table: str = "sample_details"
    staging_table: str = "sample_details_staging"
    progress_table: str = "sample_details_batches"
    batch_size: int = 50
    flush_ms: int = 200
    retries: int = 3
    upsert_sql: str | None = None
    param: str = "%s"


def net_changes(changes: DataFrame) -> DataFrame:
    """One row per key: whether the batch deletes the stored row first, and
    the values its upserts leave (a value is written when its flag is set).

    The same partial aggregates as the ordered apply, so a hot key is
    combined map-side.
    """
    co = F.col("change_ord")
    ch = with_set_flags(changes)
    agg = ch.groupBy("sample_id").agg(
        *_agg_columns(F.col("action") == UPSERT, F.col("action") == DELETE, co)
    )
    D, U = F.col("_D"), F.col("_U")
    has_upsert = U.isNotNull() & (D.isNull() | (U > D))
    cols = [F.col("sample_id"), D.isNotNull().alias("is_delete"), has_upsert.alias("has_upsert")]
    for c in VALUE_COLUMNS:
        v = F.col("_v_" + c)
        fresh = v.isNotNull() & (D.isNull() | (v["o"] > D))
        cols.append(F.when(fresh, v["v"]).alias(c))
    for c in VALUE_COLUMNS:
        v = F.col("_v_" + c)
        cols.append((v.isNotNull() & (D.isNull() | (v["o"] > D))).alias("set_" + c))
    return agg.select(*cols)


def _with_retries(fn, retries: int):
    for attempt in range(retries + 1):
        try:
            return fn()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(min(0.1 * 2**attempt, 2.0))


def insert_statement(target: JdbcTarget) -> str:
    marks = ", ".join([target.param] * len(STAGE_COLUMNS))
    return (f"INSERT INTO {target.staging_table} ({', '.join(STAGE_COLUMNS)}) VALUES ({marks}) "
            "ON CONFLICT (batch_id, sample_id) DO NOTHING")


def create_statements(target: JdbcTarget) -> list[str]:
    """The statements that create the staging and the progress table."""
    types = {"batch_id": "bigint NOT NULL", "sample_id": "bigint NOT NULL", "info_id": "bigint",
             "first_name": "text", "last_name": "text", "info": "text"}
    columns = ", ".join(f"{c} {types.get(c, 'boolean NOT NULL')}" for c in STAGE_COLUMNS)
    return [f"CREATE TABLE IF NOT EXISTS {target.staging_table} ({columns}, PRIMARY KEY (batch_id, sample_id))",
            f"CREATE TABLE IF NOT EXISTS {target.progress_table} (batch_id bigint PRIMARY KEY)"]


def stage_rows(rows: Iterable[tuple], target: JdbcTarget) -> int:
    """Insert staged rows in statement batches; returns the rows written."""
    sql = insert_statement(target)
    conn = target.connect()
    written = 0
    try:
        batch: list[tuple] = []
        started = time.monotonic()

        def flush():
            nonlocal batch, started, written
            if not batch:
                return
            chunk = batch

            def send():
                nonlocal conn
                try:
                    cur = conn.cursor()
                    cur.executemany(sql, chunk)
                    conn.commit()
                except Exception:
                    # After an error a connection takes no statement until it is rolled back.
                    try:
                        conn.rollback()
                    except Exception:
                        conn = target.connect()
                    raise

            _with_retries(send, target.retries)
            written += len(chunk)
            batch, started = [], time.monotonic()

        for r in rows:
            batch.append(tuple(r))
            if len(batch) >= target.batch_size or (time.monotonic() - started) * 1000 >= target.flush_ms:
                flush()
        flush()
    finally:
        conn.close()
    return written


def default_upsert_sql(target: JdbcTarget) -> str:
    """Insert new keys; for a stored key overwrite only the columns written.

    A standard ``MERGE`` run with the parameters ``(batch_id, clock, clock)``;
    an override given as ``upsert_sql`` receives the same parameters.
    """
    p = target.param
    sets = ", ".join(f"{c} = CASE WHEN s.set_{c} THEN s.{c} ELSE t.{c} END" for c in VALUE_COLUMNS)
    cols = ", ".join(VALUE_COLUMNS)
    vals = ", ".join("s." + c for c in VALUE_COLUMNS)
    return (
        f"MERGE INTO {target.table} t "
        f"USING (SELECT * FROM {target.staging_table} WHERE batch_id = {p} AND has_upsert) s "
        f"ON t.sample_id = s.sample_id "
        f"WHEN MATCHED THEN UPDATE SET {sets}, updated_at = {p} "
        f"WHEN NOT MATCHED THEN INSERT (sample_id, {cols}, updated_at) VALUES (s.sample_id, {vals}, {p})"
    )


def commit_statements(target: JdbcTarget, batch_id: int, clock) -> list[tuple[str, tuple]]:
    """The statements of one batch's transaction, in order: deletes first,
    then the upsert, the progress mark and the staging clean-up."""
    p = target.param
    upsert = target.upsert_sql or default_upsert_sql(target)
    return [
        (f"DELETE FROM {target.table} WHERE sample_id IN (SELECT sample_id FROM {target.staging_table} "
         f"WHERE batch_id = {p} AND is_delete)", (batch_id,)),
        (upsert, (batch_id, clock, clock)),
        (f"INSERT INTO {target.progress_table} (batch_id) VALUES ({p})", (batch_id,)),
        (f"DELETE FROM {target.staging_table} WHERE batch_id = {p}", (batch_id,)),
    ]


def commit_batch(target: JdbcTarget, batch_id: int, clock) -> bool:
    """Apply the staged batch in one transaction; False if it was done before."""
    p = target.param

    def attempt():
        conn = target.connect()
        try:
            cur = conn.cursor()
            cur.execute(f"SELECT count(*) FROM {target.progress_table} WHERE batch_id = {p}", (batch_id,))
            if cur.fetchone()[0]:
                conn.rollback()
                return False
            for sql, params in commit_statements(target, batch_id, clock):
                cur.execute(sql, params)
            conn.commit()
            return True
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    return _with_retries(attempt, target.retries)


def write_changes(changes: DataFrame, batch_id: int, target: JdbcTarget, clock=None) -> bool:
    """Write one micro-batch of routed changes to the database table."""
    spark = changes.sparkSession
    clock_value = spark.range(1).select(clock_column(clock).alias("c")).first()[0]
    staged = net_changes(changes).select(F.lit(int(batch_id)).cast("bigint").alias("batch_id"), "*")
    staged = staged.select(*STAGE_COLUMNS)
    # Rows of an earlier, failed attempt of this batch are replaced.
    _clear_staging(target, batch_id)
    staged.foreachPartition(lambda it: stage_rows(it, target))
    return commit_batch(target, batch_id, clock_value)


def _clear_staging(target: JdbcTarget, batch_id: int) -> None:
    def attempt():
        conn = target.connect()
        try:
            conn.cursor().execute(f"DELETE FROM {target.staging_table} WHERE batch_id = {target.param}", (batch_id,))
            conn.commit()
        finally:
            conn.close()

    _with_retries(attempt, target.retries)


def jdbc_sink_fn(target: JdbcTarget, routed: Callable[[DataFrame], DataFrame], clock=None):
    """A ``foreachBatch`` function: ``routed`` turns the batch into changes."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_changes(routed(batch), batch_id, target, clock)

    return sink
