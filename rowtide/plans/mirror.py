"""Jobs on the source tables as the feed tells them: copies, checks, first load."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import spec as S
from rowtide.operators import apply as A
from rowtide.operators import changes as C
from rowtide.operators import events as E
from rowtide.operators import mirror as M
from rowtide.operators import sessions as SS
from rowtide.plans.sync import next_version
from rowtide.sources import tables as T

SOURCE_SCHEMA = ("table_name string, row_id bigint, deleted boolean, sample_id bigint, first_name string, "
                 "last_name string, info string")


def mirror_source(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED, out_dir: str | None = None) -> DataFrame:
    """A current copy of both source tables, one row per sample and per note.

    Written as a new version, with a folder of its own for each source table
    (``table_name=...``); returns the rows of both.
    """
    out = next_version(spark, os.path.join(out_dir or T.job_dir(spark, "mirror_source", tables_dir), "versions"))
    rows = M.source_rows(T.feed_table(spark, tables_dir), spec).select(*M.SOURCE_COLUMNS)
    rows.write.partitionBy("table_name").parquet(out)
    return spark.read.schema(SOURCE_SCHEMA).parquet(out).select(*M.SOURCE_COLUMNS)


def source_history(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """Every state that a source sample or note has had, with the time it held."""
    return M.source_history(T.materialize(M.source_events(T.feed_table(spark, tables_dir), spec)))


def field_changes(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """The audit log of the source tables: each changed field with its old and new value."""
    return M.field_changes(T.feed_table(spark, tables_dir), spec)


def _target_and_source(spark: SparkSession, tables_dir: str, spec: S.FeedSpec, clock) -> tuple[DataFrame, DataFrame]:
    # The feed is parsed once for the target and the source. Only the source knows
    # snapshot reads of notes; the sync skips them.
    recs = T.materialize(M.source_records(T.feed_table(spark, tables_dir), spec))
    synced = E.accepted(recs).where((F.col("kind") != S.CHILD_UPSERT) | F.col("op").isin(*spec.child_upsert_ops))
    changes = C.route_changes(SS.tx_sessions(synced, spec))
    target = A.apply_changes(T.target_table(spark, tables_dir), changes, clock)
    return target, T.materialize(M.last_states(M.states(recs)))  # samples and notes are read apart


def reconcile_target(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """Every sample on which the synced target disagrees with the source tables, and how."""
    return M.list_problems(*_target_and_source(spark, tables_dir, spec, None), spec)


def repair_target(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED, clock=None,
                  out_dir: str | None = None) -> DataFrame:
    """The synced target brought back in line with the source tables, as a new version."""
    out = next_version(spark, os.path.join(out_dir or T.job_dir(spark, "repair_target", tables_dir), "versions"))
    target, source = _target_and_source(spark, tables_dir, spec, clock)
    M.repair_target(target, source, spec, clock).write.parquet(out)
    return T.read_target(spark, out)


def sample_notes(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """Every current sample with all its current notes, where the target keeps one."""
    return M.sample_notes(T.materialize(M.source_rows(T.feed_table(spark, tables_dir), spec)), spec)


def initial_load(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED, clock=None) -> DataFrame:
    """The target table of a first deployment, built from nothing.

    Snapshot reads, which the sync skips for their lack of a transaction, count as
    inserts, each in a session of its own. They and the sessions of all other
    events give changes that apply in one order to an empty table.
    """
    recs = T.materialize(E.records(T.feed_table(spark, tables_dir), spec.with_snapshots()))
    snapshot = F.col("op") == "r"
    reads = recs.where(snapshot & F.col("kind").isin(S.PARENT_UPSERT, S.CHILD_UPSERT))
    sessions = SS.tx_sessions(E.accepted(recs.where(~snapshot)), spec).unionByName(SS.single_event_sessions(reads))
    return A.apply_changes(spark.createDataFrame([], T.TARGET_SCHEMA), C.route_changes(sessions), clock)
