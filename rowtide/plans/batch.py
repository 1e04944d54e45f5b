"""Batch jobs over a folder of landed tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds ``change_feed``, ``sample_details``, ``consumer_offsets`` and
``capture_tables`` as Parquet. Parameters have the defaults of the lab feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from rowtide import spec as S
from rowtide.functions import json as J
from rowtide.operators import apply as A
from rowtide.operators import changes as C
from rowtide.operators import events as E
from rowtide.operators import sessions as SS
from rowtide.sources import feed as FD
from rowtide.sources import tables as T


# The same results stated in SQL (DuckDB dialect, tables registered as views under
# their names); the tests compare the queries with them.
SCAN_TOPICS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM change_feed
WHERE topic IN ('labsrc.LabDb.dbo.Samples', 'labsrc.LabDb.dbo.SamplesAdditionalInfo')
"""

DEDUPE_FEED_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM change_feed
"""


# ---------------------------------------------------------------- building blocks

def events_of(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED, extra=None) -> DataFrame:
    return E.accepted_events(T.feed_table(spark, tables_dir), spec, extra=extra)


def sessions_of(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED,
                parent_extra=None, extra=None) -> DataFrame:
    return SS.tx_sessions(events_of(spark, tables_dir, spec, extra), spec, parent_extra)


def changes_of(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    return C.route_changes(sessions_of(spark, tables_dir, spec))


def applied_of(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED, clock=None) -> DataFrame:
    return A.apply_changes(T.target_table(spark, tables_dir), changes_of(spark, tables_dir, spec), clock)


# ---------------------------------------------------------------- sources

def scan_topics(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """Rows of the subscribed topics, with the seven broker columns."""
    return FD.scan_topics(T.feed_table(spark, tables_dir), spec.topics)


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded value text of every record, repeats kept."""
    return E.decode_envelope(T.feed_table(spark, tables_dir))


def capture_scope(spark: SparkSession, tables_dir: str, marker_topic: str = S.LAB_FEED.marker_topic) -> DataFrame:
    """Records of the captured tables and the marker topic, without snapshot
    reads or tombstones. The capture list is a connector setting with a row for
    each table of the database, so its topics become a filter of the scan."""
    captured = T.capture_table(spark, tables_dir).where("captured").select("topic").distinct().collect()
    feed = FD.scan_topics(T.feed_table(spark, tables_dir), [*(r.topic for r in captured), marker_topic])
    E.ensure_json_conf(feed)
    op = J.field_sql(E.parse_value_sql("value"), "op")
    snapshot = F.expr(f"coalesce({J.kind_sql(op)} = 'string' AND try_variant_get({op}, '$', 'string') = 'r', false)")
    return feed.where(F.col("value").isNotNull() & ~snapshot)


def dedupe_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.dedupe_feed(T.feed_table(spark, tables_dir))


def archive_raw_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw records under ``topic=/arrival_date=`` folders, once each.

    Records already landed (by ``topic, partition, offset``) are skipped, so
    landing the same input again adds nothing.
    """
    out = out_dir or T.job_dir(spark, "archive_raw_feed", tables_dir)
    feed = FD.dedupe_feed(T.feed_table(spark, tables_dir)).withColumn(
        "arrival_date", F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    )
    if T.exists(spark, out):
        landed = spark.read.parquet(out).select(*FD.RECORD_ID)
        feed = feed.join(landed, FD.RECORD_ID, "left_anti")
    feed.write.mode("append").partitionBy("topic", "arrival_date").parquet(out)
    landed_schema = StructType([*FD.FEED_SCHEMA.fields, StructField("arrival_date", DateType())])
    got = spark.read.schema(landed_schema).parquet(out)
    return got.select(*FD.FEED_COLUMNS, "arrival_date")


# ---------------------------------------------------------------- parsing and classification

def _parsed(spark, tables_dir, spec=S.LAB_FEED, classify=True) -> DataFrame:
    return E.parsed_records(T.feed_table(spark, tables_dir), spec, classify)


def parse_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _parsed(spark, tables_dir, classify=False)
    return p.select(
        "topic", "partition", "offset", "timestamp", "op", J.object_keys("_v").alias("field_names")
    ).dropDuplicates(FD.RECORD_ID)


def tag_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _parsed(spark, tables_dir, classify=False)
    return p.select("topic", "partition", "offset", E.table_name(F.col("topic")).alias("table_name")).dropDuplicates(
        FD.RECORD_ID
    )


def extract_tx_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _parsed(spark, tables_dir, classify=False)
    return p.select("topic", "partition", "offset", F.col("op_text").alias("op"), "tx_id").dropDuplicates(FD.RECORD_ID)


def _image_fields(spark, tables_dir, fields, spec=S.LAB_FEED) -> DataFrame:
    """One row per (record, image, field) for the listed fields present in an
    object image of a parent or child topic."""
    p = _parsed(spark, tables_dir, spec).where(
        F.col("topic").endswith(spec.parent_suffix) | F.col("topic").endswith(spec.child_suffix)
    )
    cands = []
    for image in ("before", "after"):
        img = J.field_sql("_v", image)
        for f in fields:
            x = J.field_sql("_v", image, f)
            cands.append(
                f"named_struct('image', {J.lit(image)}, 'field', {J.lit(f)}, "
                f"'ok', {J.is_object_sql(img)} AND {x} IS NOT NULL, 'x', {x})"
            )
    arr = f"filter(array({', '.join(cands)}), c -> c.ok)"
    rows = p.selectExpr("topic", "partition", "offset", f"inline({arr})")
    return rows.dropDuplicates([*FD.RECORD_ID, "image", "field"])


def coerce_long(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """Strict and lenient integer readings of every key field of every image."""
    rows = _image_fields(spark, tables_dir, ("id", "Id", "SampleId"), spec)
    rows = rows.selectExpr("*", f"{J.kind_sql('x')} AS kind")
    return rows.select(
        "topic", "partition", "offset", "image", "field", "kind",
        J.coerce_key("x", "kind").alias("key_value"), J.coerce_lenient("x", "kind").alias("lenient_value"),
    )


def coerce_text(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """Text renderings of the name and note fields of every image."""
    fields = (*spec.first_name_fields, *spec.last_name_fields, spec.child_text_field)
    rows = _image_fields(spark, tables_dir, fields, spec)
    rows = rows.selectExpr("*", f"{J.kind_sql('x')} AS _k")
    return rows.select(
        "topic", "partition", "offset", "image", "field",
        J.text("x", "null", "_k").alias("plain"), J.text("x", "", "_k").alias("with_default"),
    )


def key_encoding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = coerce_long(spark, tables_dir)
    return rows.groupBy(
        "topic", "image", "field", "kind", F.col("key_value").isNotNull().alias("usable")
    ).agg(F.count(F.lit(1)).alias("records"))


def _classified(spark, tables_dir, suffix_attr, kinds, spec=S.LAB_FEED, with_fields=False) -> DataFrame:
    """Classified records of one topic family, repeats once.

    De-duplication comes before the filter on the classification, so the
    filter stays above the aggregate instead of being inlined into the scan
    projection (which would repeat the whole classification expression).
    """
    p = _parsed(spark, tables_dir, spec).where(F.col("topic").endswith(getattr(spec, suffix_attr)))
    cols = ["topic", "partition", "offset", "kind", J.is_object("image").alias("_obj")]
    if with_fields:
        cols.append(J.object_keys("image").alias("image_fields"))
    d = p.select(*cols).dropDuplicates(FD.RECORD_ID)
    return d.where(F.col("kind").isin(*kinds) & F.col("_obj")).drop("_obj")


def classify_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _classified(spark, tables_dir, "parent_suffix", (S.PARENT_UPSERT, S.PARENT_DELETE), with_fields=True)


def classify_child(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _classified(spark, tables_dir, "child_suffix", (S.CHILD_UPSERT, S.CHILD_DELETE))


def classify_tx_marker(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    p = _parsed(spark, tables_dir, spec).where(F.col("topic").endswith(spec.marker_suffix))
    return p.select("topic", "partition", "offset", "tx_id", "kind").dropDuplicates(FD.RECORD_ID)


def filter_transactional(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    return events_of(spark, tables_dir, spec).select("topic", "partition", "offset", "timestamp", "tx_id", "kind")


def project_child(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = events_of(spark, tables_dir).where(F.col("kind").isin(S.CHILD_UPSERT, S.CHILD_DELETE))
    return ev.select("topic", "partition", "offset", "kind", "info_id", "parent_key", "info")


def project_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = events_of(spark, tables_dir).where(F.col("kind") == S.PARENT_UPSERT)
    return ev.select("topic", "partition", "offset", "first_name", "last_name")


def classified_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed event table: one row per accepted change event."""
    return events_of(spark, tables_dir).select(
        "topic", "partition", "offset", "timestamp", "tx_id", "kind", "event_key",
        "first_name", "last_name", "info_id", "parent_key", "info",
    )


# ---------------------------------------------------------------- sessions and changes

def tx_sessions(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    return SS.session_counts(sessions_of(spark, tables_dir, spec))


def last_event_per_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SS.last_event_per_kind(sessions_of(spark, tables_dir))


def session_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SS.session_audit(sessions_of(spark, tables_dir))


def resolve_upsert_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SS.resolve_upsert_key(sessions_of(spark, tables_dir))


def resolve_delete_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SS.resolve_delete_key(sessions_of(spark, tables_dir))


def merge_parent_child(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.merge_parent_child(sessions_of(spark, tables_dir))


def child_only_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.child_only_upsert(sessions_of(spark, tables_dir))


def parent_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parent_delete(sessions_of(spark, tables_dir))


def child_delete_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.child_delete_patch(sessions_of(spark, tables_dir))


def route_changes(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    return C.public_changes(changes_of(spark, tables_dir, spec))


# ---------------------------------------------------------------- applying changes

def upsert_keep_existing(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    return A.upsert_keep_existing(T.target_table(spark, tables_dir), changes_of(spark, tables_dir), clock)


def touch_updated_at(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    changes = T.materialize(changes_of(spark, tables_dir))
    return A.touch_updated_at(T.target_table(spark, tables_dir), changes, clock)


def delete_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.delete_by_key(T.target_table(spark, tables_dir), changes_of(spark, tables_dir))


def apply_ordered(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """The target table after applying every change of the feed in order."""
    return applied_of(spark, tables_dir, clock=clock)


def net_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one net change per key that the whole feed amounts to: whether the
    stored row is deleted first, and which values the surviving upserts
    write. This is what a set-based sink stages instead of one statement per
    change, and applying it to the stored table gives the ordered result."""
    from rowtide.sinks.jdbc import net_changes as net

    return net(changes_of(spark, tables_dir))


def key_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = T.materialize(changes_of(spark, tables_dir))
    return A.key_versions(T.target_table(spark, tables_dir), changes)


def target_diff(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """Keys whose row the feed inserted, deleted, updated or only touched."""
    before = T.target_table(spark, tables_dir)
    after = applied_of(spark, tables_dir, clock=clock)
    b = before.select("sample_id", F.struct(*S.VALUE_COLUMNS, "updated_at").alias("b"))
    a = after.select("sample_id", F.struct(*S.VALUE_COLUMNS, "updated_at").alias("a"))
    j = b.join(a, "sample_id", "full_outer")
    same_vals = F.lit(True)
    for c in S.VALUE_COLUMNS:
        same_vals = same_vals & F.col("b")[c].eqNullSafe(F.col("a")[c])
    change = (
        F.when(F.col("b").isNull(), "inserted")
        .when(F.col("a").isNull(), "deleted")
        .when(~same_vals, "updated")
        .when(~F.col("b")["updated_at"].eqNullSafe(F.col("a")["updated_at"]), "touched")
    )
    return j.select("sample_id", change.alias("change")).where(F.col("change").isNotNull())


def orphan_target_rows(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """Rows left without patient names, such as rows created by a note alone."""
    after = applied_of(spark, tables_dir, clock=clock)
    before = T.target_table(spark, tables_dir).select("sample_id", F.lit(True).alias("_had"))
    o = after.where(F.col("first_name").isNull() & F.col("last_name").isNull())
    return o.join(before, "sample_id", "left").select(
        "sample_id", "info_id", "info", F.coalesce(F.col("_had"), F.lit(False)).alias("existed_before")
    )
