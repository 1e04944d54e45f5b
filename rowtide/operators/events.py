"""From broker records to typed change events.

Each record is decoded, parsed into VARIANT, classified by its topic suffix
and ``op``, and projected to a few typed columns right away, so that only
small rows travel through the shuffles that follow. Records that cannot be
used are not errors: they get a ``reason`` and are reported separately.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide import spec as S
from rowtide.functions import json as J
from rowtide.sources.feed import RECORD_ID, spread_records

# JSON insignificant white space before the first value.
_WHITE = " \t\n\r"
# END in any ASCII case.
_END_RE = r"^(?i:end)\z"


def ensure_json_conf(df: DataFrame) -> None:
    """Duplicate field names keep their last occurrence, as JSON readers do."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_value_sql(value: str) -> str:
    return f"make_valid_utf8(CAST({value} AS STRING))"


def decode_value(value: Column) -> Column:
    """UTF-8 text of the value bytes; each ill-formed byte run becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_envelope(feed: DataFrame) -> DataFrame:
    """Topic, position and decoded value text of every record (repeats kept)."""
    return feed.select("topic", "partition", "offset", "timestamp", decode_value(F.col("value")).alias("value_text"))


def parse_value_sql(value: str = "value") -> str:
    """SQL of :func:`parse_value`."""
    is_object = f"startswith(trim(LEADING {J.lit(_WHITE)} FROM CAST({value} AS STRING)), '{{')"
    return f"CASE WHEN {is_object} THEN try_parse_json({decode_value_sql(value)}) END"


def parse_value(value: str = "value") -> Column:
    """The value as a VARIANT object, or NULL when it is not one JSON object.

    Text after the first complete value is ignored; NULL, empty text, single
    quotes, arrays and scalars give NULL.
    """
    return F.expr(parse_value_sql(value))


def ord_struct() -> Column:
    """Arrival order of an event: timestamp, then topic, partition, offset."""
    return F.expr("named_struct('ts', timestamp, 'topic', topic, 'partition', partition, 'offset', offset)")


def table_name(topic: Column) -> Column:
    """Last dotted segment of a topic, ignoring trailing dots."""
    return F.substring_index(F.regexp_replace(topic, r"\.+$", ""), ".", -1)


def _classify(df: DataFrame, spec: S.FeedSpec) -> DataFrame:
    """Add ``op``, ``tx_id``, ``_kind`` and the chosen ``_img`` to parsed rows.

    Expects ``topic`` and the VARIANT ``_v``. Fields are materialised once
    (see :func:`rowtide.functions.json.with_fields`) to keep the generated
    code small.
    """
    df = J.with_fields(df, "_v", ["op", "after", "before", "status", "id"], "_r_")
    df = df.selectExpr("*", f"{J.field_sql('_v', 'transaction', 'id')} AS _tx_txid")
    df = df.selectExpr("*", f"{J.kind_sql('_tx_txid')} AS _tx_txid__k")

    def r(n):
        if n == "txid":
            return "_tx_txid", "_tx_txid__k"
        return J.staged_names("_r_", n)

    op = J.text_or_empty_sql(*r("op"))
    status = J.text_or_empty_sql(*r("status"))
    is_marker = f"endswith(topic, {J.lit(spec.marker_suffix)})"
    is_parent = f"endswith(topic, {J.lit(spec.parent_suffix)})"
    is_child = f"endswith(topic, {J.lit(spec.child_suffix)})"
    child_ops = ", ".join(map(J.lit, spec.child_upsert_ops))
    # Without the kind: working it out lists every field of an image.
    after_p = J.present_sql(r("after")[0])
    before_p = J.present_sql(r("before")[0])
    df = df.selectExpr(
        "*",
        f"{op} AS op",
        f"CASE WHEN {is_marker} THEN {J.text_or_empty_sql(*r('id'))} ELSE {J.text_or_empty_sql(*r('txid'))} END"
        " AS tx_id",
    )
    kind = (
        f"CASE WHEN _v IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN {is_marker} THEN CASE WHEN {status} RLIKE {J.lit(_END_RE)} THEN '{S.TX_END}' ELSE '{S.TX_OTHER}' END "
        f"WHEN {is_parent} AND {after_p} THEN '{S.PARENT_UPSERT}' "
        f"WHEN {is_parent} AND op = 'd' AND {before_p} THEN '{S.PARENT_DELETE}' "
        f"WHEN {is_child} AND op IN ({child_ops}) AND {after_p} THEN '{S.CHILD_UPSERT}' "
        f"WHEN {is_child} AND op = 'd' AND {before_p} THEN '{S.CHILD_DELETE}' END"
    )
    df = df.selectExpr("*", f"{kind} AS _kind")
    after, before = r("after")[0], r("before")[0]
    return df.selectExpr(
        "*",
        f"CASE WHEN _kind IN ('{S.PARENT_UPSERT}', '{S.CHILD_UPSERT}') THEN {after} "
        f"WHEN _kind IN ('{S.PARENT_DELETE}', '{S.CHILD_DELETE}') THEN {before} END AS _img",
    )


ExtraFn = Callable[[str, str], dict]


def records(feed: DataFrame, spec: S.FeedSpec = S.LAB_FEED, topics=None, extra: ExtraFn | None = None,
            dedupe: bool = True, record_key: bool = False) -> DataFrame:
    """Every record of the subscribed topics, classified and projected.

    One row per distinct ``(topic, partition, offset)``. ``reason`` is NULL for
    accepted events, else ``invalid``, ``unclassified`` or ``no_tx_id`` (the
    first that applies). Projected columns are typed and small, and the
    VARIANT is dropped before the de-duplicating shuffle. ``extra`` may add
    columns: it gets the SQL names of the value and of the chosen image and
    returns ``{name: Column}``. With ``record_key`` the row's own key in the
    message key is added, NULL where it is missing or no integer.
    """
    ensure_json_conf(feed)
    topics = list(topics) if topics is not None else list(spec.topics)
    src = feed.where(F.col("topic").isin(topics)) if topics else feed
    src = spread_records(src)
    keys = [f"{J.field_sql(parse_value_sql('key'), spec.record_key_field)} AS _key"] if record_key else []
    base = src.selectExpr("topic", "partition", "offset", "timestamp", f"{parse_value_sql('value')} AS _v", *keys)
    base = _classify(base, spec)
    fields = [
        *spec.upsert_key_fields, *spec.delete_key_fields, *spec.first_name_fields, *spec.last_name_fields,
        spec.child_id_field, spec.child_parent_field, spec.child_text_field,
    ]
    base = J.with_fields(base, "_img", fields, "_i_")
    reason = (
        f"CASE WHEN _v IS NULL THEN '{S.INVALID}' WHEN _kind IS NULL THEN '{S.UNCLASSIFIED}' "
        f"WHEN _kind IN {tuple(S.DATA_KINDS)} AND _i_fields IS NULL THEN '{S.INVALID}' "
        f"WHEN tx_id = '' THEN '{S.NO_TX_ID}' END"
    )
    base = base.selectExpr("*", f"{reason} AS reason")
    up_key, up_src = J.resolve_key_sql("_i_", spec.upsert_key_fields)
    del_key, _ = J.resolve_key_sql("_i_", spec.delete_key_fields)
    cid = J.staged_names("_i_", spec.child_id_field)
    cpk = J.staged_names("_i_", spec.child_parent_field)
    ctx = J.staged_names("_i_", spec.child_text_field)
    is_child = f"_kind IN ('{S.CHILD_UPSERT}', '{S.CHILD_DELETE}')"
    pu, pd, cu = f"_kind = '{S.PARENT_UPSERT}'", f"_kind = '{S.PARENT_DELETE}'", f"_kind = '{S.CHILD_UPSERT}'"
    cols = [
        "topic", "partition", "offset", "timestamp", "tx_id", "op",
        f"CASE WHEN reason IS NULL OR reason = '{S.NO_TX_ID}' THEN _kind END AS kind",
        "reason",
        f"CASE WHEN {pu} THEN {up_key} WHEN {pd} THEN {del_key} END AS event_key",
        f"CASE WHEN {pu} THEN {up_src} END AS key_source",
        f"CASE WHEN {pu} THEN {J.first_text_sql('_i_', spec.first_name_fields)} END AS first_name",
        f"CASE WHEN {pu} THEN {J.first_text_sql('_i_', spec.last_name_fields)} END AS last_name",
        f"CASE WHEN {is_child} THEN {J.coerce_lenient_sql(*cid)} END AS info_id",
        f"CASE WHEN {is_child} THEN {J.coerce_key_sql(*cpk)} END AS parent_key",
        f"CASE WHEN {cu} THEN {J.text_sql(ctx[0], 'null', ctx[1])} END AS info",
        *([f"{J.coerce_key_sql('_key')} AS record_key"] if record_key else []),
    ]
    if extra is None:
        out = base.selectExpr(*cols)
    else:
        out = base.selectExpr(*cols, "_v", "_img")
        out = out.select("*", *[c.alias(name) for name, c in extra("_v", "_img").items()]).drop("_v", "_img")
    return out.dropDuplicates(RECORD_ID) if dedupe else out


def accepted(recs: DataFrame) -> DataFrame:
    """Accepted events: classified, with a non-empty transaction id."""
    return recs.where(F.col("reason").isNull())


def rejected(recs: DataFrame) -> DataFrame:
    """Skipped records with the first reason that applies."""
    return recs.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "timestamp", "reason")


def accepted_events(feed: DataFrame, spec: S.FeedSpec = S.LAB_FEED, topics=None, extra: ExtraFn | None = None) -> DataFrame:
    """Typed, de-duplicated accepted events of the subscribed topics."""
    return accepted(records(feed, spec, topics, extra))


def parsed_records(feed: DataFrame, spec: S.FeedSpec = S.LAB_FEED, classify: bool = True) -> DataFrame:
    """Every record (all topics, repeats kept) whose value is one JSON object.

    Carries ``op`` (NULL unless a JSON string), the op text and the
    transaction id; with ``classify`` also the kind and the chosen image.
    """
    ensure_json_conf(feed)
    base = spread_records(feed).selectExpr(
        "topic", "partition", "offset", "timestamp", f"{parse_value_sql('value')} AS _v")
    base = base.where(F.col("_v").isNotNull())
    if classify:
        base = _classify(base, spec)
        op, op_k = J.staged_names("_r_", "op")
        extra = ["_kind AS kind", "_img AS image"]
    else:
        base = base.selectExpr("*", f"{J.field_sql('_v', 'op')} AS _op")
        base = base.selectExpr("*", f"{J.kind_sql('_op')} AS _op__k")
        op, op_k = "_op", "_op__k"
        is_marker = f"endswith(topic, {J.lit(spec.marker_suffix)})"
        tx = (f"CASE WHEN {is_marker} THEN {J.text_or_empty_sql(J.field_sql('_v', 'id'))} "
              f"ELSE {J.text_or_empty_sql(J.field_sql('_v', 'transaction', 'id'))} END")
        base = base.selectExpr("*", f"{J.text_or_empty_sql(op, op_k)} AS op", f"{tx} AS tx_id")
        extra = []
    return base.selectExpr(
        "topic", "partition", "offset", "timestamp",
        f"CASE WHEN {op_k} = 'string' THEN try_variant_get({op}, '$', 'string') END AS op",
        "op AS op_text", "tx_id", *extra, "_v",
    )
