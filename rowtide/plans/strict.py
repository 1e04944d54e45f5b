"""Opt-in strict sync.

The compatible fold keeps one event per kind and session, attaches a note
to whatever parent the session kept, writes unusable keys under 0 and never
really clears a column. Strict mode changes only that:

* every accepted event of a transaction becomes its own change, so a
  transaction touching several samples updates all of them;
* parent and note changes pair by key, because each change names its own
  sample (a parent by its key, a note by the sample it points to);
* changes apply in event order within a transaction, and transactions in
  the order they close;
* a note delete really clears the note columns of its sample if they hold that
  note, and a note moved to another sample is cleared from the old one;
* a parent name or note given as JSON null clears the column instead of
  writing an empty text, the text ``null`` or 0;
* events without a usable key (absent, not an integer, or not above 0) are
  rejected instead of written under key 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import spec as S
from rowtide.functions import json as J
from rowtide.operators import apply as A
from rowtide.operators import changes as C
from rowtide.operators import events as E
from rowtide.operators import sessions as SS
from rowtide.operators.events import ord_struct
from rowtide.sources import tables as T

UNUSABLE_KEY = "unusable_key"


def _null_s():
    return F.lit(None).cast("string")


def _null_l():
    return F.lit(None).cast("bigint")


def _extra(spec: S.FeedSpec):
    def extra(v, img):
        first = [J.field_sql(img, n) for n in spec.first_name_fields]
        last = [J.field_sql(img, n) for n in spec.last_name_fields]

        def none_present(fs):
            return F.expr(" AND ".join(f"NOT {J.present_sql(f)}" for f in fs))

        def any_given(fs):
            return F.expr(" OR ".join(f"{f} IS NOT NULL" for f in fs))

        # A name is written when some spelling is in the image, and cleared
        # when every spelling in the image is JSON null.
        return {
            "_old_key": J.coerce_key(J.field_sql(v, "before", spec.child_parent_field)),
            "_first_null": none_present(first),
            "_last_null": none_present(last),
            "_first_set": any_given(first),
            "_last_set": any_given(last),
            "_info_null": F.coalesce(J.kind(J.field_sql(img, spec.child_text_field)) == "null", F.lit(False)),
            "_id_null": F.coalesce(J.kind(J.field_sql(img, spec.child_id_field)) == "null", F.lit(False)),
        }

    return extra


def _change(action, key, first=None, last=None, info_id=None, info=None, sets=(False, False, False, False), clears=False):
    return F.struct(
        F.lit(action).alias("action"), key.alias("sample_id"),
        (first if first is not None else _null_s()).alias("first_name"),
        (last if last is not None else _null_s()).alias("last_name"),
        (info_id if info_id is not None else _null_l()).alias("info_id"),
        (info if info is not None else _null_s()).alias("info"),
        *[(s if isinstance(s, F.Column) else F.lit(s)).alias("set_" + c) for s, c in zip(sets, S.VALUE_COLUMNS)],
        # The note in ``info_id`` has left the sample.
        F.lit(clears).alias("clears"),
    )


def strict_changes(events: DataFrame, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """One or two changes per accepted event, ordered by (session close, event).

    A narrow transformation after the join that labels events with their
    session and its closing order; no event list is ever collected.
    """
    ev = SS.label_sessions(events, spec).withColumnRenamed("session_last_ord", "last_ord")
    k = F.col("kind")
    key = F.col("event_key")
    pk = F.col("parent_key")
    usable_parent = key.isNotNull() & (key > 0)
    usable_child = pk.isNotNull() & (pk > 0)
    first = F.when(~F.col("_first_null"), F.col("first_name"))
    last = F.when(~F.col("_last_null"), F.col("last_name"))
    info = F.when(~F.col("_info_null"), F.col("info"))
    info_id = F.when(~F.col("_id_null"), F.col("info_id"))
    moved = F.col("_old_key").isNotNull() & (F.col("_old_key") > 0) & (F.col("_old_key") != pk)
    first_change = (
        F.when((k == S.PARENT_UPSERT) & usable_parent,
               _change(C.UPSERT, key, first, last, sets=(F.col("_first_set"), F.col("_last_set"), False, False)))
        .when((k == S.PARENT_DELETE) & usable_parent, _change(C.DELETE, key))
        .when((k == S.CHILD_UPSERT) & usable_child,
              _change(C.UPSERT, pk, info_id=info_id, info=info, sets=(False, False, True, True)))
        .when((k == S.CHILD_DELETE) & usable_child, _change(C.UPSERT, pk, info_id=F.col("info_id"), clears=True))
    )
    # A note moved away leaves its old sample without that note.
    second_change = F.when(
        (k == S.CHILD_UPSERT) & (F.col("op") == "u") & usable_child & moved,
        _change(C.UPSERT, F.col("_old_key"), info_id=F.col("info_id"), clears=True),
    )
    arr = F.filter(
        F.array(
            F.struct(F.lit(0).alias("i"), second_change.alias("c")),
            F.struct(F.lit(1).alias("i"), first_change.alias("c")),
        ),
        lambda x: x["c"].isNotNull(),
    )
    out = ev.select("tx_id", "session_start", "last_ord", ord_struct().alias("_eo"), F.inline(arr))
    return out.select(
        "tx_id", "session_start", "c.*",
        F.struct(F.col("last_ord").alias("o"), F.col("_eo").alias("e"), F.col("i").alias("i")).alias("change_ord"),
    )


def _clear_lost_notes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """``changes`` with the note columns cleared of those samples that lost the note they hold.

    A sample holds the note written last, at first the stored one. It ends without
    a note if that very note left it later. Both orders come from aggregates
    per note and then per sample, which combine before the shuffle.
    """
    order = changes.schema["change_ord"].dataType
    written = changes.where("clears OR set_info").select("sample_id", "info_id", "clears", "change_ord").unionByName(
        target.select("sample_id", "info_id", F.lit(False).alias("clears"), F.lit(None).cast(order).alias("change_ord")))
    last = lambda which: F.max(F.when(which, F.struct("change_ord")))  # a stored note's order is null, the least
    notes = written.groupBy("sample_id", "info_id").agg(
        last(~F.col("clears")).alias("written"), last(F.col("clears")).alias("left"))
    held = notes.where("written IS NOT NULL").groupBy("sample_id").agg(F.max(F.struct("written", "left")).alias("note"))
    lost = held.where("note.left > note.written").select(
        "sample_id", F.lit(C.UPSERT).alias("action"), F.col("note.left.change_ord").alias("change_ord"),
        *[F.lit(c in ("info_id", "info")).alias("set_" + c) for c in S.VALUE_COLUMNS])
    return changes.drop("clears").unionByName(lost, allowMissingColumns=True)


def apply_strict(target: DataFrame, events: DataFrame, spec: S.FeedSpec = S.LAB_FEED, clock=None) -> DataFrame:
    """The table that the accepted ``events`` leave in strict mode."""
    changes = T.materialize(strict_changes(events, spec))
    return A.apply_changes(target, _clear_lost_notes(target, changes), clock)


def strict_rejected(events: DataFrame) -> DataFrame:
    """Accepted events that strict mode rejects for lacking a usable key."""
    k = F.col("kind")
    key = F.when(k.isin(S.PARENT_UPSERT, S.PARENT_DELETE), F.col("event_key")).when(
        k.isin(S.CHILD_UPSERT, S.CHILD_DELETE), F.col("parent_key"))
    return events.where(k.isin(*S.DATA_KINDS) & (key.isNull() | (key <= 0))).select(
        "topic", "partition", "offset", "timestamp", F.lit(UNUSABLE_KEY).alias("reason")
    )


def strict_rejected_keys(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """Accepted change events that strict mode refuses for lacking a usable
    key, which the compatible mode would write under key 0 or drop silently."""
    return strict_rejected(E.accepted_events(T.feed_table(spark, tables_dir), spec))


def sync_strict(spark: SparkSession, tables_dir: str, spec: S.FeedSpec = S.LAB_FEED, clock=None) -> DataFrame:
    """The target table after the feed, in strict mode."""
    events = T.materialize(E.accepted_events(T.feed_table(spark, tables_dir), spec, extra=_extra(spec)))
    return apply_strict(T.target_table(spark, tables_dir), events, spec, clock)
