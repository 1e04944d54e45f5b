"""From sessions to target-table changes.

Each session folds into at most two changes: an upsert (emit index 0) and a
delete or an all-NULL upsert (emit index 1). The upsert always comes first,
whatever the order of the events. Changes apply in ascending
``change_ord = (greatest arrival order of the session, emit_idx)``.

Upserts are partial: a NULL value leaves the stored column as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.sessions import delete_key, upsert_key

UPSERT = "upsert"
DELETE = "delete"
CHANGE_COLUMNS = [
    "tx_id", "session_start", "session_end", "emit_idx", "action",
    "sample_id", "first_name", "last_name", "info_id", "info",
]


def _null_s():
    return F.lit(None).cast("string")


def _null_l():
    return F.lit(None).cast("bigint")


def merge_parent_child(sessions: DataFrame) -> DataFrame:
    """Upsert of sessions with a parent upsert: the kept parent paired with the
    kept child, without comparing keys."""
    key, _ = upsert_key(sessions)
    pu, cu = F.col("pu"), F.col("cu")
    return sessions.where(pu.isNotNull()).select(
        "tx_id", "session_start", key.alias("sample_id"),
        pu["first_name"].alias("first_name"), pu["last_name"].alias("last_name"),
        cu["info_id"].alias("info_id"), cu["info"].alias("info"),
    )


def child_only_upsert(sessions: DataFrame) -> DataFrame:
    """Upsert of sessions that change a child but no parent, keyed by the kept
    child's parent reference; names stay NULL so stored names are kept."""
    pu, cu = F.col("pu"), F.col("cu")
    return sessions.where(pu.isNull() & cu["parent_key"].isNotNull()).select(
        "tx_id", "session_start", cu["parent_key"].alias("sample_id"),
        cu["info_id"].alias("info_id"), cu["info"].alias("info"),
    )


def parent_delete(sessions: DataFrame) -> DataFrame:
    """Delete of sessions whose kept parent delete has a key above zero."""
    key = delete_key(sessions)
    return sessions.where(F.col("pd").isNotNull() & (key > 0)).select(
        "tx_id", "session_start", key.alias("sample_id")
    )


def child_delete_patch(sessions: DataFrame) -> DataFrame:
    """All-NULL upsert for the parent of a deleted child, when the session
    deletes no parent at all (even an unusable parent delete suppresses it)."""
    pd, cd = F.col("pd"), F.col("cd")
    return sessions.where(pd.isNull() & cd["parent_key"].isNotNull()).select(
        "tx_id", "session_start", cd["parent_key"].alias("sample_id")
    )


_VALUES = "'first_name', {f}, 'last_name', {l}, 'info_id', {i}, 'info', {t}"
_NO_VALUES = _VALUES.format(f="CAST(NULL AS STRING)", l="CAST(NULL AS STRING)", i="CAST(NULL AS BIGINT)",
                            t="CAST(NULL AS STRING)")
_UPSERT_KEY = "coalesce(pu.event_key, cu.parent_key, CAST(0 AS BIGINT))"
_DELETE_KEY = "coalesce(pd.event_key, CAST(0 AS BIGINT))"


def _first_change_sql() -> str:
    both = (f"named_struct('action', '{UPSERT}', 'sample_id', {_UPSERT_KEY}, "
            + _VALUES.format(f="pu.first_name", l="pu.last_name", i="cu.info_id", t="cu.info") + ")")
    child_only = (f"named_struct('action', '{UPSERT}', 'sample_id', cu.parent_key, "
                  + _VALUES.format(f="CAST(NULL AS STRING)", l="CAST(NULL AS STRING)", i="cu.info_id", t="cu.info")
                  + ")")
    return f"CASE WHEN pu IS NOT NULL THEN {both} WHEN cu.parent_key IS NOT NULL THEN {child_only} END"


def _second_change_sql() -> str:
    delete = f"named_struct('action', '{DELETE}', 'sample_id', {_DELETE_KEY}, {_NO_VALUES})"
    patch = f"named_struct('action', '{UPSERT}', 'sample_id', cd.parent_key, {_NO_VALUES})"
    return (f"CASE WHEN pd IS NOT NULL THEN CASE WHEN {_DELETE_KEY} > 0 THEN {delete} END "
            f"WHEN cd.parent_key IS NOT NULL THEN {patch} END")


def route_changes(sessions: DataFrame, keep_order: bool = True) -> DataFrame:
    """Flatten each session into 0, 1 or 2 changes.

    A narrow transformation: ``inline`` over a two-element array, no shuffle.
    ``change_ord`` is kept for ordered application unless ``keep_order`` is
    false.
    """
    arr = (f"filter(array(named_struct('emit_idx', 0, 'c', {_first_change_sql()}), "
           f"named_struct('emit_idx', 1, 'c', {_second_change_sql()})), x -> x.c IS NOT NULL)")
    out = sessions.selectExpr("tx_id", "session_start", "session_end", "last_ord", f"inline({arr})")
    cols = [
        "tx_id", "session_start", "session_end", "emit_idx", "c.action AS action", "c.sample_id AS sample_id",
        "c.first_name AS first_name", "c.last_name AS last_name", "c.info_id AS info_id", "c.info AS info",
    ]
    if keep_order:
        cols.append("named_struct('o', last_ord, 'i', emit_idx) AS change_ord")
    return out.selectExpr(*cols)


def public_changes(changes: DataFrame) -> DataFrame:
    return changes.select(*CHANGE_COLUMNS)
