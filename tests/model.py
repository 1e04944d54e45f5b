"""A small sequential model of the change-data-capture rules, for tests.

It reads a feed row by row with Python's ``json`` module, keeps events in
lists, sorts them and applies changes one at a time, so it is obviously
correct on small inputs and independent of the Spark plans under test.
Timestamps are integers of microseconds since the epoch.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq

ABSENT = object()
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1
_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_JAVA_WS = " \t\n\x0b\f\r"

PARENT_TOPIC = "labsrc.LabDb.dbo.Samples"
CHILD_TOPIC = "labsrc.LabDb.dbo.SamplesAdditionalInfo"
TOPICS = (PARENT_TOPIC, CHILD_TOPIC)
GAP_US = 5_000_000


# ---------------------------------------------------------------- reading

def read_rows(path: str) -> list[dict]:
    t = pq.read_table(path)
    if "timestamp" in t.column_names:
        i = t.column_names.index("timestamp")
        t = t.set_column(i, "timestamp", pc.cast(pc.cast(t.column("timestamp"), "timestamp[us]"), "int64"))
    if "updated_at" in t.column_names:
        i = t.column_names.index("updated_at")
        t = t.set_column(i, "updated_at", pc.cast(pc.cast(t.column("updated_at"), "timestamp[us]"), "int64"))
    return t.to_pylist()


def dedupe(rows):
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


# ---------------------------------------------------------------- JSON values

def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _bad_constant(_):
    raise ValueError("not JSON")


def parse(text):
    """The first JSON value of ``text`` when it is an object, else None."""
    if text is None:
        return None
    i = 0
    while i < len(text) and text[i] in " \t\n\r":
        i += 1
    if i >= len(text) or text[i] != "{":
        return None
    try:
        obj, _ = json.JSONDecoder(parse_float=Decimal, parse_constant=_bad_constant).raw_decode(text, i)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def get(obj, name):
    return obj.get(name, ABSENT) if isinstance(obj, dict) else ABSENT


def kind(x):
    if x is ABSENT:
        return None
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, (int, Decimal)):
        return "number"
    if isinstance(x, str):
        return "string"
    if isinstance(x, dict):
        return "object"
    return "array"


def _num_text(x):
    if isinstance(x, int):
        return str(x)
    s = str(x)
    if "E" in s or "e" in s:
        s = repr(float(x))
    return s.removesuffix(".0")


def text(x, null_text="null"):
    k = kind(x)
    if k is None:
        return None
    if k == "null":
        return null_text
    if k == "boolean":
        return "true" if x else "false"
    if k == "number":
        return _num_text(x)
    if k == "string":
        return x
    return ""


def text_or_empty(x):
    t = text(x, "")
    return "" if t is None else t


def _in_range(n):
    return n if INT64_MIN <= n <= INT64_MAX else None


def coerce_key(x):
    k = kind(x)
    if k == "number":
        return _in_range(int(x))
    if k == "string" and _INT.fullmatch(x):
        return _in_range(int(x))
    return None


def coerce_lenient(x):
    k = kind(x)
    if k is None:
        return None
    if k == "number":
        return _in_range(int(x))
    if k == "boolean":
        return 1 if x else 0
    if k == "string":
        t = x.strip(_JAVA_WS)
        if _INT.fullmatch(t):
            return _in_range(int(t))
        if _DEC.fullmatch(t):
            return _in_range(int(Decimal(t)))
        return 0
    return 0


def present(x):
    return x is not ABSENT and x is not None


def resolve_key(image, aliases):
    for a in aliases:
        f = get(image, a)
        if present(f):
            k = coerce_key(f)
            return (0 if k is None else k), a
    return None, None


def first_text(image, aliases):
    for a in aliases[:-1]:
        f = get(image, a)
        if present(f):
            return text_or_empty(f)
    return text_or_empty(get(image, aliases[-1]))


# ---------------------------------------------------------------- records

def classify(r, child_ops=("c", "u")):
    """Parsed value, op text, tx id, kind and image of one record."""
    v = parse(decode(r["value"]))
    topic = r["topic"]
    if v is None:
        return None, "", "", None, ABSENT
    op = text_or_empty(get(v, "op"))
    if topic.endswith(".transaction"):
        tx = text_or_empty(get(v, "id"))
    else:
        t = get(v, "transaction")
        tx = text_or_empty(get(t, "id")) if isinstance(t, dict) else ""
    after, before = get(v, "after"), get(v, "before")
    k, img = None, ABSENT
    if topic.endswith(".transaction"):
        status = text_or_empty(get(v, "status"))
        k = "tx_end" if status.lower() == "end" and status.isascii() else "tx_other"
    elif topic.endswith(".Samples"):
        if present(after):
            k, img = "parent_upsert", after
        elif op == "d" and present(before):
            k, img = "parent_delete", before
    elif topic.endswith(".SamplesAdditionalInfo"):
        if op in child_ops and present(after):
            k, img = "child_upsert", after
        elif op == "d" and present(before):
            k, img = "child_delete", before
    return v, op, tx, k, img


def records(rows, topics=TOPICS, child_ops=("c", "u")):
    """Classified, projected records of the topics (repeats once)."""
    out = []
    for r in dedupe([r for r in rows if r["topic"] in topics]):
        v, op, tx, k, img = classify(r, child_ops)
        if v is None:
            reason = "invalid"
        elif k is None:
            reason = "unclassified"
        elif k in ("parent_upsert", "child_upsert", "parent_delete", "child_delete") and not isinstance(img, dict):
            reason = "invalid"
        elif tx == "":
            reason = "no_tx_id"
        else:
            reason = None
        e = dict(topic=r["topic"], partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"],
                 tx_id=tx, op=op, kind=k, reason=reason, event_key=None, key_source=None,
                 first_name=None, last_name=None, info_id=None, parent_key=None, info=None, value=v, image=img, key=r["key"])
        if reason in (None, "no_tx_id"):
            if k == "parent_upsert":
                e["event_key"], e["key_source"] = resolve_key(img, ("id", "Id", "SampleId"))
                e["first_name"] = first_text(img, ("PatientFirstName", "patientFirstName"))
                e["last_name"] = first_text(img, ("PatientLastName", "patientLastName"))
            elif k == "parent_delete":
                e["event_key"], _ = resolve_key(img, ("id", "Id"))
            elif k in ("child_upsert", "child_delete"):
                e["info_id"] = coerce_lenient(get(img, "Id"))
                e["parent_key"] = coerce_key(get(img, "SampleId"))
                if k == "child_upsert":
                    e["info"] = text(get(img, "AdditionalInformation"), "null")
        out.append(e)
    return out


def accepted(rows, topics=TOPICS):
    return [e for e in records(rows, topics) if e["reason"] is None]


def ord_of(e):
    return (e["timestamp"], e["topic"], e["partition"], e["offset"])


# ---------------------------------------------------------------- sessions and changes

def sessions(events, gap_us=GAP_US):
    by_tx = defaultdict(list)
    for e in events:
        by_tx[e["tx_id"]].append(e)
    out = []
    for tx, evs in by_tx.items():
        evs.sort(key=ord_of)
        cur = []
        for e in evs:
            if cur and e["timestamp"] - cur[-1]["timestamp"] > gap_us:
                out.append(_session(tx, cur))
                cur = []
            cur.append(e)
        out.append(_session(tx, cur))
    return out


def _session(tx, evs):
    s = dict(tx_id=tx, session_start=evs[0]["timestamp"], session_end=max(e["timestamp"] for e in evs),
             events=len(evs), last_ord=max(ord_of(e) for e in evs), members=evs)
    for kind, name in (("parent_upsert", "parent_upserts"), ("child_upsert", "child_upserts"),
                       ("parent_delete", "parent_deletes"), ("child_delete", "child_deletes")):
        s[name] = sum(1 for e in evs if e["kind"] == kind)
        s[kind] = max((e for e in evs if e["kind"] == kind), key=ord_of, default=None)
    s["markers"] = sum(1 for e in evs if e["kind"] in ("tx_end", "tx_other"))
    return s


def changes(sess_list):
    out = []
    for s in sess_list:
        pu, cu, pd, cd = s["parent_upsert"], s["child_upsert"], s["parent_delete"], s["child_delete"]
        base = dict(tx_id=s["tx_id"], session_start=s["session_start"], session_end=s["session_end"],
                    order=s["last_ord"])
        if pu is not None:
            key = pu["event_key"]
            if key is None:
                key = cu["parent_key"] if cu is not None and cu["parent_key"] is not None else 0
            out.append(dict(base, emit_idx=0, action="upsert", sample_id=key, first_name=pu["first_name"],
                            last_name=pu["last_name"], info_id=cu["info_id"] if cu else None,
                            info=cu["info"] if cu else None))
        elif cu is not None and cu["parent_key"] is not None:
            out.append(dict(base, emit_idx=0, action="upsert", sample_id=cu["parent_key"], first_name=None,
                            last_name=None, info_id=cu["info_id"], info=cu["info"]))
        if pd is not None:
            key = pd["event_key"] if pd["event_key"] is not None else 0
            if key > 0:
                out.append(dict(base, emit_idx=1, action="delete", sample_id=key, first_name=None,
                                last_name=None, info_id=None, info=None))
        elif cd is not None and cd["parent_key"] is not None:
            out.append(dict(base, emit_idx=1, action="upsert", sample_id=cd["parent_key"], first_name=None,
                            last_name=None, info_id=None, info=None))
    out.sort(key=lambda c: (c["order"], c["emit_idx"]))
    return out


VALUES = ("first_name", "last_name", "info_id", "info")


def apply(target_rows, change_list, clock, versions=None):
    """Apply changes one at a time; optionally record the row after each."""
    table = {r["sample_id"]: dict(r) for r in target_rows}
    for c in change_list:
        k = c["sample_id"]
        if c["action"] == "delete":
            table.pop(k, None)
        else:
            row = table.get(k)
            if row is None:
                row = dict(sample_id=k, **{v: c[v] for v in VALUES})
            else:
                for v in VALUES:
                    if c[v] is not None:
                        row[v] = c[v]
            row["updated_at"] = clock
            table[k] = row
        if versions is not None:
            versions.append((c, dict(table[k]) if k in table else None))
    return table


# ---------------------------------------------------------------- source tables

def row_id(e):
    """The key of the source row that a record is about."""
    key = parse(decode(e["key"]))
    found = coerce_key(get(key, "Id")) if key is not None else None
    if found is None:
        found = e["event_key"] if (e["kind"] or "").startswith("parent") else e["info_id"]
    return found


def source_events(rows):
    """The state that each event gives its source row, in order."""
    out = []
    for e in sorted(records(rows, child_ops=("c", "u", "r")), key=ord_of):
        if e["kind"] is None or e["reason"] == "invalid":
            continue
        parent, gone, key = e["kind"].startswith("parent"), e["kind"].endswith("delete"), row_id(e)
        if key is not None and key > 0:
            out.append(dict(
                table="Samples" if parent else "SamplesAdditionalInfo", row_id=key,
                deleted=gone, sample_id=None if gone else key if parent else e["parent_key"],
                first_name=e["first_name"], last_name=e["last_name"], info=e["info"], order=ord_of(e)))
    return out


def mirror(rows):
    """The last event of each source row, by table and row id."""
    return {(e["table"], e["row_id"]): e for e in source_events(rows)}


def problems(table, source):
    """``(sample_id, problem)`` where the target, by sample id, disagrees with the source."""
    found = set()
    for (name, key), s in source.items():
        if name == "Samples":
            t = table.get(key)
            if t is None and not s["deleted"]:
                found.add((key, "missing"))
            elif t is not None and s["deleted"]:
                found.add((key, "undeleted"))
            elif t is not None and (t["first_name"], t["last_name"]) != (s["first_name"], s["last_name"]):
                found.add((key, "names"))
    for key, t in table.items():
        n = source.get(("SamplesAdditionalInfo", t["info_id"]))
        if n is not None and (n["deleted"] or n["sample_id"] != key or n["info"] != t["info"]):
            found.add((key, "note"))
    return found
