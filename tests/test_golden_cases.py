"""Hand-traced cases of the fold and apply rules.

Every case starts from the single stored row (1, Ann, Lee, 10, x). Events
share a transaction and arrive one second apart unless stated. All names,
notes and ids here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import CLOCK
from rowtide import FeedSpec
from rowtide.operators import apply as A
from rowtide.operators import changes as C
from rowtide.operators import events as E
from rowtide.operators import sessions as SS
from rowtide.sources.feed import FEED_SCHEMA

P_TOPIC = "src.db.dbo.Samples"
C_TOPIC = "src.db.dbo.SamplesAdditionalInfo"
M_TOPIC = "src.transaction"
SPEC = FeedSpec(parent_topic=P_TOPIC, child_topic=C_TOPIC, marker_topic=M_TOPIC)
BASE_TS = 1_767_225_600  # 2026-01-01 00:00:00 UTC, in seconds
STORED = (1, "Ann", "Lee", 10, "x")
OLD = "2025-12-31 00:00:00"


def ev(topic, op, image, tx="tx-1", before=None):
    body = {"op": op, "before": None, "after": None, "transaction": {"id": tx} if tx is not None else None}
    if op == "d":
        body["before"] = image
    else:
        body["after"] = image
        if before is not None:
            body["before"] = before
    return topic, json.dumps(body)


def P(op, image, **kw):
    return ev(P_TOPIC, op, image, **kw)


def Ch(op, image, **kw):
    return ev(C_TOPIC, op, image, **kw)


def run(spark, events, gaps=None, topics=None):
    """Apply ``events`` (topic, value text or bytes) to the stored row."""
    rows = []
    t = BASE_TS
    for i, (topic, value) in enumerate(events):
        t += (gaps[i] if gaps else 1) if i else 0
        raw = value.encode() if isinstance(value, str) else value
        rows.append((None, raw, topic, 0, i, dt.datetime.fromtimestamp(t, dt.timezone.utc), 0))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    spec = SPEC.with_topics(topics) if topics else SPEC
    target = spark.createDataFrame([(*STORED, None)], A.TARGET_SCHEMA).withColumn(
        "updated_at", F.lit(OLD).cast("timestamp"))
    sess = SS.tx_sessions(E.accepted_events(feed, spec), spec)
    changes = C.route_changes(sess)
    table = A.apply_changes(target, changes, CLOCK)
    ch = [tuple(r) for r in C.public_changes(changes).orderBy("change_ord").select(
        "action", "sample_id", "first_name", "last_name", "info_id", "info").collect()]
    tab = sorted(tuple(r) for r in table.select(
        "sample_id", "first_name", "last_name", "info_id", "info",
        (F.col("updated_at") == F.lit(CLOCK).cast("timestamp")).alias("touched")).collect())
    return ch, tab, sess


U, D = "upsert", "delete"
ANN = (*STORED, False)


CASES = {
    "G01": ([P("c", {"id": 2, "PatientFirstName": "Bo", "PatientLastName": "Ng"}),
             Ch("c", {"Id": 20, "SampleId": 2, "AdditionalInformation": "y"})],
            [(U, 2, "Bo", "Ng", 20, "y")], [ANN, (2, "Bo", "Ng", 20, "y", True)]),
    "G02": ([P("u", {"id": 1, "PatientFirstName": "Anna", "PatientLastName": "Lee"})],
            [(U, 1, "Anna", "Lee", None, None)], [(1, "Anna", "Lee", 10, "x", True)]),
    "G03": ([Ch("u", {"Id": 11, "SampleId": 1, "AdditionalInformation": "z"})],
            [(U, 1, None, None, 11, "z")], [(1, "Ann", "Lee", 11, "z", True)]),
    "G04": ([Ch("c", {"Id": 30, "SampleId": 3, "AdditionalInformation": "w"})],
            [(U, 3, None, None, 30, "w")], [ANN, (3, None, None, 30, "w", True)]),
    "G05": ([P("d", {"id": 1})], [(D, 1, None, None, None, None)], []),
    "G06": ([Ch("d", {"Id": 10, "SampleId": 1})], [(U, 1, None, None, None, None)],
            [(1, "Ann", "Lee", 10, "x", True)]),
    "G07": ([Ch("d", {"Id": 90, "SampleId": 9})], [(U, 9, None, None, None, None)],
            [ANN, (9, None, None, None, None, True)]),
    "G08": ([P("c", {"id": 2, "PatientFirstName": "Bo", "PatientLastName": "Ng"}),
             P("c", {"id": 3, "PatientFirstName": "Cy", "PatientLastName": "Oz"})],
            [(U, 3, "Cy", "Oz", None, None)], [ANN, (3, "Cy", "Oz", None, None, True)]),
    "G09": ([P("c", {"id": 2, "PatientFirstName": "Bo", "PatientLastName": "Ng"}),
             Ch("u", {"Id": 11, "SampleId": 1, "AdditionalInformation": "z"})],
            [(U, 2, "Bo", "Ng", 11, "z")], [ANN, (2, "Bo", "Ng", 11, "z", True)]),
    "G10": ([P("u", {"id": 1, "PatientFirstName": None, "PatientLastName": "Lee"})],
            [(U, 1, "", "Lee", None, None)], [(1, "", "Lee", 10, "x", True)]),
    "G11": ([Ch("u", {"Id": None, "SampleId": 1, "AdditionalInformation": None})],
            [(U, 1, None, None, 0, "null")], [(1, "Ann", "Lee", 0, "null", True)]),
    "G12": ([P("c", {"id": "abc", "Id": 5, "PatientFirstName": "Bo", "PatientLastName": "Ng"})],
            [(U, 0, "Bo", "Ng", None, None)], [(0, "Bo", "Ng", None, None, True), ANN]),
    "G13": ([P("c", {"PatientFirstName": "Bo", "PatientLastName": "Ng"}),
             Ch("c", {"Id": 70, "SampleId": "7", "AdditionalInformation": "y"})],
            [(U, 7, "Bo", "Ng", 70, "y")], [ANN, (7, "Bo", "Ng", 70, "y", True)]),
    "G14": ([P("d", {"SampleId": 1}), Ch("d", {"Id": 10, "SampleId": 1})], [], [ANN]),
    "G15": ([P("d", {"id": 1}), P("c", {"id": 1, "PatientFirstName": "Bo", "PatientLastName": "Ng"})],
            [(U, 1, "Bo", "Ng", None, None), (D, 1, None, None, None, None)], []),
    "G17": ([P("r", {"id": 2, "PatientFirstName": "Bo", "PatientLastName": "Ng"}),
             Ch("r", {"Id": 20, "SampleId": 2, "AdditionalInformation": "y"})],
            [(U, 2, "Bo", "Ng", None, None)], [ANN, (2, "Bo", "Ng", None, None, True)]),
    "G20": ([Ch("u", {"Id": 10, "SampleId": 2, "AdditionalInformation": "x"},
                before={"Id": 10, "SampleId": 1, "AdditionalInformation": "x"})],
            [(U, 2, None, None, 10, "x")], [ANN, (2, None, None, 10, "x", True)]),
    "G22": ([Ch("u", {"Id": 11, "SampleId": 1, "AdditionalInformation": "z"}),
             Ch("u", {"Id": 12, "SampleId": None, "AdditionalInformation": "w"})], [], [ANN]),
    "G23": ([P("c", {"Id": 12.9, "patientFirstName": "Bo", "patientLastName": "Ng"})],
            [(U, 12, "Bo", "Ng", None, None)], [ANN, (12, "Bo", "Ng", None, None, True)]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_case(spark, name):
    events, want_changes, want_table = CASES[name]
    got_changes, got_table, _ = run(spark, events)
    assert got_changes == want_changes
    assert got_table == sorted(want_table)


def test_idle_gap_splits_a_transaction(spark):
    # G16: G01 with the events 8 s apart.
    events, _, _ = CASES["G01"]
    ch, tab, _ = run(spark, events, gaps=[0, 8])
    assert ch == [(U, 2, "Bo", "Ng", None, None), (U, 2, None, None, 20, "y")]
    assert tab == [ANN, (2, "Bo", "Ng", 20, "y", True)]


def test_pause_of_exactly_the_gap_does_not_split(spark):
    events, want, _ = CASES["G01"]
    ch, _, sess = run(spark, events, gaps=[0, 5])
    assert ch == want
    assert sess.count() == 1


def test_unusable_records_change_nothing(spark):
    # G18: truncated JSON, an array, a NULL value, a non-object image, no
    # transaction, and a topic of another table.
    events = [
        (P_TOPIC, '{"op":"c","after":{"id":2'),
        (P_TOPIC, "[1]"),
        (P_TOPIC, None),
        P("c", "x"),
        P("c", {"id": 2, "PatientFirstName": "Bo"}, tx=None),
        ("src.db.dbo.customers", json.dumps({"op": "c", "after": {"id": 2}, "transaction": {"id": "tx-1"}})),
    ]
    ch, tab, _ = run(spark, events)
    assert ch == [] and tab == [ANN]


def test_markers_extend_a_session_but_change_nothing(spark):
    # G19: markers on a subscribed marker topic.
    events = [(M_TOPIC, json.dumps({"status": "BEGIN", "id": "tx-9"})),
              (M_TOPIC, json.dumps({"status": "end", "id": "tx-9"}))]
    ch, tab, sess = run(spark, events, topics=[P_TOPIC, C_TOPIC, M_TOPIC])
    assert ch == [] and tab == [ANN]
    assert [tuple(r) for r in sess.select("events", "markers").collect()] == [(2, 2)]


def test_changes_apply_in_session_close_order(spark):
    # G21: a parent delete, then 10 s later in another transaction a note.
    events = [P("d", {"id": 1}, tx="tx-1"), Ch("u", {"Id": 11, "SampleId": 1, "AdditionalInformation": "z"}, tx="tx-2")]
    ch, tab, _ = run(spark, events, gaps=[0, 10])
    assert ch == [(D, 1, None, None, None, None), (U, 1, None, None, 11, "z")]
    assert tab == [(1, None, None, 11, "z", True)]


def test_bytes_that_are_not_utf8_are_rejected_or_repaired(spark):
    bad = b'{"op":"c","after":{"id":4,"PatientFirstName":"B\xffo","PatientLastName":"Ng"},"transaction":{"id":"t"}}'
    ch, _, _ = run(spark, [(P_TOPIC, bad)])
    assert ch == [(U, 4, "B�o", "Ng", None, None)]


def test_duplicate_fields_keep_the_last(spark):
    dup = '{"op":"c","after":{"id":4,"id":5,"PatientFirstName":"A","PatientLastName":"B"},"transaction":{"id":"t"}}'
    ch, _, _ = run(spark, [(P_TOPIC, dup + " trailing text")])
    assert ch == [(U, 5, "A", "B", None, None)]


def run_strict(spark, events, gaps=None):
    """Apply ``events`` to the stored row in strict mode."""
    from rowtide.plans import strict as ST

    rows = []
    t = BASE_TS
    for i, (topic, value) in enumerate(events):
        t += (gaps[i] if gaps else 1) if i else 0
        raw = value.encode() if isinstance(value, str) else value
        rows.append((None, raw, topic, 0, i, dt.datetime.fromtimestamp(t, dt.timezone.utc), 0))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    target = spark.createDataFrame([(*STORED, None)], A.TARGET_SCHEMA).withColumn(
        "updated_at", F.lit(OLD).cast("timestamp"))
    ev = E.accepted_events(feed, SPEC, extra=ST._extra(SPEC))
    table = ST.apply_strict(target, ev, SPEC, CLOCK)
    return sorted(tuple(r) for r in table.select(
        "sample_id", "first_name", "last_name", "info_id", "info",
        (F.col("updated_at") == F.lit(CLOCK).cast("timestamp")).alias("touched")).collect())


STRICT_CASES = {
    # Both parents of one transaction are written.
    "two_parents": ([P("c", {"id": 2, "PatientFirstName": "Bo", "PatientLastName": "Ng"}),
                     P("c", {"id": 3, "PatientFirstName": "Cy", "PatientLastName": "Oz"})],
                    [ANN, (2, "Bo", "Ng", None, None, True), (3, "Cy", "Oz", None, None, True)]),
    # A note is paired with its own sample, not with the other parent.
    "pair_by_key": ([P("c", {"id": 2, "PatientFirstName": "Bo", "PatientLastName": "Ng"}),
                     Ch("u", {"Id": 11, "SampleId": 1, "AdditionalInformation": "z"})],
                    [(1, "Ann", "Lee", 11, "z", True), (2, "Bo", "Ng", None, None, True)]),
    # A note delete clears the note columns.
    "note_delete_clears": ([Ch("d", {"Id": 10, "SampleId": 1})], [(1, "Ann", "Lee", None, None, True)]),
    # Another note's delete or move leaves the stored note.
    "other_note_deleted": ([Ch("d", {"Id": 90, "SampleId": 1})], [(1, "Ann", "Lee", 10, "x", True)]),
    "other_note_moved": ([Ch("u", {"Id": 90, "SampleId": 2, "AdditionalInformation": "y"},
                             before={"Id": 90, "SampleId": 1, "AdditionalInformation": "y"})],
                         [(1, "Ann", "Lee", 10, "x", True), (2, None, None, 90, "y", True)]),
    # A note written after the deleted one stays, and so does one written again.
    "later_note_stays": ([Ch("c", {"Id": 11, "SampleId": 1, "AdditionalInformation": "z"}), Ch("d", {"Id": 10, "SampleId": 1})],
                         [(1, "Ann", "Lee", 11, "z", True)]),
    "note_written_again": ([Ch("d", {"Id": 10, "SampleId": 1}), Ch("c", {"Id": 10, "SampleId": 1, "AdditionalInformation": "w"})],
                           [(1, "Ann", "Lee", 10, "w", True)]),
    # An unusable key is rejected instead of written under key 0.
    "unusable_key": ([P("c", {"id": "abc", "Id": 5, "PatientFirstName": "Bo", "PatientLastName": "Ng"})], [ANN]),
    # A JSON null name clears the name; an absent name keeps it.
    "null_name_clears": ([P("u", {"id": 1, "PatientFirstName": None})], [(1, None, "Lee", 10, "x", True)]),
    # A note moved to another sample leaves the old sample without it.
    "move_clears_old": ([Ch("u", {"Id": 10, "SampleId": 2, "AdditionalInformation": "x"},
                            before={"Id": 10, "SampleId": 1, "AdditionalInformation": "x"})],
                        [(1, "Ann", "Lee", None, None, True), (2, None, None, 10, "x", True)]),
    # Event order within a transaction: delete, then re-insert, survives.
    "delete_then_insert": ([P("d", {"id": 1}), P("c", {"id": 1, "PatientFirstName": "Bo", "PatientLastName": "Ng"})],
                           [(1, "Bo", "Ng", None, None, True)]),
}


@pytest.mark.parametrize("name", sorted(STRICT_CASES))
def test_strict_case(spark, name):
    events, want = STRICT_CASES[name]
    assert run_strict(spark, events) == sorted(want)
