"""Copies, history and audit log of the source tables, and the target checked against them.

The target keeps one note per sample and follows transactions; the feed also
says what each source row looks like now. The last event of a row, by arrival,
is its state. One aggregation per row key finds it, which combines before the
shuffle, so a sample that takes a tenth of the feed is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide import spec as S
from rowtide.functions import json as J
from rowtide.operators import events as E
from rowtide.operators.apply import clock_column
from rowtide.spec import TARGET_COLUMNS

STATE = ["deleted", "sample_id", "first_name", "last_name", "info"]
SOURCE_COLUMNS = ["table_name", "row_id", *STATE]
PROBLEMS = ["missing", "undeleted", "names", "note"]


def source_events(feed: DataFrame, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """The state that each change event gives its source row, with the event's order.

    All change events count, with or without a transaction, and so do snapshot
    reads. A row is known by the key in its record's message key, else by the one
    in its image. Events without a key above zero are ignored. A delete has null
    values.
    """
    return states(source_records(feed, spec))


def source_records(feed: DataFrame, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """The classified records that tell of source rows: snapshot reads count, and keys are read."""
    return E.records(feed, spec.with_snapshots(), record_key=True)


def states(records: DataFrame) -> DataFrame:
    """:func:`source_events` of records that are classified already."""
    ev = records.where(F.col("kind").isin(*S.DATA_KINDS))
    parent = F.col("kind").isin(S.PARENT_UPSERT, S.PARENT_DELETE)
    deleted = F.col("kind").isin(S.PARENT_DELETE, S.CHILD_DELETE)
    return ev.withColumn("row_id", _row_id()).where("row_id > 0").select(
        E.table_name(F.col("topic")).alias("table_name"), "row_id", E.ord_struct().alias("last_ord"), deleted.alias("deleted"),
        F.when(~deleted, F.when(parent, F.col("row_id")).otherwise(F.col("parent_key"))).alias("sample_id"),
        "first_name", "last_name", "info")


def _row_id() -> Column:
    # An event has only one of the two keys of an image.
    return F.coalesce("record_key", "event_key", "info_id")


def source_rows(feed: DataFrame, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """The last known state of every source row, with the order of its last event.

    Deleted rows stay, with null values.
    """
    return last_states(source_events(feed, spec))


def last_states(events: DataFrame) -> DataFrame:
    """The last of the ``source_events`` of every source row."""
    last = F.max(F.struct("last_ord", *STATE)).alias("last")
    rows = events.groupBy("table_name", "row_id").agg(last)
    return rows.select("table_name", "row_id", "last.*").select(*SOURCE_COLUMNS, "last_ord")


def _with_neighbour(rows: DataFrame, value: str, name: str, after: bool = False) -> DataFrame:
    """Adds the ``value`` that the row before (or ``after``) has in time, null at the end.

    ``rows`` are those of source rows, at most one for a ``valid_from``. They are
    compared within their ``chunk`` of time, and chunks by one summary row each,
    so that no task sorts the whole history of a busy source row.
    """
    direction = F.desc if after else F.asc
    outer = Window.partitionBy("table_name", "row_id").orderBy(direction("chunk"))
    inner = Window.partitionBy("table_name", "row_id", "chunk").orderBy(direction("valid_from"))
    nearest = F.min_by if after else F.max_by
    edges = rows.groupBy("table_name", "row_id", "chunk").agg(nearest(value, "valid_from").alias("_edge"))
    edges = edges.select("table_name", "row_id", "chunk", F.lag("_edge").over(outer).alias("_edge"))
    return rows.join(edges, ["table_name", "row_id", "chunk"]).withColumn(
        name, F.coalesce(F.lag(value).over(inner), "_edge")).drop("_edge")


def source_history(events: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """The states of every source row as periods, from ``valid_from`` until before ``valid_to``.

    ``events`` are those of ``source_events``. The last of several events at one time
    counts, and one that repeats the state before it opens no period. The period
    that still lasts has a null ``valid_to``. ``events`` is read more than once.
    """
    at = events.groupBy("table_name", "row_id", F.col("last_ord.ts").alias("valid_from")).agg(
        F.max_by(F.struct(*STATE), "last_ord").alias("state"))
    at = at.withColumn("chunk", F.floor(F.unix_micros("valid_from") / (chunk_seconds * 1_000_000)))
    opening = _with_neighbour(at, "state", "before").where("NOT state <=> before").drop("before")
    return _with_neighbour(opening, "valid_from", "valid_to", after=True).select(
        "table_name", "row_id", "valid_from", "valid_to", "state.*")


def _changed_fields(v: str, _image: str) -> dict[str, Column]:
    """The fields whose text differs between the two images of the change ``v``."""
    texts = lambda image: (f"transform_values(try_variant_get({v}, '$.{image}', 'map<string,variant>'), "
                           f"(name, x) -> {J.text_sql('x', None)})")
    # The images go through an array of one, so that each is read once and not for every field.
    pair = f"array(named_struct('b', coalesce({texts('before')}, map()), 'a', coalesce({texts('after')}, map())))"
    fields = ("transform(array_union(map_keys(p.b), map_keys(p.a)), f -> named_struct("
              "'field', f, 'old_value', try_element_at(p.b, f), 'new_value', try_element_at(p.a, f)))")
    return {"changed": F.expr(f"transform({pair}, p -> filter({fields}, c -> NOT c.old_value <=> c.new_value))[0]")}


def field_changes(feed: DataFrame, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """One row for each field that an insert, update or delete changed.

    Values are compared and given as text, so 7 equals "7". An absent field and a
    JSON null are both null, which differs from the empty text. An image that is
    missing or no object has no fields. ``row_id`` is the key of the source row,
    null if the record names none.
    """
    recs = E.records(feed, spec, extra=_changed_fields, record_key=True).where(F.col("op").isin("c", "u", "d"))
    return recs.select("topic", "partition", "offset", "timestamp", "op", "tx_id", _row_id().alias("row_id"), F.inline("changed"))


def _tables(source: DataFrame, spec: S.FeedSpec) -> tuple[DataFrame, DataFrame]:
    of = lambda topic: source.where(F.col("table_name") == topic.rsplit(".", 1)[-1])
    return of(spec.parent_topic), of(spec.child_topic)


def compare_target(target: DataFrame, source: DataFrame, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """The target row ``t`` and the source sample ``s`` of every sample, with a flag
    for each of ``PROBLEMS``. Samples and notes that the source rows don't contain are
    not judged."""
    samples, notes = _tables(source, spec)
    t = target.select("sample_id", F.struct(*TARGET_COLUMNS[1:]).alias("t"))
    s = samples.select(F.col("row_id").alias("sample_id"), F.struct("deleted", "first_name", "last_name").alias("s"))
    n = notes.select(F.col("row_id").alias("_note"), F.struct("deleted", F.col("sample_id").alias("of"), "info").alias("n"))
    both = t.join(s, "sample_id", "full_outer").join(n, F.col("t.info_id") == F.col("_note"), "left").drop("_note")
    flags = {
        "missing": "t IS NULL AND NOT s.deleted",
        "undeleted": "t IS NOT NULL AND s.deleted",
        "names": "t IS NOT NULL AND NOT s.deleted AND NOT (t.first_name <=> s.first_name AND t.last_name <=> s.last_name)",
        "note": "n IS NOT NULL AND (n.deleted OR NOT n.of <=> sample_id OR NOT n.info <=> t.info)",
    }
    return both.selectExpr("sample_id", "t", "s", *[f"coalesce({flags[p]}, false) AS {p}" for p in PROBLEMS])


def list_problems(target: DataFrame, source: DataFrame, spec: S.FeedSpec = S.LAB_FEED) -> DataFrame:
    """One row for each sample and problem on which the target disagrees with the
    source; none if they agree."""
    found = F.array_compact(F.array(*[F.when(F.col(p), F.lit(p)) for p in PROBLEMS]))
    return compare_target(target, source, spec).select("sample_id", F.explode(found).alias("problem"))


def repair_target(target: DataFrame, source: DataFrame, spec: S.FeedSpec = S.LAB_FEED, clock=None) -> DataFrame:
    """The target with every problem mended and all other rows and values as they are.

    Undeleted samples go, missing ones come, and wrong names or notes are replaced
    by the source's names and latest note. Repaired rows get the clock.
    """
    _, notes = _tables(source, spec)
    latest = notes.where("NOT deleted AND sample_id IS NOT NULL").groupBy("sample_id").agg(
        F.max(F.struct("last_ord", F.col("row_id").alias("info_id"), "info")).alias("latest"))
    compared = compare_target(target, source, spec).where("(t IS NOT NULL OR missing) AND NOT undeleted")
    names, note = F.col("missing") | F.col("names"), F.col("missing") | F.col("note")
    pick = lambda wrong, of, c: F.when(wrong, F.col(f"{of}.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
    return compared.join(latest, "sample_id", "left").select(
        "sample_id", pick(names, "s", "first_name"), pick(names, "s", "last_name"),
        pick(note, "latest", "info_id"), pick(note, "latest", "info"),
        F.when(names | note, clock_column(clock)).otherwise(F.col("t.updated_at")).alias("updated_at"))


def sample_notes(source: DataFrame, spec: S.FeedSpec = S.LAB_FEED, parts: int | None = None) -> DataFrame:
    """Every current sample with all its current notes, an outer join.

    A note of an unknown sample has null names, a sample without notes one row
    with a null note. The notes of each sample are dealt to ``parts`` parts, as
    many as there are shuffle partitions, and meet the names by part. A sample
    with a large share of all notes is thereby spread over many tasks.
    """
    parts = parts or int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    samples, notes = (t.where("NOT deleted") for t in _tables(source, spec))
    samples = samples.select("sample_id", "first_name", "last_name")
    notes = notes.where("sample_id IS NOT NULL").select(
        "sample_id", F.pmod(F.hash("row_id"), F.lit(parts)).alias("part"), F.col("row_id").alias("info_id"), "info")
    used = notes.select("sample_id", "part").distinct()  # at most ``parts`` rows for a sample
    named = notes.join(used.join(samples, "sample_id", "left"), ["sample_id", "part"])
    without = samples.join(used.select("sample_id"), "sample_id", "left_anti")
    return named.select("sample_id", "first_name", "last_name", "info_id", "info").unionByName(
        without, allowMissingColumns=True)
