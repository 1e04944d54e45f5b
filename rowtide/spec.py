"""Description of a parent/child change feed and the target table it maintains.

Every operator takes a :class:`FeedSpec`, so topic names, routing suffixes,
field aliases and the session gap are parameters rather than constants.
``LAB_FEED`` is the preset for the laboratory feed: sample rows (parent) and
their free-text notes (child), captured from a SQL Server database.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Kinds of classified events.
PARENT_UPSERT = "parent_upsert"
CHILD_UPSERT = "child_upsert"
PARENT_DELETE = "parent_delete"
CHILD_DELETE = "child_delete"
TX_END = "tx_end"
TX_OTHER = "tx_other"
DATA_KINDS = (PARENT_UPSERT, CHILD_UPSERT, PARENT_DELETE, CHILD_DELETE)

# Reasons a record is skipped, in the order they are tested.
INVALID = "invalid"
UNCLASSIFIED = "unclassified"
NO_TX_ID = "no_tx_id"

TARGET_COLUMNS = ("sample_id", "first_name", "last_name", "info_id", "info", "updated_at")
VALUE_COLUMNS = ("first_name", "last_name", "info_id", "info")


@dataclass(frozen=True)
class FeedSpec:
    """Topics, routing and field names of one change feed.

    Routing uses case-sensitive topic suffixes, so a topic of another schema
    with the same table name is routed too, while a differently cased one is
    not. ``topics`` are the subscribed topics (exact names); the marker topic
    only takes part in sessions when it is listed there.
    """

    parent_topic: str = "labsrc.LabDb.dbo.Samples"
    child_topic: str = "labsrc.LabDb.dbo.SamplesAdditionalInfo"
    marker_topic: str = "labsrc.transaction"
    parent_suffix: str = ".Samples"
    child_suffix: str = ".SamplesAdditionalInfo"
    marker_suffix: str = ".transaction"
    # Parent key aliases, in the order they are tried; deletes use fewer.
    upsert_key_fields: tuple[str, ...] = ("id", "Id", "SampleId")
    delete_key_fields: tuple[str, ...] = ("id", "Id")
    # Each name is read from its first spelling, then its second.
    first_name_fields: tuple[str, ...] = ("PatientFirstName", "patientFirstName")
    last_name_fields: tuple[str, ...] = ("PatientLastName", "patientLastName")
    child_id_field: str = "Id"
    child_parent_field: str = "SampleId"
    child_text_field: str = "AdditionalInformation"
    # Operations that upsert a child; snapshot reads ("r") are among them only where a job says so.
    child_upsert_ops: tuple[str, ...] = ("c", "u")
    # The row's own key in a record's message key.
    record_key_field: str = "Id"
    # Idle gap that closes a transaction session, in milliseconds.
    gap_ms: int = 5000
    subscribed: tuple[str, ...] | None = field(default=None)

    @property
    def topics(self) -> tuple[str, ...]:
        if self.subscribed is not None:
            return tuple(self.subscribed)
        return (self.parent_topic, self.child_topic)

    @property
    def gap_us(self) -> int:
        return int(self.gap_ms) * 1000

    def with_topics(self, topics) -> "FeedSpec":
        return replace(self, subscribed=tuple(topics))

    def with_gap_ms(self, gap_ms: int) -> "FeedSpec":
        return replace(self, gap_ms=int(gap_ms))

    def with_snapshots(self) -> "FeedSpec":
        """Snapshot reads of children count as inserts, as those of parents do."""
        return replace(self, child_upsert_ops=tuple(dict.fromkeys((*self.child_upsert_ops, "r"))))


LAB_FEED = FeedSpec()
