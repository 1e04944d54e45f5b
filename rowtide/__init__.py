"""rowtide: a Spark change-data-capture engine.

It reads row-level change events of a parent table and a child table (from
a broker or from landed files), groups them by source transaction into
idle-gap sessions, folds each session into at most two changes, and keeps a
denormalised target table current through partial upserts and keyed
deletes. Records it cannot use are reported with a reason, never dropped
silently. The same DataFrame operators serve batch runs and Structured
Streaming.
"""

from rowtide.spec import LAB_FEED, FeedSpec

__all__ = ["FeedSpec", "LAB_FEED"]
