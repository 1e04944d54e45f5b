"""Connected components of links held in a table.

Links are never gathered in one place. Each task first reduces the links that
it produces to a spanning forest, so dense groups cost no more than their
members. Large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond") then pull every vertex to the smallest one
of its component; each round is written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.sources.tables import materialize


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def root(v: int) -> int:
        while (up := parent.get(v, v)) != v:
            parent[v] = parent.get(up, up)
            v = up
        return v

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    yield pa.record_batch({"a": pa.array(parent.keys(), pa.int64()), "b": pa.array(map(root, parent), pa.int64())})


def _least(links: DataFrame) -> DataFrame:
    """Joins to each link (a, b) the least of ``a`` and its partners, as ``m``."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("v"), F.least("a", "m").alias("m"))
    return links.join(least, F.col("a") == F.col("v"))


def components(links: DataFrame) -> DataFrame:
    """(vertex, root) for the links (a, b) between long ids: the smallest id of
    each vertex's component. Roots themselves are not listed."""
    links = materialize(links.select("a", "b").where("a <> b").mapInArrow(_forest, "a long, b long"))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _least(large)
        small = small.select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = materialize(small.select("l.a", "l.b").where("a <> b").distinct())
