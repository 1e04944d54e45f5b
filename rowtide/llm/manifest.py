"""A Merkle manifest: one digest for a whole dataset, and a proof for each row.

Each document is hashed to a leaf. The leaves of a source, in the order of their
ids, are joined in runs of ``fanout`` until one digest is left, and so are the
sources' digests after them. Whoever keeps the root can later check a single
document with its proof, the digests beside its way up, without the rest.

A level is built by a pivot: conditional aggregates put the children of each
parent in columns, ``slot0`` and so on. All columns together are hashed to the
parent; all but a child's own are its part of the proof. Leaves get their
places from a global sort, so a source of any size is spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.sources.tables import materialize

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF = "array<struct<left:binary,right:binary>>"


def as_text(digest: Column) -> Column:
    """A digest in lower-case hex, the form in which digests are hashed again."""
    return F.lower(F.hex(digest))


def row_digest(docs: DataFrame, columns=DOCUMENT_COLUMNS) -> Column:
    """SHA-256 of the columns' values, each led by its length so that no two rows
    read the same; a null is ``-``."""
    values = [docs[c].cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256))


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``tree``, ``place`` and ``members`` to each row.

    ``place`` counts from 0 in ``order`` within ``group``, which has ``members``
    rows; ``tree`` stands for the group and rises with it, null first. Rows are
    numbered within the partitions of a global sort, and only the partitions'
    counts are accumulated.
    """
    sorted_rows = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                              .withColumn("nth", F.monotonically_increasing_id())
                              .withColumn("part", F.spark_partition_id()))
    parts = sorted_rows.groupBy(F.col(group).alias("of_group"), F.col("part").alias("of_part")).agg(
        F.min("nth").alias("first"), F.count("*").alias("here"))
    whole = Window.partitionBy("of_group")
    ahead = whole.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "of_group", "of_part", F.min("first").over(whole).alias("tree"), F.sum("here").over(whole).alias("members"),
        (F.coalesce(F.sum("here").over(ahead), F.lit(0)) - F.col("first")).alias("shift"))
    same = F.col(group).eqNullSafe(F.col("of_group")) & (F.col("part") == F.col("of_part"))
    return sorted_rows.join(parts, same).withColumn("place", F.col("nth") + F.col("shift")).drop(
        "nth", "part", "of_group", "of_part", "shift")


def _grow(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees from the lowest up, and each tree's ``(tree, node)`` root.

    ``nodes`` has ``tree, place, members, node``, where a node is a struct of its
    ``digest`` and a ``key`` that leaves keep. Each level is written, as the next
    one and the proofs read it.
    """
    most = nodes.agg(F.max("members")).first()[0] or 0
    levels, roots = [], [nodes.where("members = 1").select("tree", "node")]
    no_key = F.lit(None).cast(nodes.schema["node"].dataType["key"].dataType)
    slots = [f"slot{k}" for k in range(fanout)]
    while most > 1:
        level = nodes.where("members > 1").groupBy("tree", F.expr(f"place div {fanout}").alias("place"), "members").agg(
            *[F.max(F.when(F.col("place") % fanout == k, F.col("node"))).alias(s) for k, s in enumerate(slots)])
        joined = F.concat(*[F.coalesce(as_text(F.col(s)["digest"]), F.lit("")) for s in slots])
        level = materialize(level.withColumn("node", F.struct(F.unhex(F.sha2(joined, 256)).alias("digest"), no_key.alias("key"))))
        levels.append(level)
        nodes = level.select("tree", "place", F.expr(f"(members + {fanout - 1}) div {fanout}").alias("members"), "node")
        roots.append(nodes.where("members = 1").select("tree", "node"))
        most = -(-most // fanout)
    return levels, reduce(DataFrame.unionByName, roots)


def _descend(roots: DataFrame, levels: list[DataFrame], fanout: int) -> DataFrame:
    """``(node, proof)`` of every leaf, besides the other columns of ``roots``.

    ``roots`` has ``tree, node, proof``. Going down, each child puts its siblings
    in front of its parent's proof. A tree lower than the others waits at its root.
    """
    kept = [c for c in roots.columns if c not in ("tree", "node", "proof")]
    at = roots.withColumn("place", F.lit(0).cast("long"))
    nothing = F.unhex(F.lit(""))
    for level in reversed(levels):
        slots = [F.col(f"slot{k}") for k in range(fanout)]
        digests = [F.coalesce(s["digest"], nothing) for s in slots]
        children = [F.when(slot.isNotNull(), F.struct(
            (F.col("place") * fanout + k).alias("place"), slot.alias("node"),
            F.concat(F.array(F.struct(F.concat(nothing, *digests[:k]).alias("left"), F.concat(nothing, *digests[k + 1:]).alias("right"))),
                     F.col("proof")).alias("proof"))) for k, slot in enumerate(slots)]
        waits = F.when(slots[0].isNull(), F.struct("place", "node", "proof"))
        at = at.join(level.drop("node", "members"), ["tree", "place"], "left").select(
            "tree", *kept, F.inline(F.array_compact(F.array(*children, waits))))
    return at.drop("tree", "place")


def build_manifest(docs: DataFrame, columns=DOCUMENT_COLUMNS, fanout: int = 3) -> DataFrame:
    """One row per document: ``doc_id, leaf, subroot, root, proof``.

    ``subroot`` is the digest of the document's source and ``root`` that of the
    dataset; null is a source, the first one. ``proof`` has a pair for each level
    from the leaf to the root: the digests left and right of the way up, end to
    end. Digests are binary. Repeated rows, and rows that share an id, are leaves
    of their own, ordered by digest. The rows' order and partitions don't matter.
    An empty table gives no rows.
    """
    leaves = materialize(docs.select(docs["doc_id"], docs["source"], row_digest(docs, columns).alias("leaf")))
    leaves = number_rows(leaves, "source", ["doc_id", "leaf"]).select(
        "tree", "place", "members", F.struct(F.col("leaf").alias("digest"), F.col("doc_id").alias("key")).alias("node"))
    levels, subroots = _grow(leaves, fanout)

    subroots = subroots.select(F.lit(0).alias("all"), F.col("tree").alias("source_tree"), "node")
    sources = number_rows(subroots, "all", ["source_tree"]).select(
        "tree", "place", "members",
        F.struct(F.col("node")["digest"].alias("digest"), F.struct("source_tree", "node").alias("key")).alias("node"))
    top_levels, top = _grow(materialize(sources), fanout)
    top = top.select("tree", "node", F.col("node")["digest"].alias("root"), F.array().cast(_PROOF).alias("proof"))
    tops = _descend(top, top_levels, fanout)

    roots = tops.select(F.col("node")["key"]["source_tree"].alias("tree"), F.col("node")["key"]["node"].alias("node"),
                        F.col("node")["digest"].alias("subroot"), "root", "proof")
    return _descend(materialize(roots), levels, fanout).select(
        F.col("node")["key"].alias("doc_id"), F.col("node")["digest"].alias("leaf"), "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.unhex(F.sha2(
        F.concat(as_text(step["left"]), as_text(node), as_text(step["right"])), 256)))


def verify_documents(docs: DataFrame, manifest: DataFrame, columns=DOCUMENT_COLUMNS) -> DataFrame:
    """The manifest with ``folded_root`` and ``verified``: whether ``docs`` still
    has each of its documents unchanged.

    Documents are found by id. Where several share one, an entry takes the one
    that still has its digest, else the one of the least digest. A document that
    is gone has a null ``folded_root`` and is not verified.
    """
    now = docs.select(docs["doc_id"].alias("of_id"), row_digest(docs, columns).alias("now"))
    now = materialize(now.groupBy("of_id", "now").agg(F.lit(True).alias("same")))
    least = now.groupBy("of_id").agg(F.min("now").alias("now"), F.count("*").alias("versions"))
    found = manifest.join(least, F.col("doc_id").eqNullSafe(F.col("of_id")), "left").drop("of_id")
    # Only ids with several documents need a second look.
    several = least.where("versions > 1").select(F.col("of_id").alias("id"))
    several = now.join(several, F.col("of_id").eqNullSafe(F.col("id"))).select("id", F.col("now").alias("also"), "same")
    found = found.join(several, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("leaf") == F.col("also")), "left")
    folded = fold(F.when(F.col("same"), F.col("leaf")).otherwise(F.col("now")), F.col("proof"))
    return found.withColumn("folded_root", folded).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).select(
        *manifest.columns, "folded_root", "verified")
