"""Mixes sources to target weights by weighted fair queueing.

Each source gets a share of the total by its weight. Its documents queue in a
shuffled, repeatable order, and a document's virtual finish time is the
source's words up to and including it, divided by the source's target. Taking
documents by finish time until the total is used up therefore serves all
sources at their target rates. A source may be read up to ``max_repeats``
times; later passes simply queue behind earlier ones.

Running totals never need one task per source or for the whole corpus: words
are summed per slice of the order, the few slice sums are accumulated, and a
window runs only within a slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.text import document_key, packed, split_words, unpacked
from rowtide.sources.tables import materialize

SLICE_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: list[float], budget: float, max_repeats: int) -> DataFrame:
    """Adds ``target`` to one row per source (``source, source_size``).

    Sources by code point, null last, take the ``weights`` in turn, and share
    ``budget`` times all words. No target exceeds ``max_repeats`` times its
    source; the excess is shared again by weight. With sources ordered by how
    soon they fill up, a source is full if the level at which it fills is not
    above the level that the remaining total gives the rest.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights)).cast("int"))
    most = F.col("source_size") * float(max_repeats)
    ranked = sizes.withColumn("weight", weight).withColumn("most", most).withColumn("full_at", most / F.col("weight"))
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(rest)
    # The level of the first source that does not fill up holds for all after it.
    return ranked.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "level"))).over(everything)["level"],
    ).select("source", "source_size", F.when(
        F.col("level").isNull() | (F.col("full_at") <= F.col("level")), F.col("most"),
    ).otherwise(F.col("weight") * F.col("level")).alias("target"))


def running_total(df: DataFrame, keys: list[str], order: list[str], place: Column, slices: int, value: str) -> DataFrame:
    """Adds ``total``: the sum of ``value`` up to each row, per ``keys`` in ``order``.

    ``place`` in [0, 1) must rise with ``order``; it cuts the rows in slices.
    """
    df = df.withColumn("slice", F.floor(place * slices))
    sums = df.groupBy(*keys, "slice").agg(F.sum(value).alias("here"))
    ahead = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*[F.col(k).alias(f"of_{k}") for k in keys], F.col("slice").alias("of_slice"),
                       F.coalesce(F.sum("here").over(ahead), F.lit(0)).alias("ahead"))
    same = F.col("slice") == F.col("of_slice")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"of_{k}"))
    within = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("here", F.sum(value).over(within)).join(sums, same).withColumn(
        "total", F.col("here") + F.col("ahead")).drop("here", "ahead", "slice", "of_slice", *[f"of_{k}" for k in keys])


def queue_sources(docs: DataFrame, weights: list[float] = (3, 1, 2), budget: float = 1.5, max_repeats: int = 2,
                  seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id, document_key, size, source_size, target, finish, servings,
    of_source``.

    ``size`` is the number of words (0 for null), ``finish`` the virtual finish
    time of the first pass, and ``servings`` lists for each pass how many words
    are served before virtual time 1, when the total is used up. The document
    in service at that moment is cut there, so sources meet their targets to
    the word. A null source is a source; documents without words get 0
    everywhere. Repeated rows queue as documents of their own. The order
    depends only on the rows and the seed, so reruns agree.
    """
    sized = materialize(docs.select(
        "doc_id", "source", document_key(docs).alias("document_key"),
        F.size(split_words(docs["text"])).cast("long").alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, list(weights), budget, max_repeats).withColumnRenamed("source", "of_source")

    shuffled = F.xxhash64(F.lit(seed), "document_key")
    place = F.shiftrightunsigned(shuffled, 11) / F.lit(float(1 << 53))
    queued = running_total(sized.withColumn("place", place), ["source"], ["place", "document_key"],
                           F.col("place"), max(1, sized.count() // SLICE_ROWS), "size")
    begin = lambda nth: F.col("total") - F.col("size") + nth * F.col("source_size")
    served = lambda nth: F.floor(F.greatest(F.lit(0.0), F.least(
        F.col("size").cast("double"), F.floor("target") - begin(nth)))).cast("long")
    return queued.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "document_key", "size", "source_size", "target",
        F.coalesce(F.try_divide("total", "target"), F.lit(0.0)).alias("finish"),
        F.array(*[served(nth) for nth in range(max_repeats)]).alias("servings"), "of_source")


def mix_sources(docs: DataFrame, weights: list[float] = (3, 1, 2), budget: float = 1.5, max_repeats: int = 2,
                seed: int = 42) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row for each serving, sorted
    globally by virtual finish time. A text cut at the end of the budget keeps
    its first words, joined by one space. Null and empty texts are left out, repeated
    rows count as documents of their own, and an empty table gives no rows.
    """
    queue = queue_sources(docs, weights, budget, max_repeats, seed).dropDuplicates(["document_key", "of_source"])
    queue = queue.select("document_key", "of_source", "size", "finish", F.posexplode("servings").alias("nth", "served"),
                         (F.col("source_size") / F.col("target")).alias("round")).where("served > 0")
    same = (F.col("of_document") == F.col("document_key")) & F.col("row.source").eqNullSafe(F.col("of_source"))
    mixed = packed(docs).join(queue, same).sort(F.col("finish") + F.col("nth") * F.col("round"), "of_document")
    cut = F.array_join(F.slice(split_words(F.col("row.text")), 1, F.col("served").cast("int")), " ")
    return unpacked(mixed, docs, text=F.when(F.col("served") < F.col("size"), cut).otherwise(F.col("row.text")))
