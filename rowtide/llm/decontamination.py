"""Finds benchmark passages in training documents.

Every run of ``n`` normalised words of a benchmark item is a test n-gram. The
test n-grams are broadcast as a hash table, the windows of each document are
looked up in it, and the join compares the n-grams in full, so a hit is never
a mere hash collision. Only hits are shuffled, grouped by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.text import document_key, lower_ascii, split_words, windows

# ASCII without digits and lower-case letters.
NOT_WORD = "".join(c for c in map(chr, range(128)) if not (c.isdigit() or c.islower()))
BROADCAST_BYTES = 64 << 20


def normal_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A-Z in lower case."""
    return split_words(lower_ascii(text), NOT_WORD)


def test_ngrams(benchmark: DataFrame, n: int) -> DataFrame:
    """(ngram, n_gram_words, item_id): each distinct window of each item.

    An item of fewer than ``n`` words, but not none, is one window.
    """
    items = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    join = lambda _, ws: F.concat_ws(" ", *ws)
    grams = F.when(F.size("words") < n, F.array(F.array_join("words", " "))).otherwise(
        windows(F.col("words"), n, join))
    return items.select(
        "item_id", F.least(F.size("words"), F.lit(n)).alias("length"), F.explode(grams).alias("ngram")).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """One row per document: ``doc_id, document_key, n_words, n_hit, item_ids``.

    ``n_hit`` counts the words inside any occurrence of a test n-gram and
    ``item_ids`` lists the items with occurring n-grams. Null and empty texts
    have no words and no hits; repeated documents each get their row; an empty
    benchmark hits nothing. Other columns of the inputs are ignored.
    """
    grams = test_ngrams(benchmark.select("item_id", "text"), n)
    stats = grams.groupBy("length").agg(F.sum(F.octet_length("ngram") + 64).alias("bytes")).collect()
    if sum(r["bytes"] for r in stats) <= BROADCAST_BYTES:
        grams = F.broadcast(grams)  # otherwise the join shuffles both sides

    found = lambda length: windows(F.col("words"), length, lambda i, ws: F.struct(
        i.alias("start"), F.concat_ws(" ", *ws).alias("ngram"), F.lit(length).alias("length")))
    lengths = sorted({r["length"] for r in stats}) or [n]
    spans = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", document_key(docs).alias("document_key"),
        normal_words(docs["text"]).alias("words"),
    ).select(
        "row", "doc_id", "document_key", F.size("words").alias("n_words"),
        F.concat(*[found(k) for k in lengths]).alias("windows"),
    ).select(
        # No row may carry the words: they would be copied for each of them.
        "row", "doc_id", "document_key", "n_words", F.posexplode_outer("windows").alias("nth", "w"),
    ).select("row", "doc_id", "document_key", "n_words", "nth", "w.*")
    # A document's first window stays as well, so that each document keeps a row.
    hits = spans.join(grams, ["ngram", "length"], "left").where("item_id IS NOT NULL OR nth IS NULL OR nth = 0")
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return hits.groupBy("row", "doc_id", "document_key", "n_words").agg(
        F.collect_set(F.when(F.col("item_id").isNotNull(), F.struct("start", "length"))).alias("spans"),
        F.collect_set("item_id").alias("item_ids"),
    ).select("doc_id", "document_key", F.col("n_words").cast("long"), F.size(covered).cast("long").alias("n_hit"), "item_ids")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """``docs`` without the documents in which a test n-gram occurs.

    Null and empty texts stay, and so do repeated rows of clean documents.
    """
    hit = find_contamination(docs, benchmark, n).where("n_hit > 0").select("document_key").distinct()
    return docs.join(hit, document_key(docs) == hit["document_key"], "left_anti")
