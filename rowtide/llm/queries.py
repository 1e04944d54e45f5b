"""Jobs over a folder of corpus tables, one function of (spark, tables_dir) each.

Each job applies one operator to its whole table and returns what a report or a
later job needs: ids, counts, scores, and digests in place of long texts.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import (
    decontamination, language_id, lm_scoring, mixing, personal_data, quality, secret_scan, simhash, substring_dedup, toxicity, url_filter,
)
from rowtide.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of which."""
    docs, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    found = decontamination.find_contamination(docs, benchmark)
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _digest(items).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts of each document and whether it is kept."""
    judged = quality.judge_quality(_table(spark, tables_dir, "documents")).withColumnRenamed("plain_failed", "base_failed")
    return judged.select(*[c for c in judged.columns if c != "distance"], "distance")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials: counts by known form and all spans."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != secret_scan.CANDIDATE[0])
    listed = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(f[0]) for f in secret_scan.KNOWN_FORMS],
                        _digest(listed(known)).alias("base_sha256"), F.array_join(listed(F.col("spans")), ",").alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, against its source's target."""
    queue = mixing.queue_sources(_table(spark, tables_dir, "documents"))
    taken = F.aggregate("servings", F.lit(0).cast("long"), lambda a, x: a + x)
    return queue.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "finish")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    kept = substring_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return kept.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it is in."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _remainder(divisor: int) -> Column:
    """Splits documents in fixed folds by their id; 0 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the labels of three of four folds."""
    docs = _table(spark, tables_dir, "documents")
    known = language_id.learn_languages(docs.where(_remainder(4) != 2))
    found = language_id.identify_languages(docs.select("doc_id", "text"), known)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_share")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the toxic ones of three of four folds."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where((_remainder(4) != 2) & F.col("toxic").isNotNull())
    prior = labels.agg(F.coalesce(F.avg("toxic"), F.lit(0.0)).alias("share")).first()["share"]
    learning = docs.where(_remainder(4) != 2)
    toxic = learning.join(labels.where("toxic = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(toxic, learning, prior))
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by complete form and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_field(docs))
    known = F.filter("spans", lambda s: s["known"])
    count = lambda kind: F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.KINDS],
                        _digest(listed(known)).alias("base_sha256"), F.array_join(listed(F.col("spans")), ",").alias("spans"))


HOST_RULES = [
    url_filter.HostRule("org", "/", "allow"), url_filter.HostRule("example.org", "/es/", "block"),
    url_filter.HostRule("example.org", "/en/1", "block"), url_filter.HostRule("com", "/fr/", "allow"),
    url_filter.HostRule("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its URL, and the host rule that decided."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), HOST_RULES)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is, learned from nine of ten folds."""
    docs = _table(spark, tables_dir, "documents")
    ranks = lm_scoring.read_ranks(lm_scoring.tokenizer_file())
    model = lm_scoring.fit_model(docs.where(_remainder(10) != 0), ranks)
    learns = lambda doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 != 0
    scored = lm_scoring.score_texts(docs, learns, ranks, model)
    return scored.select("doc_id", (_remainder(10) == 0).alias("held_out"), *scored.columns[1:])
