"""Prepares a training corpus from the ``documents`` table in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that go
on. ``run`` writes every stage's result to the shared folder, so a stage starts
from stored rows and an interrupted cluster repeats one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import decontamination, language_id, mixing, secret_scan, simhash
from rowtide.sources.tables import shared_dir, table_path

LEAST_LANGUAGE_SHARE = 0.1


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones; ``lang`` keeps its label."""
    found = language_id.identify_languages(docs, language_id.learn_languages(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("lang_share") >= LEAST_LANGUAGE_SHARE)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts blanked out."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: sources at their target weights, in training order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language_id", known_languages),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("secret_scan", without_secrets),
    ("source_mix", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages on the ``documents`` of ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = os.path.join(shared_dir(spark), "rowtide", "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
