"""The corpus pipeline, stage by stage and as a whole, on odd rows."""

from __future__ import annotations

import pytest
import samples
from pyspark.sql import functions as F

import corpus_pipeline
from rowtide.llm.mixing import mix_sources

# Names that the operators use themselves.
CLASHING = ["size", "keep", "spans", "document_key", "of_document", "target", "served", "finish", "row", "group", "words", "nth"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame(samples.documents(n=80), samples.SCHEMA)
    docs.write.parquet(str(folder / "documents.parquet"))
    passage = " ".join(samples.words(samples.documents(n=80)[20][1])[:12])
    spark.createDataFrame([("q1", passage), ("q2", "never found anywhere at all in any of these texts"), ("q3", None)],
                          "item_id string, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.mark.parametrize("nth", range(5))
def test_stages_take_clashing_columns_and_empty_tables(spark, tables, nth):
    _, stage = corpus_pipeline.STAGES[nth]
    docs = samples.frame(spark, samples.documents(n=80)).drop("words").withColumns({c: F.lit("own") for c in CLASHING})
    out = stage(spark, docs, tables)
    kept = out.collect()
    assert out.columns == docs.columns and kept
    assert all(r[c] == "own" for r in kept for c in CLASHING)
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_whole_run(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    assert set(out.columns) == {"doc_id", "text", "lang", "source", "n_chars"} and out.count() > 0


def test_a_document_under_two_sources_counts_for_both(spark):
    rows = [(i, "a b c d e " * 10, "en", source, 0) for i in range(40) for source in ("x", "y")]
    mixed = mix_sources(samples.frame(spark, rows), weights=[3, 1], budget=1.0)
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " +"))).alias("n")).collect()}
    assert abs(words["x"] - 3000) <= 50 and abs(words["y"] - 1000) <= 50
