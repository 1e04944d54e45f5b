"""Rules that tell running text from junk.

Plain rules look at a document's length and repetition. The distribution rule
compares how a document uses character classes and common words with how each
language of the corpus does, by Jensen-Shannon distance. A document fails if it
is much farther from the nearest language than that language's own documents
are, given its length: histograms of short texts are uneven by chance.

All measures of a text are taken in its own row, so nothing but the small
language references and the distances is shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json import lit
from rowtide.llm.text import split_words
from rowtide.sources.tables import materialize

SYMBOL = r"[#*$%&|<>]"
# Character classes beside spaces, symbols and the rest, which is mostly lower-case letters.
CLASSES = {"upper": r"\p{Lu}", "digit": "[0-9]", "stop": r"""[.,;:!?'"()-]"""}
HISTOGRAM = ["space", "symbol", *CLASSES, "rest"]


def repeated_words(runs: Column, length: int) -> Column:
    """How many words lie in the runs of ``length`` words that occur twice or more.

    ``runs`` holds (run, start) sorted by run, so equal runs are neighbours.
    """
    twin = lambda r, i: (r["run"] == F.get(runs, i - 1)["run"]) | (r["run"] == F.get(runs, i + 1)["run"])
    starts = F.filter(runs, lambda r, i: F.coalesce(twin(r, i), F.lit(False)))
    return F.size(F.array_distinct(F.flatten(F.transform(
        starts, lambda r: F.sequence(r["start"], r["start"] + length - 1)))))


def measure(docs: DataFrame, run: int = 3) -> DataFrame:
    """Adds the counts of each whole text to ``doc_id, lang, words``.

    A null text counts as empty.
    """
    df = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    df = df.withColumn("words", split_words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    word = lambda i: F.get("words", i)
    runs = F.when(F.size("words") >= run, F.transform(
        F.sequence(F.lit(0), F.size("words") - run), lambda i: F.xxhash64(*[word(i + k) for k in range(run)])))
    df = df.select(
        "doc_id", "lang", "words", lines.alias("lines"), runs.alias("runs"),
        F.char_length("text").alias("chars"), F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).alias("symbol"),
        *[F.regexp_count("text", F.lit(p)).alias(c) for c, p in CLASSES.items()])
    # Most texts repeat no run, so only the others are sorted.
    df = df.withColumn("runs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform(
        "runs", lambda r, i: F.struct(r.alias("run"), i.alias("start"))))))
    df = df.withColumn("space", F.col("chars") - F.col("word_chars"))
    return df.select(
        "doc_id", "lang", "words", F.size("words").alias("n_words"), "word_chars", F.col("symbol").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.coalesce(repeated_words(F.col("runs"), run), F.lit(0)).alias("n_repeat_words"),
        F.array(*[F.col(c).cast("double") for c in HISTOGRAM[:-1]],
                (F.col("chars") - sum((F.col(c) for c in HISTOGRAM[:-1]), F.lit(0))).cast("double")).alias("histogram"))


def language_references(docs: DataFrame, common: int = 30) -> list[dict]:
    """Character classes and common words of each language, from all documents.

    Returns ``{"lang": label, "classes": shares, "words": {word: share}}`` for every label in
    ``lang``, the null label among them. Only these rows, one for each label, reach the driver.
    """
    m = measure(docs)
    classes = m.groupBy("lang").agg(
        F.sum("n_words").alias("n"), *[F.sum(F.get("histogram", F.lit(i))).alias(c) for i, c in enumerate(HISTOGRAM)])
    top = m.select("lang", F.explode("words").alias("word")).groupBy("lang").agg(
        F.expr(f"approx_top_k(word, {common}, 10000)").alias("top"))
    words = {r["lang"]: r["top"] for r in top.collect()}
    rows = classes.where("n > 0").orderBy("lang").collect()
    return [{"lang": r["lang"], "classes": [r[c] / sum(r[x] for x in HISTOGRAM) for c in HISTOGRAM],
             "words": {t["item"]: t["count"] / r["n"] for t in words[r["lang"]]}} for r in rows]


def _divergence(p: Column, q: Column) -> Column:
    """One outcome's part of the Jensen-Shannon divergence, in bits, for its shares ``p`` and ``q``."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(F.lit(0.0))
    return (part(p) + part(q)) / 2


def _sum(values: Column, f=lambda x: x) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + f(x))


def with_distance(measured: DataFrame, references: list[dict]) -> DataFrame:
    """Adds ``nearest``, the label of the nearest language, and ``distance`` to it: the
    mean of the distances of the two histograms (0: alike, 1: nothing in
    common). Both are null if there are no references or no words.
    """
    shares = {}
    for nth, r in enumerate(references):
        for w, share in r["words"].items():
            shares.setdefault(w, []).append({"nth": nth, "q": share})
    if not shares:
        return measured.withColumns({"distance": F.lit(None).cast("double"), "nearest": F.lit(None).cast("string")})
    # As JSON, the references are one constant of the plan, however many languages there are.
    constant = lambda value, schema: F.from_json(F.lit(json.dumps(value)), schema)
    known = constant([{"lang": r["lang"], "classes": r["classes"], "common": sum(r["words"].values())} for r in references],
                     "array<struct<lang: string, classes: array<double>, common: double>>")
    languages = constant(shares, "map<string, array<struct<nth: int, q: double>>>")
    n = F.size("words").cast("double")
    df = measured.withColumn("common", F.expr(f"filter(words, w -> w IN ({', '.join(map(lit, sorted(shares)))}))"))
    df = df.withColumn("seen", F.transform(F.array_distinct("common"), lambda w: F.struct(
        ((F.size("common") - F.size(F.array_remove("common", w))) / n).alias("p"), F.element_at(languages, w).alias("known"))))
    # A common word adds half its share in the text and half its share in the language
    # to their divergence, less what the two have in common.
    df = df.withColumn("shared", F.flatten(F.transform("seen", lambda s: F.transform(s["known"], lambda k: F.struct(
        k["nth"].alias("nth"), ((s["p"] + k["q"]) / 2 - _divergence(s["p"], k["q"])).alias("part"))))))
    df = df.withColumn("own_classes", F.transform("histogram", lambda x: F.try_divide(x, _sum(F.col("histogram")))))

    def distance(ref: Column, nth: Column) -> Column:
        by_class = _sum(F.zip_with("own_classes", ref["classes"], _divergence))
        common = F.size("common") / n
        shared = _sum(F.filter("shared", lambda s: s["nth"] == nth), lambda s: s["part"])
        by_word = (common + ref["common"]) / 2 - shared + _divergence(1 - common, 1 - ref["common"])
        root = lambda x: F.sqrt(F.greatest(x, F.lit(0.0)))
        return (root(by_class) + root(by_word)) / 2

    by_language = F.transform(known, lambda ref, nth: F.struct(distance(ref, nth).alias("distance"), ref["lang"].alias("nearest")))
    return df.withColumn("_near", F.when(n > 0, F.array_min(by_language))).select(
        *measured.columns, "_near.distance", "_near.nearest")


def with_limit(judged: DataFrame, reach: float = 3.0, least_docs: int = 100) -> DataFrame:
    """Adds ``most_distance``, the limit for each document of ``lang, n_words, plain_failed, distance, nearest``.

    Chance adds to the distance of a text by one over the root of its length;
    one slope for that is fitted to all documents that pass the plain rules and
    are nearest to their own language. Beyond that part, the limit lies
    ``reach`` interquartile ranges above the upper quartile of the nearest
    language's documents, or of all documents if it has under ``least_docs``.
    Copies count once, and up to a quarter of junk moves the limit little.
    """
    own = judged.where(~F.col("plain_failed") & F.col("distance").isNotNull() & F.col("lang").eqNullSafe(F.col("nearest")))
    own = own.select("lang", "n_words", "distance").distinct()
    chance = 1 / F.sqrt("n_words")
    slope = own.agg(F.regr_slope("distance", chance).alias("slope")).first()["slope"] or 0.0
    quartiles = F.percentile_approx(F.col("distance") - slope * chance, [0.25, 0.75], 10000)
    limit = lambda q: (F.get(q, F.lit(1)) + reach * (F.get(q, F.lit(1)) - F.get(q, F.lit(0)))).alias("limit")
    overall = own.agg(quartiles.alias("q")).select(limit(F.col("q"))).first()["limit"]
    limits = own.groupBy(F.col("lang").alias("of")).agg(quartiles.alias("q"), F.count("*").alias("n")).where(
        F.col("n") >= least_docs).select("of", limit(F.col("q")))
    return judged.join(F.broadcast(limits), F.col("nearest").eqNullSafe(F.col("of")), "left").select(
        *judged.columns, (F.coalesce("limit", F.lit(overall).cast("double")) + slope * chance).alias("most_distance"))


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """One row per document: its counts, ``distance``, ``plain_failed`` and ``kept``.

    ``plain_failed`` is true under ``least_words`` words or if more than the
    share ``most_repeated`` of the words lies in repeated runs of three. ``kept`` is
    true for the others unless their ``distance`` exceeds the limit of the nearest
    language. Null and empty texts have no words and fail. Repeated documents
    each get a row; other columns are ignored.
    """
    df = with_distance(measure(docs), language_references(docs))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.col("n_words") * most_repeated)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    df = with_limit(materialize(df.select("doc_id", "lang", *counts, "distance", "nearest", failed.alias("plain_failed"))))
    near = F.coalesce(F.col("distance") <= F.col("most_distance") + 1e-9, F.lit(True))
    return df.select("doc_id", *[F.col(c).cast("long").alias(c) for c in counts], "distance", "plain_failed",
                     (~F.col("plain_failed") & near).alias("kept"))
