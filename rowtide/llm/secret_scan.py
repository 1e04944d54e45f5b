"""Finds credentials in texts: by known forms and by randomness.

Known forms are regular expressions. Any other long run of code characters is
a candidate for a battery of randomness tests in the smallest alphabet that
holds it (hexadecimal, base 32, letters and digits, the forms of base 64):

* chi-squared: are the characters uniform over the alphabet?
* runs: do they switch between the two halves of the alphabet at random?
* serial correlation: is a character independent of the one before it?

A random string passes all three. Short ordinary words may pass too, so each
candidate also gets a p-value under the hypothesis that it is ordinary text:
runs of letters, digits or signs, with letters as common as in prose. It is
the string's probability in such text over that in a random string of its
alphabet, which falls below x with a chance of x at most. The
Benjamini-Hochberg rule over all candidates of the corpus keeps the expected
share of ordinary strings among the findings below ``false_rate``.
"""

from __future__ import annotations

from math import log10

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.text import document_key, packed, unpacked
from rowtide.sources.tables import materialize

# Known forms: (kind, pattern, group that holds the secret, its least length).
KNOWN_FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
CANDIDATE = ("random", r"[A-Za-z0-9+/_-]{20,}", 0, 20)

# Alphabets in the order in which they are tried: (name, pattern, characters in order).
ALPHABETS = [
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"),
    ("upper hex", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base 32", "^[A-Z2-7]+$", "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("lower", "^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("upper", "^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("letters and digits", "^[0-9A-Za-z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base 64", "^[0-9A-Za-z+/]+$", "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base 64 of URLs", "^[0-9A-Za-z_-]+$", "-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"),
    ("any", "^.+$", "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"),
]

# Ordinary text: how often a to z occur in a thousand letters of English, the
# share of letters that are any letter instead (other languages, names), the
# runs that words and numbers are made of, and the chance that a run ends.
LETTERS = [82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1]
ANY_LETTER = 0.2
RUNS = ["[A-Z]?[a-z]+", "[A-Z]+", "[0-9]+", "[+/_-]+"]
RUN_ENDS = 0.2


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """(kind, gap, match, value) of each match; gap: characters since the last one."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    parts = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    found = F.transform(parts, lambda p: F.struct(
        F.lit(kind).alias("kind"), p["gap"].alias("gap"), p["match"].alias("match"), p["value"].alias("value")))
    return F.when(text.rlike(pattern), found)


def _log10_in_text(value: Column, characters: Column, n: Column) -> Column:
    """log10 of the probability of each string among ordinary text of its length ``n``."""
    letters = [log10((1 - ANY_LETTER) * x / sum(LETTERS) + ANY_LETTER / len(LETTERS)) for x in LETTERS]
    known = [*zip("0123456789", [-1.0] * 10), *zip("+/_-", [log10(1 / 4)] * 4),
             *zip("abcdefghijklmnopqrstuvwxyz", letters), *zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", letters)]
    order, logs = F.lit("".join(c for c, _ in known)), F.lit([x for _, x in known])
    by_character = F.aggregate(characters, F.lit(0.0), lambda a, c: a + F.get(logs, F.instr(order, c) - 1))
    runs = F.regexp_count(value, F.lit("|".join(RUNS)))
    return by_character + runs * log10(RUN_ENDS / len(RUNS)) + (n - runs) * log10(1 - RUN_ENDS)


def randomness(df: DataFrame) -> DataFrame:
    """Adds to each string in ``value`` the z-scores ``z_uniform``, ``z_runs``
    and ``z_serial`` of the battery, and ``log_p``, the log10 of its p-value as
    ordinary text."""
    letters = F.coalesce(*[F.when(F.col("value").rlike(p), F.lit(chars)) for _, p, chars in ALPHABETS])
    codes = F.transform(F.split("value", ""), lambda c: F.instr(F.col("letters"), c).cast("double"))
    df = df.withColumn("letters", letters).withColumn("k", F.length("letters").cast("double"))
    df = df.withColumn("codes", codes).withColumn("n", F.size("codes").cast("double"))
    total = lambda xs, f: F.aggregate(xs, F.lit(0.0), lambda a, x: a + f(x))
    steps = F.sequence(F.lit(1), F.size("codes") - 1)
    at = lambda i: F.get("codes", i)
    high = lambda c: (c > F.col("k") / 2).cast("double")
    same = total(F.array_distinct("codes"), lambda c: F.pow(F.size(F.filter("codes", lambda x: x == c)).cast("double"), F.lit(2.0)))
    df = df.select(
        "*", same.alias("same"), total(F.col("codes"), high).alias("ups"),
        total(steps, lambda i: (high(at(i)) != high(at(i - 1))).cast("double")).alias("turns"),
        (total(F.col("codes"), lambda c: c) / F.col("n")).alias("mean"))
    spread = lambda i, j: (at(i) - F.col("mean")) * (at(j) - F.col("mean"))
    df = df.withColumn("lagged", total(steps, lambda i: spread(i, i - 1))).withColumn(
        "variance", total(F.sequence(F.lit(0), F.size("codes") - 1), lambda i: spread(i, i)))
    n, k = F.col("n"), F.col("k")
    chi2 = k / n * F.col("same") - n
    free = k - 1
    # Expected runs and their variance for the found numbers of low and high characters.
    both = 2 * F.col("ups") * (n - F.col("ups"))
    runs_sd = F.sqrt(F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9)))
    # Any of the alphabets may be the one that a random string was drawn from.
    log_p = _log10_in_text(F.col("value"), F.split("value", ""), n) + n * F.log10(k) + log10(len(ALPHABETS))
    return df.select(
        "*", ((chi2 - free) / F.sqrt(2 * free)).alias("z_uniform"),
        F.when(both > 0, (F.col("turns") - both / n) / runs_sd).otherwise(F.lit(-99.0)).alias("z_runs"),
        F.coalesce(F.try_divide("lagged", "variance") * F.sqrt(n), F.lit(99.0)).alias("z_serial"),
        F.least(log_p, F.lit(0.0)).alias("log_p"),
    ).drop("letters", "codes", "same", "ups", "turns", "mean", "lagged", "variance", "n", "k")


def least_evidence(candidates: DataFrame, false_rate: float) -> DataFrame:
    """One row: the log10 p-value up to which candidates are findings.

    Benjamini-Hochberg on p-values in steps of a tenth of a decade, of which
    there are a few thousand at most however many candidates there are.
    """
    step = F.greatest(F.ceil(F.col("log_p") * 10), F.lit(-4000))
    bins = candidates.groupBy(step.alias("step")).agg(F.count("*").alias("n"))
    up_to = Window.orderBy("step")
    passes = F.col("step") / 10 <= F.log10(F.sum("n").over(up_to) * false_rate / F.sum("n").over(Window.partitionBy()))
    return bins.select("step", passes.alias("passes")).agg(
        F.coalesce(F.max(F.when(F.col("passes"), F.col("step"))) / 10, F.lit(-1e9)).alias("limit"))


def find_secrets(docs: DataFrame, false_rate: float = 0.01, most_z: float = 3.5) -> DataFrame:
    """One row per document: ``doc_id, document_key, spans``.

    ``spans`` holds (start, nth, kind, end) in code points, end exclusive,
    sorted by start and then in the order of the kinds. Known forms are always
    findings; runs of code characters outside them are findings of kind
    ``random`` if the battery takes them for random and the false-discovery
    rule accepts them. Null and empty texts have no spans; repeated documents
    each get a row; other columns are ignored.
    """
    forms = [*KNOWN_FORMS, CANDIDATE]
    text = F.coalesce(docs["text"], F.lit(""))
    pieces = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", document_key(docs).alias("document_key"),
        F.array(*[_matches(text, kind, pattern, group) for kind, pattern, group, _ in forms]).alias("kinds"),
    ).select("row", "doc_id", "document_key", F.posexplode("kinds").alias("nth", "found"),
    ).select("row", "doc_id", "document_key", "nth", F.posexplode_outer("found").alias("k", "m"),
    ).where("nth = 0 OR m.match IS NOT NULL")
    so_far = Window.partitionBy("row", "nth").orderBy("k")
    least = F.get(F.array(*[F.lit(f[3]) for f in forms]), F.col("nth"))
    found = pieces.select(
        "row", "doc_id", "document_key", "nth", "m.kind", "m.value", F.char_length("m.match").cast("long").alias("length"),
        F.sum(F.col("m.gap") + F.coalesce(F.char_length("m.match"), F.lit(0))).over(so_far).alias("end"),
        (F.char_length("m.value") >= least).alias("accepted"))

    is_random = F.coalesce(F.col("kind") == CANDIDATE[0], F.lit(False))
    tested = randomness(found.where(is_random)).select(
        *[c for c in found.columns if c not in ("value", "accepted")],
        (F.greatest(F.abs("z_uniform"), F.abs("z_runs"), F.abs("z_serial")) <= most_z).alias("accepted"),
        "log_p")
    known = found.where(~is_random).drop("value").withColumn("log_p", F.lit(-1e12))
    scored = materialize(known.unionByName(tested))
    limit = least_evidence(scored.where(is_random), false_rate).first()["limit"]

    span = F.struct((F.col("end") - F.col("length")).alias("start"), "nth", "kind", "end")
    listed = lambda keep: F.array_sort(F.collect_list(F.when(keep & F.col("accepted"), span)))
    apart = lambda r: ~F.exists("known", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))
    return scored.groupBy("row", "doc_id", "document_key").agg(
        listed(~is_random).alias("known"), listed(is_random & (F.col("log_p") <= limit)).alias("more"),
    ).select("doc_id", "document_key", F.array_sort(F.concat("known", F.filter("more", apart))).alias("spans"))


def redact_secrets(docs: DataFrame, false_rate: float = 0.01, mark: str = "<secret>") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``.

    Every row stays, repeated ones too; null texts stay null.
    """
    spans = find_secrets(docs, false_rate).where(F.size("spans") > 0).select("document_key", "spans").dropDuplicates(["document_key"])
    whole = F.col("row.text")
    part = lambda begin, end: F.substring(whole, begin + 1, end - begin)
    step = lambda done, s: F.struct(
        F.when(s["start"] >= done["upto"], F.concat(done["out"], part(done["upto"], s["start"].cast("int")), F.lit(mark)))
        .otherwise(done["out"]).alias("out"),
        F.greatest(done["upto"], s["end"].cast("int")).alias("upto"))
    clean = F.aggregate("spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("upto")), step,
                        lambda done: F.concat(done["out"], part(done["upto"], F.char_length(whole))))
    found = packed(docs).join(spans, F.col("of_document") == F.col("document_key"), "left")
    return unpacked(found, docs, text=F.when(F.col("spans").isNull(), whole).otherwise(clean))
