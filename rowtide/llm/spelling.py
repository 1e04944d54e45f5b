"""Groups the spelling variants of words by permuterm rotations.

A word gets a terminator, and its rotations are sorted with those of all words.
The rotation that begins just after an edited character has that character last,
so words that differ only there share the rotation's beginning: ``colour`` and
``colxur`` meet at ``ur|col``. ``colur``, which lacks the character, has that
very beginning as a whole rotation. Each beginning thus holds words one edit
apart, one shorter word at most and fewer others than the alphabet has letters.
A scan of these small groups gives each word the number of its neighbours and
the most frequent one, without building pairs. Beginnings are held as digests
of 128 bits, so that long words don't take room for each of their rotations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rowtide.sources.tables import materialize

NOT_LETTERS = "[^A-Za-zÀ-ÿ]+"
AT_ONCE = 500  # texts
TERMINATOR = b"|"
WHOLE, EDITED, SHORTENS = range(3)


def count_words(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """``(word, n)``: how often ``text`` has each run of letters, A-Z in lower case."""
    def long_words(texts: pa.Array) -> pa.Array:
        words = pc.split_pattern_regex(texts, NOT_LETTERS).flatten()
        return words.filter(pc.greater_equal(pc.utf8_length(words), least_length))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few texts are split at a time, as their words take several times their room.
            words = [long_words(batch["text"].slice(at, AT_ONCE)) for at in range(0, len(batch), AT_ONCE)]
            found = pa.Table.from_struct_array(pa.chunked_array(words, pa.string()).value_counts())
            yield from pa.table({"word": pc.ascii_lower(found["values"]), "n": found["counts"]}).to_batches()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(word: str) -> Iterator[tuple[bytes, int]]:
    """Digests of where the word's rotations meet others, each with a role: ``WHOLE``
    for all of a rotation, else ``EDITED``, or ``SHORTENS`` if leaving out the
    rotation's last character gives a word that no other rotation gives."""
    letters = word.encode("latin-1")
    size, around = len(letters), memoryview(letters + TERMINATOR + letters)
    for k in range(size + 1):
        yield xxh3_128_digest(around[k:k + size + 1]), WHOLE
    for k in range(size):
        # Leaving out either of two equal letters in a row gives the same word; the first one counts.
        yield xxh3_128_digest(around[k + 1:k + size + 1]), EDITED if k and letters[k] == letters[k - 1] else SHORTENS


def near_words(words: DataFrame) -> DataFrame:
    """``(rank, n_near, best)`` of the words of ``(word, rank)`` that have neighbours,
    other words one inserted, deleted or replaced character away: how many, and
    the least rank of them."""
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = ((beginning, rank, role) for word, rank in zip(batch["word"].to_pylist(), batch["rank"].to_pylist())
                    for beginning, role in rotations(word))
            while some := list(islice(rows, 20_000)):
                yield pa.record_batch(dict(zip(("beginning", "rank", "role"), map(pa.array, zip(*some)))))

    rank, role = F.col("rank"), F.col("role")
    groups = words.select("word", "rank").mapInArrow(rotate, "beginning binary, rank long, role long").groupBy("beginning").agg(
        F.min(F.when(role == WHOLE, rank)).alias("shorter"),
        F.array_sort(F.collect_list(F.when(role != WHOLE, F.struct("rank", (role == SHORTENS).alias("shortens"))))).alias("edited"))
    # Most groups have one word only.
    groups = groups.where(F.size("edited") > F.when(F.col("shorter").isNull(), 1).otherwise(0))
    shorter, longer = F.col("shorter"), F.filter("edited", lambda w: w["shortens"])

    def of_edited(w, nth):
        """The others of the group, and the shorter word."""
        rival, also = F.get("edited", F.when(nth == 0, 1).otherwise(0))["rank"], F.when(w["shortens"], shorter)
        return F.struct(w["rank"].alias("rank"), (F.size("edited") - 1 + also.isNotNull().cast("int")).alias("near"),
                        F.least(rival, also).alias("best"))

    of_shorter = F.when(shorter.isNotNull(), F.struct(
        shorter.alias("rank"), F.size(longer).alias("near"), F.get(longer, F.lit(0))["rank"].alias("best")))
    found = groups.select(F.inline(F.array_compact(F.concat(F.transform("edited", of_edited), F.array(of_shorter)))))
    return found.groupBy("rank").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")).where("n_near > 0")


def group_spellings(docs: DataFrame, least_length: int = 6, least_count: int = 5, least_ratio: int = 5) -> DataFrame:
    """One row per word of ``docs``: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters, A-Z in lower case, with at least
    ``least_length`` characters and ``least_count`` occurrences (``n``). ``form``
    is the spelling that a word probably varies: the most frequent word one edit
    away, if it is at least ``least_ratio`` times as frequent; else null.
    ``root`` is the word at the end of the chain of forms, the word itself
    without a form. Null and empty texts have no words, repeated rows count each
    time, and other columns are ignored. An empty table gives no rows.
    """
    counted = count_words(docs, least_length).where(F.col("n") >= least_count)
    # Of two words, the one of lower rank is more frequent, or equally frequent and the first by code point.
    words = materialize(counted.orderBy(F.col("n").desc(), "word").withColumn("rank", F.monotonically_increasing_id()))
    forms = words.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    fits = F.col("form_n") >= least_ratio * F.col("n")
    found = materialize(words.join(near_words(words), "rank", "left").join(forms, "best", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("form")).alias("form"),
        F.when(fits, F.col("form_n")).alias("form_n")))
    # Each pass doubles how far a word sees along its chain, which gets more frequent at every step and so ends.
    roots = found.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        ahead = roots.where("word != root").select(F.col("word").alias("at"), F.col("root").alias("next"))
        if ahead.join(roots.select(F.col("root").alias("at")), "at", "left_semi").isEmpty():
            break
        roots = materialize(roots.join(ahead, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
