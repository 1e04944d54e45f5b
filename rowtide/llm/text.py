"""Column expressions that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` does the same on pure ASCII and is faster there.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column, between: str = SPACES) -> Column:
    """The runs of characters that are not in ``between``; none for null.

    Separators at the ends are trimmed first, as a split would leave an empty
    string there.
    """
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(between))
    separator = "[" + "".join(f"\\x{ord(c):02X}" for c in between) + "]+"
    return F.when(inner != "", F.split(inner, separator)).otherwise(F.array().cast("array<string>"))


def windows(words: Column, length: int, make) -> Column:
    """``make(start, words of the window)`` for each run of ``length`` words.

    Starts count from 0; there is no window when there are fewer words.
    """
    last = F.size(words) - length
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: make(i, [F.get(words, i + k) for k in range(length)]),
    )).otherwise(F.array())


def document_key(docs: DataFrame) -> Column:
    """Identifies a document by its id and text, also where ids are null or
    repeated; rows that agree in both get equal results anyway."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``row`` and its ``of_document``, the document key, so that
    no other column can clash with a name that an operator uses."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), document_key(docs).alias("of_document"))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` out of ``row``, some of them changed."""
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
