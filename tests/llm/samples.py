"""Small invented corpora for the tests of text operators."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile("[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{int(rng.random() ** 2 * vocabulary)}" for _ in range(n)]


def documents(seed: int = 1, n: int = 120) -> list[tuple]:
    """Texts with shared passages, copies, near copies and odd rows."""
    rng = random.Random(seed)
    passages = [prose(rng, k) for k in (13, 20, 60)]
    rows = []
    for i in range(n):
        body = prose(rng, rng.choice([0, 1, 5, 12, 13, 14, 40, 150, 400]))
        if rng.random() < 0.4:
            at = rng.randrange(len(body) + 1)
            body[at:at] = rng.choice(passages)
        text = "".join(w + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for w in body)
        if rows and rng.random() < 0.2:
            text = rng.choice(rows)[1] or ""
            if rng.random() < 0.5:
                text += " end"
        rows.append((i * 3, text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "b", "b", None]), len(text)))
    odd = [None, "", " \n\t ", " ", "É é x", "x" * 5000, "same " * 3000]
    rows += [(1000 + i, t, None, "odd", None) for i, t in enumerate(odd)]
    return [*rows, rows[5], rows[5], rows[-1]]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rows as documents, with an extra column whose name an operator may use itself."""
    return spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA + ", words string").repartition(3)


def corpus(spark: SparkSession, name: str = "sf0.001") -> DataFrame | None:
    """The documents of a table folder, if there is one."""
    root = os.environ.get("TEST_DATA_DIR")
    return spark.read.parquet(os.path.join(root, name, "documents.parquet")) if root else None


def table(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)
