"""Identifies languages with n-gram filters that answer for all languages at once.

The frequent character n-grams of each language go into one Bloom filter whose
slots hold a bit for each language. The bits that all slots of an n-gram share
name every language that may contain it, so one lookup serves all languages. A
text is given the language that most of its n-grams belong to, after each
language's chance of a false positive is taken out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NGRAM = 4
PIECE = 1 << 20  # characters of a long text handled at once
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray | None:
    """Hashes of the n-grams of letters in lower case, with one space between
    words and at both ends; None for a text without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    first = letter.copy()  # the letters and the first character after a run of them
    first[1:] |= letter[:-1]
    codes = np.where(letter, codes, 32)[first].astype(np.uint64)
    codes = np.concatenate([np.full(1, 32, np.uint64), codes, np.full(NGRAM - 1, 32, np.uint64)])
    hashes = np.zeros(len(codes) - NGRAM + 1, np.uint64)
    for k in range(NGRAM):
        hashes = (hashes ^ codes[k:k + len(hashes)]) * _MIX[0]
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _pieces(text: str | None) -> Iterator[np.ndarray]:
    for at in range(0, len(text or ""), PIECE):
        if (grams := ngrams(text[at:at + PIECE])) is not None:
            yield grams


@dataclass
class LanguageFilter:
    """A Bloom filter with a bit per language in each slot.

    ``slots`` has a row of bytes for each slot, enough for all ``languages``,
    which are sorted from the most frequent on.
    """

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: list[np.ndarray], bits_per_gram: int = 24) -> LanguageFilter:
        size = 1 << max(10, int(np.ceil(np.log2(max(map(len, grams), default=1) * bits_per_gram))))
        slots = np.zeros((size, (len(languages) + 7) // 8), np.uint8)
        made = cls(languages, slots)
        for i, own in enumerate(grams):
            for at in made._places(own):
                slots[at, i // 8] |= 128 >> i % 8
        return made

    def _places(self, grams: np.ndarray) -> list[np.ndarray]:
        shift = np.uint64(65 - len(self.slots).bit_length())
        return [(grams * m) >> shift for m in _MIX]

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language may contain."""
        a, b, c = self._places(grams)
        found = self.slots[a] & self.slots[b] & self.slots[c]
        return np.unpackbits(found, axis=1, count=len(self.languages)).sum(axis=0, dtype=np.int64)

    def false_positives(self) -> np.ndarray:
        """Each language's chance to claim an n-gram that it does not contain."""
        full = np.unpackbits(self.slots, axis=1, count=len(self.languages)).mean(axis=0)
        return full ** len(_MIX)


def learn_languages(labelled: DataFrame, sample_docs: int = 20_000, grams_per_language: int = 20_000,
                    least_rate: float = 0.2) -> LanguageFilter:
    """Learns from ``text`` and ``lang``; rows without either are left out.

    A language has the n-grams that it uses at least ``least_rate`` times as
    often as any other language does.

    About ``sample_docs`` documents, chosen by a hash of their text, are enough
    to know a language's frequent n-grams. The driver gets those only.
    """
    docs = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts, key=lambda lang: (-counts[lang], lang))
    if not languages:
        return LanguageFilter([], np.zeros((1024, 1), np.uint8))
    each = sample_docs / len(languages)
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(each / counts[lang])) for lang in languages])
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                for grams in _pieces(text):
                    found, n = np.unique(grams, return_counts=True)
                    yield pa.record_batch({"lang": pa.repeat(lang, len(found)), "gram": found.view(np.int64), "n": n})

    grams = drawn.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Quotes and wrong labels carry n-grams of one language into another, where they stay rare.
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    grams = grams.withColumn("rate", rate).withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
    grams = grams.where((F.col("n") > 1) & (F.col("rate") >= F.col("highest") * least_rate))
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= grams_per_language)
    own = {lang: [] for lang in languages}
    for r in top.select("lang", "gram").collect():
        own[r["lang"]].append(r["gram"])
    return LanguageFilter.build(languages, [np.array(own[lang], np.int64).view(np.uint64) for lang in languages])


def identify_languages(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_share`` and ``lang_score``; these replace columns of the same names.

    ``lang_share`` is the corrected share of the text's n-grams that belong to the
    language, ``lang_score`` that share against the runner-up's, from 0 to 1. A
    text that is null or has no letter is ``und`` with 0. If no n-gram is known,
    the most frequent language is given with 0. Without any languages
    everything is ``und``. Only the text is looked at, and all of it.
    """
    kept = docs.drop("lang_pred", "lang_share", "lang_score")
    columns, wrong = kept.columns, known.false_positives()

    def judge(text: str | None) -> tuple[str, float, float]:
        hits, n = np.zeros(len(known.languages)), 0
        for grams in _pieces(text):
            hits, n = hits + known.hits(grams), n + len(grams)
        if not n or not known.languages:
            return "und", 0.0, 0.0
        share = np.clip((hits / n - wrong) / (1 - wrong), 0, 1)
        best = int(np.argmax(share))
        second = np.delete(share, best).max(initial=0.0)
        return known.languages[best], float(share[best]), float(share[best] / max(share[best] + second, 1e-12))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, share, score = zip(*map(judge, batch["text"].to_pylist())) if len(batch) else ([], [], [])
            own = {c: batch[c] for c in columns}
            yield pa.record_batch(own | {"lang_pred": pa.array(lang, pa.string()), "lang_share": pa.array(share, pa.float64()),
                                         "lang_score": pa.array(score, pa.float64())})

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema])
    return kept.mapInArrow(run, f"{schema}, lang_pred string, lang_share double, lang_score double")
