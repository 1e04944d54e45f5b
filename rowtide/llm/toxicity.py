"""Scores toxicity, learning from confirmed toxic examples and unlabelled text.

Few texts are ever confirmed as harmless, so the classifier does not need any.
With the share ``prior`` of toxic texts known, the risk on harmless text is
that on all text less the toxic part. The estimate must not fall below zero, or
the model would overfit (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator").

The model is linear in how often words and beginnings of words occur, so a
word's weight is worked out once and scoring is one lookup per word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.text import split_words, windows
from rowtide.sources.tables import materialize

PREFIXES = (4, 5, 6)
TRIMMED = ".,;:!?\"'()*#$%&|<>-"
PER_WORDS = 50  # occurrences count in so many words


def word_features(word: str) -> set[str]:
    """The word in lower case and its beginnings, which end in ``*``."""
    word = word.lower().strip(TRIMMED)
    return {word, *(word[:k] + "*" for k in PREFIXES if len(word) >= k)} if word else set()


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function that gives a text's probability to be toxic."""
        known: dict[str, float] = {}

        def weight(word: str) -> float:
            if word not in known:
                if len(known) >= 500_000:
                    known.clear()
                known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
            return known[word]

        def score(text: str | None) -> float:
            words = (text or "").split()
            total = sum(map(weight, words)) * PER_WORDS / max(len(words), PER_WORDS)
            return float(1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30))))

        return score


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                            rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk, by Adam on all rows.

    When the estimated risk on harmless text is below zero, the step goes the
    other way for that part.
    """
    x = np.vstack([positive, unlabelled]).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    p = len(positive)
    w = np.zeros(x.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = x @ w
        chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_harmless = np.logaddexp(0, z)  # logistic loss of calling a row harmless
        rest = as_harmless[p:].mean() - prior * as_harmless[:p].mean()
        pull = np.empty_like(z)
        pull[:p] = -prior * chance[:p] / p
        pull[p:] = chance[p:] / (len(z) - p)
        if rest < 0:
            pull = -pull
        else:
            pull[:p] += prior * (chance[:p] - 1) / p
        grad = x.T @ pull + decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def learn_toxicity(toxic: DataFrame, unlabelled: DataFrame, prior: float, sample_docs: int = 4_000,
                   features: int = 2_000) -> ToxicityModel:
    """Fits the model on the ``text`` of both tables, null texts left out.

    At most about ``sample_docs`` rows of the first and twice as many of the
    second are drawn, by a hash of the text. The driver gets their counts of
    the ``features`` that tell the two apart best, not the texts.
    """
    def draw(df: DataFrame, most: int, label: int) -> DataFrame:
        df = df.select("text").where("text IS NOT NULL")
        share = min(1.0, most / max(df.count(), 1))
        return df.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).select(F.lit(label).alias("toxic"), "text")

    drawn = draw(toxic, sample_docs, 1).union(draw(unlabelled, 2 * sample_docs, 0))
    # Near copies share their least shingle; one of them is enough, or its words would seem typical.
    shingles = windows(F.col("words"), 5, lambda _, ws: F.xxhash64(*ws))
    drawn = drawn.withColumn("words", split_words(F.col("text"))).withColumn("least", F.coalesce(F.array_min(shingles), F.xxhash64("text")))
    drawn = materialize(drawn.dropDuplicates(["toxic", "least"]).drop("least", "words"))
    n = {r["toxic"]: r["n"] for r in drawn.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2 or not 0 < prior < 1:
        return ToxicityModel({}, float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for label, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                seen.update((f, label) for f in set().union(*map(word_features, set(text.split()))))
            if seen:
                yield pa.record_batch({"feature": [f for f, _ in seen], "toxic": pa.array([y for _, y in seen], pa.int64()),
                                       "n": pa.array(seen.values(), pa.int64())})

    of = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0)) / n[label]
    told = drawn.mapInArrow(occurring, "feature string, toxic long, n long").groupBy("feature").agg(
        of(1).alias("p"), of(0).alias("u")).where(F.col("p") >= max(0.005, 4 / n[1]))
    both = (F.col("p") * n[1] + F.col("u") * n[0]) / (n[1] + n[0])
    apart = F.abs(F.col("p") - F.col("u")) / F.sqrt(both * (1 - both) * (1 / n[1] + 1 / n[0]) + 1e-9)
    told = told.where(apart >= 4)  # standard errors
    index = {r["feature"]: i for i, r in enumerate(told.orderBy(apart.desc(), "feature").limit(features).collect())}

    def rates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                words = text.split()
                row = np.zeros(len(index), np.float32)
                for word, k in Counter(words).items():
                    for f in word_features(word) & index.keys():
                        row[index[f]] += k * PER_WORDS / max(len(words), PER_WORDS)
                rows.append(row.tobytes())
            yield pa.record_batch({"toxic": batch["toxic"], "row": pa.array(rows, pa.binary())})

    rows = drawn.mapInArrow(rates, "toxic int, row binary").toArrow()
    table = np.frombuffer(b"".join(rows["row"].to_pylist()), np.float32).reshape(len(rows), len(index))
    label = rows["toxic"].to_numpy() == 1
    weights, bias = fit_positive_unlabelled(table[label], table[~label], prior)
    return ToxicityModel({f: float(weights[i]) for f, i in index.items()}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, toxicity) of each whole text, from 0 to 1.

    Null and empty texts have the score of a text without known words. Repeated
    documents each get a row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "toxicity": pa.array(map(score, batch["text"].to_pylist()), pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, toxicity double")
