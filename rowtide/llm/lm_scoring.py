"""Scores how likely texts are under a language model learned from the corpus.

Two scores are given. The plain one takes words as independent and counts
every word of all learning documents. The other comes from a small causal
attention model over subwords. Its vocabulary and the shares of rare subwords
come from all learning documents, and so do its weights.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable, Iterator
from copy import deepcopy
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.attention_model import AttentionModel
from rowtide.llm.key_lookup import Texts, WordHashes, lookup

END = b"\n"  # ends a text; no word can be equal to it
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SMOOTH = 0.1
AT_ONCE = 500  # texts that are split at a time


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a byte-pair tokenizer, as a file of tokens and ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Subwords(dict):
    """Subword ids of words, remembered for the words seen lately."""

    LIMIT = 600_000

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1

    def __missing__(self, word: bytes) -> list[int]:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = ids = [self.end] if word == END else self.encoding.encode_ordinary(" " + word.decode())
        return ids

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(chain(chain.from_iterable(map(self.__getitem__, words)), (self.end,)), np.int64)

    def of_tokens(self, words: list[bytes], key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of tokens that are given as places in ``words``, end to end, and how
        many each token has. Each distinct word is looked up once."""
        ids = [self[w] for w in words]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        joined = np.fromiter(chain.from_iterable(ids), np.int64, size.sum())
        each = size[key]
        ends = np.cumsum(each)
        return joined[np.arange(each.sum()) + np.repeat((np.cumsum(size) - size)[key] - ends + each, each)], each


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, A-Z in lower case, and the text of each."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    text, flat = np.repeat(np.arange(len(texts)), parts.value_lengths().to_numpy()), parts.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(full), text[full.to_numpy(zero_copy_only=False)]


def split_tokens(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct tokens of texts, and for each token in order its place among them
    and its text. Tokens are words, A-Z in lower case, and one ``END`` for each text."""
    words, text = _words(texts)
    found = words.dictionary_encode()
    text = np.concatenate([text, np.arange(len(texts))])
    key = np.concatenate([found.indices.to_numpy(), np.full(len(texts), len(found.dictionary))])
    order = np.argsort(text, kind="stable")
    return [*found.dictionary.cast(pa.binary()).to_pylist(), END], key[order], text[order]


def count_subwords(docs: DataFrame, ranks: dict[bytes, int]) -> np.ndarray:
    """How often each subword id occurs in all texts; the last id counts the texts.

    Tasks add up their own words, so no more than the vocabulary is gathered.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(ranks)
        counts = np.zeros(subwords.end + 1, np.int64)
        for batch in batches:
            parts = [_words(batch["text"].slice(at, AT_ONCE))[0] for at in range(0, len(batch), AT_ONCE)]
            found = pa.chunked_array(parts, pa.string()).value_counts()
            words, n = found.field("values").cast(pa.binary()).to_pylist(), found.field("counts").to_numpy()
            ids, each = subwords.of_tokens(words, np.arange(len(words)))
            counts += np.bincount(ids, np.repeat(n, each), len(counts)).astype(np.int64)
            counts[-1] += len(batch)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen, "n": counts[seen]})

    counts = np.zeros(max(ranks.values()) + 2, np.int64)
    found = docs.select("text").where("text IS NOT NULL").mapInArrow(run, "id long, n long")
    for r in found.groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r["id"]] = r["n"]
    return counts


def fit_model(docs: DataFrame, ranks: dict[bytes, int], first_docs: int = 2_000, share: float = 1.0,
              steps: int = 1500) -> AttentionModel:
    """Counts the subwords of all texts and trains on all of them, dealt by a hash.

    About ``first_docs`` texts give a first model. All others, in groups of as many,
    then train it further, each group in a task that reads all its texts, and the
    weights are averaged. A ``share`` below 1 leaves texts out. An empty table gives an
    untrained model.
    """
    docs = docs.select("doc_id", "text").where("text IS NOT NULL")
    counts = count_subwords(docs, ranks)
    total, subwords = int(counts[-1]), Subwords(ranks)
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    ids = lambda text: subwords.of(text.encode().lower().split())
    texts = [ids(r["text"]) for r in docs.where(chance < first_docs / max(total, 1)).toLocalIterator()]
    model = AttentionModel.new(counts)
    if not texts:
        return model
    model.train(texts, steps)

    def train_more(group: pa.Table) -> pa.Table:
        mine, own = deepcopy(model), Subwords(ranks)
        mine.train([own.of(t.encode().lower().split()) for t in group["text"].to_pylist()], steps // 3, rate=0.003, every=True)
        return pa.table({"weights": pa.array([mine.flat()], pa.list_(pa.float32()))})

    groups = math.ceil(share * total / first_docs) - 1
    if groups > 0:
        # The texts after the first ones, in order of their chance.
        group = F.floor((chance * total / first_docs) - 1)
        drawn = docs.withColumn("group", group).where((F.col("group") >= 0) & (F.col("group") < groups))
        trained = drawn.groupBy("group").applyInArrow(train_more, "weights array<float>")
        mean = trained.select(F.posexplode("weights")).groupBy("pos").agg(F.avg("col").alias("mean")).toArrow().sort_by("pos")
        if len(mean):
            model.set_flat(mean["mean"].to_numpy())
    return model


def score_texts(docs: DataFrame, learns: Callable[[int | None], bool], ranks: dict[bytes, int],
                model: AttentionModel) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the words, A-Z in lower case, and one end. ``n_known`` of them occur
    among the ``train_tokens`` of the documents for whose id ``learns`` is true.
    ``base_score`` sums log10 of their smoothed shares. ``score`` is the log10
    probability of the text where each token is as likely as the attention model
    and the shares say on average, so that words that only the corpus knows count. Null texts count as empty and have
    just an end. Repeated documents each get a row; other columns are ignored.
    """
    hashes = WordHashes()
    subwords: list[Subwords] = []  # made once per Python worker

    def tokens(texts: Texts):
        words, place, doc = split_tokens(texts.text)
        keys, key = np.unique(hashes.of(words), return_inverse=True)
        return words, place, doc, keys, key[place]

    def ask(texts: Texts):
        _, _, doc, keys, key = tokens(texts)
        used = np.array([learns(i) for i in texts.doc_ids.to_pylist()], np.float64)
        return keys, np.bincount(key, used[doc], len(keys)).astype(np.int64)

    def settle(counts: np.ndarray, starts: np.ndarray, group: np.ndarray):
        total = np.add.reduceat(counts, starts) if len(starts) else counts
        return total[group], np.array([total.sum(), (total > 0).sum()])

    def finish(texts: Texts, counts: np.ndarray, totals: np.ndarray) -> pa.Table:
        words, place, doc, _, key = tokens(texts)
        n, distinct = totals.tolist()
        seen, size = counts[key], len(texts.doc_ids)
        plain = np.log((seen + SMOOTH) / (n + SMOOTH * (distinct + 1)))
        if not subwords:
            subwords.append(Subwords(ranks))
        ids, each = subwords[0].of_tokens(words, place)
        spelt = model.id_log_probabilities(ids, np.bincount(doc, each, size).astype(np.int64))
        spelt = np.add.reduceat(spelt, np.cumsum(each) - each) if len(each) else plain
        mixed = np.logaddexp(spelt, plain) - np.log(2)
        return pa.table({
            "doc_id": texts.doc_ids, "n_tokens": np.bincount(doc, minlength=size),
            "n_known": np.bincount(doc, seen > 0, size).astype(np.int64), "train_tokens": np.full(size, int(n)),
            "base_score": np.bincount(doc, plain, size) / np.log(10), "score": np.bincount(doc, mixed, size) / np.log(10)})

    return lookup(docs, ask, settle, finish, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def tokenizer_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
