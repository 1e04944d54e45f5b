"""Asks, for each key in each document, something about all documents.

Millions of words or word windows per document group are too many to shuffle
as rows. Documents are grouped into blocks of a few megabytes instead. A block
sends its distinct keys as sorted arrays, cut by key range into buckets; a
bucket meets the keys of all blocks, settles them, and answers each block with
an array in the order of its keys. The block then works on its texts with the
answers at hand. A key that occurs everywhere is sent once per block, so no
key makes a bucket large, and blocks and buckets both grow in number, not size,
with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
LEAST_BLOCKS = 48


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen lately."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@dataclass
class Texts:
    """The documents of a block in the order of their ids, null first."""

    doc_ids: pa.Array
    order: np.ndarray  # ids as numbers, for comparison
    text: pa.Array  # null for none

    @cached_property
    def words(self) -> list[list[bytes]]:
        """The runs of non-space characters of each text."""
        return [(t or b"").split() for t in self.text.cast(pa.binary()).to_pylist()]

    @classmethod
    def of(cls, table: pa.Table) -> Texts:
        table = table.sort_by([("doc_id", "ascending")])
        ids = table.column("doc_id").combine_chunks()
        order = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        by_id = np.argsort(order, kind="stable")  # nulls sort last above
        text = table.column("text").combine_chunks()
        return cls(ids.take(pa.array(by_id)), order[by_id], text.take(pa.array(by_id)))


def _pack(values: np.ndarray) -> bytes:
    """Bytes by significance: those that neighbours share compress well."""
    if values.dtype == bool:
        return np.packbits(values).tobytes()
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, dtype: type, n: int) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    if dtype is bool:
        return np.unpackbits(raw, count=n).astype(bool)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, n).T).view(dtype).ravel()


def lookup(
    docs: DataFrame,
    ask: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
    settle: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    finish: Callable[[Texts, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    answer_type: type = np.int64,
) -> DataFrame:
    """The rows that ``finish`` makes of the documents' texts and the answers.

    ``ask`` returns a block's distinct keys (uint64, sorted) and a number
    (int64) for each. ``settle`` gets the keys of one bucket from all blocks,
    grouped: the numbers, the start of each key's group, and the group of each
    number. It returns an answer for each number and an array of totals.
    ``finish`` gets the block's answers in the order of its keys, and the sum
    of all buckets' totals.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()["bytes"]
    blocks = max(LEAST_BLOCKS, size // BLOCK_BYTES)
    buckets = blocks
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    grouped = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    def ask_block(table: pa.Table) -> pa.Table:
        keys, numbers = ask(Texts.of(table))
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        parts = list(zip(cuts, cuts[1:]))
        return pa.table({
            "block": pa.repeat(table.column("block")[0], buckets), "bucket": np.arange(buckets),
            "keys": pa.array([_pack(keys[a:b]) for a, b in parts], pa.binary()),
            "numbers": pa.array([_pack(numbers[a:b]) for a, b in parts], pa.binary()),
        })

    def settle_bucket(table: pa.Table) -> pa.Table:
        lengths = [len(x) // 8 for x in table.column("keys").to_pylist()]
        join = lambda name, dtype: np.concatenate(
            [_unpack(x, dtype, n) for x, n in zip(table.column(name).to_pylist(), lengths)])
        keys, numbers = join("keys", np.uint64), join("numbers", np.int64)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        sorted_answers, totals = settle(numbers[order], np.flatnonzero(new), np.cumsum(new) - 1)
        answers = np.empty_like(sorted_answers)
        answers[order] = sorted_answers
        parts = np.split(answers, np.cumsum(lengths)[:-1])
        return pa.table({
            "block": table.column("block"), "bucket": table.column("bucket"), "n": pa.array(lengths, pa.int64()),
            "answers": pa.array([_pack(x) for x in parts], pa.binary()),
            "totals": pa.array([totals.tolist()] * len(lengths), pa.list_(pa.int64())),
        })

    def finish_block(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        found = np.concatenate([_unpack(x, answer_type, n) for x, n in zip(
            answers.column("answers").to_pylist(), answers.column("n").to_pylist())])
        return finish(Texts.of(texts), found, np.sum(answers.column("totals").to_pylist(), axis=0))

    asked = grouped.groupBy("block").applyInArrow(ask_block, "block long, bucket long, keys binary, numbers binary")
    answered = asked.groupBy("bucket").applyInArrow(
        settle_bucket, "block long, bucket long, n long, answers binary, totals array<long>")
    return grouped.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(finish_block, schema)
