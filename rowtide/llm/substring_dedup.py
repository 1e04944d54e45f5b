"""Removes passages that an earlier document already holds.

A Rabin-Karp hash stands for each window of ``length`` words. Grouping equal
hashes over all documents tells which windows also start in a document with a
smaller id. Overlapping windows of that kind merge into maximal intervals,
whose words go.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.key_lookup import Texts, WordHashes, lookup

BASE = 0x9E3779B97F4A7C13  # odd, so that its powers have inverses modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hashes of all runs of ``length`` codes, modulo 2**64.

    A running sum of ``code * BASE**position`` gives each run as a difference,
    which is then moved back to position 0.
    """
    n = len(codes)
    if n < length:
        return np.zeros(0, np.uint64)
    powers = np.full(n, BASE, np.uint64)
    powers[0] = 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * np.cumprod(powers), out=sums[1:])
    back = np.full(n - length + 1, INVERSE, np.uint64)
    back[0] = 1
    hashes = (sums[length:] - sums[:-length]) * np.cumprod(back)
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(BASE)  # spread over all buckets


def _windows(texts: Texts, length: int, hashes: WordHashes):
    """Start and document of each window, the distinct hashes, the first
    document of each, and which hash each window has."""
    sizes = [len(ws) for ws in texts.words]
    doc = np.repeat(np.arange(len(sizes)), sizes)
    codes = np.concatenate([np.zeros(0, np.uint64), *map(hashes.of, texts.words)])
    found = window_hashes(codes, length)
    starts = np.flatnonzero(doc[:len(found)] == doc[length - 1:]) if len(found) else np.zeros(0, int)
    keys, first, key = np.unique(found[starts], return_index=True, return_inverse=True)
    return starts, texts.order[doc[starts]], keys, texts.order[doc[starts[first]]], key


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """One row per document: ``doc_id, n_words, removed, kept_text``.

    ``removed`` lists the removed intervals of words as (start, end), end
    exclusive, and ``kept_text`` is the rest, joined by one space. Windows are
    judged on the input. A repeat within one document stays, as do those among
    documents with equal ids; a null id counts as smaller than any other. Null
    and empty texts have no words; other columns are ignored.
    """
    hashes = WordHashes()

    def ask(texts: Texts):
        _, _, keys, first, _ = _windows(texts, length, hashes)
        return keys, first

    def settle(first: np.ndarray, starts: np.ndarray, group: np.ndarray):
        earliest = np.minimum.reduceat(first, starts) if len(starts) else first
        return earliest[group] < first, np.zeros(0, np.int64)

    def finish(texts: Texts, earlier: np.ndarray, _: np.ndarray) -> pa.Table:
        starts, doc, _, first, key = _windows(texts, length, hashes)
        repeated = starts[earlier[key] | (doc > first[key])]
        sizes = np.array([len(ws) for ws in texts.words])
        change = np.zeros(sizes.sum() + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + length, -1)
        gone = np.cumsum(change)[:-1] > 0
        removed, kept, at = [], [], 0
        for ws in texts.words:
            here = gone[at:at + len(ws)]
            at += len(ws)
            if here.any():
                edges = np.flatnonzero(np.diff(here, prepend=False, append=False)).reshape(-1, 2)
                removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
                ws = compress(ws, (~here).tolist())
            else:
                removed.append([])
            kept.append(b" ".join(ws).decode())
        return pa.table({
            "doc_id": texts.doc_ids, "n_words": sizes,
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept_text": kept})

    return lookup(docs, ask, settle, finish,
                  "doc_id long, n_words long, removed array<struct<start:long,end:long>>, kept_text string", bool)
