"""Near-duplicate documents by SimHash.

Every distinct 64-bit fingerprint within a small Hamming distance of another
must be found without comparing all pairs. By the generalised pigeonhole
principle, cut the bits into ``m`` parts with thresholds that sum to
``distance - m + 1``: two fingerprints within the distance then agree up to the
threshold in some part. Correlated bits share a part, and dynamic programming
gives each part the threshold that makes all lookups and candidates cheapest
(Qin et al., "GPH: Similarity Search in Hamming Space"). Candidates are
verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.components import components
from rowtide.llm.text import document_key, packed, unpacked
from rowtide.sources.tables import materialize

SEED = 42
# Relative costs of looking one value up and of verifying one candidate.
LOOKUP_COST, VERIFY_COST = 1.0, 0.03


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the text's word shingles, A-Z in lower case, as a signed number.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. Fewer
    words than a shingle has make one; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts.tolist(), (ends[size - 1:] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, document_key, fingerprint) of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "document_key": batch["document_key"],
                                   "fingerprint": pa.array(prints, pa.int64())})

    return docs.select("doc_id", document_key(docs).alias("document_key"), "text").mapInArrow(
        run, "doc_id long, document_key long, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how often each two bits are set together.

    Every task sums its own 64 x 64 table; Spark adds the tables up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, together = 0, np.zeros((64, 64))
        for batch in batches:
            raw = batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            n, together = n + len(bits), together + bits.T @ bits
        yield pa.record_batch({"cell": np.arange(4097), "n": np.append(together.ravel(), n).astype(np.int64)})

    cells = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = np.zeros(4097)
    for r in cells.collect():
        table[r["cell"]] = r["n"]
    return int(table[-1]), table[:-1].reshape(64, 64)


def correlated_parts(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Cuts the bits into equal parts, each grown from the bits that vary most alike."""
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    alike = np.abs(together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    free, cut = set(range(64)), []
    for size in [len(x) for x in np.array_split(range(64), parts)]:
        part = [max(free, key=lambda i: (alike[i, list(free)].max(), -i))]
        free.discard(part[0])
        while len(part) < size:
            part.append(max(free, key=lambda i: (alike[i, part].sum(), -i)))
            free.discard(part[-1])
        cut.append(sorted(part))
    return cut


def allocate(n: int, differ: np.ndarray, parts: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, -1 for an unused part, and their cost.

    ``differ`` is the chance that two fingerprints differ in each bit. It gives
    the expected number of candidates of each part and threshold.
    """
    best = {0: (0.0, [])}
    for part in parts:
        chance = np.array([1.0])
        for bit in part:
            chance = np.convolve(chance, [1 - differ[bit], differ[bit]])
        nxt: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                more = 0.0 if t < 0 else n * (1 + sum(comb(len(part), d) for d in range(t + 1))) * LOOKUP_COST \
                    + n * n / 2 * chance[:t + 1].sum() * VERIFY_COST
                if used + t + 1 not in nxt or cost + more < nxt[used + t + 1][0]:
                    nxt[used + t + 1] = cost + more, [*chosen, t]
        best = nxt
    return best[distance + 1]


def plan_lookups(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each part to look up."""
    n, together = bit_statistics(prints)
    p = np.diag(together) / max(n, 1)
    options = []
    for m in range(1, distance + 3):
        parts = correlated_parts(n, together, m)
        cost, thresholds = allocate(max(n, 2), 2 * p * (1 - p), parts, distance)
        options.append((cost, [(part, t) for part, t in zip(parts, thresholds) if t >= 0]))
    return min(options, key=lambda o: o[0])[1]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b) of all distinct fingerprints ``a < b`` that differ in 1 to ``distance`` bits.

    A pair may be listed once for each part that finds it.
    """
    signed = lambda bits: int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))
    parts = plan_lookups(prints, distance)
    value = lambda bits: F.col("fingerprint").bitwiseAND(F.lit(signed(bits)))
    entry = lambda i, v: F.struct(F.lit(i).alias("part"), v.alias("value"))
    index = F.array(*[entry(i, value(bits)) for i, (bits, _) in enumerate(parts)])

    def neighbours(i: int, bits: list[int], t: int):
        flips = [signed(flip) for d in range(t + 1) for flip in combinations(bits, d)]
        return F.transform(F.lit(flips), lambda flip: entry(i, value(bits).bitwiseXOR(flip)))

    probes = F.concat(*[neighbours(i, bits, t) for i, (bits, t) in enumerate(parts)])
    a = prints.select(F.col("fingerprint").alias("a"), F.explode(probes).alias("key")).select("a", "key.*")
    b = prints.select(F.col("fingerprint").alias("b"), F.explode(index).alias("key")).select("b", "key.*")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return a.join(b, (a["part"] == b["part"]) & (a["value"] == b["value"]) & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id, document_key, fingerprint, group, component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked. ``group`` is the smallest fingerprint that links lead to and tells
    groups apart; ``component_id`` is the smallest doc_id of the group (null if
    all are null), which groups can share where ids are null or repeated. Null
    and empty texts have fingerprint 0 and are linked like others. Repeated
    documents each get a row; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = components(near_links(distinct, distance))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("vertex"), "left").select(
        F.col("fingerprint").alias("of"), "least", F.coalesce("root", "fingerprint").alias("group"))
    named = grouped.groupBy("group").agg(F.min("least").alias("component_id")).withColumnRenamed("group", "of_group")
    named = grouped.join(named, F.col("group") == F.col("of_group")).select("of", "group", "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("of")).select(
        "doc_id", "document_key", "fingerprint", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Of repeated rows one stays, and of all null and empty texts. An empty table
    gives no rows.
    """
    groups = near_duplicates(docs, shingle, distance)
    first = groups.groupBy("group").agg(F.min(F.struct("doc_id", "document_key"))["document_key"].alias("keep"))
    single = packed(docs).dropDuplicates(["of_document"])
    return unpacked(single.join(first, F.col("of_document") == F.col("keep"), "left_semi"), docs)
