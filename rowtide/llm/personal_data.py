"""Finds personal data: e-mail and network addresses, card and phone numbers.

Complete ones are found by their form. A skip-chain conditional random field then
looks for the incomplete ones, such as a phone number without its country code
or an address that is named again without its domain. It labels the words with a
digit or ``@``; all others are plain. Neighbours in the text are linked, and so
are words of a document that are equal or similar, however far apart. Messages
passed along the links until they settle make the labels of a document agree.

The field is learned from the corpus, by pseudo-likelihood: how each word's label
follows from its shape and from the labels it is linked to. Only counts of
equal cases are needed, so all documents take part and few rows are gathered.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
SPANS = "array<struct<start:int,kind:string,end:int,known:boolean>>"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No number begins inside a run of digits, so that long runs are read only once.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile("[^\x20\x09-\x0D]+")
TELLING = re.compile("[0-9@]")
NOT_DIGITS, NOT_ALPHANUMERIC = re.compile("[^0-9]+"), re.compile("[^0-9A-Za-z]+")
AROUND = ".,;:!?\"'<>[]{}"
UNSEEN = 3.0
LEAST_KEY = 6  # shorter words may be equal by chance


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")  # an address begins at ``free`` at the earliest
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def find_known(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of complete personal data, kinds by their place in
    ``KINDS``; those of one kind don't overlap. Takes time in proportion to the text."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def shape(word: str) -> tuple[str, ...]:
    """What a word looks like, one trait after the other. The ``+`` of complete
    phone numbers is no trait, as it is what incomplete ones lack."""
    digits = len(NOT_DIGITS.sub("", word))
    letters = len(NOT_ALPHANUMERIC.sub("", word)) - digits
    size = digits if digits <= 4 else next(k for k in (6, 7, 9, 12, 19, 1 << 62) if digits <= k)
    return (f"digits {size}", f"letters {(letters > 0) + (letters > digits)}", f"at {'@' in word}", f"dots {min(word.count('.'), 3)}",
            f"dash {'-' in word}", f"bracket {'(' in word or ')' in word}",
            f"check {passes_luhn(word) if digits >= 12 and word.isdigit() and word.isascii() else None}")


def _keys(word: str) -> set[str]:
    """Words that share one of these are similar: the last digits of a number, an
    address or the part before its ``@``."""
    plain = NOT_ALPHANUMERIC.sub("", word).lower()
    if plain.isdigit():
        return {plain[-7:]} if len(plain) >= 7 else set()
    return {k for k in (plain, NOT_ALPHANUMERIC.sub("", word.partition("@")[0]).lower()) if len(k) >= LEAST_KEY}


@dataclass
class Words:
    """The words with a digit or ``@`` of some texts, and the links between them."""
    place: list  # (text, word of the text, start, end)
    shapes: list
    label: list  # by complete personal data; 0 for any other word
    chain: list  # pairs of neighbours
    skip: list  # pairs of similar words

    def __init__(self):
        self.place, self.shapes, self.label, self.chain, self.skip = [], [], [], [], []

    def add(self, nth: int, text: str, known: list[tuple[int, int, int]]) -> None:
        first, groups, upcoming, covering = len(self.place), {}, 0, []
        for k, m in enumerate(WORD.finditer(text)):
            if not TELLING.search(m[0]):
                continue
            core = m[0].strip(AROUND)
            start = m.start() + m[0].find(core)
            end = start + len(core)
            while upcoming < len(known) and known[upcoming][0] < end:
                covering.append(known[upcoming])
                upcoming += 1
            covering = [s for s in covering if s[2] > start]
            i = len(self.place)
            if i > first and self.place[-1][1] == k - 1:
                self.chain.append((i - 1, i))
            self.place.append((nth, k, start, end))
            self.shapes.append(shape(core))
            self.label.append(1 + min(s[1] for s in covering) if covering else 0)
            for key in _keys(core):
                groups.setdefault(key, []).append(i)
        for same in groups.values():
            # All are linked to one of them, a labelled one if there is any, so links are few and paths short.
            hub = next((i for i in same if self.label[i]), same[0])
            self.skip += [(hub, i) for i in same if i != hub]


def _cases(words: Words) -> Counter:
    """Counts of ``(label, shape, left, right, similar)``: a word's label with those
    of its links, -1 for none. An unlabelled word that is similar to a labelled
    one may well be personal data, so it is no example of either."""
    left, right, similar = ([-1] * len(words.place) for _ in range(3))
    for i, j in words.chain:
        right[i], left[j] = words.label[j], words.label[i]
    for i, j in words.skip:
        similar[i], similar[j] = words.label[j], max(similar[j], words.label[i])
    return Counter(case for case in zip(words.label, words.shapes, left, right, similar) if case[0] or case[4] <= 0)


@dataclass
class Field:
    """Log potentials: of labels for each trait, and of pairs of labels for both kinds of links."""
    traits: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray

    def of_shape(self, traits: tuple[str, ...], left: bool, right: bool) -> np.ndarray:
        """The potentials of a word alone; a shape that the corpus doesn't have is likely plain."""
        whole = " ".join(traits)
        out = np.eye(len(LABELS))[0] * (0.0 if whole in self.traits else UNSEEN)
        for t in (*traits, whole, f"left {left}", f"right {right}", "any"):
            out += self.traits.get(t, 0.0)
        return out


def fit_field(cases: list[tuple], steps: int = 500, rate: float = 0.1, decay: float = 1e-4, agree: float = 6.0) -> Field:
    """Maximises the pseudo-likelihood of counted cases, ``(label, shape, left,
    right, similar, n)``, by Adam. Counts are damped, so that rare labels matter.

    Weights are drawn towards zero, but those of similar words towards ``agree``
    where both have one label, as a corpus may repeat few personal data.
    """
    named = [(*c[1], " ".join(c[1]), f"left {c[2] >= 0}", f"right {c[3] >= 0}", "any") for c in cases]
    index = {t: i for i, t in enumerate(sorted({t for ts in named for t in ts}))}
    k, size = len(LABELS), len(index)
    x = np.zeros((len(cases), size + 2 * k), np.float32)
    for row, ts, (_, _, left, right, similar, _) in zip(x, named, cases):
        row[[index[t] for t in ts]] = 1
        for other, offset in ((left, size), (right, size), (similar, size + k)):
            if other >= 0:
                row[offset + other] += 1
    y = np.eye(k, dtype=np.float32)[[c[0] for c in cases]]
    weight = np.sqrt(np.array([c[5] for c in cases], np.float32))[:, None]
    weight /= max(weight.sum(), 1)
    usual = np.zeros((x.shape[1], k), np.float32)
    usual[size + k:] = agree * np.eye(k)
    w = usual.copy()
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        grad = x.T @ ((p / p.sum(axis=1, keepdims=True) - y) * weight) + decay * (w - usual)
        for at in (size, size + k):  # a link reads the same from both ends
            grad[at:at + k] = (grad[at:at + k] + grad[at:at + k].T) / 2
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Field({t: w[i] for t, i in index.items()}, w[size:size + k], w[size + k:])


def label_chances(words: Words, field: Field, rounds: int = 20) -> np.ndarray:
    """The probability of each label for each word, by loopy belief propagation.

    Complete personal data keep their label and pass it on.
    """
    n, k = len(words.place), len(LABELS)
    beside = np.zeros((2, n), bool)
    for i, j in words.chain:
        beside[1, i] = beside[0, j] = True
    held: dict[tuple, np.ndarray] = {}
    own = np.empty((n, k))
    for i, case in enumerate(zip(words.shapes, *beside.tolist())):
        if case not in held:
            held[case] = field.of_shape(*case)
        own[i] = held[case]
    fixed = np.array(words.label, int)
    own[fixed > 0] = -30.0
    own[fixed > 0, fixed[fixed > 0]] = 0.0

    links = np.array(words.chain + words.skip, int).reshape(-1, 2)
    pair = np.concatenate([np.repeat(field.chain[None], len(words.chain), 0), np.repeat(field.skip[None], len(words.skip), 0)])
    source, target = np.concatenate([links, links[:, ::-1]]).T
    pair, back = np.concatenate([pair, pair]), np.roll(np.arange(2 * len(links)), len(links))
    messages, belief = np.zeros((len(source), k)), own
    for _ in range(rounds if len(links) else 0):
        through = (belief[source] - messages[back])[:, :, None] + pair
        top = through.max(axis=1)
        new = top + np.log(np.exp(through - top[:, None]).sum(axis=1))
        new = (messages + new - new.max(axis=1, keepdims=True)) / 2  # damped, so that loops settle
        moved = np.abs(new - messages).max()
        messages = new
        belief = own + np.stack([np.bincount(target, messages[:, c], n) for c in range(k)], axis=1)
        if moved < 1e-3:
            break
    p = np.exp(belief - belief.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def find_spans(texts: list[str | None], field: Field, least: float) -> list[list[dict]]:
    """The spans of each text, by start and kind."""
    known = [find_known(t) if t and TELLING.search(t) else [] for t in texts]
    spans = [[(start, kind, end, True) for start, kind, end in found] for found in known]
    words = Words()
    for nth, text in enumerate(texts):
        if text and TELLING.search(text):
            words.add(nth, text, known[nth])
    if words.place:
        chances = label_chances(words, field)
        best = chances.argmax(axis=1)
        run = []  # neighbours of one label, a span if any of them is sure
        for i in [*np.flatnonzero((best > 0) & (np.array(words.label) == 0)).tolist(), None]:
            if run and (i is None or words.place[i][:2] != (words.place[run[-1]][0], words.place[run[-1]][1] + 1) or best[i] != best[run[-1]]):
                if chances[run].max() >= least:
                    nth, _, start, _ = words.place[run[0]]
                    spans[nth].append((start, int(best[run[0]]) - 1, words.place[run[-1]][3], False))
                run = []
            run.append(i)
    return [[{"start": s, "kind": KINDS[kind], "end": e, "known": sure} for s, kind, e, sure in sorted(found)] for found in spans]


def learn_field(docs: DataFrame) -> Field:
    """Learns from every ``text``. Gathers one row for each distinct case, of which
    there are few, however large the corpus; without any, nothing is added to
    complete personal data."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words()
            for nth, text in enumerate(batch["text"].to_pylist()):
                words.add(nth, text, find_known(text))
            cases = _cases(words)
            if cases:
                label, traits, left, right, similar = zip(*cases)
                yield pa.record_batch({"label": label, "traits": list(map(list, traits)), "left": left, "right": right, "similar": similar,
                                       "n": list(cases.values())})

    telling = docs.select("text").where(F.col("text").rlike(TELLING.pattern))
    keys = ["label", "traits", "left", "right", "similar"]
    cases = telling.mapInArrow(count, "label long, traits array<string>, left long, right long, similar long, n long").groupBy(
        *keys).agg(F.sum("n").alias("n")).orderBy(*keys).collect()
    return fit_field([(r.label, tuple(r.traits), r.left, r.right, r.similar, r.n) for r in cases])


def find_personal_data(docs: DataFrame, field: Field, least: float = 0.9) -> DataFrame:
    """``(doc_id, spans)`` of each document, in code points, by start and kind.

    Spans that are ``known`` are complete; the others have a word whose label has
    a probability of ``least`` or more. Null and empty texts have none. Repeated rows each get a
    row; other columns are ignored. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"start": pa.int32(), "kind": pa.string(), "end": pa.int32(), "known": pa.bool_()}))
        for batch in batches:
            spans = find_spans(batch["text"].to_pylist(), field, least)
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(spans, kind)})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, spans {SPANS}")


def mask_personal_data(docs: DataFrame, field: Field, least: float = 0.9) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind,
    such as ``<phone>``; where pieces overlap, by the kind of the first."""
    def mask(text: str | None, spans: list[dict]) -> str | None:
        kept, end = [], 0
        for s in spans:
            if s["start"] >= end:
                kept += [text[end:s["start"]], f"<{s['kind']}>"]
            end = max(end, s["end"])
        return "".join([*kept, text[end:]]) if spans else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            masked = pa.array(map(mask, texts, find_spans(texts, field, least)), pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", masked)

    return docs.mapInArrow(run, docs.schema)
