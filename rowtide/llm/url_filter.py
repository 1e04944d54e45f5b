"""Judges URLs by host rules and by pattern rules.

A pattern rule is a regular expression together with the literal tokens that
any match contains. Each rule is filed under the one of its tokens that is
rarest in the URLs at hand, so a URL's tokens fetch a handful of candidates
and only those run their expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = r"[a-z0-9]+"


@dataclass(frozen=True)
class HostRule:
    """Allows or blocks a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PatternRule:
    """Blocks URLs in lower case that match ``pattern``; ``tokens`` are whole
    runs of letters and digits that every match contains."""

    pattern: str
    tokens: tuple[str, ...]


# Advertising, tracking, adult and gambling sites, log-in and shop pages.
PATTERNS = [PatternRule(rf"://[^/?#]*\b{w}\b", (w,)) for w in (
    "ads", "adserver", "doubleclick", "track", "tracker", "adult", "porn", "xxx", "sex", "casino", "betting")]
PATTERNS += [PatternRule(rf"[/?&]{w}\b", (w,)) for w in ("login", "signin", "signup", "checkout", "cart", "unsubscribe")]
PATTERNS += [PatternRule(r"/wp-admin/", ("wp", "admin")), PatternRule(r"/cgi-bin/.*\bad\b", ("cgi", "bin", "ad"))]


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty for null and without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def index_patterns(urls: DataFrame, patterns: list[PatternRule]) -> dict[str, list[re.Pattern]]:
    """The expressions by their rarest token in the ``url`` column."""
    wanted = sorted({t for r in patterns for t in r.tokens})
    tokens = urls.select(F.explode(F.regexp_extract_all(F.lower("url"), F.lit(TOKEN), F.lit(0))).alias("token"))
    seen = {r["token"]: r["n"] for r in tokens.where(F.col("token").isin(wanted)).groupBy("token").agg(F.count("*").alias("n")).collect()}
    index: dict[str, list[re.Pattern]] = {}
    for rule in patterns:
        index.setdefault(min(rule.tokens, key=lambda t: (seen.get(t, 0), t)), []).append(re.compile(rule.pattern))
    return index


def judge_urls(pages: DataFrame, hosts: list[HostRule], patterns: list[PatternRule] = PATTERNS) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    The longest host rule that fits decides and is named in ``rule``. Without
    one, ``rule`` is null and the URL is blocked if a pattern matches. Null URLs
    and those without ``://`` have an empty host and path and are allowed unless a
    pattern matches. Repeated pages each get a row; other columns are ignored.
    """
    index = index_patterns(pages, patterns)
    by_host: dict[str, list[HostRule]] = {}
    for rule in sorted(hosts, key=lambda r: -len(r.path)):
        by_host.setdefault(rule.host, []).append(rule)

    def judge(url: str | None) -> tuple[str, str, str | None, str]:
        host, path = host_and_path(url)
        labels = host.split(".")
        for i in range(len(labels)):  # from the whole host to its last label
            for rule in by_host.get(".".join(labels[i:]), []):
                if path.startswith(rule.path):
                    return host, path, rule.name, rule.verdict
        low = (url or "").lower()
        hit = any(p.search(low) for t in set(re.findall(TOKEN, low)) for p in index.get(t, []))
        return host, path, None, "block" if hit else "allow"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(map(judge, batch["url"].to_pylist()))
            yield pa.record_batch({"page_id": batch["page_id"]} | {
                c: pa.array([m[i] for m in made], pa.string()) for i, c in enumerate(("host", "path", "rule", "verdict"))})

    return pages.select("page_id", "url").mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")
