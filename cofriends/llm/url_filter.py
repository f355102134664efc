"""Allow and block lists for web addresses, matched with a trie.

Hosts are stored label by label from the right (``com``, ``example``, ``shop``), so one
walk meets a rule for a domain before the rules for its subdomains. Below a host's
node, paths are stored segment by segment. The trie is built once on the driver from
the rules the caller passes in and broadcast; its size is bounded by ``max_rules``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and a path prefix, written ``host/path``."""

    verdict: str
    pattern: str


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Nested nodes: ``hosts`` by label, ``paths`` by whole segment, ``ends`` by the start of one more segment."""
    root: dict = {}
    for rule in rules:
        host, slash, path = rule.pattern.partition("/")
        node = root
        for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".") if host else []):
            node = node.setdefault("hosts", {}).setdefault(label, {})
        *whole, last = (slash + path).split("/")
        for segment in whole:
            node = node.setdefault("paths", {}).setdefault(segment, {})
        ends = node.setdefault("ends", {})
        if last in ends and ends[last] != rule:
            raise ValueError(f"two verdicts for {rule.pattern}")
        ends[last] = rule
    return root


def longest_match(trie: dict, host: str, path: str) -> UrlRule | None:
    """The rule with the longest host that fits and, among those, the longest path."""
    nodes = [trie]
    for label in reversed(host.split(".")):
        nxt = nodes[-1].get("hosts", {}).get(label)
        if nxt is None:
            break
        nodes.append(nxt)
    segments = path.split("/")
    for node in reversed(nodes):
        found = None
        for segment in segments:
            fitting = [end for end in node.get("ends", ()) if segment.startswith(end)]
            if fitting:
                found = node["ends"][max(fitting, key=len)]
            node = node.get("paths", {}).get(segment)
            if node is None:
                break
        if found:
            return found
    return None


def filter_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
    max_rules: int = 1_000_000,
) -> DataFrame:
    """Judge every address: ``id_column, host, path, rule, verdict``.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case; the path goes on to ``?`` or ``#``. A null address, or one without ``://``,
    has an empty host and path. Where no rule fits, ``rule`` is null and the verdict is
    ``default``. Repeated rows are each judged; other columns of ``pages`` are not read.
    """
    rules = list(rules)
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules exceed the {max_rules} that one broadcast may hold")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        root = trie.value
        for hosts, paths in parts:
            found = [longest_match(root, h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(
                {
                    "rule": [r.pattern if r else None for r in found],
                    "verdict": [r.verdict if r else default for r in found],
                }
            )

    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_column), F.lit(""))
    located = pages.select(
        F.col(id_column),
        F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, pattern, 2).alias("path"),
    )
    judged = located.withColumn("judged", judge("host", "path"))
    return judged.select(id_column, "host", "path", "judged.rule", "judged.verdict")
