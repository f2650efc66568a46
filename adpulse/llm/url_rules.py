"""Allow and block decisions for URLs, by the longest matching entry of a rule list.

The entries form a trie over the labels of the host, from the last to the first, and then over the segments
of the path. Every task walks it once per URL, so the work doesn't depend on the number of entries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """What to do with the URLs of `host` and its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str


class _Node:
    """A place in the trie: what follows by label or segment, and the rules that end here.

    A rule may end within a path segment; `ends` holds them by the part of the segment that they name, and
    `sizes` the lengths of these parts.
    """

    __slots__ = ("ends", "following", "paths", "sizes")

    def __init__(self):
        self.following: dict[str, _Node] = {}
        self.paths: _Node | None = None
        self.ends: dict[str, Rule] = {}
        self.sizes: set[int] = set()

    def next(self, key: str) -> _Node:
        return self.following.setdefault(key, _Node())


def rule_trie(rules: Iterable[Rule]) -> _Node:
    """The trie of all rules. Of several for one host and path, the last counts."""
    root = _Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.next(label)
        node.paths = node = node.paths or _Node()
        *segments, last = rule.path.split("/")
        for segment in segments:
            node = node.next(segment)
        node.ends[last] = rule
        node.sizes.add(len(last))
    return root


def longest_match(trie: _Node, host: str, path: str) -> Rule | None:
    """The rule with the longest host that fits, and of these the one with the longest path."""
    best, node, segments = None, trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node.following.get(label)
        if node is None:
            break
        best = _longest_path(node.paths, segments) or best
    return best


def _longest_path(node: _Node | None, segments: list[str]) -> Rule | None:
    best = None
    for segment in segments:
        if node is None:
            break
        fitting = [size for size in node.sizes if size <= len(segment) and segment[:size] in node.ends]
        if fitting:
            best = node.ends[segment[: max(fitting)]]
        node = node.following.get(segment)
    return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW) -> DataFrame:
    """`page_id, host, path, rule, verdict` for every row of `pages` (`page_id, url`).

    The host lies between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case; the path
    follows it up to `?` or `#`. Both are empty if the URL is null or has no `://`. `rule` is the host and path
    of the longest rule that fits, null if none does; then `default` is the verdict. Repeated rows are judged
    each, and other columns of `pages` are left out. The rules are sent to every task, so their number
    is bounded by the list that the caller holds.
    """
    trie = pages.sparkSession.sparkContext.broadcast(rule_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_match(trie.value, host, path) for host, path in zip(hosts, paths, strict=True)]
            rows = [(rule.host + rule.path, rule.verdict) if rule else (None, default) for rule in found]
            yield pd.DataFrame(rows, columns=["rule", "verdict"])

    def part(group: int):
        return F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))

    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = pages.select("page_id", host.alias("host"), part(2).alias("path"))
    return split.withColumn("judged", judged("host", "path")).select("page_id", "host", "path", "judged.rule", "judged.verdict")
