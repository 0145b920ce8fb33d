"""Allow and block URLs by a trie over reversed host labels and path segments.

The rules are packed into one trie on the driver and broadcast; each URL then
walks its host labels from the right and, at each host that has rules, its path
segments from the left. Of all the rules met on the way the longest decides, so
an allowed section can lie inside a blocked host and the other way round.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.shared import read_table

ALLOW, BLOCK = "allow", "block"

#: A trie of this many rules takes about a gigabyte in each Python worker.
MAX_RULES = 2_000_000


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


SECTION_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


class UrlTrie:
    """Nodes are dicts from a label or segment to the next node.

    ``HOST_END`` leads from a host's node to the trie of its paths. The last
    segment of a rule's path may be the start of the URL's segment, so it is kept
    in a dict of its own under ``TAILS``.
    """

    HOST_END, TAILS = 0, 1

    def __init__(self, rules: Iterable[Rule], root: dict | None = None):
        self.root: dict = {} if root is None else root
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK):
                raise ValueError(f"a rule allows or blocks, not {rule.verdict!r}")
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.setdefault(label, {})
            *segments, tail = rule.path.split("/")
            node = node.setdefault(self.HOST_END, {})
            for segment in segments:
                node = node.setdefault(segment, {})
            tails = node.setdefault(self.TAILS, {})
            if tail not in tails or rule.verdict == BLOCK:
                tails[tail] = (rule.host.lower() + rule.path, rule.verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, as (rule text, verdict)."""
        best, node, segments = None, self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if self.HOST_END in node:
                found = self._match_path(node[self.HOST_END], segments)
                # A later host is longer; it wins against a rule of equal length.
                if found and (best is None or len(found[0]) >= len(best[0])):
                    best = found
        return best

    def _match_path(self, node: dict, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            tails = node.get(self.TAILS)
            if tails:
                for size in range(len(segment), -1, -1):
                    if segment[:size] in tails:
                        best = tails[segment[:size]]
                        break
            node = node.get(segment)
            if node is None:
                break
        return best


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest rule that fits decides; of two equal rules the blocking one holds.
    Where none fits, ``rule`` is null and ``verdict`` is ``default``. A null URL, or
    one without ``://``, has an empty host and path, which no rule fits. Columns of
    those four names are replaced. More than ``MAX_RULES`` rules are refused,
    since every worker holds the whole trie.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit into the broadcast trie")
    root = urls.sparkSession.sparkContext.broadcast(UrlTrie(rules).root)

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        match = UrlTrie((), root.value).match
        for hosts, paths in parts:
            found = [match(h, p) or (None, default) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    parts = urls.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = parts.withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by ``SECTION_RULES``."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SECTION_RULES).select("page_id", "host", "path", "rule", "verdict")
