"""Allow and block lists for urls, matched through a trie.

The trie follows the host's labels from the right, then the path's segments from the
left, so one walk along a url meets every rule that fits it, the longest last.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000  # the trie is sent to every executor; more rules are refused


class RuleTrie:
    """Rules (host, path, verdict). A rule fits its host and all subdomains of it, where
    the url's path starts with the rule's path."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._root: dict = {}
        for n, (host, path, verdict) in enumerate(rules):
            if n >= MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} rules")
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"verdict {verdict!r} of {host}{path}")
            node = self._root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(("host", label), {})
            *whole, start = path.split("/")
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            # the last piece of a rule may end within a segment of the url
            node.setdefault("ends", {})[start] = (host.lower() + path, verdict)

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits (most host labels, then longest path), and its verdict."""
        node, best = self._root, (None, None)
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            best = self._along(node, segments) or best
        return best

    @staticmethod
    def _along(node: dict, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            if ends := node.get("ends"):
                fits = [start for start in ends if segment.startswith(start)]
                if fits:
                    best = ends[max(fits, key=len)]
            node = node.get(("path", segment))
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url_column: str = "url",
               default: str = ALLOW) -> DataFrame:
    """Adds host, path, rule and verdict to every row of ``pages``, replacing columns of
    those names. The host is what follows the first ``://`` up to ``/``, ``?`` or ``#``,
    with A-Z lower-cased; the path runs on to ``?`` or ``#``. A null url, or one without
    ``://``, has an empty host and path. Where no rule fits, the rule is null and the
    verdict is ``default``. A rule given twice counts with its last verdict."""
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(h, p) for h, p in zip(host, path)]
        return pd.DataFrame([(rule, verdict or default) for rule, verdict in found], columns=["rule", "verdict"])

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (pages.withColumns({"host": F.translate(F.regexp_extract(url, parts, 1), upper, lower),
                               "path": F.regexp_extract(url, parts, 2)})
            .withColumn("rule", judge("host", "path"))
            .withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")}))
