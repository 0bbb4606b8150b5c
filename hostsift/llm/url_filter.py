"""Allow and block rules for URLs, matched in a trie over reversed host labels and path text.

A rule names a host and a path.  It fits its host and all subdomains, if the URL's path starts
with the rule's path; among the fitting rules the longest wins, counted in characters of host and
path, and a block wins over an allow of equal length.  URLs that no rule fits get the default.

The host runs from after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with ASCII
letters in lower case; the path from there up to ``?``, ``#`` or the end.  A null URL, or one
without ``://``, has an empty host and path and fits no rule.

The rules are broadcast; ``MAX_RULES`` bounds them, and a larger list raises an error.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.llm.text import read_table, share

MAX_RULES = 1_000_000
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The rules of the page report: verdict, host, path.
PAGE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


class RuleTrie:
    """Rules by reversed host labels, then by path segments (the last may be cut short)."""

    def __init__(self, rules: Sequence[tuple[str, str, str]]):
        if len(rules) > MAX_RULES:
            raise ValueError(f"{len(rules)} rules exceed the bound of {MAX_RULES} that are broadcast")
        self.root: dict = {}
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("/", {"": []})  # a host label never holds a slash
            *whole, last = path.split("/")
            for segment in whole:
                node = node.setdefault("/" + segment, {"": []})
            node[""].append((len(host) + len(path), verdict == "block", last, host + path, verdict))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        best, node = (-1, False, "", "", ""), self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            inner = node.get("/")
            for k, segment in enumerate(segments):
                if inner is None:
                    break
                best = max([best, *(r for r in inner[""] if segment.startswith(r[2]))])
                inner = inner.get("/" + segment) if k + 1 < len(segments) else None
        return (best[3], best[4]) if best[0] >= 0 else None


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` for the column ``url``."""
    trie = share(pages.sparkSession, RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        find = trie().match
        found = [find(h, p) if h else None for h, p in zip(hosts, paths)]
        return pd.DataFrame({"rule": [f and f[0] for f in found], "verdict": [f[1] if f else default for f in found]})

    parts = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    judged = parts.withColumn("__judged", judge("host", "path"))
    return judged.withColumn("rule", F.col("__judged.rule")).withColumn("verdict", F.col("__judged.verdict")).drop("__judged")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's URL judged by :data:`PAGE_RULES`."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return filter_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
