"""Allow and block rules for urls, matched by a trie.

A rule is ``host/path``. It fits a url whose host is the rule's host or one of
its subdomains and whose path starts with the rule's path. The trie is keyed
by the host's labels from the right (``com``, ``example``, ``www``), then by
the path's segments, so one walk finds every rule that fits a url; the
longest one decides. Rule lists are small next to a crawl: the trie is
broadcast once, and its number of rules is checked against a bound.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The rules of the page report: commercial and English example pages, and two language sections.
PAGE_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block"))

#: Keys of a trie node that are no host label or path segment.
_PATHS, _RULE, _PARTIAL = 0, 1, 2


def path_segments(path: str) -> list[str]:
    """``/en/a`` as ``/``, ``en/``, ``a``: each segment with the slash that ends it."""
    *closed, last = path.split("/")
    return [segment + "/" for segment in closed] + [last] * bool(last)


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """A trie of (``host/path``, verdict) rules; of equal rules, ``block`` wins."""
    root: dict = {}
    for rule, verdict in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"{rule}: the verdict must be allow or block, not {verdict!r}")
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")) if host else ():
            node = node.setdefault(label, {})
        node = node.setdefault(_PATHS, {})
        segments = path_segments(slash + path)
        if segments and not segments[-1].endswith("/"):
            partial = segments.pop()
        else:
            partial = ""
        for segment in segments:
            node = node.setdefault(segment, {})
        if partial:
            node = node.setdefault(_PARTIAL, {}).setdefault(partial, {})
        if node.get(_RULE, ("", ""))[1] != "block":
            node[_RULE] = (rule, verdict)
    return root


def _longest_in_path(node: dict, segments: list[str]) -> tuple[str, str] | None:
    """The rule with the longest path that the segments start with."""
    found = node.get(_RULE)
    for i in range(len(segments) + 1):
        rest = "".join(segments[i:i + 1])
        fitting = [p for p in node.get(_PARTIAL, ()) if rest.startswith(p)]
        if fitting:
            found = node[_PARTIAL][max(fitting, key=len)][_RULE]
        if i == len(segments) or segments[i] not in node:
            break
        node = node[segments[i]]
        found = node.get(_RULE, found)
    return found


def match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The (rule, verdict) that decides a url, or None.

    The rule with the most host labels wins, then the one with the longest path.
    """
    segments, found, node = path_segments(path) if path else [], None, trie
    if _PATHS in node:
        found = _longest_in_path(node[_PATHS], segments)
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if _PATHS in node:
            found = _longest_in_path(node[_PATHS], segments) or found
    return found


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host and path of a url column.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; the path from there to ``?``, ``#`` or the end. Both are
    empty for null and for text without ``://``.
    """
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url",
               default: str = "allow", max_rules: int = 5_000_000) -> DataFrame:
    """``pages`` with a struct column ``url_verdict``: host, path, rule and verdict.

    A url that no rule fits (also null and text that is no url) gets a null
    rule and the ``default`` verdict. Repeated urls get equal verdicts. An
    existing column ``url_verdict`` is replaced; others pass through.
    ``max_rules`` bounds what is broadcast: about half a kilobyte a rule.
    """
    rules = list(rules)
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules; at most {max_rules} can be broadcast")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [match(trie.value, h, p) or (None, default) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = url_parts(url)
    decided = decide(host, path)
    return pages.withColumn("url_verdict", F.struct(
        host.alias("host"), path.alias("path"), decided["rule"].alias("rule"),
        decided["verdict"].alias("verdict")))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url, by ``PAGE_RULES``."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "url_verdict.*")
