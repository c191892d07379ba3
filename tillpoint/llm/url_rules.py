"""Allow and block URLs by the longest matching rule.

Rules form a trie over host labels, last label first, then path segments. The
trie is sent to every task. It is built from a list in memory, so its size is that
of the list, whatever the number of URLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class UrlRule:
    """A verdict on a host with its subdomains, for paths that start with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    """A host label or a path segment with all that may follow it."""

    labels: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    # Rules that end here, by the start of the next segment that they ask for.
    ends: dict[str, UrlRule] = field(default_factory=dict)
    longest_end: int = 0


class RuleTrie:
    def __init__(self, rules: Iterable[UrlRule]):
        """Of rules with equal host and path, the last one holds."""
        self._root = _Node()
        for rule in rules:
            node = self._root
            for label in reversed(rule.host.translate(_ASCII_LOWER).split(".")):
                node = node.labels.setdefault(label, _Node())
            *whole, start = rule.path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            node.ends[start] = rule
            node.longest_end = max(node.longest_end, len(start))

    def match(self, host: str, path: str) -> UrlRule | None:
        """The fitting rule with the longest host and path together; of equals, that of the longer host."""
        best, node = None, self._root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            found = self._match_path(node, segments)
            if found and (best is None or len(found.name) >= len(best.name)):
                best = found
        return best

    @staticmethod
    def _match_path(node: _Node | None, segments: list[str]) -> UrlRule | None:
        best = None
        for segment in segments:
            for size in range(min(node.longest_end, len(segment)), -1, -1):
                if segment[:size] in node.ends:
                    best = node.ends[segment[:size]]
                    break
            node = node.segments.get(segment)
            if node is None:
                break
        return best


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path of a URL; both empty for null or without `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_ASCII_LOWER), slash + path


def judge_urls(urls: DataFrame, rules: Iterable[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """`urls` without the URL, with `host`, `path`, `rule` and `verdict`.

    `rule` names the longest fitting rule, or is null where none fits and
    the verdict is `default`. Every row is returned, repeated ones too; a null URL
    has an empty host and path. Existing columns of the four names are replaced.
    """
    trie = RuleTrie(rules)
    added = ["host", "path", "rule", "verdict"]
    rest = urls.select(url, *[name for name in urls.columns if name not in (url, *added)])
    names = [*rest.columns[1:], *added]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                host, path = split_url(text)
                rule = trie.match(host, path)
                rows.append((host, path, rule and rule.name, rule.verdict if rule else default))
            columns = [pa.array(values, pa.string()) for values in (zip(*rows) if rows else [[]] * 4)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], names)

    schema = StructType([*rest.schema[1:], *[StructField(name, StringType()) for name in added]])
    return rest.mapInArrow(judge, schema)
