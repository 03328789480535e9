"""URL allowlists and blocklists, matched against a broadcast trie of reversed host labels and path segments."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.llm.frames import text_or_empty
from stallwise.llm.tasks import make_batch_udf, broadcast_model

ALLOW, BLOCK = "allow", "block"
# Caps the broadcast size; enough for about a million domains.
MAX_RULE_CHARS = 20_000_000
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Trie edge from a host to its paths. It cannot collide, since labels and segments never contain a slash.
_PATHS_KEY = "/"


class Rule(NamedTuple):
    """Allows or blocks URLs on a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def _precedence(rule: Rule) -> tuple[int, int, bool]:
    return len(rule.host) + len(rule.path), len(rule.host), rule.verdict == BLOCK


class RuleTrie:
    """Finds the longest rule matching a URL, in time independent of the number of rules.

    Ties are broken by the longer host, then by preferring block over allow.
    """

    def __init__(self, rules: Iterable[Rule], max_characters: int = MAX_RULE_CHARS):
        self._children: dict[tuple[int, str], int] = {}
        # A rule may end mid-segment, so its last segment is prefix-matched using the few lengths stored per node.
        self._rules: dict[tuple[int, str], Rule] = {}
        self._prefix_lengths: dict[int, tuple[int, ...]] = {}
        total_chars = 0
        for verdict, host, path in rules:
            if (
                verdict not in (ALLOW, BLOCK)
                or "/" in host
                or path[:1] not in ("", "/")
            ):
                raise ValueError(
                    f"not a rule: {verdict!r} for host {host!r} and path {path!r}"
                )
            total_chars += len(host) + len(path)
            if total_chars > max_characters:
                raise ValueError(
                    f"the rules are longer than max_characters={max_characters}"
                )
            self._add(Rule(verdict, host.translate(_ASCII_LOWER), path))

    def _add(self, rule: Rule) -> None:
        *segments, prefix = rule.path.split("/")
        node = 0
        for edge in [*reversed(rule.host.split(".")), _PATHS_KEY, *segments]:
            node = self._children.setdefault((node, edge), len(self._children) + 1)
        self._rules[node, prefix] = max(
            rule, self._rules.get((node, prefix), rule), key=_precedence
        )
        self._prefix_lengths[node] = tuple(
            {len(prefix), *self._prefix_lengths.get(node, ())}
        )

    def _fitting(self, host: str, path: str) -> Iterator[Rule]:
        host_node = 0
        for label in reversed(host.split(".")):
            if (host_node := self._children.get((host_node, label))) is None:
                return
            path_node = self._children.get((host_node, _PATHS_KEY))
            for segment in path.split("/"):
                if path_node is None:
                    break
                for length in self._prefix_lengths.get(path_node, ()):
                    if rule := self._rules.get((path_node, segment[:length])):
                        yield rule
                path_node = self._children.get((path_node, segment))

    def match(self, host: str, path: str) -> Rule | None:
        """Return the highest-precedence rule for a lowercased host and a path, or None if no rule matches."""
        return max(self._fitting(host, path), key=_precedence, default=None)


def with_url_verdict(
    pages: DataFrame, rules: RuleTrie, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add or replace `host`, `path`, the matched `rule` (host and path, or null) and `verdict`, without a shuffle.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and includes any port or user
    info. The path runs from there to `?` or `#`. Both are empty for null URLs and URLs without `://`. If no rule
    matches, the verdict is `default`.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    trie = broadcast_model(pages.sparkSession, rules)

    def match_urls(urls: pa.StructArray) -> pa.StructArray:
        matches = list(
            map(
                trie.value.match,
                urls.field("host").to_pylist(),
                urls.field("path").to_pylist(),
            )
        )
        rule_names = pa.array(
            [rule.host + rule.path if rule else None for rule in matches], pa.string()
        )
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matches], pa.string()
        )
        return pa.StructArray.from_arrays([rule_names, verdicts], ["rule", "verdict"])

    host, path = (
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    decision = make_batch_udf(match_urls, "rule string, verdict string")(
        F.struct("host", "path")
    )
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumns(
        {"rule": decision["rule"], "verdict": decision["verdict"]}
    )
