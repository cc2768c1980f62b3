"""URL allowlists and blocklists, implemented as a broadcast trie over reversed host labels and path segments."""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from cabgrid.llm.tables import collect_in_chunks, materialize
from cabgrid.llm.tasks import Columns, map_texts

VERDICTS = ("allow", "block")
# Bytes of rule data per broadcast. The resulting trie is about 15 times as large.
PART_BYTES = 8 * 2**20

_RULE_TYPE = "struct<length int, blocks boolean, name string>"
# Sentinel keys for a host's path trie and a node's terminal rules. They cannot collide with labels or segments.
_PATHS, _ENDINGS = 0, 1
_HOST_STRIP_PATTERN = re.compile(rb"^.*@|\.?(:\d*)?\Z", re.DOTALL)


class _Rule(NamedTuple):
    """A URL rule. The rule that compares greater takes precedence."""

    length: int
    blocks: bool
    name: str


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Match each page's `url` against `rules`, which has columns `host`, `path` and `verdict`.

    Returns `page_id`, `host`, `path`, `rule` (the matched rule's host and path, or null) and `verdict`.
    The host extends from the first `://` to `/`, `?`, `#` or the end, with ASCII letters lowercased; the
    path extends from there to `?`, `#` or the end. A rule matches its host and all subdomains if its
    path is a prefix of the URL's path. The longest match takes precedence, with ties going to `block`.

    If no rule matches, the verdict comes from the canonical URL (user info, port and trailing dot
    removed, and an empty path replaced with `/`), so these variations cannot bypass a block. If that
    has no match either, the verdict is `default`.

    Pages are not shuffled. Rule sets larger than `part_bytes` are broadcast in chunks, with the same result.

    A URL that is null or lacks `://` has an empty host and path and matches no rule. URLs may have any
    length. Null rule paths are treated as empty, rules are deduplicated, and rules without a host or
    verdict are ignored; any verdict other than `allow` or `block` raises ValueError. Each row of `pages`
    produces one output row, even if its `page_id` is null or duplicated; other columns are ignored.
    If `pages` is empty, so is the result. If `rules` is empty, every verdict is `default`.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, not {default!r}")
    valid_rules = rules.filter("host != '' AND verdict IS NOT NULL")
    valid_rules = valid_rules.selectExpr(
        "host", "coalesce(path, '') AS path", "verdict"
    )
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host_expr, path_expr = (
        f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    matches = pages.selectExpr(
        "page_id",
        f"translate({host_expr}, '{uppercase}', '{uppercase.lower()}') AS host",
        f"{path_expr} AS path",
        f"cast(NULL AS {_RULE_TYPE}) AS written",
        f"cast(NULL AS {_RULE_TYPE}) AS canonical",
    )
    for chunk_index, chunk in enumerate(collect_in_chunks(valid_rules, part_bytes)):
        trie = pages.sparkSession.sparkContext.broadcast(_build_trie(chunk))
        match_col = map_texts(
            partial(_lookup_rules, trie),
            f"written {_RULE_TYPE}, canonical {_RULE_TYPE}",
            col("host"),
            col("path").cast("binary"),
        )
        best_match_cols = {
            name: greatest(name, f"found.{name}") for name in ("written", "canonical")
        }
        matches = (
            (materialize(matches) if chunk_index else matches)
            .withColumn("found", match_col)
            .withColumns(best_match_cols)
            .drop("found")
        )
    is_blocked_expr = (
        f"coalesce(written.blocks, canonical.blocks, {default == 'block'})"
    )
    return matches.selectExpr(
        "page_id",
        "host",
        "path",
        "written.name AS rule",
        f"if({is_blocked_expr}, 'block', 'allow') AS verdict",
    )


def _build_trie(rules: pa.Table) -> dict:
    """Build a nested-dict trie. A path's last segment is prefix-matched, so it is stored under `_ENDINGS`."""
    root: dict = {}
    for host, path, verdict in zip(*rules.to_pydict().values()):
        if verdict not in VERDICTS:
            raise ValueError(
                f"the verdict for {host}{path} must be one of {VERDICTS}, not {verdict!r}"
            )
        host = host.encode().lower()
        *segments, last_segment = path.encode().split(b"/")
        node = root
        for edge in (
            *reversed(host.split(b".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(edge, {})
        name = host.decode() + path
        rule = _Rule(len(name), verdict == "block", name)
        node[last_segment] = max(rule, node.get(last_segment, rule))
    return root


def _find_matching_rules(trie: dict, host: bytes, path: bytes) -> Iterator[_Rule]:
    segments = path.split(b"/")
    for label in reversed(host.split(b".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            for prefix_length, rules_by_prefix in node.get(_ENDINGS, {}).items():
                if rule := rules_by_prefix.get(segment[:prefix_length]):
                    yield rule
            node = node.get(segment)


def _lookup_rules(trie: Broadcast, hosts: pa.Array, paths: pa.Array) -> Columns:
    raw_matches, canonical_matches = [], []
    for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
        rule = max(_find_matching_rules(trie.value, host, path), default=None)
        fallbacks = (
            ()
            if rule
            else _find_matching_rules(
                trie.value, _HOST_STRIP_PATTERN.sub(b"", host), path or b"/"
            )
        )
        raw_matches.append(rule)
        canonical_matches.append(max(fallbacks, default=None))
    return {"written": raw_matches, "canonical": canonical_matches}
