"""License detection: find SPDX tags and notice phrases with one Aho-Corasick pass over each text."""

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabgrid.llm.license_expressions import OPENNESS_SCORES, UNKNOWN, evaluate
from cabgrid.llm.tasks import Columns, map_texts
from cabgrid.llm.texts import ALPHANUMERIC, Texts

# Normalized lowercase phrases mapped to license labels. Base phrases are counted separately.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICE_PHRASES = {
    **BASE_PHRASES,
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache licence": "apache",
    "general public licence": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
    "cc0 1 0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "all rights reserved": "proprietary",
}
SPDX_TAG = "spdx license identifier"

_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()
_TAG_EXPRESSION_PATTERN = re.compile(
    rb"[ \t]*:[ \t]*((?:(?!-->)[\w.+() \t-]|:(?=LicenseRef-))*)"
)
_FINDING_FIELDS = "word long, label string, base boolean, nested boolean, tagged boolean, openness double"
_FIELDS = f"n_words long, findings array<struct<{_FINDING_FIELDS}>>, expressions array<string>"


class _Match(NamedTuple):
    first_word: int
    end_word: int
    phrase: str


def license_report(docs: DataFrame) -> DataFrame:
    """Scan every document for licenses in a single pass, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so
    phrases match across line breaks, comment markers and punctuation.

    | column | meaning |
    | --- | --- |
    | `n_words`, `n_base` | word count and number of `BASE_PHRASES` matches |
    | `first_word`, `last_word` | zero-based word offsets of the first and last base match; null if none |
    | `base_labels`, `labels` | labels of base matches, and of all phrases and tags: sorted, comma-separated |
    | `score` | the minimum `OPENNESS_SCORES` value among the highest-priority findings |
    | `expressions` | the well-formed expressions after `SPDX-License-Identifier:` |

    SPDX tags take priority, then notices that grant a license, then "all rights reserved". A phrase
    nested in a longer one is not scored. A malformed tag is labeled `unknown`. A text with no findings,
    such as a null or empty one, has no labels and gets the `unknown` score.

    Texts are never truncated. There is one output row per input row, even if its `doc_id` is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """

    def build_labels_expr(condition: str) -> str:
        return f"array_join(array_sort(array_distinct(filter(findings, f -> {condition}).label)), ',')"

    def build_min_score_expr(condition: str) -> str:
        return (
            f"array_min(filter(findings, f -> NOT f.nested AND {condition}).openness)"
        )

    priority_conditions = (
        "f.tagged",
        f"f.label NOT IN ('proprietary', '{UNKNOWN}')",
        "true",
    )
    scanned = docs.select(
        "doc_id", map_texts(_scan_licenses, _FIELDS, col("text")).alias("scan")
    )
    return scanned.select("doc_id", "scan.*").selectExpr(
        "doc_id",
        "n_words",
        "cast(size(filter(findings, f -> f.base)) AS long) AS n_base",
        "array_min(filter(findings, f -> f.base).word) AS first_word",
        "array_max(filter(findings, f -> f.base).word) AS last_word",
        f"{build_labels_expr('f.base')} AS base_labels",
        f"{build_labels_expr('f.base OR NOT f.nested')} AS labels",
        f"coalesce({', '.join(map(build_min_score_expr, priority_conditions))}, {OPENNESS_SCORES[UNKNOWN]}D) AS score",
        "expressions",
    )


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*NOTICE_PHRASES, SPDX_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _find_phrase_matches(words: list[bytes]) -> list[_Match]:
    """Return all phrase matches, sorted by starting word and then longest first."""
    normalized_text = b" ".join([b"", *words, b""]).decode("latin-1")
    matches, offset, end_word = [], 1, 0
    for end_index, phrase in _build_automaton().iter(normalized_text):
        end_word += normalized_text.count(" ", offset, end_index + 1)
        offset = end_index + 1
        matches.append(_Match(end_word - phrase.count(" ") - 1, end_word, phrase))
    return sorted(matches, key=lambda match: (match.first_word, -match.end_word))


def _extract_notices(matches: list[_Match]) -> Iterator[tuple]:
    max_end_word = 0
    for first_word, end_word, phrase in matches:
        if label := NOTICE_PHRASES.get(phrase):
            yield first_word, label, phrase in BASE_PHRASES, end_word <= max_end_word, False, OPENNESS_SCORES[
                label
            ]
            max_end_word = max(max_end_word, end_word)


def _extract_spdx_tags(text: bytes, matches: list[_Match]) -> Iterator[tuple[int, str]]:
    """Yield each SPDX tag's word offset and the raw expression that follows it."""
    tags = [match for match in matches if match.phrase == SPDX_TAG]
    if tags:
        word_ends = Texts.of(pa.array([text])).runs(ALPHANUMERIC).ends
        for tag in tags:
            if expression_match := _TAG_EXPRESSION_PATTERN.match(
                text, word_ends[tag.end_word - 1]
            ):
                yield tag.first_word, expression_match[1].decode().rstrip(". \t")


def _scan_licenses(column: pa.Array) -> Columns:
    result = {"n_words": [], "findings": [], "expressions": []}
    for text in column.fill_null(b"").to_pylist():
        words = text.translate(_NORMALIZATION_TABLE).split()
        matches = _find_phrase_matches(words)
        findings = list(_extract_notices(matches))
        expressions = []
        for word_offset, expression in _extract_spdx_tags(text, matches):
            try:
                openness, labels = evaluate(expression)
            except ValueError:
                findings.append(
                    (
                        word_offset,
                        UNKNOWN,
                        False,
                        False,
                        False,
                        OPENNESS_SCORES[UNKNOWN],
                    )
                )
            else:
                findings.extend(
                    (word_offset, label, False, False, True, openness)
                    for label in labels
                )
                expressions.append(expression)
        result["n_words"].append(len(words))
        result["findings"].append(findings)
        result["expressions"].append(expressions)
    return result
