"""Quality filters based on the fraction of a text covered by repeated n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabgrid.llm.tables import transform_preserving_columns
from cabgrid.llm.tasks import Columns, map_texts
from cabgrid.llm.texts import HASH_BASE, NON_SPACE, Spans, Texts, prefix_sums, mix64

# Maximum fraction of characters in duplicate n-grams, keyed by n, from Rae et al. (2021).
DUPLICATE_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
REPEAT_WINDOW = 3

_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_IS_NOT_NEWLINE = bytes(byte != ord("\n") for byte in range(256))
_IS_UTF8_CONTINUATION = bytes(0x80 <= byte < 0xC0 for byte in range(256))
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must satisfy to be kept. Character fractions are relative to `word_chars`.

    The duplicate line and n-gram rules apply only above `tolerated_chars` duplicate characters, so a
    short text is not rejected for a repeated heading or footer.
    """

    min_words: int = 50
    repeat_words_percent: int = 50
    duplicate_lines: float = 0.30
    duplicate_line_chars: float = 0.20
    duplicate_ngram_chars: Mapping[int, float] = field(
        default_factory=DUPLICATE_NGRAM_LIMITS.copy
    )
    tolerated_chars: int = 200
    symbols_per_word: float = 0.10


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute metrics and evaluate the quality rules for each document, in one pass without a shuffle.

    Words are delimited by ASCII whitespace. Only lines containing at least one word are counted.

    | column | meaning |
    | --- | --- |
    | `n_words`, `word_chars`, `n_lines` | number of words, code points in words, and lines |
    | `n_symbols` | number of characters in the set `#*$%&|<>` |
    | `n_dup_lines`, `dup_line_chars` | lines that duplicate an earlier line, and their word characters |
    | `n_repeat_words` | words in repeated 3-word windows, including the first occurrence |
    | `dup_<n>gram_chars` | word characters in repeated n-grams, excluding the first occurrence |
    | `base_failed` | whether there are too few words, or too many in repeated windows |
    | `kept`, `failed_rules` | whether all rules passed, and the names of those that failed |

    A null text is treated as empty: all counts are 0 and it fails as too short. Long texts are never
    truncated, and a value equal to a threshold passes. Each input row yields one output row, even if its
    `doc_id` is null or duplicated. Other columns are ignored, and empty input yields no rows.
    Duplicates are detected by comparing 64-bit hashes.
    """
    report = _apply_quality_rules(docs.select("doc_id", "text"), rules)
    leading_cols = ["doc_id", *_COUNT_COLUMNS[:5], "base_failed", "kept"]
    return report.select(
        *leading_cols,
        *(name for name in report.columns if name not in (*leading_cols, "text")),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `quality_report` marks as `kept`, preserving all input columns."""
    return transform_preserving_columns(
        docs, lambda df: _apply_quality_rules(df, rules).filter("kept")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    sizes = sorted(rules.duplicate_ngram_chars)
    schema = ", ".join(
        f"{name} long"
        for name in (*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in sizes))
    )
    with_metrics = docs.withColumn(
        "counts", map_texts(partial(_compute_metrics, sizes), schema, col("text"))
    )

    def exceeds_limit(col_name: str, max_fraction: float) -> str:
        return f"{col_name} > greatest({rules.tolerated_chars}, {max_fraction} * word_chars)"

    base_conditions = {
        "too_short": f"n_words < {rules.min_words}",
        "repeated_words": f"100 * n_repeat_words > {rules.repeat_words_percent} * n_words",
    }
    dup_lines_condition = f"n_dup_lines > {rules.duplicate_lines} * n_lines"
    failure_conditions = {
        **base_conditions,
        "duplicate_lines": f"{dup_lines_condition} AND {exceeds_limit('dup_line_chars', 0)}",
        "duplicate_line_chars": exceeds_limit(
            "dup_line_chars", rules.duplicate_line_chars
        ),
        **{
            f"duplicate_{n}grams": exceeds_limit(
                f"dup_{n}gram_chars", rules.duplicate_ngram_chars[n]
            )
            for n in sizes
        },
        "symbols": f"n_symbols > {rules.symbols_per_word} * n_words",
    }
    failed_rules_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in failure_conditions.items()
    )
    return with_metrics.select(*docs.columns, "counts.*").selectExpr(
        "*",
        f"{' OR '.join(base_conditions.values())} AS base_failed",
        f"NOT ({' OR '.join(failure_conditions.values())}) AS kept",
        f"array_compact(array({failed_rules_sql})) AS failed_rules",
    )


def _compute_metrics(sizes: list[int], column: pa.Array) -> Columns:
    texts = Texts.of(column)
    words = texts.runs(NON_SPACE)
    continuation_counts = np.searchsorted(
        np.flatnonzero(texts.flags(_IS_UTF8_CONTINUATION)), np.append(0, words.ends)
    )
    char_offsets = prefix_sums(words.ends - words.starts) - continuation_counts

    def sum_by_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.owners[word_indices], weights, len(column)).astype(
            np.int64
        )

    def compute_coverage(starts: np.ndarray, n: int, offsets: np.ndarray) -> np.ndarray:
        ends = np.minimum(starts + n, np.append(starts[1:], len(offsets)))
        return sum_by_text(starts, offsets[ends] - offsets[starts])

    lines = texts.runs(_IS_NOT_NEWLINE)
    start_word = np.searchsorted(words.starts, lines.starts)
    end_word = np.searchsorted(words.starts, lines.ends)
    has_words = end_word > start_word
    is_duplicate = has_words & _flag_duplicates(_hash_spans_per_text(lines))[1]
    counts = {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(texts.flags(_IS_SYMBOL)), texts.offsets)
        ),
        "n_lines": sum_by_text(start_word[has_words]),
        "n_dup_lines": sum_by_text(start_word[is_duplicate]),
        "dup_line_chars": sum_by_text(
            start_word[is_duplicate],
            (char_offsets[end_word] - char_offsets[start_word])[is_duplicate],
        ),
    }
    for n, repeated_starts, subsequent_starts in _find_repeated_ngrams(
        words, {REPEAT_WINDOW, *sizes}
    ):
        counts[f"dup_{n}gram_chars"] = compute_coverage(
            subsequent_starts, n, char_offsets
        )
        if n == REPEAT_WINDOW:
            counts["n_repeat_words"] = compute_coverage(
                repeated_starts, n, np.arange(len(char_offsets))
            )
    return counts


def _hash_spans_per_text(spans: Spans) -> np.ndarray:
    """Salt span hashes with the text index so that equal spans match only within the same text."""
    return (
        spans.hashes
        + mix64(np.arange(len(spans.counts), dtype=np.uint64))[spans.owners]
    )


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: every occurrence of a repeated value, and every occurrence after the first."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    group_starts = np.flatnonzero(
        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[: len(order)]
    )
    sizes = np.diff(group_starts, append=len(order))
    is_repeated = np.empty(len(order), bool)
    seen_before = np.ones(len(order), bool)
    is_repeated[order] = np.repeat(sizes > 1, sizes)
    seen_before[np.minimum.reduceat(order, group_starts)] = False
    return is_repeated, seen_before


def _find_repeated_ngrams(
    words: Spans, sizes: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size with the start indices of its repeated n-grams, with and without first occurrences.

    The rolling hashes are extended one word at a time, and only where the shorter n-gram was repeated.
    """
    starts = np.arange(len(words.starts))
    hashes = _hash_spans_per_text(words)
    remaining_words = words.bounds[1:][words.owners] - starts
    for n in range(1, max(sizes) + 1):
        if n > 1:
            in_bounds = remaining_words[starts] >= n
            starts = starts[in_bounds]
            hashes = hashes[in_bounds] * HASH_BASE + words.hashes[starts + n - 1]
        if n in sizes:
            is_repeated, seen_before = _flag_duplicates(hashes)
            yield n, starts[is_repeated], starts[seen_before]
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]
