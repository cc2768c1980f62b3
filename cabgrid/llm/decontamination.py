"""Detect and remove benchmark contamination in training documents using a broadcast n-gram index."""

from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cabgrid.llm.tables import (
    collect_in_chunks,
    transform_preserving_columns,
    materialize,
    hash_join_metadata,
)
from cabgrid.llm.tasks import Columns, map_texts
from cabgrid.llm.texts import (
    ALPHANUMERIC,
    Spans,
    Texts,
    merge_spans,
    rolling_hashes,
    remove_spans,
)

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast. The resulting index is about eight times as large.
PART_BYTES = 8 * 2**20

_MATCH_FIELDS = "span_starts array<long>, span_ends array<long>, item_ids array<string>"
_FIELDS = f"n_words long, n_hit long, {_MATCH_FIELDS}, clean_text binary"


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    n: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Match every document against the n-grams of the benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An n-gram
    is `n` consecutive words of an item, or the whole item if it is shorter. Returns `doc_id`,
    `n_words`, `n_hit` (words covered by any match), `contaminated`, the sorted `item_ids` as strings,
    and the byte offsets `span_starts` and `span_ends` of each run of matched words.

    The corpus is scanned without a shuffle. A benchmark larger than `part_bytes` is broadcast in
    chunks, with one scan per chunk, and gives the same result.

    Null and empty texts have no words and never match, and an empty benchmark matches nothing. Texts
    are never truncated. An n-gram shared by several items reports all of them, a duplicate item counts
    once, and an item with a null id matches but is omitted from `item_ids`. Each row of `docs` yields
    one output row, even if its `doc_id` is null or duplicated. Other columns are ignored, and empty
    input yields empty output.
    """
    return _with_hits(
        docs.select("doc_id", "text"), benchmark, n, part_bytes
    ).selectExpr(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        "hits.n_hit > 0 AS contaminated",
        "hits.item_ids",
        "hits.span_starts",
        "hits.span_ends",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    n: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the documents flagged by `find_benchmark_hits`, or remove the matched spans from `text`."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")

    def remove_hits(df: DataFrame) -> DataFrame:
        scanned = _with_hits(df, benchmark, n, part_bytes)
        if remove == "documents":
            return scanned.filter("hits.n_hit = 0")
        return scanned.withColumn(
            "text", expr("coalesce(cast(hits.clean_text AS string), text)")
        )

    return transform_preserving_columns(docs, remove_hits)


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, n: int, part_bytes: int
) -> DataFrame:
    """Add the `hits` struct column, accumulating matches across benchmark chunks."""
    items = benchmark.selectExpr("cast(item_id AS string) AS item_id", "text")
    keyed_docs = docs.withColumn(
        "row", expr("named_struct('id', doc_id, 'content', xxhash64(text))")
    )
    scanned = None
    for chunk in collect_in_chunks(items, part_bytes):
        if scanned is None:
            scan_input = keyed_docs.withColumn(
                "found", lit(None).cast(f"struct<{_MATCH_FIELDS}>")
            )
        else:
            found_expr = (
                "struct(hits.span_starts, hits.span_ends, hits.item_ids) AS found"
            )
            previous_hits = (
                scanned.filter("hits.n_hit > 0")
                .selectExpr("row", found_expr)
                .distinct()
            )
            scan_input = hash_join_metadata(
                keyed_docs, materialize(previous_hits), "row"
            )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _WindowSet.of(chunk, n)
        )
        scanned = scan_input.withColumn(
            "hits",
            map_texts(
                partial(_scan_for_hits, broadcast_index),
                _FIELDS,
                col("text"),
                col("found"),
            ),
        )
    return scanned


@dataclass(frozen=True)
class _WindowSet:
    """Index of benchmark n-grams sorted by hash, with a bitmap prefilter on the high bits of the hash."""

    item_ids: list[str | None]
    words: Spans
    hashes: np.ndarray
    firsts: np.ndarray
    items: np.ndarray
    widths: np.ndarray
    occupied: np.ndarray
    shift: int

    @classmethod
    def of(cls, items: pa.Table, n: int) -> "_WindowSet":
        texts = Texts.of(items["text"].combine_chunks().cast(pa.binary()), lower=True)
        words = texts.runs(ALPHANUMERIC)
        widths = np.minimum(words.counts, n)
        starts = np.flatnonzero(
            np.arange(len(words.starts)) <= (words.bounds[1:] - widths)[words.owners]
        )
        item_indices = words.owners[starts]
        hashes = np.empty(len(starts), np.uint64)
        for width in np.unique(widths[widths > 0]):
            mask = widths[item_indices] == width
            hashes[mask] = rolling_hashes(words.hashes, width)[starts[mask]]
        prefix_bits = max(18, len(hashes).bit_length() + 3)
        occupied = np.zeros(2**prefix_bits, bool)
        occupied[hashes >> (64 - prefix_bits)] = True
        order = np.argsort(hashes)
        return cls(
            items["item_id"].to_pylist(),
            texts.spans(words.starts.astype(np.int32), words.ends.astype(np.int32)),
            hashes[order],
            starts[order].astype(np.int32),
            item_indices[order].astype(np.int32),
            widths,
            occupied,
            64 - prefix_bits,
        )

    def candidates(self, words: Spans, width: int) -> zip:
        """Return the start word and matching entry range of each n-gram whose hash is in the index."""
        hashes = rolling_hashes(words.hashes, width)
        starts = np.flatnonzero(self.occupied[(hashes >> self.shift).view(np.int64)])
        starts = starts[words.owners[starts] == words.owners[starts + width - 1]]
        low, high = (
            np.searchsorted(self.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        return zip(*(column[low < high].tolist() for column in (starts, low, high)))

    def items_with(self, ngram: bytes, low: int, high: int) -> set[str | None]:
        """Return the item ids of entries in `[low, high)` that equal `ngram`, ruling out hash collisions."""
        return {
            self.item_ids[item_index]
            for start, item_index in zip(
                self.firsts[low:high].tolist(), self.items[low:high].tolist()
            )
            if self.words.joined(start, start + self.widths[item_index]) == ngram
        }


def _scan_for_hits(
    broadcast: Broadcast, column: pa.Array, found: pa.StructArray
) -> Columns:
    ngram_index: _WindowSet = broadcast.value
    texts = Texts.of(column, lower=True)
    words = texts.runs(ALPHANUMERIC)
    starts = []
    ends = []
    item_ids = [set() for _ in range(len(column))]
    for row, previous_hits in enumerate(found.to_pylist()):
        if previous_hits:
            starts.extend(
                np.searchsorted(
                    words.starts, texts.offsets[row] + previous_hits["span_starts"]
                )
            )
            ends.extend(
                np.searchsorted(
                    words.starts, texts.offsets[row] + previous_hits["span_ends"]
                )
            )
            item_ids[row].update(previous_hits["item_ids"])

    match_cache: dict[bytes, set] = {}
    for width in np.unique(ngram_index.widths[ngram_index.widths > 0]).tolist():
        for start, low, high in ngram_index.candidates(words, width):
            ngram = words.joined(start, start + width)
            if ngram not in match_cache:
                match_cache[ngram] = ngram_index.items_with(ngram, low, high)
            if match_cache[ngram]:
                starts.append(start)
                ends.append(start + width)
                item_ids[words.owners[start]] |= match_cache[ngram]
    return {
        "n_words": words.counts,
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        **_merge_hit_spans(
            column, texts, words, np.array(starts, np.int64), np.array(ends, np.int64)
        ),
    }


def _merge_hit_spans(
    column: pa.Array, texts: Texts, words: Spans, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Merge matched word ranges into byte spans within each text."""
    num_rows = len(column)
    n_hit = [0] * num_rows
    span_starts = [[]] * num_rows
    span_ends = [[]] * num_rows
    clean_text = [None] * num_rows
    order = np.argsort(starts)
    rows, split_points = np.unique(words.owners[starts[order]], return_index=True)
    for row, hit_indices in zip(rows.tolist(), np.split(order, split_points[1:])):
        merged_starts, merged_ends = merge_spans(starts[hit_indices], ends[hit_indices])
        n_hit[row] = int((merged_ends - merged_starts).sum())
        span_starts[row] = (words.starts[merged_starts] - texts.offsets[row]).tolist()
        span_ends[row] = (words.ends[merged_ends - 1] - texts.offsets[row]).tolist()
        clean_text[row] = remove_spans(
            column[row].as_py(), span_starts[row], span_ends[row]
        )
    return {
        "n_hit": n_hit,
        "span_starts": span_starts,
        "span_ends": span_ends,
        "clean_text": clean_text,
    }
