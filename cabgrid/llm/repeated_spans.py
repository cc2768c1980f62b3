"""Exact substring deduplication with suffix arrays over shards of the corpus.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer: the smallest hash
among its substrings of a fixed, shorter length. Equal windows therefore have equal anchors regardless
of position. Consecutive windows with the same anchor form a *segment*. Segments are partitioned into
shards by anchor, so all occurrences of a window land in the same suffix array and no shard needs the
whole corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cabgrid.llm.shard_search import MAX_WINDOW, MIN_WINDOW, search_shard
from cabgrid.llm.tables import materialize, hash_join_metadata
from cabgrid.llm.tasks import (
    Columns,
    as_columns,
    map_partitions,
    map_texts,
    slice_by_bytes,
)
from cabgrid.llm.texts import merge_spans, rolling_hashes, remove_spans
from cabgrid.sources.scratch import temporary_folder

_WINDOWS_PER_BATCH = 2**16


@dataclass(frozen=True)
class SpanSearchConfig:
    """Minimum match length and partitioning settings. Only `min_bytes` affects the result.

    Each array and queue used to sort a shard spills to the shared folder once it exceeds `memory_bytes`.
    """

    min_bytes: int = 400
    anchor_bytes: int = 96
    shard_bytes: int = 16 * 2**20
    memory_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if not MIN_WINDOW <= self.min_bytes <= MAX_WINDOW:
            raise ValueError(f"min_bytes must be from {MIN_WINDOW} to {MAX_WINDOW}")


def remove_repeated_spans(
    docs: DataFrame, search: SpanSearchConfig = SpanSearchConfig()
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but never
    cross a document boundary. All occurrences are removed. Returns `doc_id`, `n_bytes`, `n_removed`,
    the byte offsets `span_starts` and `span_ends` of the maximal removed spans, and the remaining bytes
    as `kept`. A span may start or end inside a multi-byte character.

    A null text is treated as empty, and a text shorter than `min_bytes` is unchanged. Long texts are
    never truncated. Each input row yields one output row, even if its `doc_id` is null or duplicated,
    and duplicate rows count as repeats. Other columns are ignored, and empty input yields no rows.
    """
    texts = docs.selectExpr(
        "doc_id",
        "unhex(md5(concat_ws(':', coalesce(cast(doc_id AS string), ''), text))) AS key",
        "cast(coalesce(text, '') AS binary) AS data",
    )
    with temporary_folder(docs.sparkSession, "repeats") as scratch_dir:
        anchor_bytes = min(search.anchor_bytes, search.min_bytes)
        spans = _find_repeated_spans(
            texts.select("key", "data"), anchor_bytes, search, scratch_dir
        )
        spans_by_key = materialize(
            spans.groupBy("key").agg(expr("collect_set(struct(start, end)) AS spans"))
        )
    schema = "n_bytes long, n_removed long, span_starts array<long>, span_ends array<long>, kept binary"
    cleaned = map_texts(
        _remove_repeated_spans,
        schema,
        col("data"),
        col("spans.start"),
        col("spans.end"),
    )
    return (
        hash_join_metadata(texts, spans_by_key, "key")
        .select("doc_id", cleaned.alias("cut"))
        .select("doc_id", "cut.*")
    )


def _find_repeated_spans(
    texts: DataFrame, anchor_bytes: int, search: SpanSearchConfig, scratch_dir: str
) -> DataFrame:
    """Return spans (`key`, `start`, `end`) that together cover exactly the repeated windows in `data`.

    A segment whose anchor occurs only once cannot contain a repeat, so its text is never shuffled.
    Identical segments are deduplicated and shuffled once with a count. To handle skew, if an anchor's
    distinct segments exceed a quarter of a shard, they are searched recursively as separate texts with
    longer anchors, which spreads them across shards.
    """
    schema = "key binary, start long, length int, anchor long, digest binary, uses long"
    with temporary_folder(texts.sparkSession, "stretches", scratch_dir) as staging_dir:
        split_fn = partial(_split_texts, search.min_bytes, anchor_bytes)
        all_segments = materialize(map_partitions(texts, split_fn, schema), staging_dir)
        repeated_anchors = (
            all_segments.groupBy("anchor")
            .agg(expr("sum(uses) AS uses"))
            .filter("uses > 1")
        )
        segments = materialize(
            all_segments.join(
                materialize(repeated_anchors, staging_dir), "anchor", "left_semi"
            ),
            scratch_dir,
        )

    distinct_segments = segments.groupBy("anchor", "digest", "length").agg(
        expr("count(*) AS copies"), expr("min(struct(key, start)) AS place")
    )
    distinct_segments = materialize(distinct_segments, scratch_dir)
    can_extend_anchor = anchor_bytes < search.min_bytes
    skew_condition = f"{can_extend_anchor} AND count(*) > 1 AND 4 * sum(length) > {search.shard_bytes}"
    anchors = materialize(
        distinct_segments.groupBy("anchor").agg(expr(f"{skew_condition} AS hot")),
        scratch_dir,
    )
    segments_by_key = (
        distinct_segments.join(anchors, "anchor")
        .groupBy("place.key")
        .agg(
            expr(
                "collect_list(struct(place.start, length, anchor, digest, copies, hot)) AS wanted"
            )
        )
    )
    # Bind the text to a lambda variable so it is copied out of its row once rather than once per segment.
    data_expr = "substr(text, w.start + 1, w.length) AS data"
    extract_expr = f"text -> transform(wanted, w -> struct(w.anchor, w.digest, w.length, w.copies, w.hot, {data_expr}))"
    segment_data = hash_join_metadata(
        texts, segments_by_key, "key", "inner"
    ).selectExpr(f"inline(transform(array(data), {extract_expr})[0])")
    segment_data = materialize(segment_data, scratch_dir)
    bytes_by_hot_flag = dict(segment_data.groupBy("hot").sum("length").collect())

    shards = segment_data.filter("NOT hot").repartition(
        math.ceil(bytes_by_hot_flag.get(False, 1) / search.shard_bytes), "anchor"
    )
    search_fn = partial(
        search_shard, search.min_bytes, anchor_bytes, scratch_dir, search.memory_bytes
    )
    spans = map_partitions(shards, search_fn, "key binary, start long, end long")
    if True in bytes_by_hot_flag:
        replicate_expr = "explode(sequence(1, least(copies, 2)))"
        hot_segments = (
            segment_data.filter("hot")
            .selectExpr("digest AS key", "data", replicate_expr)
            .select("key", "data")
        )
        next_anchor_bytes = search.min_bytes - (search.min_bytes - anchor_bytes) // 4
        spans = spans.union(
            _find_repeated_spans(
                hot_segments, next_anchor_bytes, search, scratch_dir
            ).distinct()
        )
    spans = materialize(spans.toDF("digest", "from_byte", "to_byte"), scratch_dir)
    return segments.join(spans, "digest").selectExpr(
        "key", "start + from_byte AS start", "start + to_byte AS end"
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_into_segments(
    text: bytes, window: int, anchor_bytes: int
) -> Iterator[tuple]:
    """Yield each segment's start, length, anchor, digest, and the anchor's count in the current chunk.

    Periodic text has the same anchor throughout, so it is split where that anchor recurs. This produces
    short segments, most of which are identical.
    """
    hashes_per_window = window - anchor_bytes + 1
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_BATCH):
        chunk = text[offset : offset + _WINDOWS_PER_BATCH + window - 1]
        hashes = rolling_hashes(np.frombuffer(chunk, np.uint8), anchor_bytes).view(
            np.int64
        )
        minimizers = _sliding_minima(hashes, hashes_per_window)
        starts = [0, *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()]
        ends = [*starts[1:], len(minimizers)]
        anchors = minimizers[starts]
        candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
        anchor_counts = candidate_hashes.searchsorted(
            anchors, "right"
        ) - candidate_hashes.searchsorted(anchors)
        for start, end, anchor, count in zip(
            starts, ends, anchors.tolist(), anchor_counts.tolist()
        ):
            while start < end:
                split_at = end
                if end - start > window + hashes_per_window:
                    split_at = (
                        start
                        + window
                        + int(hashes[start + window :][:hashes_per_window].argmin())
                    )
                segment = chunk[start : split_at + window - 1]
                yield offset + start, len(segment), anchor, xxhash.xxh3_128_digest(
                    segment
                ), count
                start = split_at


def _split_texts(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["data"]):
            texts = zip(
                batch["key"][row_slice].to_pylist(),
                batch["data"][row_slice].to_pylist(),
            )
            rows = [
                (key, *segment)
                for key, text in texts
                for segment in _split_into_segments(text, window, anchor_bytes)
            ]
            yield as_columns(
                ("key", "start", "length", "anchor", "digest", "uses"), rows
            )


def _remove_repeated_spans(
    texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray
) -> Columns:
    rows = []
    for text, span_starts, span_ends in zip(texts.to_pylist(), starts, ends):
        if not span_starts.is_valid:
            rows.append((len(text), 0, [], [], text))
            continue
        span_starts, span_ends = (
            offsets.tolist()
            for offsets in merge_spans(
                span_starts.values.to_numpy(), span_ends.values.to_numpy()
            )
        )
        cleaned = remove_spans(text, span_starts, span_ends)
        rows.append(
            (len(text), len(text) - len(cleaned), span_starts, span_ends, cleaned)
        )
    return as_columns(
        ("n_bytes", "n_removed", "span_starts", "span_ends", "kept"), rows
    )
