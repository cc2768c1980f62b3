"""Test substring deduplication against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from cabgrid.llm.queries import repeated_spans
from cabgrid.llm.repeated_spans import SpanSearchConfig, remove_repeated_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table, sort_rows


def reference_removal(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + width])
        for text in texts
        for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[hash(text[i : i + width])] > 1:
                duplicate_mask[i : i + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        cleaned = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        starts, ends = ([span[endpoint] for span in spans] for endpoint in (0, 1))
        yield doc_id, len(text), len(text) - len(cleaned), starts, ends, cleaned


def test_removal_matches_reference_on_edge_cases(spark):
    passage = random_text(1, 200).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[500:899]}>",
        f"[{passage[500:899]}]",
        "a" * 400,
        "b" * 401,
        "xyz" * 2000,
        f"é{random_text(2, 70)}é",
        f"©{random_text(2, 70)}è",
        random_text(3, 80),
        random_text(3, 80)[:300],
        random_text(3, 80)[300:],
        f"{random_text(4, 60)} {random_text(5, 20_000)} {random_text(4, 60)}",
        random_text(5, 20_000)[59_000:61_000],
    ]
    rows = [
        *enumerate(texts),
        *[(None, random_text(6, 70))] * 2,
        (None, random_text(7, 70)),
        (7, random_text(8, 70)),
    ]
    assert sort_rows(remove_repeated_spans(table(spark, rows))) == sort_rows(
        list(reference_removal(rows, 400))
    )


@pytest.mark.parametrize(
    "search",
    [
        SpanSearchConfig(22, anchor_bytes=9, shard_bytes=20_000, memory_bytes=4096),
        SpanSearchConfig(16, anchor_bytes=2, shard_bytes=10_000),
    ],
    ids=["spilling shards", "overfull anchors"],
)
def test_result_is_independent_of_sharding(spark, search):
    rng = random.Random(5)
    rows = [
        (i, "".join(rng.choices("aaaab", k=rng.randint(5, 150)))) for i in range(80)
    ]
    rows += [(100 + doc_id, text) for doc_id, text in rows[:5]]
    expected = list(reference_removal(rows, search.min_bytes))
    assert sort_rows(remove_repeated_spans(table(spark, rows), search)) == sort_rows(
        expected
    )


def test_removal_matches_reference_on_sample_corpus(spark, sample_dir, sample_docs):
    expected = [
        (doc_id, n_bytes, n_removed, len(starts), hashlib.sha256(cleaned).hexdigest())
        for doc_id, n_bytes, n_removed, starts, _, cleaned in reference_removal(
            sample_docs, 400
        )
    ]
    assert sort_rows(repeated_spans(spark, sample_dir)) == sort_rows(expected)


def test_empty_table(spark):
    assert remove_repeated_spans(table(spark, [])).count() == 0
