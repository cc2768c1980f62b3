"""Test benchmark decontamination against a brute-force n-gram search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cabgrid.llm import decontamination
from cabgrid.llm.decontamination import PART_BYTES, find_benchmark_hits, decontaminate
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    ALNUM_TOKEN_PATTERN,
    ascii_lower,
    random_text,
    table,
    sort_rows,
)

ITEM_COLUMNS = ("item_id", "text")


def reference_hits(doc_id, text, items):
    words = ALNUM_TOKEN_PATTERN.findall(ascii_lower(text))
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = ALNUM_TOKEN_PATTERN.findall(ascii_lower(item_text))
        width = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        bool(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 600])
def test_edge_case_hits_are_independent_of_benchmark_partitioning(spark, part_bytes):
    rng = random.Random(3)

    def random_ab_text(n_words):
        return "".join(
            rng.choice(["a", "B"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(i, random_ab_text(rng.choice([7, 9, 10, 14]))) for i in range(12)]
    items += [
        (20, random_text(1, 25)),
        (100, random_text(1, 12)),
        (100, random_text(1, 12)),
        (None, "ONE"),
        (22, None),
        (23, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(2, 70_000) + " " + random_text(1, 11),
        random_text(1, 9),
        " ".join(random_text(1, 12).split()[9:]),
    ]
    rows = [
        *enumerate(texts + [random_ab_text(rng.randint(5, 60)) for _ in range(100)]),
        *[(None, random_text(1, 10))] * 2,
    ]
    hits = find_benchmark_hits(
        table(spark, rows), table(spark, items, ITEM_COLUMNS), part_bytes=part_bytes
    )
    assert sort_rows(hits.drop("span_starts", "span_ends")) == sort_rows(
        [reference_hits(*row, items) for row in rows]
    )


def test_removes_contaminated_spans_or_documents(spark):
    docs = table(
        spark,
        [
            (1, "Né: What is, the ANSWER? Go on. what is the answer"),
            (2, "what is the"),
            (3, None),
        ],
    )
    benchmark = table(spark, [(1, "what is the answer")], ITEM_COLUMNS)
    assert sort_rows(decontaminate(docs, benchmark)) == [
        (2, "what is the", *CONFLICTING_COLUMNS),
        (3, None, *CONFLICTING_COLUMNS),
    ]
    cleaned = decontaminate(docs, benchmark, remove="spans")
    assert sort_rows(cleaned.select("doc_id", "text")) == [
        (1, "Né: ? Go on. "),
        (2, "what is the"),
        (3, None),
    ]
    assert cleaned.columns == docs.columns


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "rolling_hashes",
        lambda words, n: np.zeros(len(words) - n + 1, np.uint64),
    )
    windows = decontamination._WindowSet.of(
        pa.table({"item_id": ["7"], "text": ["b c"]}), 10
    )
    hits = decontamination._scan_for_hits(
        spark.sparkContext.broadcast(windows),
        pa.array([b"a b c d", b"c b"]),
        pa.nulls(2),
    )
    assert (hits["n_hit"], hits["item_ids"]) == ([2, 0], [["7"], []])


def test_empty_tables(spark):
    docs = table(spark, [(1, "some words")])
    benchmark = table(spark, [(1, "some words")], ITEM_COLUMNS)
    assert sort_rows(find_benchmark_hits(docs, table(spark, [], ITEM_COLUMNS))) == [
        (1, 2, 0, False, [], [], [])
    ]
    assert find_benchmark_hits(table(spark, []), benchmark).count() == 0
