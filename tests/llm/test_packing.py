"""Test that sequence packing places every token exactly once, with no gaps and little padding."""

import zlib
from collections import defaultdict

import numpy as np

from cabgrid.llm.packing import PackingConfig, join_sequences, pack_documents
from cabgrid.llm.queries import packed_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table, sort_rows


def get_packed_lengths(pieces, max_length):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= max_length
    return sequence_lengths


def make_docs_with_token_counts(*counts):
    """Build documents with the given token counts, including the end-of-document token."""
    return [(i, " the" * (count - 1)) for i, count in enumerate(counts)]


def test_packs_sample_corpus_losslessly_with_high_utilization(
    spark, sample_dir, sample_docs, tokenizer
):
    pieces = packed_pieces(spark, sample_dir).collect()
    ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in sample_docs
    }
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sum(packed_counts.values()) >= 0.99 * 2048 * len(
        get_packed_lengths(pieces, 2048)
    )


def test_packs_edge_cases_across_multiple_merge_levels(spark, tokenizer):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(0, 3000),
                *(random_text(i, i % 9) for i in range(150)),
            ]
        ),
        *[(None, "x y")] * 2,
    ]
    config = PackingConfig(length=32, end_id=7, open_windows=3, merge_fan_in=2)
    pieces = pack_documents(table(spark, rows).repartition(6), packing=config).collect()
    get_packed_lengths(pieces, 32)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 7]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + 32])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 32)
    ]
    actual = [
        (p.doc_id, p.start, p.doc_tokens, np.frombuffer(p.ids, "<u4").tolist())
        for p in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_uses_best_fit_and_closes_fullest_window(spark):
    docs = table(spark, make_docs_with_token_counts(5, 7, 2, 6, 1, 4)).coalesce(1)
    pieces = pack_documents(docs, packing=PackingConfig(length=10, open_windows=2))
    sequences = pieces.groupBy("sequence_id").agg({"length": "collect_list"}).collect()
    assert sorted(sorted(lengths) for _, lengths in sequences) == [
        [1, 5],
        [2, 7],
        [4, 6],
    ]


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces = pack_documents(
        table(spark, make_docs_with_token_counts(9, 2, 8)),
        packing=PackingConfig(length=12),
    )
    sequences = (
        join_sequences(pieces, length=12, pad_id=300).orderBy("n_tokens").collect()
    )
    assert [
        (row.n_tokens, row.offsets, np.frombuffer(row.ids, "<u4").tolist())
        for row in sequences
    ] == [
        (8, [0], [*[262] * 7, 1]),
        (11, [0, 9], [*[262] * 8, 1, 262, 1, 300]),
    ]


def test_empty_table_produces_no_pieces(spark):
    assert pack_documents(table(spark, [])).count() == 0
