"""Test per-word encoding and flat token files against full-text tokenization."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from cabgrid.llm import tokens
from cabgrid.llm.queries import token_counts
from cabgrid.llm.token_files import TokenFormat, count_tokens, write_token_files
from cabgrid.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table, sort_rows


@pytest.mark.parametrize("plain_specials", [False, True])
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, monkeypatch, plain_specials
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    rng = random.Random(2)
    fragments = [
        *"aZ9é×ÿ÷ß漢😀.,'!_ \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u0301",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5000)),
    ]
    encoder = Encoder(tokenizer.to_str(), plain_specials)
    tokenizer.encode_special_tokens = plain_specials
    for batch in (texts[:2], texts[:3000], texts[2000:]):
        encoded = [
            ids.tolist()
            for ids in encoder.encode(pa.array(batch, pa.string()).cast(pa.binary()))
        ]
        assert encoded == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 1000)])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, id_bytes, block_tokens
):
    token_format = TokenFormat(separator=257, id_bytes=id_bytes)
    rng = random.Random(4)
    expected = []
    ids_by_file = {
        "with space.bin": [*rng.choices([257, 1, 256, 256, 5, 6], k=200), 257],
        "open.bin": [257, 257, *[3] * 40, 257, 256, 1],
        "one.bin": [9] * 28,
        "empty.bin": [],
    }
    for filename, ids in ids_by_file.items():
        np.array(ids, token_format.dtype).tofile(tmp_path / filename)
        ends = [i for i, token_id in enumerate(ids) if token_id == 257] + [len(ids)] * (
            ids[-1:] not in ([], [257])
        )
        for doc_index, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
            expected.append(
                (filename, doc_index, prev_end + 1, end - prev_end - 1, end < len(ids))
            )
    assert sort_rows(
        count_tokens(spark, str(tmp_path), token_format, block_tokens)
    ) == sort_rows(expected)


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PythonException, match="ends inside a token id"):
        count_tokens(spark, str(tmp_path))


def test_round_trips_edge_cases_and_ignores_orphaned_files(spark, tmp_path, tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a <|endoftext|> b", random_text(1, 20_000)]),
        *[(None, "twice")] * 2,
    ]
    manifest = write_token_files(table(spark, rows), str(tmp_path), file_bytes=16)
    (tmp_path / "lost-attempt.bin").write_bytes(b"abc")
    doc_locations = count_tokens(spark, str(tmp_path), block_tokens=5000).join(
        manifest, ["file", "document"], "full"
    )
    decoded = [
        (
            row.doc_id,
            tokenizer.decode(
                np.fromfile(tmp_path / row.file, "<u2")[row.start :][
                    : row.n_tokens
                ].tolist()
            ),
        )
        for row in doc_locations.collect()
    ]
    assert sort_rows(decoded) == sort_rows(
        [(doc_id, text or "") for doc_id, text in rows]
    )


def test_empty_table_produces_no_files_or_counts(spark, tmp_path):
    assert write_token_files(table(spark, []), str(tmp_path)).count() == 0
    assert count_tokens(spark, str(tmp_path)).count() == 0


def test_counts_match_tokenizer_on_sample_corpus(
    spark, sample_dir, sample_docs, tokenizer
):
    expected = [
        (doc_id, len(tokenizer.encode(text)), True) for doc_id, text in sample_docs
    ]
    assert sort_rows(token_counts(spark, sample_dir)) == sort_rows(expected)
