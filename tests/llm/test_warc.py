"""Tests for WARC round trips, third-party archives and corrupt files. All records are synthetic."""

import base64
import hashlib
import io
import random

import pytest
import zstandard
from pyspark.errors import PythonException

from cabgrid.llm.warc import RANGE_BYTES, extract_page_id, read_warc, write_warc
from cabgrid.llm.warc_records import (
    DICTIONARY_FRAME_MAGIC,
    FrameReader,
    WarcError,
    build_dictionary_frame,
    format_record,
    parse_record,
)
from cabgrid.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import random_text, table, sort_rows

PAGE_COLUMNS = ("page_id", "url", "html")
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "http://example.org/",
    "WARC-Block-Digest": "sha1:"
    + base64.b32encode(hashlib.sha1(b"hello").digest()).decode(),
}
RECORD = format_record(FIELDS, b"hello")


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_round_trip_preserves_edge_case_pages_and_revisits(
    spark, tmp_path, configure, broadcast_bytes
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    url = "http://example.org/é"
    large_html = "é" * 500
    small_html = "x" * 999
    htmls = [
        None,
        "",
        large_html,
        large_html,
        small_html,
        small_html,
        large_html,
        RECORD.decode() * 2,
        random_text(1, 200_000),
        "z" * 400_000,
    ]
    rows = [(i - 3, url, html) for i, html in enumerate(htmls)] + [
        (None, url, large_html),
        (0, url, large_html),
    ]
    manifest_df = write_warc(
        table(spark, rows, PAGE_COLUMNS), str(tmp_path), file_bytes=700
    )
    assert (
        sum(row.records for row in manifest_df.collect()) == len(rows)
        and manifest_df.count() > 3
    )
    (tmp_path / "lost-attempt.warc.zst").write_bytes(b"half a file")

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 3
        type_fields = (
            ("revisit", 3, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                url,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_fields,
            )
        )
    records_df = read_warc(spark, str(tmp_path)).select(
        extract_page_id("record_id"),
        "target_uri",
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to"),
        "payload",
    )
    assert sort_rows(records_df) == sort_rows(expected)


def test_urls_are_sanitized_in_headers(spark, tmp_path):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "http://example.org/a b\r\n\r\nWARC-Type: x", "c"),
    ]
    write_warc(table(spark, rows, PAGE_COLUMNS), str(tmp_path))
    uris = sorted(row.target_uri for row in read_warc(spark, str(tmp_path)).collect())
    assert uris == [
        "about:blank",
        "about:blank",
        "http://example.org/a%20b%0D%0A%0D%0AWARC-Type:%20x",
    ]


def test_file_starts_with_dictionary_and_records_decompress_independently(
    spark, tmp_path
):
    rows = [
        (i, "http://example.org/", f"<html><p>{random_text(i, 50)}</p></html>")
        for i in range(300)
    ]
    file_name = (
        write_warc(table(spark, rows, PAGE_COLUMNS).coalesce(1), str(tmp_path))
        .first()
        .file
    )
    data = (tmp_path / file_name).read_bytes()
    assert int.from_bytes(data[:4], "little") == 0x184D2A5D
    dictionary = zstandard.decompress(data[8 : 8 + int.from_bytes(data[4:8], "little")])
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
    for row in read_warc(spark, str(tmp_path)).collect():
        assert zstandard.get_frame_parameters(data[row.offset :]).dict_id != 0
        assert (
            decompressor.decompressobj()
            .decompress(data[row.offset :])
            .endswith(row.payload + b"\r\n\r\n")
        )


def test_large_file_with_two_dictionaries_is_split_across_tasks(spark, tmp_path):
    fields = {
        name: value for name, value in FIELDS.items() if name != "WARC-Block-Digest"
    }
    rng, content, expected = random.Random(1), b"", []
    for segment in range(2):
        blocks = [
            random_text(segment, 20).encode() + random_text(i, 9).encode()
            for i in range(200)
        ]
        dictionary = zstandard.train_dictionary(
            1024, [format_record(fields, block) for block in blocks]
        )
        compressor = zstandard.ZstdCompressor(dict_data=dictionary)
        content += build_dictionary_frame(dictionary)
        # Random bytes are stored uncompressed, so a magic-number scan would wrongly match the embedded frame.
        for block in [*blocks, rng.randbytes(9000) + zstandard.compress(RECORD)]:
            expected.append((len(content), block))
            content += compressor.compress(format_record(fields, block))
    (tmp_path / "large.warc.zst").write_bytes(content)
    records_df = read_warc(spark, str(tmp_path), range_bytes=2000)
    rows = records_df.selectExpr(
        "offset", "payload", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in rows) == expected
    assert len({row.task for row in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("sized", [True, False])
def test_oversized_frame_is_rejected_without_full_buffering(sized):
    compressor = zstandard.ZstdCompressor(write_content_size=sized, write_checksum=True)
    content = compressor.compress(
        random.Random(2).randbytes(10**7)
    ) + compressor.compress(RECORD)
    reader = FrameReader(io.BytesIO(content), 1000)
    oversized_frame, next_frame = reader
    assert len(oversized_frame) < 10**6 and reader.decode(next_frame) == RECORD
    with pytest.raises(WarcError, match="over 1000 bytes"):
        reader.decode(oversized_frame)


@pytest.mark.parametrize("range_bytes", [1, RANGE_BYTES])
def test_third_party_and_corrupt_files(spark, tmp_path, range_bytes):
    dictionary = zstandard.train_dictionary(
        1024, [RECORD + random_text(i, 9).encode() for i in range(200)]
    )
    dict_bytes = dictionary.as_bytes()
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    unsized_frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    skippable_frame = bytes.fromhex("502a4d18 02000000") + b"hi"
    # All but the first three files are intentionally corrupt.
    files = {
        "empty": (b"", []),
        "plain": (frame * 2, [None, None]),
        "raw": (
            DICTIONARY_FRAME_MAGIC
            + len(dict_bytes).to_bytes(4, "little")
            + dict_bytes
            + unsized_frame
            + skippable_frame
            + unsized_frame,
            [None] * 2,
        ),
        "flipped": (frame[:-1] + bytes([frame[-1] ^ 1]) + frame, ["damaged", None]),
        "cut": (frame + frame[:-9], [None, "ends inside a frame"]),
        "junk": (frame + b"junk" + frame, [None, "no Zstandard frame"]),
        "doubled": (zstandard.compress(RECORD * 2), ["does not end there"]),
        "no-dictionary": (unsized_frame, ["damaged"]),
        "bad-dictionary": (
            DICTIONARY_FRAME_MAGIC + skippable_frame[4:] + frame,
            ["holds no dictionary"],
        ),
        "bomb": (zstandard.compress(bytes(10**7)) + frame, ["over 100000 bytes", None]),
    }
    for name, (content, _) in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    lenient_df = read_warc(
        spark,
        str(tmp_path),
        strict=False,
        max_record_bytes=10**5,
        range_bytes=range_bytes,
    )
    rows = lenient_df.orderBy("offset").collect()
    for name, (_, expected_errors) in files.items():
        file_rows = [row for row in rows if row.file == f"{name}.warc.zst"]
        for row, error in zip(file_rows, expected_errors, strict=True):
            assert (
                error in row.problem
                if error
                else (row.problem, row.payload) == (None, b"hello")
            )
    with pytest.raises(PythonException, match="offset"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"WARC/1.1", b"WARC/9", "no WARC version"),
        (b"WARC-Type: resource\r\n", b"", "warc-type is missing"),
        (b"WARC-Type: resource", b"WARC-Type: revisit", "warc-profile is missing"),
        (b"WARC-Date:", b"WARC Date", "no header field"),
        (b"03:04:05Z", b"noon", "no UTC time"),
        (b"Content-Length: 5", b"Content-Length: 4", "does not end there"),
        (b"Content-Length: 5", b"Content-Length: 6", "does not end there"),
        (b"Content-Length: 5", b"Content-Length: -5", "no number"),
        (
            b"Content-Length: 5",
            b"Content-Length: 5\r\ncontent-length: 5",
            "given twice",
        ),
        (b"hello", b"jello", "does not match"),
    ],
)
def test_invalid_records(old, new, problem):
    with pytest.raises(WarcError, match=problem):
        parse_record(RECORD.replace(old, new))


def test_missing_committed_file_raises(spark, tmp_path):
    file_name = (
        write_warc(table(spark, [(1, None, "a")], PAGE_COLUMNS), str(tmp_path))
        .first()
        .file
    )
    (tmp_path / file_name).unlink()
    with pytest.raises(FileNotFoundError, match=file_name):
        read_warc(spark, str(tmp_path))


def test_empty_table_produces_no_files_or_records(spark, tmp_path):
    assert write_warc(table(spark, [], PAGE_COLUMNS), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0
