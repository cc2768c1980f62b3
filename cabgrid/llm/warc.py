"""Read and write WARC files with one Zstandard frame per record and one compression dictionary per file."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, length, regexp_extract

from cabgrid.llm.files import (
    commit_files,
    create_file,
    list_files,
    open_file,
    repartition_reads,
    task_file_name,
)
from cabgrid.llm.tables import materialize
from cabgrid.llm.tasks import Columns, as_columns, map_partitions, slice_by_bytes
from cabgrid.llm.warc_records import (
    FrameReader,
    Record,
    WarcError,
    build_dictionary_frame,
    format_record,
    parse_record,
)
from cabgrid.operators.joins import broadcast_if_small

EXTENSION = ".warc.zst"
FILE_BYTES = 2**30
MAX_RECORD_BYTES = 2**30
RANGE_BYTES = 2**30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Each file's dictionary is trained on its first records, up to this many bytes.
TRAINING_BYTES = 2**20

_DICTIONARY_BYTES = 32 * 2**10
_BATCH_BYTES = 8 * 2**20
_COLUMNS = ("file", "offset", *Record._fields, "problem")
_TYPES = {"offset": "long", "payload_bytes": "long", "payload": "binary"}
_RANGE_TYPES = {
    "file": "string",
    "path": "string",
    "start": "long",
    "length": "long",
    "dictionary": "long",
}
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def read_warc(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Stream a folder's `.warc.zst` files in parallel into a DataFrame with one row per record.

    Returns `file`, the frame's `offset`, `record_type`, `record_id`, `date`, `target_uri`, `refers_to`,
    `payload_bytes`, `payload_digest` (SHA-1, hex), `payload` (without HTTP headers; null for revisits
    or if `payloads` is false) and `problem`. A revisit reports the size and digest of the full payload.

    Validates frame checksums, the version line, required fields, lengths and digests. If `strict`, any
    error fails the job. Otherwise it produces a row with only `file`, `offset` and `problem` set, and
    reading resumes at the next frame if it can be located. Each frame must hold exactly one record.
    The dictionary is optional; empty files and folders produce no rows.

    Large files are split across tasks by scanning their frames, without decoding records, and emitting
    ranges of `range_bytes` until less than twice that remains. Split points do not affect the result.
    """
    split_files = partial(_split_files, range_bytes, max_record_bytes)
    range_schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _RANGE_TYPES.items()
    )
    ranges = materialize(
        map_partitions(
            repartition_reads(list_files(spark, folder, EXTENSION)),
            split_files,
            range_schema_ddl,
        )
    )
    read_partition = partial(_read_ranges, strict, payloads, max_record_bytes)
    schema_ddl = ", ".join(f"{name} {_TYPES.get(name, 'string')}" for name in _COLUMNS)
    return map_partitions(repartition_reads(ranges), read_partition, schema_ddl)


@contextmanager
def _open_frames(path: str, max_record_bytes: int) -> Iterator[FrameReader]:
    with io.BufferedReader(open_file(path), 2**20) as stream:
        yield FrameReader(stream, max_record_bytes)


def _compute_byte_ranges(
    file_info: dict, range_bytes: int, max_record_bytes: int
) -> Iterator[tuple[int, int, int | None]]:
    """Yield (start, length, dictionary offset) per range. Framing errors are deferred to the last range."""
    start, dictionary_offset = 0, None
    with _open_frames(file_info["path"], max_record_bytes) as reader, suppress(
        WarcError
    ):
        frame_iter = iter(reader)
        while file_info["length"] - start >= 2 * range_bytes and next(frame_iter, None):
            if reader.offset - start >= range_bytes:
                yield start, reader.offset - start, dictionary_offset
                start, dictionary_offset = reader.offset, reader.dictionary_offset
    yield start, file_info["length"] - start, dictionary_offset


def _split_files(
    range_bytes: int, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        ranges = _compute_byte_ranges(file_info, range_bytes, max_record_bytes)
        yield as_columns(
            _RANGE_TYPES,
            [
                (file_info["file"], file_info["path"], *byte_range)
                for byte_range in ranges
            ],
        )


def _read_records(
    byte_range: dict, max_record_bytes: int
) -> Iterator[tuple[int, Record | WarcError]]:
    with _open_frames(byte_range["path"], max_record_bytes) as reader:
        try:
            reader.seek(byte_range["start"], byte_range["dictionary"])
            for frame in reader:
                if reader.offset >= byte_range["start"] + byte_range["length"]:
                    return
                try:
                    yield reader.offset, parse_record(reader.decode(frame))
                except WarcError as record_error:
                    yield reader.offset, record_error
        except WarcError as framing_error:
            yield reader.offset, framing_error


def _read_ranges(
    strict: bool,
    payloads: bool,
    max_record_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    rows, payload_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        for offset, result in _read_records(byte_range, max_record_bytes):
            if isinstance(result, Record):
                rows.append(
                    (
                        byte_range["file"],
                        offset,
                        *(result if payloads else result._replace(payload=None)),
                        None,
                    )
                )
                payload_bytes += len(result.payload or b"")
            elif strict:
                raise WarcError(f"{byte_range['path']}, offset {offset}: {result}")
            else:
                rows.append(
                    (
                        byte_range["file"],
                        offset,
                        *[None] * len(Record._fields),
                        str(result),
                    )
                )
            if payload_bytes + 1024 * len(rows) > _BATCH_BYTES:
                yield as_columns(_COLUMNS, rows)
                rows, payload_bytes = [], 0
    yield as_columns(_COLUMNS, rows)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Archive pages (`page_id`, `url`, `html`) in a new folder. Returns each `file` and its `records` count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    `page_id` is written as a response and the others as revisits that refer to it. Duplicates are
    detected by digest; payloads are shuffled only if the table of duplicates is too large to broadcast.
    Use `extract_page_id` to recover the page id from a record id.

    Each row produces one record, of any length. Null HTML becomes an empty payload, a null or empty URL
    is written as `about:blank`, and spaces and control characters in a URL are percent-encoded. A null
    id sorts lowest. Rows with the same id and payload get the same record type and record id.
    Other columns are ignored, and an empty DataFrame produces no files.
    """
    hashed_pages = pages.selectExpr(
        "page_id", "url", "cast(coalesce(html, '') AS binary) AS payload"
    ).selectExpr("*", "sha1(payload) AS digest", "xxhash64(payload) AS second_digest")
    duplicates = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest", "second_digest")
        .agg(expr("max(page_id) AS original"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    pages_to_write = hashed_pages.join(
        broadcast_if_small(materialize(duplicates)), ["digest", "second_digest"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "digest",
        "if(original <=> page_id, NULL, original) AS original",
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    manifest = map_partitions(
        pages_to_write,
        partial(_write_files, folder, date, file_bytes),
        "file string, records long",
    )
    return commit_files(manifest, folder)


def extract_page_id(record_id_col: str) -> Column:
    """Extract the `page_id` from record ids generated by `write_warc`, or null if there is none."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> bytes:
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD % len(payload)
    if original_id is None:
        return format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original_id}:{digest}>",
    }
    return format_record(headers | revisit_headers, http_headers)


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on sample records, or return None if there are too few."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES,
            [sample[:TRAINING_BYTES] for sample in samples],
            k=256,
            d=8,
        )
    except zstandard.ZstdError:
        return None


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"])
    )
    records = (
        _format_page_record(date, *page)
        for chunk in chunks
        for page in zip(*chunk.to_pydict().values())
    )
    for first_record in records:
        samples = [first_record]
        sample_bytes = len(first_record)
        while sample_bytes < min(TRAINING_BYTES, file_bytes) and (
            record := next(records, None)
        ):
            samples.append(record)
            sample_bytes += len(record)
        dictionary = _train_dictionary(samples)
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        file_name = task_file_name(EXTENSION)
        num_records = 0
        with create_file(folder, file_name) as file:
            if dictionary is not None:
                file.write(build_dictionary_frame(dictionary))
            for num_records, record in enumerate(chain(samples, records), 1):
                file.write(compressor.compress(record))
                if num_records >= len(samples) and file.tell() >= file_bytes:
                    break
        yield {"file": [file_name], "records": [num_records]}
