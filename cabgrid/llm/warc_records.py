"""Read and write Zstandard-compressed WARC records (ISO 28500) in the IIPC `.warc.zst` format."""

import base64
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, a dictionary, and the skippable frame that stores a dictionary.
FRAME_MAGIC = bytes.fromhex("28b52ffd")
DICTIONARY_MAGIC = bytes.fromhex("37a430ec")
DICTIONARY_FRAME_MAGIC = bytes.fromhex("5d2a4d18")
MAX_DICTIONARY_BYTES = 16 * 2**20

# Upper bound on the header bytes a frame adds to incompressible content.
_FRAME_OVERHEAD = 2**18
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*)", re.DOTALL)
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_HTTP_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})\b", re.IGNORECASE
)


class WarcError(ValueError):
    """Raised when a WARC archive or record is malformed."""


class Record(NamedTuple):
    """A validated WARC record. For revisits, the size and SHA-1 describe the referenced payload."""

    record_type: str
    record_id: str
    date: str
    target_uri: str | None
    refers_to: str | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a WARC record with the given headers and a computed `Content-Length`."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes) -> Record:
    """Parse and validate `data`, which must contain exactly one WARC record."""
    raw_headers, _, body = data.partition(_BLANK_LINE)
    headers = _parse_header_fields(raw_headers)
    length = int(headers["content-length"])
    record_type = headers["warc-type"]
    if body[length:] != _BLANK_LINE:
        raise WarcError(
            f"Content-Length is {length}, but the record does not end there"
        )
    block = payload = body[:length]
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    if record_type == "revisit":
        match = _HTTP_LENGTH_PATTERN.search(block)
        algorithm, digest = _parse_digest(headers, "warc-payload-digest")
        payload_fields = (
            int(match[1]) if match else None,
            digest.hex() if algorithm == "sha1" else None,
            None,
        )
    else:
        if "warc-truncated" not in headers and "warc-segment-number" not in headers:
            _verify_digest(headers, "warc-payload-digest", payload)
        payload_fields = len(payload), hashlib.sha1(payload).hexdigest(), payload
    references = headers.get("warc-target-uri"), headers.get("warc-refers-to")
    return Record(
        record_type,
        headers["warc-record-id"],
        headers["warc-date"],
        *references,
        *payload_fields,
    )


def _parse_header_fields(raw_headers: bytes) -> dict[str, str]:
    version, *lines = _LINE_FOLDING_PATTERN.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError(f"{version[:40]!r} is no WARC version")
    headers = {}
    for line in lines:
        if not (match := _HEADER_FIELD_PATTERN.fullmatch(line)):
            raise WarcError(f"{line[:40]!r} is no header field")
        name = match[1].lower()
        if name in headers and name in _REQUIRED_HEADERS:
            raise WarcError(f"{name} is given twice")
        headers[name] = match[2].rstrip(" \t")
    for name in (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise WarcError(f"{name} is missing")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise WarcError("Content-Length is no number")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise WarcError("WARC-Date is no UTC time")
    return headers


def _parse_digest(headers: Mapping[str, str], name: str) -> tuple[str | None, bytes]:
    """Return the algorithm and decoded Base16 or Base32 digest; `(None, b"")` if absent or unsupported."""
    algorithm, _, value = headers.get(name, "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None, b""
    try:
        if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise WarcError(f"{name} is unreadable") from error


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, digest = _parse_digest(headers, name)
    if algorithm and hashlib.new(algorithm, content).digest() != digest:
        raise WarcError(f"{name} does not match")


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed


class FrameReader:
    """Stream an archive one frame at a time, using block headers to find frame boundaries."""

    def __init__(self, stream: BinaryIO, max_record_bytes: int) -> None:
        self._stream = stream
        self._limit = max_record_bytes
        self._decoder = zstandard.ZstdDecompressor()
        self.offset = 0
        self.dictionary_offset: int | None = None

    def seek(self, offset: int, dictionary_offset: int | None) -> None:
        """Seek to a frame offset from an earlier scan, restoring the dictionary active at that offset."""
        if dictionary_offset is not None:
            self.offset = self._stream.seek(dictionary_offset)
            self._skippable_frame(self._read(4))
        self.offset = self._stream.seek(offset)

    def __iter__(self) -> Iterator[bytes]:
        """Yield compressed frames, excluding skippable ones. `offset` tracks the current frame's start."""
        while magic := self._stream.read(4):
            self.offset = self._stream.tell() - len(magic)
            if magic == FRAME_MAGIC:
                yield self._rest_of_frame()
            elif magic[1:] == DICTIONARY_FRAME_MAGIC[1:] and magic[0] >> 4 == 5:
                self._skippable_frame(magic)
            else:
                raise WarcError("no Zstandard frame starts here")

    def decode(self, frame: bytes) -> bytes:
        """Decompress a frame and verify its checksum, if present."""
        return _decompress_frame(self._decoder, frame, self._limit)

    def _read(self, num_bytes: int) -> bytes:
        if num_bytes > max(self._limit, MAX_DICTIONARY_BYTES):
            raise WarcError(f"a frame claims {num_bytes} bytes")
        data = self._stream.read(num_bytes)
        if len(data) < num_bytes:
            raise WarcError("the file ends inside a frame")
        return data

    def _skippable_frame(self, magic: bytes) -> None:
        content = self._read(int.from_bytes(self._read(4), "little"))
        if magic == DICTIONARY_FRAME_MAGIC:
            self._load_dictionary(content)
            self.dictionary_offset = self.offset

    def _load_dictionary(self, content: bytes) -> None:
        if content.startswith(FRAME_MAGIC):
            content = _decompress_frame(
                zstandard.ZstdDecompressor(), content, MAX_DICTIONARY_BYTES
            )
        if not content.startswith(DICTIONARY_MAGIC):
            raise WarcError("the dictionary frame holds no dictionary")
        try:
            self._decoder = zstandard.ZstdDecompressor(
                dict_data=zstandard.ZstdCompressionDict(content)
            )
        except zstandard.ZstdError as error:
            raise WarcError("the dictionary is damaged") from error

    def _rest_of_frame(self) -> bytes:
        """Finish reading a frame. If it is oversized, buffer only enough for `decode` to reject it."""
        frame = bytearray(FRAME_MAGIC + self._read(1))
        has_checksum, is_last = frame[4] & 4, False
        frame += self._read(zstandard.frame_header_size(frame) - len(frame))
        while not is_last:
            header = self._read(3)
            header_bits = int.from_bytes(header, "little")
            is_last = header_bits & 1
            is_rle_block = (header_bits >> 1) & 3 == 1
            block = self._read(1 if is_rle_block else header_bits >> 3)
            if len(frame) <= self._limit + _FRAME_OVERHEAD:
                frame += header + block
        return bytes(frame + self._read(4 if has_checksum else 0))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    try:
        if 0 <= zstandard.frame_content_size(frame) <= max_bytes:
            return decompressor.decompress(frame)
        content = bytearray()
        for chunk in decompressor.read_to_iter(io.BytesIO(frame)):
            content += chunk
            if len(content) > max_bytes:
                raise WarcError(f"a frame holds over {max_bytes} bytes")
        return bytes(content)
    except zstandard.ZstdError as error:
        raise WarcError(f"a frame is damaged: {error}") from error
