"""Vectorized word splitting and word- or byte-level rolling hashes over texts packed into one buffer."""

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

# Lookup tables that map word bytes to 1. Non-ASCII bytes always count as word bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The base of the rolling hashes. It is odd, so it has an inverse modulo 2**64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))
# The two multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return an array whose element i is the sum of the first i values."""
    totals = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=totals[1:])
    return totals


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def remove_spans(data: bytes, starts: list[int], ends: list[int]) -> bytes:
    """Return `data` without the given spans, which must be sorted and disjoint."""
    return b"".join(
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    )


@lru_cache(maxsize=2)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return `2**bits` powers of the base (from exponent 1) and of its inverse (from exponent 0)."""
    return (
        np.cumprod(np.full(2**bits, HASH_BASE)),
        np.cumprod(np.full(2**bits, _INVERSE_BASE)) * HASH_BASE,
    )


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of every sliding window of `window_size` values, using prefix sums."""
    num_windows = len(values) - window_size + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    powers, inverse_powers = _hash_base_powers(max(18, len(values).bit_length()))
    sums = prefix_sums(values * powers[: len(values)], np.uint64)
    return (sums[window_size:] - sums[:num_windows]) * inverse_powers[:num_windows]


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(count)` for each count in `counts`."""
    offsets = prefix_sums(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view whose element i is bytes i to i + 7 read as a little-endian uint64."""
    return np.ndarray(max(0, len(data) - 7), "<u8", data, strides=1)


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges of a buffer. The spans of text i have indices `bounds[i]` to `bounds[i + 1] - 1`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's full content, computed in 8-byte chunks."""
        uint64_view = sliding_uint64_view(self.data + bytes(8))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_span_ids = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_span_ids] - 1) >> 3
        span_ids = np.repeat(long_span_ids, chunk_counts)
        offsets = 8 * concat_ranges(chunk_counts) + 8
        tail_chunks = (
            uint64_view[self.starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        chunk_hashes = mix64(tail_chunks + offsets.view(np.uint64) * HASH_BASE)
        hashes[long_span_ids] += np.add.reduceat(
            chunk_hashes, prefix_sums(chunk_counts)[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64))

    def joined(self, start_index: int, end_index: int) -> bytes:
        """Join spans `start_index` to `end_index - 1` with single spaces."""
        byte_ranges = zip(
            self.starts[start_index:end_index].tolist(),
            self.ends[start_index:end_index].tolist(),
        )
        return b" ".join([self.data[start:stop] for start, stop in byte_ranges])


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each followed by a line feed. Text i starts at `offsets[i]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Texts":
        """Build from a binary column. Nulls become empty texts; `lower` lowercases ASCII letters only."""
        values = texts.fill_null(b"").to_pylist()
        data = b"\n".join([*values, b""])
        return cls(
            data.lower() if lower else data,
            prefix_sums([len(value) + 1 for value in values]),
        )

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes flagged by `lookup_table`."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Build `Spans` from sorted byte ranges, each of which must lie within a single text."""
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def runs(self, lookup_table: bytes) -> Spans:
        """Return the maximal runs of flagged bytes, such as words. `lookup_table` must not flag line feeds."""
        return self.spans(
            *map(np.ascontiguousarray, find_true_runs(self.flags(lookup_table)))
        )
