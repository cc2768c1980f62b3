"""Find repeated windows in the text segments of one shard using a suffix array.

Equal windows have their anchor at the same offset, so segments are split into eight-byte symbols aligned
to their anchors, and only suffixes that start on a symbol boundary are sorted. The complete symbols in a
window form its *core*. Two windows are equal if the longest common prefix (LCP) values in the suffix
array show that their cores match, and the few bytes on either side of the cores also match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cabgrid.llm.induced_sort import (
    MAX_LCP,
    dense_rank_symbols,
    sort_suffixes_descending,
)
from cabgrid.llm.spill import SpillBuffer, Workspace
from cabgrid.llm.tasks import Columns, as_columns, slice_by_bytes
from cabgrid.llm.texts import (
    sliding_uint64_view,
    concat_ranges,
    rolling_hashes,
    prefix_sums,
    mix64,
    find_true_runs,
)

_SYMBOL_BYTES = 8
MIN_WINDOW = 2 * _SYMBOL_BYTES
MAX_WINDOW = MAX_LCP * _SYMBOL_BYTES

_NO_WINDOW, _SINGLE, _REPEATED = range(3)
_SEGMENT_DTYPE = np.dtype([("digest", "V16"), ("start", "<i8"), ("windows", "<i8")])


def search_shard(
    window: int,
    anchor_bytes: int,
    folder: str,
    memory_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield the spans of repeated windows in segments (`digest`, `anchor`, `length`, `copies`, `data`)."""
    with Workspace(folder, memory_bytes) as workspace:
        segments, content, state_buffer, positions, symbols = (
            SpillBuffer(workspace) for _ in range(5)
        )
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["data"], 2**17)
        ):
            data = np.frombuffer(b"".join(chunk["data"].to_pylist()), np.uint8)
            bounds = prefix_sums(chunk["length"].to_numpy())
            starts, ends = _symbol_starts(
                data, bounds, chunk["anchor"].to_numpy(), anchor_bytes
            )
            segment_rows = zip(
                chunk["digest"].to_pylist(),
                content.length + bounds,
                np.diff(bounds) - window + 1,
            )
            segments.append(np.array(list(segment_rows), _SEGMENT_DTYPE))
            state_buffer.append(
                _init_window_state(bounds, chunk["copies"].to_numpy(), window)
            )
            # Terminate each symbol sequence with a unique sentinel, positioned where no window starts.
            sentinels = mix64((symbols.length + ends).view(np.uint64))
            symbols.append(
                np.insert(sliding_uint64_view(data)[starts], ends, sentinels).view(
                    np.int64
                )
            )
            positions.append(content.length + np.insert(starts, ends, len(data) - 1))
            content.append(data)

        core_len = (window - _SYMBOL_BYTES + 1) // _SYMBOL_BYTES
        ranks, alphabet = dense_rank_symbols(symbols.to_array(np.int64), workspace)
        suffixes = SpillBuffer(
            workspace, sort_suffixes_descending(ranks, alphabet, core_len, workspace)
        ).drain()
        state = state_buffer.to_array(np.uint8)
        uint64_view = sliding_uint64_view(content.to_array(np.uint8))
        _mark_repeats(
            suffixes, positions.to_array(np.int64), uint64_view, window, core_len, state
        )
        for block in segments.drain():
            rows = []
            for digest, offset, num_windows in block.tolist():
                run_starts, ends = find_true_runs(
                    state[offset : offset + num_windows] == _REPEATED
                )
                rows.extend(
                    (digest, start, end + window - 1)
                    for start, end in zip(run_starts.tolist(), ends.tolist())
                )
            yield as_columns(("key", "start", "end"), rows)


def _symbol_starts(
    data: np.ndarray, bounds: np.ndarray, anchors: np.ndarray, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's byte offset and the cumulative symbol count at the end of each sequence.

    A segment produces one symbol sequence for each distinct alignment of its anchors.
    """
    hashes = rolling_hashes(data, anchor_bytes).view(np.int64)
    anchor_offsets = np.flatnonzero(
        hashes == np.repeat(anchors, np.diff(bounds))[: len(hashes)]
    )
    segment_ids = bounds.searchsorted(anchor_offsets, "right") - 1
    segment_ids, alignments = np.divmod(
        np.unique(
            segment_ids * _SYMBOL_BYTES
            + (anchor_offsets - bounds[segment_ids]) % _SYMBOL_BYTES
        ),
        _SYMBOL_BYTES,
    )
    sequence_starts = bounds[segment_ids] + alignments
    counts = (bounds[segment_ids + 1] - sequence_starts) // _SYMBOL_BYTES
    return np.repeat(sequence_starts, counts) + _SYMBOL_BYTES * concat_ranges(
        counts
    ), np.cumsum(counts)


def _init_window_state(
    bounds: np.ndarray, copies: np.ndarray, window: int
) -> np.ndarray:
    """Return the initial state of the window starting at each byte, before suffix sorting."""
    states = np.column_stack(
        [np.where(copies > 1, _REPEATED, _SINGLE), np.full(len(copies), _NO_WINDOW)]
    )
    run_lengths = np.column_stack(
        [np.diff(bounds) - window + 1, np.full(len(copies), window - 1)]
    )
    return np.repeat(states.astype(np.uint8).ravel(), run_lengths.ravel())


def _mark_repeats(
    suffixes: Iterator[np.ndarray],
    positions: np.ndarray,
    uint64_view: np.ndarray,
    window: int,
    core_len: int,
    state: np.ndarray,
) -> None:
    """Mark repeated windows in `state` by comparing edge bytes within each run of suffixes sharing a core.

    A run may continue into the next block, so one representative per distinct window is carried over.
    """
    carryover = np.zeros(0, np.int64)
    for block in suffixes:
        core_starts = np.append(carryover, positions[block["position"]])
        run_ids = np.append(
            np.zeros(len(carryover), np.int64), np.cumsum(block["shared"] < core_len)
        )
        is_candidate = (np.bincount(run_ids)[run_ids] > 1) | (run_ids == run_ids[-1])
        core_starts = core_starts[is_candidate]
        run_ids = run_ids[is_candidate].view(np.uint64)
        is_representative = np.zeros(len(core_starts), bool)
        for shift in range(_SYMBOL_BYTES):
            indices = np.flatnonzero(
                (core_starts >= shift) & (state[core_starts - shift] != _NO_WINDOW)
            )
            starts = core_starts[indices] - shift
            edges = (
                uint64_view[starts + offset]
                for offset in (0, window - 2 * _SYMBOL_BYTES, window - _SYMBOL_BYTES)
            )
            left, right = _find_duplicate_row_pairs(run_ids[indices], *edges)
            state[starts[left]] = state[starts[right]] = _REPEATED
            is_representative[np.delete(indices, right)] = True
        carryover = core_starts[is_representative & (run_ids == run_ids[-1])]


def _find_duplicate_row_pairs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that chain together all rows with equal values in every column."""
    row_hashes = columns[0]
    for column in columns[1:]:
        row_hashes = mix64(row_hashes) + column
    order = np.argsort(row_hashes)
    equals_next = np.logical_and.reduce(
        [np.diff(column[order]) == 0 for column in columns]
    )
    return order[:-1][equals_next], order[1:][equals_next]
