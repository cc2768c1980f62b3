"""Suffix array and longest common prefix (LCP) array construction by external-memory induced sorting.

This follows Nong, Zhang and Chan (2009), with the priority queues and LCP induction of Bingmann,
Fischer and Osipov (2013). A suffix is *L-type* if it is greater than the next shorter one and *S-type*
otherwise; an *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one. Given the
sorted LMS suffixes, an ascending scan places all L-type suffixes and a descending scan all S-type ones.
The LMS suffixes are sorted via a reduced text of at most half the length, with one symbol for each.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from cabgrid.llm.spill import PriorityQueue, SpillBuffer, Workspace

# `shared` is the LCP length with the previous suffix in the stream, and `run` is the run length of the
# first symbol. During a scan, `key` packs (from high to low bits) the first symbol's rank, a flag for
# seed suffixes, and the sequence number of the suffix that induced this one.
SUFFIX_DTYPE = np.dtype(
    [("key", "<i8"), ("position", "<i4"), ("shared", "<i2"), ("run", "<i2")]
)
MAX_LCP = 2**15 - 2

_SEQUENCE_BITS = 31
_RUN_SUFFIXES = 1024
_INT64_MAX = np.iinfo(np.int64).max


def sort_suffixes_descending(
    text: np.ndarray, alphabet_size: int, max_lcp: int, workspace: Workspace
) -> Iterator[np.ndarray]:
    """Yield blocks of `SUFFIX_DTYPE` records in descending suffix order, with LCPs capped at `max_lcp`.

    Symbols must be less than `alphabet_size`. The text must end in a unique 0 sentinel, whose suffix
    is omitted.
    """
    if len(text) >= 2**_SEQUENCE_BITS or not 0 < max_lcp <= MAX_LCP:
        raise ValueError(
            f"a text has under 2**{_SEQUENCE_BITS} symbols, and the limit is 1 to {MAX_LCP}"
        )
    if len(text) == 1:
        return
    lms_positions = SpillBuffer(
        workspace, _find_lms_positions(text, workspace)
    ).to_array(np.int32)
    lms_ranks, num_ranks = _rank_lms_substrings(text, lms_positions, workspace)
    if num_ranks == len(lms_ranks):
        reduced = _sort_by_first_symbol(lms_ranks[:-1], workspace)
    else:
        reduced = _reverse_suffix_stream(
            sort_suffixes_descending(lms_ranks, num_ranks, max_lcp, workspace),
            workspace,
        )
    ascending = _induce_suffixes(
        text,
        alphabet_size,
        _map_to_lms_suffixes(text, lms_positions, reduced, max_lcp),
        False,
        max_lcp,
        workspace,
    )
    l_suffixes = _reverse_suffix_stream(
        (block.compress(~_is_seed_suffix(block)) for block in ascending), workspace
    )
    yield from _induce_suffixes(
        text, alphabet_size, l_suffixes, True, max_lcp, workspace
    )


def dense_rank_symbols(
    values: np.ndarray, workspace: Workspace
) -> tuple[np.ndarray, int]:
    """Dense-rank 64-bit symbols from 1 and append the 0 sentinel. Return the text and its alphabet size."""
    text = workspace.zeros(len(values) + 1, np.int32)
    num_distinct = 0
    prev_key = 0
    for block in _sort_by_first_symbol(values, workspace):
        is_new = block["key"] != _lag(block["key"], prev_key)
        is_new[0] |= num_distinct == 0
        text[block["position"]] = num_distinct + np.cumsum(is_new)
        num_distinct = num_distinct + int(is_new.sum())
        prev_key = block["key"][-1]
    return text, num_distinct + 1


def _arange_blocks(end: int, workspace: Workspace) -> Iterator[np.ndarray]:
    return (np.arange(chunk.start, chunk.stop) for chunk in workspace.steps(end))


def _make_suffix_records(positions: np.ndarray) -> np.ndarray:
    block = np.zeros(len(positions), SUFFIX_DTYPE)
    block["position"] = positions
    return block


def _lag(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift values right by one, filling the first position with `fill_value`."""
    lagged = np.empty_like(values)
    lagged[0], lagged[1:] = fill_value, values[:-1]
    return lagged


def _is_seed_suffix(block: np.ndarray) -> np.ndarray:
    return (block["key"] & (1 << _SEQUENCE_BITS)) != 0


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions, capped at `limits`."""
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits > 0)
    offset = 0
    while len(active):
        active = active[text[left[active] + offset] == text[right[active] + offset]]
        lengths[active] = offset = offset + 1
        active = active[limits[active] > offset]
    return lengths


def _find_lms_positions(text: np.ndarray, workspace: Workspace) -> Iterator[np.ndarray]:
    """Yield LMS positions (after a decrease, where the next change is an increase), then the sentinel's."""
    run_starts = np.zeros(1, np.int64)
    is_decrease = np.zeros(1, bool)
    for chunk in workspace.steps(len(text) - 1):
        symbols = text[chunk]
        next_symbols = text[chunk.start + 1 : chunk.stop + 1]
        changes = np.flatnonzero(symbols != next_symbols)
        run_starts = np.append(run_starts[-1], chunk.start + changes + 1)
        is_decrease = np.append(is_decrease[-1], (next_symbols < symbols)[changes])
        yield run_starts[:-1][is_decrease[:-1] & ~is_decrease[1:]].astype(np.int32)
    yield np.array([len(text) - 1], np.int32)


def _sort_by_first_symbol(
    text: np.ndarray, workspace: Workspace
) -> Iterator[np.ndarray]:
    """Yield suffix records keyed by their first symbol, in ascending order."""
    queue = PriorityQueue(workspace)
    for positions in _arange_blocks(len(text), workspace):
        block = _make_suffix_records(positions[np.argsort(text[positions])])
        block["key"] = text[block["position"]]
        queue.push(block)
    while queue:
        yield queue.pop(workspace.block_records)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, workspace: Workspace
) -> tuple[np.ndarray, int]:
    """Return the rank of each LMS substring and the number of distinct ranks.

    Substrings are ranked right to left, one symbol per pass. A substring that is a prefix of another
    ranks after it, because its last position is S-type where the other's is still L-type.
    """

    def iter_blocks(indices: np.ndarray) -> Iterator[np.ndarray]:
        return (indices[chunk] for chunk in workspace.steps(len(indices)))

    indices_by_depth = [
        SpillBuffer(
            workspace, _arange_blocks(len(lms_positions) - 1, workspace)
        ).to_array(np.int32)
    ]
    while len(indices_by_depth[-1]):
        depth = len(indices_by_depth)
        remaining = (
            block[lms_positions[block] + depth <= lms_positions[block + 1]]
            for block in iter_blocks(indices_by_depth[-1])
        )
        indices_by_depth.append(SpillBuffer(workspace, remaining).to_array(np.int32))

    lms_ranks = workspace.zeros(len(lms_positions), np.int32)
    num_ranks = 1
    for depth, indices in reversed(list(enumerate(indices_by_depth))):
        sort_keys = (
            (text[lms_positions[block] + depth].astype(np.int64) << 32)
            + (lms_ranks[block] - 1).view(np.uint32)
            for block in iter_blocks(indices)
        )
        ranks, num_ranks = dense_rank_symbols(
            SpillBuffer(workspace, sort_keys).to_array(np.int64), workspace
        )
        for chunk in workspace.steps(len(indices)):
            lms_ranks[indices[chunk]] = ranks[chunk]
    return lms_ranks, num_ranks


def _map_to_lms_suffixes(
    text: np.ndarray,
    lms_positions: np.ndarray,
    reduced: Iterator[np.ndarray],
    max_lcp: int,
) -> Iterator[np.ndarray]:
    """Map the reduced text's ascending suffixes and their LCPs back to the original text."""
    prev_start = len(text) - 1
    yield _make_suffix_records(np.array([prev_start]))
    for reduced_block in reduced:
        starts = lms_positions[reduced_block["position"]].astype(np.int64)
        base_lcp = (
            lms_positions[reduced_block["position"] + reduced_block["shared"]] - starts
        )
        extra_lcp = _common_prefix_lengths(
            text,
            starts + base_lcp,
            _lag(starts, prev_start) + base_lcp,
            max_lcp - base_lcp,
        )
        block = _make_suffix_records(starts)
        prev_start = starts[-1]
        block["shared"] = np.minimum(base_lcp + extra_lcp, max_lcp)
        block["run"] = 1 + _common_prefix_lengths(
            text, starts, starts + 1, np.full(len(starts), max_lcp - 1)
        )
        yield block


def _reverse_suffix_stream(
    blocks: Iterable[np.ndarray], workspace: Workspace
) -> Iterator[np.ndarray]:
    """Reverse a sorted stream, shifting each LCP so that it still refers to the previous suffix."""
    carry = 0
    for block in SpillBuffer(workspace, blocks).drain(backwards=True):
        block["shared"], carry = _lag(block["shared"], carry), block["shared"][-1]
        yield block


def _induce_suffixes(
    text: np.ndarray,
    alphabet_size: int,
    seeds: Iterator[np.ndarray],
    descending: bool,
    max_lcp: int,
    workspace: Workspace,
) -> Iterator[np.ndarray]:
    """Scan suffixes in order. Each enqueues the suffix one position to its left, if that comes later.

    Each iteration processes the largest batch of popped suffixes that precede every suffix they induce.
    """

    def get_buckets(positions: np.ndarray) -> np.ndarray:
        symbols = text.take(positions).astype(np.int64)
        return (alphabet_size - 1 - symbols if descending else symbols) << 1

    def iter_keyed_seeds() -> Iterator[np.ndarray]:
        count = 0
        for block in seeds:
            buckets = get_buckets(block["position"]) | 1
            block["key"] = (buckets << _SEQUENCE_BITS) + np.arange(
                count, count + len(block)
            )
            count += len(block)
            yield block

    queue = PriorityQueue(workspace, iter_keyed_seeds())
    lcp_tracker = _LcpTracker(alphabet_size, max_lcp, workspace)
    seq_num, batch_size = 0, 16
    while queue:
        batch = queue.pop(batch_size)
        buckets = batch["key"] >> _SEQUENCE_BITS
        if lcp_tracker.follows_inducer(buckets[0], seq_num) and (
            buckets[0] < buckets[-1] or not queue
        ):
            run_suffixes = _induce_symbol_runs(
                text, batch[: buckets.searchsorted(buckets[0], "right")], max_lcp
            )
            if len(run_suffixes):
                lcp_tracker.pass_over(run_suffixes, seq_num)
                seq_num += len(run_suffixes)
                yield run_suffixes

        prev_positions = batch["position"] - 1
        target_buckets = get_buckets(prev_positions)
        target_buckets[(target_buckets < buckets) | (prev_positions < 0)] = _INT64_MAX
        num_ready = 1 + np.count_nonzero(
            np.minimum.accumulate(target_buckets)[:-1] >= buckets[1:]
        )
        batch_size = min(
            max(16, 2 * batch_size if num_ready == len(batch) else num_ready),
            workspace.block_records,
        )

        sources = np.flatnonzero(target_buckets[:num_ready] != _INT64_MAX)
        keys = np.sort((target_buckets[sources] << _SEQUENCE_BITS) + sources)
        sources = keys & (2**_SEQUENCE_BITS - 1)
        visited = batch[:num_ready]
        induced = _make_suffix_records(prev_positions[sources])
        induced["key"] = keys + seq_num
        lcp_tracker.mend_seams(visited, buckets[:num_ready])
        lcp_tracker.hand_on(visited, seq_num, sources, induced)
        queue.push(induced)
        queue.push(batch[num_ready:])
        seq_num += num_ready
        yield visited


def _induce_symbol_runs(
    text: np.ndarray, bucket: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Extend a bucket's suffixes leftward in place while all are preceded by their own first symbol.

    Each induction round would keep the same order, so the rounds are computed in bulk. Returns the
    suffixes of the skipped rounds.
    """
    offsets = np.arange(1, 1 + _RUN_SUFFIXES // len(bucket))[:, None]
    run_continues = (
        text.take(bucket["position"] - offsets, mode="wrap")
        == text[bucket["position"][0]]
    ).all(axis=1)
    rounds = np.arange(1 + np.logical_and.accumulate(run_continues).sum())[:, None]
    suffixes = _make_suffix_records((bucket["position"] - rounds).ravel())
    suffixes["key"] = bucket["key"][0]
    for field in ("shared", "run"):
        suffixes[field] = np.minimum(bucket[field] + rounds, max_lcp).ravel()
    bucket[:] = suffixes[-len(bucket) :]
    return suffixes[: -len(bucket)]


class _LcpTracker:
    """Tracks LCP values during one induction scan.

    The LCP of adjacent suffixes in a bucket is one more than the LCP of their inducers, which is the
    minimum LCP visited between the two. It is enough to keep a monotonic stack of the values that are
    smaller than all later ones, which has at most `max_lcp` + 1 entries.
    """

    def __init__(self, alphabet_size: int, max_lcp: int, workspace: Workspace) -> None:
        self._limit = max_lcp
        self._turn_after_inducer = workspace.zeros(alphabet_size, np.int32)
        self._low_turns = np.zeros(0, np.int64)
        self._lows = np.zeros(0, np.int16)
        self._last_bucket = self._last_run = -1

    def follows_inducer(self, bucket: int, seq_num: int) -> bool:
        """Return whether the last visited suffix induced a suffix into this bucket."""
        return bucket % 2 == 0 and self._turn_after_inducer[bucket >> 1] == seq_num

    def pass_over(self, visited: np.ndarray, seq_num: int) -> None:
        """Advance past suffixes that each induced a suffix into their own bucket."""
        self._turn_after_inducer[visited["key"][0] >> (_SEQUENCE_BITS + 1)] = (
            seq_num + len(visited)
        )
        self._keep_lows(np.concatenate([self._lows, visited["shared"]]), seq_num)

    def mend_seams(self, visited: np.ndarray, buckets: np.ndarray) -> None:
        """Set the LCP at the boundary of a symbol's induced and seed suffixes to the shorter run length."""
        runs = visited["run"]
        boundaries = np.flatnonzero(buckets == (_lag(buckets, self._last_bucket) ^ 1))
        prev_runs = np.where(boundaries > 0, runs[boundaries - 1], self._last_run)
        visited["shared"][boundaries] = np.minimum(runs[boundaries], prev_runs)
        self._last_bucket, self._last_run = buckets[-1], runs[-1]

    def hand_on(
        self,
        visited: np.ndarray,
        seq_num: int,
        sources: np.ndarray,
        induced: np.ndarray,
    ) -> None:
        """Populate `shared` and `run` for the suffixes induced by `visited[sources]`."""
        stack_size = len(self._lows)
        values = np.concatenate([self._lows, visited["shared"]])
        if len(sources):
            symbols = induced["key"] >> (_SEQUENCE_BITS + 1)
            bucket_starts = np.flatnonzero(symbols != _lag(symbols, -1))
            start_seq_nums = self._turn_after_inducer[symbols[bucket_starts]]
            ends = stack_size + sources + 1
            starts = _lag(ends, 0)
            starts[bucket_starts] = self._low_turns.searchsorted(start_seq_nums)
            lcps = np.minimum(_range_minima(values, starts, ends) + 1, self._limit)
            lcps[bucket_starts[start_seq_nums == 0]] = 0
            induced["shared"] = lcps
            extends_run = symbols == visited["key"][sources] >> (_SEQUENCE_BITS + 1)
            induced["run"] = np.minimum(
                visited["run"][sources] * extends_run + 1, self._limit
            )
            self._turn_after_inducer[symbols[bucket_starts - 1]] = (
                seq_num + sources[bucket_starts - 1] + 1
            )
        self._keep_lows(values, seq_num)

    def _keep_lows(self, values: np.ndarray, seq_num: int) -> None:
        """Update the monotonic stack. `values` is the current stack followed by the LCPs from `seq_num` on."""
        stack_size = len(self._lows)
        reverse_cummin = np.minimum.accumulate(values[::-1])
        min_indices = (
            len(values)
            - 1
            - np.flatnonzero(reverse_cummin != _lag(reverse_cummin, -1))[::-1]
        )
        retained = min_indices[: min_indices.searchsorted(stack_size)]
        self._low_turns = np.concatenate(
            [
                self._low_turns[retained],
                min_indices[len(retained) :] + (seq_num - stack_size),
            ]
        )
        self._lows = values[min_indices]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values[start:end]` for each range, using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        width = 1 << level
        np.minimum(
            table[level, :-width], table[level, width:], out=table[level + 1, :-width]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )
