"""Arrays, buffers and priority queues that spill to disk when they exceed a task's memory budget."""

import uuid
from collections.abc import Iterable, Iterator
from itertools import compress, count

import numpy as np
from pyarrow.fs import LocalFileSystem

from cabgrid.llm.files import resolve_filesystem


class Workspace:
    """Spill directory under `parent` for one task attempt, created lazily and deleted on exit.

    Each array, buffer and queue in the workspace holds at most about `memory_bytes` in memory.
    """

    def __init__(self, parent: str, memory_bytes: int) -> None:
        self._file_system, path = resolve_filesystem(parent)
        self._folder = f"{path}/spill-{uuid.uuid4().hex}"
        self._numbers = count()
        self.memory_bytes = memory_bytes
        self.block_records = max(16, memory_bytes // 1024)
        self.spilled_bytes = 0

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        if self.spilled_bytes:
            self._file_system.delete_dir(self._folder)

    def _new_file(self, num_bytes: int) -> str:
        if not self.spilled_bytes:
            self._file_system.create_dir(self._folder)
        self.spilled_bytes += num_bytes
        return f"{self._folder}/{next(self._numbers)}"

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if it exceeds the budget and the filesystem is local."""
        num_bytes = length * np.dtype(dtype).itemsize
        if num_bytes <= self.memory_bytes or not isinstance(
            self._file_system, LocalFileSystem
        ):
            return np.zeros(length, dtype)
        return np.asarray(
            np.memmap(self._new_file(num_bytes), dtype, "w+", shape=length)
        )

    def steps(self, length: int) -> Iterator[slice]:
        """Return block-sized slices that cover an array of the given length."""
        return (
            slice(start, min(start + self.block_records, length))
            for start in range(0, length, self.block_records)
        )

    def save(self, block: np.ndarray) -> tuple[str, np.dtype]:
        """Spill a block to disk and return a single-use handle for `load`."""
        path = self._new_file(block.nbytes)
        with self._file_system.open_output_stream(path) as file:
            file.write(block.tobytes())
        return path, block.dtype

    def load(self, handle: tuple[str, np.dtype]) -> np.ndarray:
        """Read a spilled block and delete its file."""
        path, dtype = handle
        with self._file_system.open_input_file(path) as file:
            block = np.frombuffer(bytearray(file.read()), dtype)
        self._file_system.delete_file(path)
        return block


def _concatenate(blocks: list[np.ndarray]) -> np.ndarray:
    """Concatenate blocks as raw bytes, which in NumPy is several times faster than copying field by field."""
    dtype = blocks[0].dtype
    return np.concatenate([block.view(f"V{dtype.itemsize}") for block in blocks]).view(
        dtype
    )


def _merge(blocks: list[np.ndarray]) -> np.ndarray:
    if len(blocks) == 1:
        return blocks[0]
    records = _concatenate(blocks)
    return records.take(records["key"].argsort(kind="stable"))


class SpillBuffer:
    """A spillable record buffer that is written once and then read once, in forward or reverse order."""

    def __init__(
        self,
        workspace: Workspace,
        blocks: Iterable[np.ndarray] = (),
        on_disk: bool = False,
    ) -> None:
        self._space = workspace
        self._room = 0 if on_disk else workspace.memory_bytes
        self._sealed: list[np.ndarray | tuple[str, np.dtype]] = []
        self._loose: list[np.ndarray] = []
        self.length = self._sealed_length = 0
        for block in blocks:
            self.append(block)

    def append(self, block: np.ndarray) -> None:
        """Append records to the buffer."""
        if len(block):
            self._loose.append(block)
            self.length += len(block)
            if self.length - self._sealed_length >= self._space.block_records:
                self._seal()

    def _seal(self) -> None:
        block, self._loose, self._sealed_length = (
            _concatenate(self._loose),
            [],
            self.length,
        )
        self._room -= block.nbytes
        self._sealed.append(block if self._room >= 0 else self._space.save(block))

    def drain(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Consume the buffer, yielding all records in non-empty blocks."""
        if self._loose:
            self._seal()
        if not backwards:
            self._sealed.reverse()
        while self._sealed:
            entry = self._sealed.pop()
            block = entry if isinstance(entry, np.ndarray) else self._space.load(entry)
            yield _concatenate([block[::-1]]) if backwards else block

    def to_array(self, dtype: type) -> np.ndarray:
        """Drain the records into an array allocated by the workspace."""
        result = self._space.zeros(self.length, dtype)
        offset = 0
        for block in self.drain():
            result[offset : offset + len(block)] = block
            offset += len(block)
        return result


class PriorityQueue:
    """An external-memory min-priority queue of records ordered by `key`, with bulk push and pop.

    Pushed records form sorted runs, and runs of similar length are merged. When they exceed the
    memory budget, they are spilled as a single run, and only its next block is kept in memory.
    """

    def __init__(
        self, workspace: Workspace, sorted_blocks: Iterable[np.ndarray] = ()
    ) -> None:
        self._space = workspace
        self._runs: list[np.ndarray] = []
        self._streams: list[tuple[np.ndarray, Iterator[np.ndarray]]] = []
        self._follow(iter(sorted_blocks))

    def __bool__(self) -> bool:
        return bool(self._runs or self._streams)

    def _follow(self, blocks: Iterator[np.ndarray]) -> None:
        if (head := next(blocks, None)) is not None:
            self._streams.append((head, blocks))

    def push(self, sorted_run: np.ndarray) -> None:
        """Add records, which must already be sorted by key."""
        if not len(sorted_run):
            return
        runs_to_merge = [sorted_run]
        merged_length = len(sorted_run)
        while self._runs and len(self._runs[-1]) < 2 * merged_length:
            runs_to_merge.append(self._runs.pop())
            merged_length += len(runs_to_merge[-1])
        self._runs.append(_merge(runs_to_merge))
        if sum(run.nbytes for run in self._runs) > self._space.memory_bytes:
            sorted_run, self._runs = _merge(self._runs), []
            blocks = (
                sorted_run[block_slice]
                for block_slice in self._space.steps(len(sorted_run))
            )
            self._follow(SpillBuffer(self._space, blocks, on_disk=True).drain())

    def pop(self, max_per_run: int) -> np.ndarray:
        """Pop the smallest records in key order: at least one, and at most `max_per_run` from each run."""
        heads = [*self._runs, *(head for head, _ in self._streams)]
        head_keys = [head["key"][:max_per_run] for head in heads]
        may_have_more = [len(run) > max_per_run for run in self._runs] + [True] * len(
            self._streams
        )
        last_keys = [keys[-1] for keys in head_keys]
        upper_bound = min(compress(last_keys, may_have_more), default=max(last_keys))
        pop_counts = [keys.searchsorted(upper_bound, "right") for keys in head_keys]
        streams, self._streams = zip(self._streams, pop_counts[len(self._runs) :]), []
        self._runs = [
            run[pop_count:]
            for run, pop_count in zip(self._runs, pop_counts)
            if pop_count < len(run)
        ]
        for (head, remaining_blocks), pop_count in streams:
            if pop_count < len(head):
                self._streams.append((head[pop_count:], remaining_blocks))
            else:
                self._follow(remaining_blocks)
        return _merge(
            [
                head[:pop_count]
                for head, pop_count in zip(heads, pop_counts)
                if pop_count
            ]
        )
