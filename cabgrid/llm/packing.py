"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, call_function, col, concat, expr, lit

from cabgrid.llm.tables import materialize
from cabgrid.llm.tasks import Columns, as_columns, map_groups, map_partitions
from cabgrid.llm.tokens import broadcast_tokenizer, load_encoder

ID_BYTES = 4

_TYPES = {
    "sequence_id": "long",
    "offset": "long",
    "doc_id": "long",
    "start": "long",
    "length": "long",
    "doc_tokens": "long",
    "ids": "binary",
    "leftover": "boolean",
}
_FIELDS = ", ".join(f"{name} {data_type}" for name, data_type in _TYPES.items())
# A sequence id is the id of the task that closed the sequence, followed by a counter of this many bits.
_COUNTER_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and per-task memory limits.

    Each task keeps up to `open_windows` sequences open. Each merge repacks the leftovers of up to
    `merge_fan_in` tasks.
    """

    length: int = 2048
    end_id: int = 1
    open_windows: int = 128
    merge_fan_in: int = 32

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.merge_fan_in < 2:
            raise ValueError(
                "length and open_windows must be at least 1, and merge_fan_in at least 2"
            )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences. Return one row per piece.

    | column | meaning |
    | --- | --- |
    | `sequence_id`, `offset` | position of the piece; sequences are filled from 0 without gaps |
    | `doc_id`, `start`, `length` | source document and token range of the piece |
    | `doc_tokens` | token count of the whole document, including `end_id` |
    | `ids` | token ids of the piece as little-endian unsigned 32-bit integers |

    Only documents longer than a sequence are split. Each partition assigns a piece to the best-fitting
    open sequence. If none has room, it opens a new one, closing the fullest when at the limit. Only the
    sequences still open at the end are shuffled; they are repacked in a merge tree with bounded fan-in.

    A null or empty text yields one piece containing only `end_id`. Ties go to the oldest sequence.
    Every row is packed, including duplicates and rows with a null id. Other columns are ignored, and
    empty input yields no pieces. Which documents share a sequence depends on the input partitioning.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.selectExpr(
        "cast(doc_id AS long) AS doc_id", "cast(text AS binary) AS text"
    )
    levels = [
        materialize(
            map_partitions(texts, partial(_pack_partition, tokenizer, packing), _FIELDS)
        )
    ]
    task_expr = f"shiftright(sequence_id, {_COUNTER_BITS})"
    first_task_id = 0
    num_tasks = levels[0].selectExpr(f"coalesce(max({task_expr}), 0) + 1").first()[0]
    while len(levels) == 1 or num_tasks > 1:
        num_merges = -(-num_tasks // packing.merge_fan_in)
        merge_expr = f"{first_task_id + num_tasks} + ({task_expr} - {first_task_id}) % {num_merges} AS merge"
        repack = partial(_merge_leftovers, packing, num_merges == 1)
        levels.append(
            materialize(
                map_groups(
                    levels[-1].filter("leftover").selectExpr("*", merge_expr),
                    "merge",
                    repack,
                    _FIELDS,
                )
            )
        )
        first_task_id = first_task_id + num_tasks
        num_tasks = num_merges
    return reduce(DataFrame.union, levels).filter("NOT leftover").drop("leftover")


def join_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, piece `offsets`, and concatenated `ids`.

    The ids are padded to `length` unless the token count is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("array_sort(collect_list(struct(offset, ids))) AS parts"),
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    target_bytes = expr(
        f"cast({ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {length}) AS int)"
    )
    padded_ids = call_function(
        "rpad", ids, target_bytes, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


class _OpenSequences:
    """A buffer of at most `max_open` partially filled sequences, sorted by remaining capacity."""

    def __init__(self, length: int, max_open: int) -> None:
        self._length = length
        self._limit = max_open
        self._ages = count()
        self._open: list[tuple[int, int, list[_Piece]]] = []

    def fill(self, pieces: Iterable[_Piece]) -> Iterator[list[_Piece]]:
        """Assign each piece to the best-fitting sequence, yielding sequences as they fill or are evicted."""
        for piece in pieces:
            best_fit = bisect_left(self._open, (piece.length,))
            fits = best_fit < len(self._open)
            capacity, ordinal, sequence = (
                self._open.pop(best_fit)
                if fits
                else (self._length, next(self._ages), [])
            )
            sequence.append(piece)
            if capacity == piece.length:
                yield sequence
                continue
            if len(self._open) == self._limit:
                yield self._open.pop(0)[2]
            insort(self._open, (capacity - piece.length, ordinal, sequence))

    def remaining(self) -> list[list[_Piece]]:
        """Return the sequences that are still open, fullest first."""
        return [sequence for _, _, sequence in self._open]


def _tokenize_into_pieces(
    tokenizer: Broadcast, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Piece]:
    end_token = packing.end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        encoder = load_encoder(tokenizer.value, plain_specials=False)
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = tokens.astype("<u4", copy=False).tobytes() + end_token
            doc_tokens = len(tokens) + 1
            for start in range(0, doc_tokens, packing.length):
                length = min(packing.length, doc_tokens - start)
                yield _Piece(
                    doc_id,
                    start,
                    length,
                    doc_tokens,
                    ids[start * ID_BYTES : (start + length) * ID_BYTES],
                )


def _sequences_to_rows(
    sequences: Iterable[list[_Piece]], sequence_ids: Iterator[int], leftover: bool
) -> list[tuple]:
    rows = []
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in sequence:
            rows.append((sequence_id, offset, *piece, leftover))
            offset += piece.length
    return rows


def _pack_partition(
    tokenizer: Broadcast, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
    open_sequences = _OpenSequences(packing.length, packing.open_windows)
    closed = open_sequences.fill(_tokenize_into_pieces(tokenizer, packing, batches))
    while rows := _sequences_to_rows(islice(closed, 512), sequence_ids, leftover=False):
        yield as_columns(_TYPES, rows)
    yield as_columns(
        _TYPES,
        _sequences_to_rows(open_sequences.remaining(), sequence_ids, leftover=True),
    )


def _merge_leftovers(
    packing: PackingConfig, is_last: bool, leftovers: pa.Table
) -> Columns:
    """Repack pieces with best-fit decreasing. The emptiest sequences carry over to the next merge, if any."""
    sorted_pieces = leftovers.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    open_sequences = _OpenSequences(packing.length, len(sorted_pieces))
    closed = list(
        open_sequences.fill(
            map(_Piece, *(sorted_pieces[name].to_pylist() for name in _Piece._fields))
        )
    )
    unfinished = open_sequences.remaining()
    num_to_close = (
        len(unfinished) if is_last else max(0, len(unfinished) - packing.open_windows)
    )
    sequence_ids = count(leftovers["merge"][0].as_py() << _COUNTER_BITS)
    rows = _sequences_to_rows(
        closed + unfinished[:num_to_close], sequence_ids, leftover=False
    )
    return as_columns(
        _TYPES,
        rows
        + _sequences_to_rows(unfinished[num_to_close:], sequence_ids, leftover=True),
    )
