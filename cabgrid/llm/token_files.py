"""Flat token files: little-endian token ids with a separator after each document, and no index."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from cabgrid.llm.files import (
    commit_files,
    create_file,
    list_files,
    open_file,
    repartition_reads,
    task_file_name,
)
from cabgrid.llm.tables import materialize
from cabgrid.llm.tasks import Columns, map_partitions
from cabgrid.llm.tokens import broadcast_tokenizer, load_encoder
from cabgrid.operators.running import with_running_aggregates

BLOCK_TOKENS = 4 * 2**20
FILE_BYTES = 2**30

_BLOCKS_PER_SCAN_GROUP = 4096


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: the end-of-document token id, bytes per token id, and file extension."""

    separator: int = 50256
    id_bytes: int = 2
    extension: str = ".bin"

    @property
    def dtype(self) -> np.dtype:
        """The on-disk dtype of a token id."""
        return np.dtype(f"<u{self.id_bytes}")


def count_tokens(
    spark: SparkSession,
    folder: str,
    layout: TokenFormat = TokenFormat(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in a folder of token files by scanning for separators.

    Returns `file`, `document` (zero-based index within the file), `start` (token offset), `n_tokens`
    (excluding the separator) and `terminated`. Blocks of `block_tokens` are scanned in parallel,
    regardless of file size. A prefix scan over per-block summaries then provides the start offset and
    index of each block's first document, so a document may span any number of blocks.

    Two consecutive separators delimit an empty document. Tokens after a file's last separator form a
    document with `terminated` set to false. Empty files and folders produce no rows; a file that ends
    with a truncated token id raises an error.
    """
    block_bytes = block_tokens * layout.id_bytes
    blocks = list_files(spark, folder, layout.extension).selectExpr(
        "file",
        "path",
        "length AS file_length",
        f"explode(sequence(0, (length - 1) div {block_bytes})) AS block",
    )
    blocks = blocks.selectExpr(
        "*", f"least({block_bytes}, file_length - block * {block_bytes}) AS length"
    )
    scan_blocks = partial(_find_separators, layout, block_tokens)
    schema_ddl = "file string, block long, file_tokens long, ends array<long>, found long, last_end long"
    separators = materialize(
        map_partitions(repartition_reads(blocks), scan_blocks, schema_ddl)
    )
    running_aggregates = with_running_aggregates(
        separators.select("file", "block", "found", "last_end"),
        keys=["file"],
        order="block",
        block_size=_BLOCKS_PER_SCAN_GROUP,
        aggregates={
            "found_before": ("sum", "found"),
            "end_before": ("max", "last_end"),
        },
        inclusive=False,
    )
    doc_boundaries = separators.join(
        running_aggregates.drop("found", "last_end"), ["file", "block"]
    ).selectExpr(
        "*",
        "slice(array_prepend(ends, coalesce(end_before, -1)), 1, size(ends)) AS previous",
    )
    return doc_boundaries.selectExpr(
        "file",
        "file_tokens",
        "found_before",
        "posexplode(arrays_zip(previous, ends)) AS (number, between)",
    ).selectExpr(
        "file",
        "coalesce(found_before, 0) + number AS document",
        "between.previous + 1 AS start",
        "between.ends - between.previous - 1 AS n_tokens",
        "between.ends < file_tokens AS terminated",
    )


def _find_separators(
    layout: TokenFormat, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_tokens, trailing_bytes = divmod(block["file_length"], layout.id_bytes)
        if trailing_bytes:
            raise ValueError(f"{block['path']} ends inside a token id")
        token_offset = block["block"] * block_tokens
        with open_file(block["path"]) as file:
            token_ids = np.frombuffer(
                file.read_at(block["length"], token_offset * layout.id_bytes),
                layout.dtype,
            )
        ends = token_offset + np.flatnonzero(token_ids == layout.separator)
        if (
            token_offset + len(token_ids) == file_tokens
            and token_ids[-1] != layout.separator
        ):
            ends = np.append(ends, file_tokens)
        yield {
            "file": [block["file"]],
            "block": [block["block"]],
            "file_tokens": [file_tokens],
            "ends": [ends],
            "found": [len(ends)],
            "last_end": [ends[-1] if len(ends) else None],
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    layout: TokenFormat = TokenFormat(),
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Tokenize documents into a new folder of token files, rolling over once a file reaches `file_bytes`.

    Returns a manifest that maps each `file` and `document` to its `doc_id`, without offsets.
    Every row is written in full, including duplicates and rows with a null id. A null or empty text is
    written as just a separator, and a literal separator string in a text is encoded as ordinary text.
    Other columns are ignored, and an empty DataFrame produces no files.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.selectExpr(
        "cast(doc_id AS long) AS doc_id", "cast(text AS binary) AS text"
    )
    write_partition = partial(_write_files, tokenizer, layout, folder, file_bytes)
    return commit_files(
        map_partitions(
            texts, write_partition, "file string, document long, doc_id long"
        ),
        folder,
    )


def _write_files(
    tokenizer: Broadcast,
    layout: TokenFormat,
    folder: str,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encoder = load_encoder(tokenizer.value, plain_specials=True)
    if encoder.tokenizer.get_vocab_size() > 256**layout.id_bytes:
        raise ValueError(f"the tokenizer's ids do not fit in {layout.id_bytes} bytes")
    separator = layout.separator.to_bytes(layout.id_bytes, "little")
    encoded_docs = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
        for batch in batches
    )
    for first_doc in encoded_docs:
        file_name = task_file_name(layout.extension)
        doc_ids = []
        with create_file(folder, file_name) as file:
            for doc_id, token_ids in chain([first_doc], encoded_docs):
                if layout.separator in token_ids:
                    raise ValueError(
                        f"the separator {layout.separator} is a token of document {doc_id}"
                    )
                file.write(token_ids.astype(layout.dtype).tobytes() + separator)
                doc_ids.append(doc_id)
                if file.tell() >= file_bytes:
                    break
        yield {
            "file": [file_name] * len(doc_ids),
            "document": np.arange(len(doc_ids)),
            "doc_id": doc_ids,
        }
