"""Build the n-gram set of each distinct text in a corpus, globally ordered from rare to common.

Ordering requires the document frequency of every n-gram. Texts are hash-partitioned into blocks of
bounded size, and each block requests the frequencies of its own n-grams. Overcounting an n-gram makes
filtering slightly less selective but never causes a missed match.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from cabgrid.llm.frequencies import REQUEST_FIELDS, Hop, lookup_frequency_classes
from cabgrid.llm.tables import materialize
from cabgrid.llm.tasks import Columns, as_columns, map_groups, slice_by_bytes
from cabgrid.llm.texts import NON_SPACE, Texts, rolling_hashes, prefix_sums
from cabgrid.operators.joins import with_join_hint, estimate_row_bytes

SKETCH_WORDS = 16
# A rank stores the frequency class in its top byte and the truncated n-gram hash in the remaining bits.
HASH_BITS = 56

_SET_TYPES = {
    "digest": "binary",
    "node": "long",
    "size": "long",
    "unshared": "long",
    "prefix": "array<long>",
    "ranks": "array<long>",
    "sketch": "array<long>",
}


def build_ordered_sets(
    texts: DataFrame,
    text_sizes: DataFrame,
    n: int,
    threshold: Fraction,
    block_bytes: int,
    fan_out: int,
    scratch_dir: str,
) -> DataFrame:
    """Return one row per distinct `text` with its `digest`, a `node` id, and its n-gram set `size`.

    `text_sizes` holds the `digest` and `bytes` of every row in `texts`. Intermediate data is written to
    `scratch_dir`. Two sets that meet the threshold must share an n-gram in their prefixes, the first
    `size - ceil(threshold * size) + 1` n-grams of each. If no other text contains any prefix n-gram,
    the text cannot have a match and the columns below are null.

    | column | meaning |
    | --- | --- |
    | `unshared` | number of n-grams unique to this text |
    | `ranks` | global ranks of the shared n-grams, ascending |
    | `prefix` | the `ranks` that fall within the prefix |
    | `sketch` | a bitmap in which each of the `ranks` flips one bit |
    """
    total_bytes = text_sizes.agg(F.sum("bytes")).first()[0] or 0
    num_blocks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / block_bytes),
    )
    deduplicated = _deduplicate_skewed_texts(
        texts.select("digest", "text"), text_sizes, block_bytes // 8, scratch_dir
    )
    blocks = deduplicated.withColumn("block", pmod(xxhash64("digest"), lit(num_blocks)))
    hop = Hop.first(num_blocks, fan_out)
    requests = map_groups(
        blocks, "block", partial(_count_block_ngrams, n, hop), REQUEST_FIELDS
    )
    answers = hop.answer(requests).withColumnRenamed("station", "block")
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _SET_TYPES.items())
    return map_groups(
        blocks,
        "block",
        partial(_order_block_ngrams, n, threshold),
        schema,
        beside=answers,
    )


def _deduplicate_skewed_texts(
    texts: DataFrame, text_sizes: DataFrame, max_bytes: int, scratch_dir: str
) -> DataFrame:
    """Deduplicate texts with enough copies to skew a block. The rest are deduplicated within their block."""
    skew_flags = text_sizes.groupBy("digest").agg(
        expr(f"count(*) > 1 AND sum(bytes) > {max_bytes} AS is_bulk")
    )
    hot_keys = materialize(skew_flags.filter("is_bulk").select("digest"), scratch_dir)
    num_hot_keys = hot_keys.count()
    if not num_hot_keys:
        return texts
    hot_keys = with_join_hint(hot_keys, num_hot_keys * estimate_row_bytes(3))
    return texts.join(hot_keys, "digest", "left_anti").union(
        texts.join(hot_keys, "digest", "left_semi").distinct()
    )


def _build_block_sets(block: pa.Table, n: int) -> tuple[list[bytes], list[np.ndarray]]:
    """Return the sorted digests of a block's distinct texts and the distinct n-gram hashes of each."""
    row_by_digest = dict(sorted(zip(block["digest"].to_pylist(), range(len(block)))))
    distinct_texts = block["text"].take(list(row_by_digest.values())).combine_chunks()
    ngram_sets = []
    for row_slice in slice_by_bytes(distinct_texts):
        words = Texts.of(distinct_texts[row_slice], lower=True).runs(NON_SPACE)
        ngrams = rolling_hashes(words.hashes, n)
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= n:
                hashes = np.sort(ngrams[start : end - n + 1])
                ngram_sets.append(
                    hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
                )
            else:
                ngram_sets.append(
                    rolling_hashes(words.hashes[start:end], max(1, end - start))
                )
    return list(row_by_digest), ngram_sets


def _count_block_ngrams(n: int, hop: Hop, block: pa.Table) -> Columns:
    hashes, counts = np.unique(
        np.concatenate(_build_block_sets(block, n)[1]), return_counts=True
    )
    return hop.ask(block["block"][0].as_py(), hashes, counts)


def _order_block_ngrams(
    n: int, threshold: Fraction, block: pa.Table, answers: pa.Table
) -> Columns:
    digests, ngram_sets = _build_block_sets(block, n)
    hashes = np.concatenate(ngram_sets)
    freq_classes = lookup_frequency_classes(hashes, answers)
    all_ranks = (
        freq_classes.astype(np.uint64) << HASH_BITS | hashes >> (64 - HASH_BITS)
    ).view(np.int64)
    first_node_id = block["block"][0].as_py() << 32
    bounds = prefix_sums([len(s) for s in ngram_sets])
    rows = []
    for index, (digest, ranks) in enumerate(
        zip(digests, np.split(all_ranks, bounds[1:-1]))
    ):
        size = len(ranks)
        shared = ranks[ranks >= 2**HASH_BITS]
        prefix_len = (
            len(shared) + 1 + (-threshold.numerator * size) // threshold.denominator
        )
        set_values = (None,) * 4
        if size and prefix_len > 0:
            shared.sort()
            bit_flips = np.bincount(
                shared % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS
            )
            set_values = (
                size - len(shared),
                shared[:prefix_len],
                shared,
                np.packbits(bit_flips & 1).view(np.int64),
            )
        rows.append((digest, first_node_id + index, size, *set_values))
    return as_columns(_SET_TYPES, rows)
