"""Compute the corpus-wide frequency of each block's hashes using a few large, batched messages.

Each block pre-aggregates its hash counts and sends them as packed arrays to the reducers that own the
hash ranges. The reducers sum the counts and respond with one byte per hash. A block sends each hash
once regardless of its count, so frequent hashes cause no skew.

If every block sent to every range, the message count would grow quadratically with corpus size. With
many ranges, requests therefore pass through relays, as in a tree aggregation: each relay merges the
requests from a group of senders for a span of ranges. `station` identifies a message's destination.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabgrid.llm.tasks import Columns, map_groups
from cabgrid.llm.texts import prefix_sums

REQUEST_FIELDS = "station long, asker long, hashes binary, counts binary"

_RESPONSE_FIELDS = "station long, answerer long, classes binary"
_BLOCKS_PER_RANGE = 2


@dataclass(frozen=True)
class Hop:
    """One routing stage. Each destination handles `span` of the hash `ranges` for `fan_out` senders."""

    ranges: int
    fan_out: int
    span: int

    @classmethod
    def first(cls, num_blocks: int, max_fan_out: int) -> "Hop":
        """Return the first hop of the shortest route with at most `max_fan_out` destinations per sender."""
        num_ranges = math.ceil(num_blocks / _BLOCKS_PER_RANGE)
        num_hops = next(
            num_hops for num_hops in count(1) if max_fan_out**num_hops >= num_ranges
        )
        fan_out = next(
            fan_out for fan_out in count(1) if fan_out**num_hops >= num_ranges
        )
        return cls(num_ranges, fan_out, fan_out ** (num_hops - 1))

    def ask(self, sender_id: int, hashes: np.ndarray, counts: np.ndarray) -> Columns:
        """Build the requests of a block or relay. `hashes` must be distinct and in ascending order.

        The upper 32 bits of a hash select its range, and the last hop sends only the lower 32. Two hashes
        may therefore collide, which inflates both frequencies consistently across all blocks.
        """
        destinations = ((hashes >> 32) * np.uint64(self.ranges) >> 32).view(
            np.int64
        ) // self.span
        if self.span == 1:
            hashes = hashes.astype(np.uint32)
        else:
            # A relay id packs the span index into the upper 32 bits and the sender group into the lower 32.
            destinations = (destinations << 32) | (sender_id % 2**32 // self.fan_out)
        group_starts = np.flatnonzero(np.diff(destinations, prepend=-1))
        counts = np.minimum(counts, 2**32 - 1).astype(np.uint32)
        return {
            "station": destinations[group_starts],
            "asker": [sender_id] * len(group_starts),
            "hashes": [part.tobytes() for part in np.split(hashes, group_starts)[1:]],
            "counts": [part.tobytes() for part in np.split(counts, group_starts)[1:]],
        }

    def answer(self, questions: DataFrame) -> DataFrame:
        """Return the responses to all requests of this hop, with `station` set to the requester."""
        if self.span == 1:
            return map_groups(
                questions, "station", _classify_frequencies, _RESPONSE_FIELDS
            )
        next_hop = replace(self, span=self.span // self.fan_out)
        answers = next_hop.answer(
            map_groups(
                questions,
                "station",
                partial(_forward_requests, next_hop),
                REQUEST_FIELDS,
            )
        )
        return map_groups(
            questions, "station", _relay_responses, _RESPONSE_FIELDS, beside=answers
        )


def lookup_frequency_classes(hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Return each hash's frequency class. `answers` must hold the responses for exactly these hashes.

    Classes are log-scale buckets of the count, and class 0 means a count of one.
    """
    classes = _unpack_column(answers.sort_by("answerer"), "classes", np.uint8)
    return classes[np.unique(hashes, return_inverse=True)[1]]


def _unpack_column(messages: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(messages[name].to_pylist()), dtype)


def _sum_counts_by_hash(
    questions: pa.Table, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes, their total counts, and the index of each requested hash among them."""
    hashes, inverse = np.unique(
        _unpack_column(questions, "hashes", dtype), return_inverse=True
    )
    return (
        hashes,
        np.bincount(inverse, _unpack_column(questions, "counts", np.uint32)),
        inverse,
    )


def _build_responses(questions: pa.Table, classes: np.ndarray) -> Columns:
    offsets = prefix_sums(
        [len(counts) // 4 for counts in questions["counts"].to_pylist()]
    )
    return {
        "station": questions["asker"].to_numpy(),
        "answerer": questions["station"].to_numpy(),
        "classes": [part.tobytes() for part in np.split(classes, offsets[1:-1])],
    }


def _classify_frequencies(questions: pa.Table) -> Columns:
    _, counts, inverse = _sum_counts_by_hash(questions, np.uint32)
    return _build_responses(
        questions, np.ceil(3 * np.log2(counts)).clip(0, 127).astype(np.uint8)[inverse]
    )


def _forward_requests(onward: Hop, questions: pa.Table) -> Columns:
    hashes, counts, _ = _sum_counts_by_hash(questions, np.uint64)
    return onward.ask(questions["station"][0].as_py(), hashes, counts)


def _relay_responses(questions: pa.Table, answers: pa.Table) -> Columns:
    return _build_responses(
        questions,
        lookup_frequency_classes(
            _unpack_column(questions, "hashes", np.uint64), answers
        ),
    )
