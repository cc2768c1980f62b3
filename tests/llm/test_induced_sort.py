"""Test the external-memory priority queue and suffix sort against Python's built-in sort."""

import os
import random
import tracemalloc

import numpy as np
import pytest

from cabgrid.llm.induced_sort import sort_suffixes_descending
from cabgrid.llm.spill import PriorityQueue, Workspace


def reference_suffixes(symbols, max_lcp):
    suffix_array = sorted(range(len(symbols)), key=lambda i: symbols[i:], reverse=True)
    lcp_lengths = [
        len(os.path.commonprefix([symbols[i:], symbols[j:]]))
        for i, j in zip(suffix_array, suffix_array[1:])
    ]
    return list(
        zip(suffix_array, [min(length, max_lcp) for length in [0, *lcp_lengths]])
    )


def fibonacci_word(min_length):
    previous, word = [1], [1, 2]
    while len(word) < min_length:
        previous, word = word, word + previous
    return word


@pytest.mark.parametrize("memory_bytes", [256, 2**20])
def test_suffix_order_and_lcp_match_reference(tmp_path, memory_bytes):
    rng = random.Random(memory_bytes)
    texts = [[], [1], [2] * 70, [1, 2] * 40, [3, 2, 1], [1, 2, 3], fibonacci_word(300)]
    for _ in range(40):
        symbols = range(1, rng.choice([3, 4, 6, 40]))
        texts.append(
            rng.choices(symbols, k=rng.choice([2, 9, 40, 150])) * rng.randint(1, 3)
        )
    for _ in range(15):
        texts.append(
            [
                symbol
                for symbol in rng.choices([1, 2, 3], k=20)
                for _ in range(rng.randint(1, 25))
            ]
        )
    for symbols in texts:
        max_lcp = rng.choice([1, 4, 1000])
        with Workspace(str(tmp_path), memory_bytes) as workspace:
            blocks = sort_suffixes_descending(
                np.array([*symbols, 0], np.uint16), 40, max_lcp, workspace
            )
            actual = [
                pair
                for block in blocks
                for pair in block[["position", "shared"]].tolist()
            ]
        assert actual == reference_suffixes(symbols, max_lcp)
    assert list(tmp_path.iterdir()) == []


def test_large_input_spills_and_sorts_with_bounded_memory(tmp_path):
    text = np.append(np.random.default_rng(1).integers(1, 5, 400_000), 0).astype(
        np.uint8
    )
    suffix_array = np.empty(len(text) - 1, np.int32)
    offset = 0
    tracemalloc.start()
    with Workspace(str(tmp_path), 2**17) as workspace:
        workspace.block_records = 1024
        for block in sort_suffixes_descending(text, 5, 100, workspace):
            suffix_array[offset : offset + len(block)] = block["position"]
            offset += len(block)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        workspace.spilled_bytes > 100 * workspace.memory_bytes
        and peak_bytes < 16 * len(text) / 3
    )
    rank = np.zeros(len(text), np.int64)
    rank[suffix_array] = np.arange(len(suffix_array), 0, -1)
    assert (
        offset == len(suffix_array)
        and (
            np.diff(text[suffix_array] * np.int64(len(text)) + rank[suffix_array + 1])
            < 0
        ).all()
    )


def test_priority_queue_pops_smallest_keys_first(tmp_path):
    keys = np.random.default_rng(2).permutation(3000)
    queued_keys = []
    with Workspace(str(tmp_path), 512) as workspace:
        queue = PriorityQueue(workspace)
        for batch in np.split(keys, 100):
            queue.push(np.sort(batch).view([("key", "<i8")]))
            popped, queued_keys = queue.pop(3)["key"].tolist(), sorted(
                queued_keys + batch.tolist()
            )
            assert popped and popped == queued_keys[: len(popped)]
            del queued_keys[: len(popped)]
        assert workspace.spilled_bytes > 0
