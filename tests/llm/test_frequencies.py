"""Test frequency classes against exact counts, with and without relay stages."""

from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from cabgrid.llm.frequencies import REQUEST_FIELDS, Hop, lookup_frequency_classes


@pytest.mark.parametrize("max_fan_out", [3, 5, 100])
def test_each_block_receives_frequency_classes_for_its_hashes(spark, max_fan_out):
    rng = np.random.default_rng(1)
    hash_pool = rng.integers(0, 2**64, 2000, np.uint64)
    blocks = [
        np.unique(np.append(rng.choice(hash_pool, 5 * block_id), hash_pool[:1]))
        for block_id in range(37)
    ]
    hop = Hop.first(len(blocks), max_fan_out)
    counts = Counter(np.concatenate(blocks).tolist())
    requests = []
    for block_id, hashes in enumerate(blocks):
        block_requests = hop.ask(block_id, hashes, np.ones(len(hashes)))
        assert len(block_requests["station"]) <= max_fan_out
        requests += zip(
            block_requests.pop("station").tolist(), *block_requests.values()
        )

    responses = hop.answer(spark.createDataFrame(requests, REQUEST_FIELDS)).toArrow()
    for block_id, hashes in enumerate(blocks):
        classes = lookup_frequency_classes(
            hashes, responses.filter(pc.field("station") == block_id)
        )
        assert (
            classes == np.ceil(3 * np.log2([counts[h] for h in hashes.tolist()]))
        ).all()


def test_twelve_million_blocks_use_one_relay_with_bounded_fan_out():
    hop = Hop.first(12_000_000, 4096)
    hashes = np.sort(np.random.default_rng(2).integers(0, 2**64, 10**6, np.uint64))
    assert hop.span == hop.fan_out
    assert len(hop.ask(11_999_999, hashes, np.ones(len(hashes)))["station"]) <= 2450
