"""Tests for the generic operators against pure-Python reference implementations."""

import random
from collections import defaultdict

import pytest

from cabgrid.operators.quantiles import NUM_BUCKETS, compute_order_statistics
from cabgrid.operators.running import with_running_aggregates, with_session_start


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_running_aggregates_are_independent_of_block_size(spark, block_size, inclusive):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(("hot", "hot", "cold", None)),
            position,
            rng.choice((None, rng.randint(-9, 9))),
        )
        for position in rng.sample(range(-200, 200), 150)
    ]
    aggregates = {"total": ("sum", "value"), "peak": ("max", "value")}
    df = spark.createDataFrame(rows, "key string, position long, value long")
    result = with_running_aggregates(
        df, ["key"], "position", block_size, aggregates, inclusive
    ).collect()

    assert len(result) == len(rows)
    for key, position, _, total, peak in result:
        window_values = [
            v
            for k, p, v in rows
            if k == key and p < position + inclusive and v is not None
        ]
        assert (total, peak) == (
            (sum(window_values), max(window_values)) if window_values else (None, None)
        )


def test_long_interval_keeps_session_open(spark):
    intervals = [(0, 100), (10, 20), (105, 106), (112, 113), (112, 130), (135, 135)]
    df = spark.createDataFrame(
        [("key", *interval) for interval in intervals],
        "key string, since long, until long",
    )
    sessions_df = with_session_start(df, ["key"], "since", "until", gap=5).orderBy(
        "since"
    )
    assert [row.session_start for row in sessions_df.collect()] == [
        0,
        0,
        0,
        112,
        112,
        112,
    ]


@pytest.mark.parametrize("bands", [1, NUM_BUCKETS])
def test_order_statistics_are_exact_with_or_without_bucket_search(spark, bands):
    rng = random.Random(3)
    rows = [
        (
            rng.choice((0, 0, rng.randrange(40))),
            rng.choice(
                (None, 0.0, -0.0, 7.5, 1e300, rng.uniform(-50, 50), rng.random())
            ),
        )
        for _ in range(900)
    ]
    rows += [(100, None), (101, 4.0), *((102, 1 + step * 1e-12) for step in range(9))]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)

    df = spark.createDataFrame(rows, "key int, value double")
    positions = {
        "lowest": "0",
        "third": "n div 3",
        "median": "(n - 1) div 2",
        "highest": "n - 1",
    }
    result = compute_order_statistics(
        df, ["key"], "value", positions, {"records": "1"}, bands
    ).collect()

    assert len(result) == len(groups)
    for key, n, record_count, *actual in result:
        values = sorted(value for value in groups[key] if value is not None)
        assert (n, record_count) == (len(values), len(groups[key]))
        assert actual == [
            values[i] if values else None for i in (0, n // 3, (n - 1) // 2, n - 1)
        ]
