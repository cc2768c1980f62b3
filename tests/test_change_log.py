"""Tests for the top-route change log against a brute-force recount at every drop-off time."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from cabgrid import routed_trips
from cabgrid.operators.change_log import (
    COMPARISONS_PER_SLICE,
    compute_top_route_changes,
)
from tests.made_up import make_df, make_trip


def reference_change_log(
    trips: list[tuple[str, dict]], window_minutes: int, limit: int
) -> list[tuple]:
    changes = []
    for window_end in sorted({record["dropoff_datetime"] for _, record in trips}):
        dropoffs_by_route = defaultdict(list)
        for route, record in trips:
            times = record["pickup_datetime"], record["dropoff_datetime"]
            if (
                window_end - timedelta(minutes=window_minutes) <= min(times)
                and max(times) <= window_end
            ):
                dropoffs_by_route[route].append(times[1])
        sort_keys = {
            route: (-len(times), window_end - max(times), route)
            for route, times in dropoffs_by_route.items()
        }
        ranked_routes = sorted(sort_keys, key=sort_keys.get)
        top_routes = ",".join(f"{route}>9.9" for route in ranked_routes[:limit])
        if not changes or changes[-1][1] != top_routes:
            changes.append((window_end, top_routes))
    return changes


@pytest.mark.parametrize(
    ("spread", "step", "minutes", "limit", "comparisons"),
    [
        pytest.param(600, 1 / 60, 30, 10, 0, id="sparse"),
        pytest.param(90, 1, 30, 10, 0, id="whole minutes"),
        pytest.param(40, 1e-6, 30, 3, 0, id="dense"),
        pytest.param(
            40, 1e-6, 30, 3, COMPARISONS_PER_SLICE, id="dense but not worth refining"
        ),
        pytest.param(0.02, 1e-6, 30, 10, 0, id="all within a second"),
        pytest.param(30, 1 / 60, 7, 2, 0, id="short window"),
    ],
)
def test_candidate_route_pruning_preserves_results(
    spark, monkeypatch, spread, step, minutes, limit, comparisons
):
    monkeypatch.setattr(
        "cabgrid.operators.change_log.COMPARISONS_PER_SLICE", comparisons
    )
    rng = random.Random(4)
    trips = []
    for _ in range(700):
        start_cell = f"{min(int(rng.paretovariate(0.5)), 300)}.1"
        dropoff = rng.randint(0, int(spread / step)) * step
        duration = rng.choice(
            (-2, 1, 5, minutes - 0.01, minutes, minutes + 1, rng.uniform(1, minutes))
        )
        trips.append(
            (start_cell, make_trip(start_cell, "9.9", dropoff - duration, dropoff))
        )

    changes_df = compute_top_route_changes(
        routed_trips(make_df(spark, [record for _, record in trips])), minutes, limit
    )
    assert changes_df.orderBy("window_end").collect() == reference_change_log(
        trips, minutes, limit
    )
