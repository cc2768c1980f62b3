"""Tests that sketch-based estimates stay within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pytest

from cabgrid.functions.cells import DEFAULT_GRID as GRID
from cabgrid.operators.sketches import find_frequent_point_routes
from cabgrid.plans import routes
from cabgrid.plans.catalog import load_sql
from cabgrid.schema import COORDINATE_COLUMNS
from tests.comparing import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def kept(data_dir):
    return run_sql(data_dir, load_sql("trips_with_cells")).to_pandas()


def test_frequent_routes_match_exact_counts_at_one_in_a_thousand_threshold(
    spark, data_dir, kept
):
    exact_counts = kept.groupby(list(COORDINATE_COLUMNS)).size()
    estimates = {
        row[:4]: row.estimated_trips
        for row in routes.approx_frequent_routes(spark, data_dir).collect()
    }
    assert estimates == exact_counts[exact_counts * 1000 >= len(kept)].to_dict()


def test_finds_routes_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    longitude_sql = f"{GRID.west}D + if(id % 1000 < 300, id % 1000, 1000 + id) * 1e-6"
    constant_exprs = (f"40.7D AS {name}" for name in COORDINATE_COLUMNS[1:])
    trips_df = spark.range(0, 600_000, 1, 5).selectExpr(
        f"{longitude_sql} AS pickup_longitude", *constant_exprs
    )
    assert [
        row.estimated_trips for row in find_frequent_point_routes(trips_df).collect()
    ] == [600] * 300


def test_distinct_counts_are_within_five_percent(spark, data_dir, kept):
    dates = kept.dropoff_datetime.dt.date
    estimates = routes.approx_distinct_routes(spark, data_dir).collect()
    assert sorted(row.dropoff_date for row in estimates) == sorted(set(dates))
    for day, *estimated_counts in estimates:
        exact_counts = []
        for lookback_days in (0, 6):
            window_pdf = kept[dates.between(day - timedelta(days=lookback_days), day)]
            exact_counts += [
                len(window_pdf.drop_duplicates(list(COORDINATE_COLUMNS))),
                window_pdf.medallion.nunique(),
            ]
        assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_fare_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir, kept
):
    fares_by_cell = dict(
        iter(kept[np.isfinite(kept.fare_amount)].groupby("start_cell").fare_amount)
    )
    estimates = routes.approx_cell_fare_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(fares_by_cell)
    for cell, trip_count, *estimated_fares in estimates:
        fares = fares_by_cell[cell].to_numpy()
        assert trip_count == len(fares)
        for quantile, fare in zip((0.05, 0.5, 0.95), estimated_fares):
            assert fare in fares
            assert (fares < fare).mean() <= quantile + 0.01 and (
                fares <= fare
            ).mean() >= quantile - 0.01
