"""Models beat naive baselines on held-out trips, avoid data leakage, and handle edge-case input."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cabgrid import routed_trips
from cabgrid.functions.cells import DEFAULT_GRID as GRID
from cabgrid.models.anomaly import AnomalyModel
from cabgrid.models.clusters import cluster_pickups
from cabgrid.models.demand import forecast_route_demand
from cabgrid.models.destination import DestinationModel
from cabgrid.models.duration import DurationModel
from cabgrid.models.fare import FareModel
from cabgrid.plans import predictions
from cabgrid.plans.catalog import load_sql
from cabgrid.plans.inputs import load_routed_trips, load_trips
from cabgrid.plans.predictions import FORECAST_DAY, TRAINING_END
from cabgrid.schema import CHARGE_COLUMNS
from tests.comparing import run_sql
from tests.made_up import DST_START_DAY, cell_centre, make_df, make_trip

MINUTES_PER_DAY = 24 * 60


def load_valid_trips(data_dir: str):
    trips = run_sql(data_dir, load_sql("trips_with_cells")).to_pandas()
    seconds = (trips.dropoff_datetime - trips.pickup_datetime).dt.total_seconds()
    return trips.assign(seconds=seconds, training=trips.dropoff_datetime < TRAINING_END)


@pytest.fixture(scope="module")
def kept(sample_dir):
    return load_valid_trips(sample_dir)


def make_routed_trips(spark, rows):
    return routed_trips(make_df(spark, rows))


def test_duration_model_beats_median_baseline(spark, sample_dir, kept):
    eligible_trips = kept[(kept.seconds > 0) & (kept.seconds <= 10800)]
    result = predictions.trip_duration_model(spark, sample_dir).toPandas()
    assert sorted(result.actual_seconds) == sorted(
        eligible_trips.seconds[~eligible_trips.training]
    )
    baseline_error = (
        (
            result.actual_seconds
            - eligible_trips.seconds[eligible_trips.training].median()
        )
        .abs()
        .mean()
    )
    assert (
        result.actual_seconds - result.predicted_seconds
    ).abs().mean() < 0.45 * baseline_error


def test_duration_model_has_no_target_leakage(spark):
    model = DurationModel.fit(
        make_routed_trips(
            spark, [make_trip(end=f"{x}.20", dropoff=x) for x in range(11, 40)]
        )
    )
    trips = [
        make_trip(),
        make_trip(dropoff=99, trip_distance=50.0, fare_amount=1.0, medallion="other"),
    ]
    assert (
        len(
            {
                row.predicted_seconds
                for row in model.predict(make_routed_trips(spark, trips)).collect()
            }
        )
        == 1
    )


def test_fare_model_beats_median_baseline(spark, sample_dir, kept):
    discrepancy = (
        kept.total_amount - kept[list(CHARGE_COLUMNS)].sum(axis=1, skipna=False)
    ).abs()
    has_valid_fare = (discrepancy <= 0.005) & (kept.fare_amount > 0)
    result = predictions.fare_estimate_model(spark, sample_dir).toPandas()
    assert result.is_sound.sum() == (has_valid_fare & ~kept.training).sum()
    assert (~result.is_sound).sum() == (~has_valid_fare).sum()
    holdout = result[result.is_sound]
    baseline_error = (
        (
            holdout.fare_amount
            - kept.fare_amount[has_valid_fare & kept.training].median()
        )
        .abs()
        .median()
    )
    assert (
        holdout.fare_amount - holdout.estimated_fare
    ).abs().median() < 0.1 * baseline_error


def test_fare_model_is_robust_to_outliers_with_consistent_totals(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        miles = rng.uniform(3, 12)
        minutes = rng.uniform(5, 60)
        fare = 1e6 if i % 25 == 0 else 3 + 2 * miles + 0.5 * minutes
        rows.append(
            make_trip(
                dropoff=minutes,
                trip_distance=miles,
                fare_amount=fare,
                total_amount=fare + 1,
            )
        )
    invalid_fares = [
        make_trip(fare_amount=None, total_amount=5.0),
        make_trip(fare_amount=900.0, total_amount=math.nan),
    ]
    estimates = (
        FareModel.fit(make_routed_trips(spark, rows))
        .predict(make_routed_trips(spark, invalid_fares))
        .collect()
    )
    assert [row.estimated_fare for row in estimates] == pytest.approx([18, 18], abs=0.1)


def test_destination_model_beats_popularity_baseline(spark, sample_dir, kept):
    result = predictions.destination_model(spark, sample_dir).collect()
    ranked_cells = kept.end_cell[kept.training].value_counts().index
    assert len(result) == (~kept.training).sum()
    assert all(
        len(set(row.predicted_cells)) == len(row.predicted_cells) == 5 for row in result
    )
    assert {cell for row in result for cell in row.predicted_cells} <= set(ranked_cells)
    hits = sum(row.end_cell in row.predicted_cells for row in result)
    assert hits > 1.2 * sum(row.end_cell in ranked_cells[:5] for row in result)


def test_unseen_cells_fall_back_to_surrounding_area_destinations(spark):
    model = DestinationModel.fit(
        make_routed_trips(
            spark, [make_trip("1.1", "5.5")] * 300 + [make_trip("200.200", "7.7")] * 400
        )
    )
    predicted_df = model.predict(
        make_routed_trips(
            spark, [make_trip(start, "9.9") for start in ("1.1", "2.2", "100.100")]
        )
    )
    assert [
        row.predicted_cells for row in predicted_df.orderBy("start_id").collect()
    ] == [
        ["5.5", "7.7"],
        ["5.5", "7.7"],
        ["7.7", "5.5"],
    ]


def test_demand_forecast_beats_previous_day_baseline(spark, sample_dir, kept):
    hourly_counts = (
        kept.groupby(["start_cell", "end_cell", kept.dropoff_datetime.dt.floor("h")])
        .size()
        .to_dict()
    )
    history = kept[kept.dropoff_datetime.dt.date < FORECAST_DAY]
    route_stats = history.groupby(["start_cell", "end_cell"]).dropoff_datetime.agg(
        ["size", "max"]
    )
    ranked_routes = route_stats.sort_values(
        ["size", "max", "start_cell", "end_cell"], ascending=[False, False, True, True]
    )

    result = predictions.route_demand_forecast(spark, sample_dir).collect()
    assert len(result) == len({row[:3] for row in result}) == 2400
    assert {row[:2] for row in result} == set(ranked_routes.index[:100])
    assert all(
        row.actual_trips == hourly_counts.get(row[:3], 0) and row.forecast_trips >= 0
        for row in result
    )
    prev_day_counts = [
        hourly_counts.get((*row[:2], row.hour_start - timedelta(days=1)), 0)
        for row in result
    ]
    baseline_error = sum(
        (row.actual_trips - trips) ** 2 for row, trips in zip(result, prev_day_counts)
    )
    assert (
        sum((row.actual_trips - row.forecast_trips) ** 2 for row in result)
        < 0.75 * baseline_error
    )


def test_constant_demand_forecast_matches_history_and_ignores_future_trips(spark):
    history = [
        make_trip(pickup=-day * MINUTES_PER_DAY, dropoff=10 - day * MINUTES_PER_DAY)
        for day in range(1, 8)
        for _ in range(3)
    ]
    future_trips = [
        make_trip(),
        make_trip("1.1", "2.2"),
        *[make_trip(pickup=60, dropoff=70)] * 50,
        make_trip(dropoff=MINUTES_PER_DAY),
    ]
    forecast = forecast_route_demand(
        make_routed_trips(spark, history + future_trips), date(2023, 5, 10)
    )
    hourly_rows = forecast.orderBy("hour_start").collect()
    assert [row.forecast_trips for row in hourly_rows] == pytest.approx(
        [0] * 12 + [3] + [0] * 11
    )
    assert [row.actual_trips for row in hourly_rows] == [0] * 12 + [1, 50] + [0] * 10


def test_forecast_uses_three_month_old_trips(spark):
    history = [
        make_trip(pickup=-day * MINUTES_PER_DAY, dropoff=10 - day * MINUTES_PER_DAY)
        for day in range(88, 93)
        for _ in range(5)
    ]
    forecast = forecast_route_demand(
        make_routed_trips(spark, history), date(2023, 5, 10)
    )
    assert forecast.agg(F.sum("forecast_trips")).first()[0] == pytest.approx(5)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clusters_are_compact_and_converged_with_correct_statistics(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    cell_size = (GRID.cell_width, GRID.cell_height)
    points = (
        load_valid_trips(data_dir)[["pickup_longitude", "pickup_latitude"]].to_numpy()
        / cell_size
    )
    result = (
        predictions.pickup_clusters(spark, data_dir).orderBy("cluster_id").toPandas()
    )
    centroids = result[["centre_longitude", "centre_latitude"]].to_numpy() / cell_size
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    errors = squared_distances.min(axis=1)

    assert list(result.cluster_id) == list(range(1, 21))
    assert list(result.pickups) == list(np.bincount(labels, minlength=20))
    assert list(result.squared_error) == pytest.approx(
        np.bincount(labels, errors, 20), abs=1e-6
    )
    assert errors.sum() < 0.05 * points.var(axis=0).sum() * len(points)
    clusters = [points[labels == label] for label in set(labels)]
    assert (
        sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)
        > 0.98 * errors.sum()
    )


@pytest.mark.parametrize(("points", "centres"), [(1, 1), (3, 3), (20, 20), (45, 20)])
def test_points_within_one_cell_get_distinct_centroids(spark, points, centres):
    rows = [
        make_trip(pickup_longitude=cell_centre("10.10")[0] + step * 1e-5)
        for step in range(points)
    ] * 2
    result = cluster_pickups(make_routed_trips(spark, rows)).collect()
    assert len({row.centre_longitude for row in result}) == len(result) == centres
    assert sum(row.pickups for row in result) == len(rows)


def test_injected_anomalies_are_flagged_with_correct_signal(spark, sample_dir):
    model = AnomalyModel.fit(load_routed_trips(spark, sample_dir))
    anomaly_rate = (
        model.score(load_routed_trips(spark, sample_dir))
        .selectExpr("avg(int(is_anomaly))")
        .first()[0]
    )
    assert 0.002 < anomaly_rate < 0.03
    toll_scores_df = model.score(
        load_routed_trips(spark, sample_dir).where("tolls_amount > 0")
    )
    assert toll_scores_df.selectExpr("avg(int(is_anomaly))").first()[0] < 0.05

    # Synthetic anomalies, each too small to trigger the fixed plausibility rules.
    anomalies = {
        "fare": {
            "fare_amount": "fare_amount * 2.5",
            "total_amount": "total_amount * 2.5",
        },
        "total": {"total_amount": "total_amount * 5"},
        "distance": {"trip_distance": "trip_distance * 4"},
        "time": {
            "dropoff_datetime": "pickup_datetime + (dropoff_datetime - pickup_datetime) * 8"
        },
    }
    trips = load_trips(spark, sample_dir).where("trip_distance BETWEEN 2 AND 10")
    for signal, overrides in anomalies.items():
        anomalous_df = trips.withColumns(
            {name: expr(sql) for name, sql in overrides.items()}
        )
        scored_df = model.score(routed_trips(anomalous_df))
        assert (
            scored_df.selectExpr(
                f"avg(int(is_anomaly AND main_signal = '{signal}'))"
            ).first()[0]
            > 0.9
        )


def test_anomaly_scoring_scans_input_three_times(spark, sample_dir, record):
    with record() as metrics:
        predictions.trip_anomaly_scores(spark, sample_dir).write.format("noop").mode(
            "append"
        ).save()
    assert (
        metrics.rows_scanned("trips.parquet")
        == 3 * load_trips(spark, sample_dir).count()
    )


def test_rare_route_is_flagged_as_anomaly(spark):
    normal_trips = [
        make_trip(f"{x}.11", f"{x}.21") for x in (11, 31, 51) for _ in range(100)
    ]
    trips = make_routed_trips(spark, [*normal_trips, make_trip("71.11", "71.21")])
    flagged_df = AnomalyModel.fit(trips).score(trips).where("is_anomaly")
    assert flagged_df.select("start_id", "main_signal").collect() == [(71011, "route")]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (predictions.trip_duration_model, "predicted_seconds"),
        (predictions.fare_estimate_model, "estimated_fare"),
    ],
)
@pytest.mark.parametrize(
    "training_end",
    [DST_START_DAY, DST_START_DAY.replace(year=1900)],
    ids=["odd", "none"],
)
def test_predictions_are_finite_with_edge_case_or_empty_training_data(
    spark, awkward_dir, query, column, training_end
):
    values = query(spark, awkward_dir, training_end).toPandas()[column]
    assert len(values) > 100 and np.isfinite(values).all() and (values >= 0).all()


def test_models_fit_on_identical_trips(spark):
    trips = make_routed_trips(spark, [make_trip()] * 3)
    assert DurationModel.fit(trips).predict(
        trips
    ).first().predicted_seconds == pytest.approx(600)
    assert FareModel.fit(trips).predict(trips).first().estimated_fare == pytest.approx(
        10
    )


def test_edge_case_trips_get_finite_anomaly_scores(spark, awkward_dir):
    scores = (
        predictions.trip_anomaly_scores(spark, awkward_dir).toPandas().anomaly_score
    )
    assert (
        len(scores) == len(load_valid_trips(awkward_dir)) and np.isfinite(scores).all()
    )


@pytest.mark.parametrize(
    "query",
    [
        predictions.trip_duration_model,
        predictions.fare_estimate_model,
        predictions.destination_model,
        predictions.route_demand_forecast,
        predictions.pickup_clusters,
        predictions.trip_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
