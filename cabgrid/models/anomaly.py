"""Detect anomalous trips by comparing them with fleet-wide baselines.

Each trip is scored on five log-scale signals:

* `distance`: metered distance relative to straight-line distance;
* `time`: actual duration relative to the prediction for that distance and hour;
* `fare`: actual fare relative to the fare model's estimate;
* `total`: total amount relative to fare plus tolls;
* `route`: inverse frequency of trips between the start and end areas.

Each signal is standardised using its median and a percentile-based scale, both robust to outliers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit

from cabgrid.functions.cells import parent_cell
from cabgrid.functions.numbers import double_sql
from cabgrid.models.duration import DISTANCE_BAND_SUMMARY, DurationModel
from cabgrid.models.fare import FARE_BUCKET_SUMMARY, FareModel
from cabgrid.models.summaries import Summary, summarise
from cabgrid.operators.codegen import break_codegen_stage
from cabgrid.operators.joins import broadcast_if_small
from cabgrid.operators.measures import with_seconds, with_straight_miles
from cabgrid.operators.routes import ROUTE_ID_COLUMNS

AREA_CELLS = 10
ANOMALY_THRESHOLD = 6.0
# Deviation assigned when a signal cannot be computed, e.g. for a missing or negative fare.
INVALID_SIGNAL_DEVIATION = 10.0
# Number of standard deviations between the 5th and 95th percentiles of a normal distribution.
_SPREADS_PER_RANGE = 3.29
_MIN_SPREAD = 0.05
_AREAS = ["start_area", "end_area"]


def _log_ratio(observed: str, expected: str, smoothing: float) -> str:
    """Build SQL for a log ratio. `smoothing` stabilises the ratio for very short or cheap trips."""
    is_valid = f"{observed} > 0 AND {expected} >= 0 AND {observed} + {expected} < double('inf')"
    return f"if({is_valid}, ln(({observed} + {smoothing}) / ({expected} + {smoothing})), NULL)"


SIGNALS = {
    "distance": _log_ratio("trip_distance", "straight_miles", 0.3),
    "time": _log_ratio("seconds", "predicted_seconds", 60),
    "fare": _log_ratio("fare_amount", "estimated_fare", 1),
    "total": _log_ratio("total_amount", "fare_amount + coalesce(tolls_amount, 0)", 5),
    "route": "-ln(coalesce(area_trips, 1))",
}


def _with_areas(routed_trips: DataFrame) -> DataFrame:
    return routed_trips.withColumns(
        {
            area: parent_cell(cell, AREA_CELLS)
            for area, cell in zip(_AREAS, ROUTE_ID_COLUMNS)
        }
    )


_AREA_PAIR_SUMMARY = Summary(
    lambda df: _with_areas(df).withColumn("takes_part", lit(True)),
    {area: area for area in _AREAS},
)


@dataclass(frozen=True)
class _Baselines:
    """Baseline models and area-pair trip counts used to compute the anomaly signals."""

    duration: DurationModel
    fare: FareModel
    traffic: DataFrame

    def with_signals(self, routed_trips: DataFrame) -> DataFrame:
        with_traffic = _with_areas(routed_trips).join(self.traffic, _AREAS, "left")
        features = break_codegen_stage(with_straight_miles(with_seconds(with_traffic)))
        predictions = self.fare.predict(self.duration.predict(features))
        signal_exprs = (f"{sql} AS {name}_signal" for name, sql in SIGNALS.items())
        return predictions.selectExpr(*routed_trips.columns, *signal_exprs)


@dataclass(frozen=True)
class AnomalyModel:
    """Anomaly detector with duration, fare and traffic baselines, and a median and scale per signal."""

    expectations: _Baselines
    scales: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, routed_trips: DataFrame) -> "AnomalyModel":
        """Fit the model on trips that may include anomalies.

        Scans the data twice: once to fit the baselines and once to estimate the signal scales.
        """
        bands, fare_buckets, area_pairs = summarise(
            routed_trips, DISTANCE_BAND_SUMMARY, FARE_BUCKET_SUMMARY, _AREA_PAIR_SUMMARY
        )
        traffic = broadcast_if_small(
            area_pairs.withColumnRenamed("trips", "area_trips")
        )
        baselines = _Baselines(
            DurationModel.from_groups(bands),
            FareModel.from_groups(fare_buckets),
            traffic,
        )
        return cls(
            baselines, _estimate_signal_scales(baselines.with_signals(routed_trips))
        )

    def score(
        self, routed_trips: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Add `anomaly_score` (the L2 norm of the five deviations), `main_signal` and `is_anomaly`."""

        def build_deviation_sql(name: str) -> str:
            median, scale = map(double_sql, self.scales[name])
            return f"coalesce(abs({name}_signal - {median}) / {scale}, {INVALID_SIGNAL_DEVIATION})"

        deviation_columns = [f"{name}_deviation" for name in SIGNALS]
        l2_norm = (
            f"sqrt({' + '.join(f'{name} * {name}' for name in deviation_columns)})"
        )
        when_clauses = " ".join(
            f"WHEN {name}_deviation THEN '{name}'" for name in SIGNALS
        )
        return (
            self.expectations.with_signals(routed_trips)
            .selectExpr(
                "*",
                *(
                    f"{build_deviation_sql(name)} AS {name}_deviation"
                    for name in SIGNALS
                ),
            )
            .withColumn("largest", greatest(*deviation_columns))
            .selectExpr(
                "*",
                f"{l2_norm} AS anomaly_score",
                f"CASE largest {when_clauses} END AS main_signal",
            )
            .selectExpr(*routed_trips.columns, "anomaly_score", "main_signal")
            .selectExpr("*", f"anomaly_score > {threshold} AS is_anomaly")
        )


def _estimate_signal_scales(signals: DataFrame) -> dict[str, tuple[float, float]]:
    """Estimate each signal's median and scale from a histogram with a bin width of 0.01."""
    bins_sql = ", ".join(f"floor({name}_signal * 100 + 0.5D)" for name in SIGNALS)
    histogram = signals.selectExpr(
        f"posexplode(array({bins_sql})) AS (signal, step)"
    ).groupBy("signal", "step")
    percentiles = expr("percentile(step / 100, array(0.05, 0.5, 0.95), count)")
    percentiles_by_signal = dict(
        histogram.count().groupBy("signal").agg(percentiles).collect()
    )
    scales = {}
    for index, name in enumerate(SIGNALS):
        p05, median, p95 = percentiles_by_signal.get(index) or (0.0, 0.0, 0.0)
        scales[name] = median, max((p95 - p05) / _SPREADS_PER_RANGE, _MIN_SPREAD)
    return scales
