"""Predict trip duration from pickup and dropoff coordinates and pickup time."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabgrid.functions.numbers import double_array_sql
from cabgrid.models.linear import LinearModel, fit_linear
from cabgrid.models.summaries import Summary, summarise
from cabgrid.operators.measures import with_seconds, with_straight_miles

MAX_DURATION_SECONDS = 10_800
# Fallback prediction when there is no training data.
DEFAULT_DURATION_SECONDS = 600

# Periods 0 to 23 are weekday hours and 24 to 47 are weekend hours. Each hour has an effect shared
# by both day types, and each six-hour weekend block has an additional effect.
PERIODS = 48
_EFFECT_PERIODS = (
    *((hour, hour + 24) for hour in range(24)),
    *(tuple(range(start, start + 6)) for start in range(24, PERIODS, 6)),
)
_DISTANCE_FEATURES = ("log_miles", "log_miles * log_miles")
_HAS_VALID_DURATION = f"seconds > 0 AND seconds <= {MAX_DURATION_SECONDS}"


def filter_valid_durations(routed_trips: DataFrame) -> DataFrame:
    """Keep trips with a valid duration and add it as `actual_seconds`."""
    return (
        with_seconds(routed_trips)
        .filter(_HAS_VALID_DURATION)
        .withColumnRenamed("seconds", "actual_seconds")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    return with_straight_miles(trips).withColumns(
        {
            "log_miles": expr("ln(straight_miles + 0.1D)"),
            "period": expr(
                "hour(pickup_datetime) + if(weekday(pickup_datetime) >= 5, 24, 0)"
            ),
        }
    )


DISTANCE_BAND_SUMMARY = Summary(
    lambda df: _with_features(with_seconds(df)).withColumn(
        "takes_part", expr(_HAS_VALID_DURATION)
    ),
    keys={"period": "period", "band": "floor(log_miles * 10)"},
    means={"log_miles": "log_miles", "log_seconds": "ln(seconds)"},
)


@dataclass(frozen=True)
class DurationModel:
    """Regression on straight-line distance (`curve`) plus an effect per pickup period (`traffic`).

    The target is log duration, so predictions reflect a typical trip rather than an arithmetic mean
    skewed by a few very slow trips.
    """

    curve: LinearModel
    traffic: tuple[float, ...] = (0.0,) * PERIODS

    @classmethod
    def fit(cls, routed_trips: DataFrame) -> "DurationModel":
        """Fit the model on trip averages grouped by period and narrow distance band."""
        return cls.from_groups(*summarise(routed_trips, DISTANCE_BAND_SUMMARY))

    @classmethod
    def from_groups(cls, bands: DataFrame) -> "DurationModel":
        """Fit the model on precomputed `DISTANCE_BAND_SUMMARY` aggregates."""
        if bands.isEmpty():
            return cls(LinearModel(math.log(DEFAULT_DURATION_SECONDS)))

        indicators = {
            f"double(period IN {periods})": list(periods) for periods in _EFFECT_PERIODS
        }
        model = fit_linear(
            bands, "log_seconds", [*_DISTANCE_FEATURES, *indicators], "trips"
        )
        period_effects = np.zeros(PERIODS)
        for indicator, periods in indicators.items():
            period_effects[periods] += model.coefficients[indicator]
        curve = LinearModel(
            model.intercept,
            {term: model.coefficients[term] for term in _DISTANCE_FEATURES},
        )
        return cls(curve, tuple(period_effects.tolist()))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_seconds`."""
        period_effect = f"get({double_array_sql(self.traffic)}, period)"
        seconds = f"least(greatest(exp({self.curve.sql} + {period_effect}), 1), {MAX_DURATION_SECONDS})"
        return _with_features(trips).selectExpr(
            *trips.columns, f"{seconds} AS predicted_seconds"
        )
