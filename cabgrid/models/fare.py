"""Estimate trip fares from distance and duration."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from cabgrid.functions.numbers import HALF_CENT, total_amount_discrepancy
from cabgrid.models.duration import MAX_DURATION_SECONDS
from cabgrid.models.linear import LinearModel, fit_linear
from cabgrid.models.summaries import Summary, summarise
from cabgrid.operators.measures import with_seconds, with_straight_miles

# Used to impute invalid distances and durations: road miles per straight-line mile, seconds per road mile.
DEFAULT_DETOUR_FACTOR = 1.3
DEFAULT_SECONDS_PER_MILE = 240

REWEIGHTING_ITERATIONS = 4
# Meters charge in fixed increments, so residuals below this dollar amount are rounding noise.
FARE_STEP = 0.25


def is_sound() -> Column:
    """Check that the fare is positive and the amounts are finite and sum to the total. Never null."""
    return coalesce(
        (total_amount_discrepancy() <= HALF_CENT) & expr("fare_amount > 0"), lit(False)
    )


def _with_features(routed_trips: DataFrame) -> DataFrame:
    """Add `miles` and `minutes`, each from the first source with a plausible value.

    Prefer meter readings, which determine the fare, so bad timestamps do not make a valid fare look wrong.
    """
    miles = f"""if(trip_distance BETWEEN straight_miles / 2 AND straight_miles * 3 + 1,
                   trip_distance, straight_miles * {DEFAULT_DETOUR_FACTOR})"""
    seconds = f"""CASE WHEN trip_time_in_secs BETWEEN 1 AND {MAX_DURATION_SECONDS} THEN trip_time_in_secs
                       WHEN seconds BETWEEN 1 AND {MAX_DURATION_SECONDS} THEN seconds
                       ELSE miles * {DEFAULT_SECONDS_PER_MILE} END"""
    with_measures = with_straight_miles(with_seconds(routed_trips))
    return with_measures.withColumn("miles", expr(miles)).withColumn(
        "minutes", expr(f"({seconds}) / 60")
    )


FARE_BUCKET_SUMMARY = Summary(
    lambda df: _with_features(df).withColumn("takes_part", is_sound()),
    keys={
        "length": "floor(miles * 4)",
        "time": "floor(minutes / 2)",
        "price": "floor(ln(fare_amount) * 8)",
    },
    means={name: name for name in ("miles", "minutes", "fare_amount")},
)


@dataclass(frozen=True)
class FareModel:
    """Linear fare model with a base fare, a per-mile rate and a per-minute rate."""

    tariff: LinearModel

    @classmethod
    def fit(cls, routed_trips: DataFrame) -> "FareModel":
        """Fit a least absolute deviations regression on trips with valid amounts.

        Incorrect fares can pass validation and would skew an ordinary least-squares fit, so this uses
        iteratively reweighted least squares (IRLS) to downweight large residuals. The iterations run
        on aggregated buckets of similar trips, so the input is scanned only once.
        """
        return cls.from_groups(*summarise(routed_trips, FARE_BUCKET_SUMMARY))

    @classmethod
    def from_groups(cls, fare_buckets: DataFrame) -> "FareModel":
        """Fit the model on precomputed `FARE_BUCKET_SUMMARY` aggregates."""
        tariff = LinearModel()
        for _ in range(0 if fare_buckets.isEmpty() else REWEIGHTING_ITERATIONS):
            weight = f"trips / greatest(abs(fare_amount - {tariff.sql}), {FARE_STEP})"
            tariff = fit_linear(
                fare_buckets, "fare_amount", ["miles", "minutes"], weight
            )
        return cls(tariff)

    def predict(self, routed_trips: DataFrame) -> DataFrame:
        """Add `estimated_fare`, computed without using any of the trip's amount columns."""
        estimate = f"greatest({self.tariff.sql}, 0) AS estimated_fare"
        return _with_features(routed_trips).selectExpr(*routed_trips.columns, estimate)
