"""Model plans that train on earlier trips and predict on later ones."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cabgrid.functions.times import timestamp_ntz_literal
from cabgrid.models.anomaly import AnomalyModel
from cabgrid.models.clusters import cluster_pickups
from cabgrid.models.demand import forecast_route_demand
from cabgrid.models.destination import DestinationModel
from cabgrid.models.duration import DurationModel, filter_valid_durations
from cabgrid.models.fare import FareModel, is_sound
from cabgrid.operators.routes import ROUTE_COLUMNS, name_routes
from cabgrid.plans.inputs import load_routed_trips
from cabgrid.schema import TRIP_BASE_COLUMNS

TRAINING_END = datetime(2023, 5, 17)
FORECAST_DAY = date(2023, 5, 18)


def _ended_before(time: datetime) -> Column:
    return col("dropoff_datetime") < timestamp_ntz_literal(time)


def trip_duration_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return predicted and actual durations for trips after the training period."""
    routed_df = load_routed_trips(spark, data_dir)
    is_training = _ended_before(training_end)
    predictions_df = DurationModel.fit(routed_df.filter(is_training)).predict(
        filter_valid_durations(routed_df.filter(~is_training))
    )
    return predictions_df.select(
        *TRIP_BASE_COLUMNS, "actual_seconds", "predicted_seconds"
    )


def fare_estimate_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Estimate fares for trips after the training period and for all trips with invalid amounts."""
    routed_df = load_routed_trips(spark, data_dir).withColumn("is_sound", is_sound())
    is_training = col("is_sound") & _ended_before(training_end)
    predictions_df = FareModel.fit(routed_df.filter(is_training)).predict(
        routed_df.filter(~is_training)
    )
    return predictions_df.select(
        *TRIP_BASE_COLUMNS, "fare_amount", "is_sound", "estimated_fare"
    )


def destination_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return the top five predicted destinations and the actual one for trips after the training period."""
    routed_df = load_routed_trips(spark, data_dir)
    is_training = _ended_before(training_end)
    predictions_df = DestinationModel.fit(routed_df.filter(is_training)).predict(
        routed_df.filter(~is_training)
    )
    return name_routes(predictions_df).select(
        *TRIP_BASE_COLUMNS, *ROUTE_COLUMNS, "predicted_cells"
    )


def route_demand_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Return one day's forecast and actual hourly trip counts for the 100 most frequent routes."""
    return forecast_route_demand(load_routed_trips(spark, data_dir), day)


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations into 20 suggested cab waiting points."""
    return cluster_pickups(load_routed_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each clean trip from its route, time, distance and fare."""
    routed_df = load_routed_trips(spark, data_dir)
    scored_df = name_routes(AnomalyModel.fit(routed_df).score(routed_df))
    metric_columns = ("trip_distance", "fare_amount", "total_amount")
    return scored_df.select(
        *TRIP_BASE_COLUMNS,
        *ROUTE_COLUMNS,
        *metric_columns,
        "anomaly_score",
        "main_signal",
        "is_anomaly"
    )
