"""Load query inputs from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.operators.cleaning import kept_trips
from cabgrid.operators.map_boxes import with_map_boxes
from cabgrid.operators.routes import routed_trips
from cabgrid.sources.tables import read_table


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips."""
    return read_table(spark, data_dir, "trips")


def load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips that are valid and within the grid."""
    return kept_trips(load_trips(spark, data_dir))


def load_routed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean trips with their start and end cell ids."""
    return routed_trips(load_trips(spark, data_dir))


def load_located_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean trips with their cell ids and map bounding boxes."""
    return with_map_boxes(
        load_routed_trips(spark, data_dir), read_table(spark, data_dir, "grid_map")
    )


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines of the depots' CSV files."""
    return read_table(spark, data_dir, "trip_lines")


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored messages from the live feed."""
    return read_table(spark, data_dir, "trip_feed")
