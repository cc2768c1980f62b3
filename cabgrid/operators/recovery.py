"""Impute a trip's missing locations from adjacent trips of the same cab and driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from cabgrid.functions.cells import DEFAULT_GRID, Grid
from cabgrid.functions.times import HOUR, SECOND, floor_to, to_micros
from cabgrid.operators.cleaning import kept_trips
from cabgrid.operators.joins import broadcast_if_small
from cabgrid.operators.running import with_running_aggregates
from cabgrid.sources.scratch import checkpoint

TRIP_ENDPOINTS = ("pickup", "dropoff")

_CAB_DRIVER_KEYS = ["medallion", "hack_license"]
_LOOKUP_KEYS = [*_CAB_DRIVER_KEYS, "end", "at_us"]


def _is_missing(endpoint: str) -> Column:
    conditions = (
        f"coalesce({endpoint}_{axis}, 0) = 0 OR isnan({endpoint}_{axis})"
        for axis in ("longitude", "latitude")
    )
    return expr(" OR ".join(conditions))


def is_incomplete() -> Column:
    """Return a predicate that is true if the pickup or dropoff location is missing. It is never null."""
    return _is_missing("pickup") | _is_missing("dropoff")


def _asof_sort_key(endpoint: str, time_prefix: str) -> Column:
    """Return the as-of sort key, negated for dropoffs so that both endpoints use a backward lookup."""
    return to_micros(f"{time_prefix}_datetime") * (1 if endpoint == "pickup" else -1)


def with_borrowed_points(
    trips: DataFrame,
    grid: Grid = DEFAULT_GRID,
    max_gap_seconds: int = 600,
    lenders: DataFrame | None = None,
) -> DataFrame:
    """Add `borrowed_pickup` and `borrowed_dropoff`, the imputed `longitude` and `latitude` of missing points.

    A point is missing if either coordinate is null, NaN or 0. Values come from clean trips with the
    same medallion and licence: the latest dropoff up to `max_gap_seconds` before a missing pickup, or
    the earliest pickup up to `max_gap_seconds` after a missing dropoff. Ties are broken by lowest
    longitude, then lowest latitude. The column is null if the point is present or has no match.

    The clean trips are taken from `lenders` if provided. Complete trips bypass the final joins and
    reach the output without a shuffle.
    """
    donors = kept_trips(trips if lenders is None else lenders, grid)
    incomplete = checkpoint(trips.filter(is_incomplete()))
    matches = checkpoint(
        _asof_join_nearest_points(incomplete, donors, max_gap_seconds * SECOND)
    )
    for endpoint in TRIP_ENDPOINTS:
        keyed = incomplete.withColumns(
            {
                "end": when(_is_missing(endpoint), endpoint),
                "at_us": _asof_sort_key(endpoint, endpoint),
            }
        )
        endpoint_matches = broadcast_if_small(matches.filter(col("end") == endpoint))
        point = when(isnotnull("longitude"), struct("longitude", "latitude"))
        incomplete = keyed.join(endpoint_matches, _LOOKUP_KEYS, "left").select(
            *incomplete.columns, point.alias(f"borrowed_{endpoint}")
        )
    return trips.filter(~is_incomplete()).unionByName(
        incomplete, allowMissingColumns=True
    )


def _asof_join_nearest_points(
    incomplete: DataFrame, lenders: DataFrame, max_gap_us: int
) -> DataFrame:
    """As-of join each missing point to the nearest candidate point within `max_gap_us`.

    Lookups and candidates are unioned and sorted, and each lookup takes the last candidate at or before it.
    """

    def build_lookup(endpoint: str) -> Column:
        return struct(
            when(_is_missing(endpoint), endpoint).alias("end"),
            _asof_sort_key(endpoint, endpoint).alias("at_us"),
        )

    def build_candidate(endpoint: str, donor_endpoint: str) -> Column:
        coordinates = (
            col(f"{donor_endpoint}_{axis}").alias(axis)
            for axis in ("longitude", "latitude")
        )
        return struct(
            lit(endpoint).alias("end"),
            _asof_sort_key(endpoint, donor_endpoint).alias("at_us"),
            *coordinates,
        )

    def build_bucket_key(time_expr: str) -> Column:
        return xxhash64(*_CAB_DRIVER_KEYS, "end", floor_to(time_expr, max_gap_us + 1))

    lookups = checkpoint(
        incomplete.select(
            *_CAB_DRIVER_KEYS, inline(array(*map(build_lookup, TRIP_ENDPOINTS)))
        )
        .dropna()
        .distinct()
    )
    buckets = lookups.select(
        explode(
            array(build_bucket_key("at_us"), build_bucket_key(f"at_us - {max_gap_us}"))
        ).alias("slot")
    )
    candidates = (
        lenders.select(
            *_CAB_DRIVER_KEYS,
            inline(
                array(*map(build_candidate, TRIP_ENDPOINTS, reversed(TRIP_ENDPOINTS)))
            ),
        )
        .join(
            broadcast_if_small(buckets),
            build_bucket_key("at_us") == col("slot"),
            "left_semi",
        )
        .groupBy(_LOOKUP_KEYS)
        .agg(expr("min(struct(at_us, longitude, latitude)) AS offer"))
    )
    events = candidates.unionByName(lookups, allowMissingColumns=True)
    events = events.withColumn("turn", expr("2 * at_us + int(offer IS NULL)"))
    forward_filled = with_running_aggregates(
        events,
        [*_CAB_DRIVER_KEYS, "end"],
        "turn",
        2 * HOUR,
        {"last_offer": ("max", "offer")},
    )
    matches = forward_filled.filter(
        f"offer IS NULL AND at_us - last_offer.at_us <= {max_gap_us}"
    )
    return matches.select(*_LOOKUP_KEYS, "last_offer.longitude", "last_offer.latitude")
