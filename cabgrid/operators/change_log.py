"""The report replayed at every dropoff, keeping the moments at which its list changes.

Counting every route at every moment would cost moments times routes. Instead, each trip becomes the
span of moments during which it counts, and time is cut into ever finer slices. The spans that
cover a whole slice give a route's worst standing in it, and all spans that touch it give its best.
A route whose best is below the worst of ten others cannot be listed anywhere in that slice, so it
is left out there. A slice is cut further only while it is crowded; then its few contenders are counted
moment by moment.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, desc, explode, expr

from cabgrid.functions.times import HOUR, MINUTE, floor_sql, floor_to, from_micros
from cabgrid.operators.joins import (
    broadcast_if_small,
    with_join_hint,
    estimate_row_bytes,
)
from cabgrid.operators.ranking import get_top_n
from cabgrid.operators.routes import (
    ROUTE_COLUMNS,
    ROUTE_ID_COLUMNS,
    route_sort_order,
    route_merge_aggregates,
    name_routes,
)
from cabgrid.operators.running import with_running_aggregates
from cabgrid.operators.windows import with_active_interval
from cabgrid.sources.scratch import checkpoint, temporary_table

SLICES_PER_WINDOW = 6
REFINEMENT_FACTOR = 10
# A slice is crowded if it has more moments than this, and comparing each with each of its pieces takes
# more steps than this.
MAX_EVENT_TIMES_PER_SLICE = 64
COMPARISONS_PER_SLICE = 100_000

_SLICE_ROUTE_KEYS = ["slice_us", *ROUTE_ID_COLUMNS]


class _SliceSpec(NamedTuple):
    """Slices of one width, and how many of them the spans may touch."""

    width: int
    most_slices: int


def compute_top_route_changes(
    routed: DataFrame, minutes: int = 30, limit: int = 10
) -> DataFrame:
    """`window_end` and `top_routes` for the first dropoff time and each one that changes the list.

    The list is written "start>end,start>end,..." in rank order, and is empty text without routes.
    """
    length = minutes * MINUTE
    spans = with_active_interval(routed, length).selectExpr(
        *ROUTE_ID_COLUMNS,
        "since_us",
        "until_us",
        "1L AS trips",
        "dropoff_us AS last_dropoff",
    )
    with temporary_table(spans) as table:
        moments = checkpoint(table.selectExpr("last_dropoff AS moment_us").distinct())
        levels = list(
            _refine_slices(table.filter("since_us <= until_us"), moments, length, limit)
        )
    lists = _lists(*(reduce(DataFrame.union, parts) for parts in zip(*levels)), limit)

    previous = {"previous": ("max", "struct(moment_us, top_routes)")}
    compared = with_running_aggregates(
        checkpoint(lists), [], "moment_us", HOUR, previous, inclusive=False
    )
    changes = compared.filter("top_routes IS DISTINCT FROM previous.top_routes")
    return changes.select(from_micros("moment_us").alias("window_end"), "top_routes")


def _refine_slices(
    spans: DataFrame, moments: DataFrame, length: int, limit: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """For ever smaller widths, the pieces and eventful moments of the slices that need no further cut."""
    width = length // SLICES_PER_WINDOW
    # The spans of the trips dropped off in one slice of the first width cover less than two windows.
    most_slices = (
        moments.select(floor_to("moment_us", width)).distinct().count()
        * 2
        * SLICES_PER_WINDOW
    )
    while True:
        pieces = checkpoint(
            _split_candidate_intervals(spans, _SliceSpec(width, most_slices), limit)
        )
        moments = moments.select(
            floor_to("moment_us", width).alias("slice_us"), "moment_us"
        )
        crowded = checkpoint(_find_oversized_slices(pieces, moments))
        count = crowded.count()
        if not count:
            yield pieces, _find_candidate_change_times(moments, pieces, width)
            return
        crowded = with_join_hint(crowded, count * estimate_row_bytes(1))
        calm_pieces, calm_moments = (
            rows.join(crowded, "slice_us", "left_anti") for rows in (pieces, moments)
        )
        yield calm_pieces, _find_candidate_change_times(
            calm_moments, calm_pieces, width
        )
        spans, moments = (
            rows.join(crowded, "slice_us", "left_semi") for rows in (pieces, moments)
        )
        width, most_slices, moments = (
            width // REFINEMENT_FACTOR,
            count * 2 * REFINEMENT_FACTOR,
            checkpoint(moments),
        )


def _find_oversized_slices(pieces: DataFrame, moments: DataFrame) -> DataFrame:
    both = pieces.selectExpr("slice_us", "1 AS pieces", "0 AS moments").union(
        moments.selectExpr("slice_us", "0", "1")
    )
    loads = both.groupBy("slice_us").agg(
        expr("sum(pieces) AS pieces"), expr("sum(moments) AS moments")
    )
    return loads.filter(
        f"moments > {MAX_EVENT_TIMES_PER_SLICE} AND moments * pieces > {COMPARISONS_PER_SLICE}"
    ).select("slice_us")


def _split_candidate_intervals(
    spans: DataFrame, slicing: _SliceSpec, limit: int
) -> DataFrame:
    """The contenders' spans, cut at the slice borders; pieces that begin and end alike are merged."""
    width = slicing.width
    slices = f"sequence({floor_sql('since_us', width)}, until_us, {width}L)"
    pieces = spans.withColumn("slice_us", explode(expr(slices))).withColumns(
        {
            "since_us": expr("greatest(since_us, slice_us)"),
            "until_us": expr(f"least(until_us, slice_us + {width - 1})"),
        }
    )
    contenders = broadcast_if_small(
        checkpoint(_find_candidate_routes(pieces, slicing, limit))
    )
    contending = pieces.join(contenders, _SLICE_ROUTE_KEYS, "left_semi")
    return contending.groupBy(*_SLICE_ROUTE_KEYS, "since_us", "until_us").agg(
        *route_merge_aggregates()
    )


def _find_candidate_routes(
    pieces: DataFrame, slicing: _SliceSpec, limit: int
) -> DataFrame:
    """Per slice, the routes that may be among the first `limit` somewhere in it."""

    def standing(counted: str) -> Column:
        among = f"FILTER (WHERE {counted})"
        return expr(
            f"struct(sum(trips) {among} AS trips, max(last_dropoff) {among} AS last_dropoff)"
        )

    standings = pieces.groupBy(_SLICE_ROUTE_KEYS).agg(
        standing("true").alias("best"),
        standing(f"until_us - since_us = {slicing.width - 1}").alias("worst"),
    )
    # Both readings of the standings use `best` and `worst`, so they share one shuffle.
    bars = (
        get_top_n(
            standings.filter("worst.trips > 0"),
            [desc("worst"), desc("best")],
            limit,
            ["slice_us"],
        )
        .filter(f"route_rank = {limit}")
        .selectExpr("slice_us", "worst AS bar")
    )
    rated = standings.join(
        with_join_hint(bars, slicing.most_slices * estimate_row_bytes(5)),
        "slice_us",
        "left",
    )
    return rated.filter("bar IS NULL OR worst >= bar OR best >= bar").select(
        _SLICE_ROUTE_KEYS
    )


def _find_candidate_change_times(
    moments: DataFrame, pieces: DataFrame, width: int
) -> DataFrame:
    """The moments at which the list can change: a slice's first, and the next after a piece's border."""
    borders = pieces.selectExpr(
        "slice_us", "explode(array(since_us, until_us + 1)) AS moment_us"
    )
    inner_borders = borders.filter(f"pmod(moment_us, {width}) > 0")
    marks = moments.selectExpr("*", "true AS is_moment").union(
        inner_borders.selectExpr("*", "false")
    )
    follows_moment = "lag(is_moment, 1, false) OVER (PARTITION BY slice_us ORDER BY moment_us, is_moment)"
    marked = marks.selectExpr(
        "slice_us", "moment_us", f"is_moment AND NOT {follows_moment} AS is_eventful"
    )
    return marked.filter("is_eventful").drop("is_eventful")


def _lists(pieces: DataFrame, moments: DataFrame, limit: int) -> DataFrame:
    """The list at each of the moments, from the pieces of its slice."""
    # A space sorts before any digit, so routes written with one sort as their two cells do.
    named = name_routes(pieces).withColumn("route", concat_ws(" ", *ROUTE_COLUMNS))
    covering = expr(
        "m.slice_us = p.slice_us AND moment_us BETWEEN since_us AND until_us"
    )
    moment = ["slice_us", "moment_us"]
    counts = (
        moments.alias("m")
        .join(named.alias("p").hint("merge"), covering, "left")
        .groupBy("m.slice_us", "moment_us", "route")
        .agg(*route_merge_aggregates())
    )
    entries = (
        f"max(route) FILTER (WHERE route_rank = {rank})" for rank in range(1, limit + 1)
    )
    return (
        get_top_n(counts, route_sort_order(["route"]), limit, moment)
        .groupBy(moment)
        .agg(
            expr(
                f"replace(concat_ws(',', {', '.join(entries)}), ' ', '>') AS top_routes"
            )
        )
        .drop("slice_us")
    )
