"""Spatial joins between trips and a map of irregular, overlapping bounding boxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, trim

from cabgrid.functions.cells import DEFAULT_GRID, ID_STRIDE, Grid, cell_name
from cabgrid.functions.numbers import double_sql
from cabgrid.operators.codegen import break_codegen_stage
from cabgrid.operators.joins import broadcast_if_small
from cabgrid.schema import BOX_FIELDS


def _explode_boxes_to_cells(boxes: DataFrame, grid: Grid) -> DataFrame:
    """Explode each box into one row per `cell_id` that it intersects."""
    west, east, south, north = map(
        double_sql, (grid.west, grid.east, grid.south, grid.north)
    )
    column_bounds = map(
        grid.east_index_sql, (f"greatest(west, {west})", f"least(east, {east})")
    )
    row_bounds = map(
        grid.south_index_sql, (f"least(north, {north})", f"greatest(south, {south})")
    )
    return (
        boxes.dropna(subset=["west", "east", "south", "north"])
        .filter(f"west < east AND west <= {east} AND east > {west}")
        .filter(f"south < north AND south <= {north} AND north > {south}")
        .selectExpr(
            "*", f"explode(sequence({', '.join(column_bounds)})) AS cell_column"
        )
        .selectExpr("*", f"explode(sequence({', '.join(row_bounds)})) AS cell_row")
        .selectExpr(*BOX_FIELDS, f"cell_column * {ID_STRIDE} + cell_row AS cell_id")
    )


def _box_contains(box_alias: str, cell_prefix: str, coord_prefix: str) -> Column:
    """Build the point-in-box join condition for a trip endpoint and an aliased `_explode_boxes_to_cells` row."""
    return expr(
        f"""{box_alias}.cell_id = {cell_prefix}_id
            AND {box_alias}.west <= {coord_prefix}_longitude AND {coord_prefix}_longitude < {box_alias}.east
            AND {box_alias}.south <= {coord_prefix}_latitude AND {coord_prefix}_latitude < {box_alias}.north"""
    )


def with_map_boxes(
    routed: DataFrame, boxes: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Add `start_box_id`, `start_district`, `end_box_id` and `end_district`; null if no box matches.

    West and south bounds are inclusive. If several boxes match, the one with the lowest id is used.
    The grid acts as a spatial index, so a point is tested only against the boxes in its cell. An anti
    join drops a match if a box with a lower id also matches, which avoids grouping the trips.
    """
    spatial_index = broadcast_if_small(_explode_boxes_to_cells(boxes, grid))
    for cell_prefix, coord_prefix in (("start", "pickup"), ("end", "dropoff")):
        box_id = f"{cell_prefix}_box_id"
        district = f"{cell_prefix}_district"
        has_lower_id_match = _box_contains("rival", cell_prefix, coord_prefix) & (
            col("rival.box_id") < col(box_id)
        )
        routed = (
            break_codegen_stage(routed)
            .join(
                spatial_index.alias("box"),
                _box_contains("box", cell_prefix, coord_prefix),
                "left",
            )
            .selectExpr(
                *routed.columns,
                f"box.box_id AS {box_id}",
                f"box.district AS {district}",
            )
            .join(spatial_index.alias("rival"), has_lower_id_match, "left_anti")
        )
    return routed


def find_coverage_gaps(mapped_trips: DataFrame) -> DataFrame:
    """Return the cells containing trip endpoints that `with_map_boxes` could not match to a box.

    `west`, `east`, `south` and `north` give the bounding box of each cell's unmatched points.
    """
    endpoints = mapped_trips.selectExpr(
        """stack(2, start_id, start_box_id, pickup_longitude, pickup_latitude,
                    end_id, end_box_id, dropoff_longitude, dropoff_latitude
           ) AS (cell_id, box_id, longitude, latitude)"""
    )
    unmapped_aggs = {
        "unmapped_ends": "count(*)",
        "west": "min(longitude)",
        "east": "max(longitude)",
        "south": "min(latitude)",
        "north": "max(latitude)",
    }
    cell_stats = endpoints.groupBy("cell_id").agg(
        expr("count(*) AS trip_ends"),
        *(
            expr(f"{agg_sql} FILTER (WHERE box_id IS NULL) AS {name}")
            for name, agg_sql in unmapped_aggs.items()
        ),
    )
    gaps = cell_stats.filter("unmapped_ends > 0")
    return gaps.select(cell_name("cell_id").alias("cell"), "trip_ends", *unmapped_aggs)


def build_district_matrix(mapped_trips: DataFrame) -> DataFrame:
    """Count trips from `with_map_boxes` by origin and destination district, with subtotals and a grand total.

    District names are trimmed and lowercased. `level` distinguishes totals from rows with a null
    district. The cube runs on pre-aggregated pair counts rather than individual trips.
    """
    district_columns = ("start_district", "end_district")
    pair_counts = mapped_trips.groupBy(*district_columns).count()
    return (
        pair_counts.withColumns({name: lower(trim(name)) for name in district_columns})
        .cube(*district_columns)
        .agg(
            expr("array('pair', 'start', 'end', 'all')[int(grouping_id())] AS level"),
            expr("sum(count) AS trips"),
        )
        .filter("trips > 0")
        .select("level", *district_columns, "trips")
    )
