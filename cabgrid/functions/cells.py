"""Spatial grid used to aggregate trips into routes.

Cell "3.10" is the third from the west and the tenth from the north. Operators group and join on
the integer cell id (3010) and convert it to the cell name only after aggregating.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cabgrid.functions.numbers import double_sql

# A cell id is east * ID_STRIDE + south. This also keeps every grid below a million cells,
# which bounds the size of all broadcast per-cell tables.
ID_STRIDE = 1000


@dataclass(frozen=True)
class Grid:
    """A square grid of `size` by `size` cells, extending east and south from the centre of cell 1.1.

    The defaults cover the 150 km square around New York, in cells of about 500 m. Coordinates and cell
    dimensions are in degrees; one degree of latitude is 111,320 m.
    """

    origin_longitude: float = -74.913585
    origin_latitude: float = 41.474937
    cell_width: float = 0.005681556
    cell_height: float = 500 / 111_320
    size: int = 300

    def __post_init__(self) -> None:
        if not 0 < self.size < ID_STRIDE:
            raise ValueError(
                f"a grid has 1 to {ID_STRIDE - 1} cells a side, not {self.size}"
            )
        if not (self.cell_width > 0 and self.cell_height > 0):
            raise ValueError("cell width and height must be positive")

    @property
    def west(self) -> float:
        return self.origin_longitude - self.cell_width / 2

    @property
    def east(self) -> float:
        return self.west + self.size * self.cell_width

    @property
    def north(self) -> float:
        return self.origin_latitude + self.cell_height / 2

    @property
    def south(self) -> float:
        return self.north - self.size * self.cell_height

    def contains_sql(self, longitude: str, latitude: str) -> str:
        """Return a SQL predicate that checks whether a point is within the grid bounds, inclusive."""
        return (
            f"{longitude} BETWEEN {double_sql(self.west)} AND {double_sql(self.east)} AND "
            f"{latitude} BETWEEN {double_sql(self.south)} AND {double_sql(self.north)}"
        )

    def east_index_sql(self, longitude: str) -> str:
        """Return SQL for the 1-based grid column index of an in-bounds longitude."""
        return self._index_sql(
            f"{longitude} - {double_sql(self.west)}", self.cell_width
        )

    def south_index_sql(self, latitude: str) -> str:
        """Return SQL for the 1-based grid row index of an in-bounds latitude."""
        return self._index_sql(
            f"{double_sql(self.north)} - {latitude}", self.cell_height
        )

    def _index_sql(self, offset: str, cell_size: float) -> str:
        """Return SQL for a 1-based index, clamping the inclusive far boundary to the last cell."""
        return f"int(least(floor(({offset}) / {double_sql(cell_size)}), {self.size - 1}) + 1)"

    def cell_id(self, longitude: str, latitude: str) -> Column:
        """Return the id of the cell containing an in-bounds point."""
        east_sql = self.east_index_sql(longitude)
        south_sql = self.south_index_sql(latitude)
        return expr(f"{east_sql} * {ID_STRIDE} + {south_sql}")

    def centre_longitude(self, cell_id_col: str) -> Column:
        """Return the longitude of a cell's centre."""
        return (east_index(cell_id_col) - 1) * self.cell_width + self.origin_longitude

    def centre_latitude(self, cell_id_col: str) -> Column:
        """Return the latitude of a cell's centre."""
        return self.origin_latitude - (south_index(cell_id_col) - 1) * self.cell_height


DEFAULT_GRID = Grid()


def east_index(cell_id_col: str) -> Column:
    """Return a cell's 1-based grid column index, counted from the west."""
    return expr(f"{cell_id_col} div {ID_STRIDE}")


def south_index(cell_id_col: str) -> Column:
    """Return a cell's 1-based grid row index, counted from the north."""
    return expr(f"{cell_id_col} % {ID_STRIDE}")


def cell_name(cell_id_col: str) -> Column:
    """Format a cell id as a cell name, such as "3.10"."""
    return expr(
        f"concat({cell_id_col} div {ID_STRIDE}, '.', {cell_id_col} % {ID_STRIDE})"
    )


def parent_cell(cell_id_col: str, factor: str | int) -> Column:
    """Return the id of the enclosing cell on a coarser grid whose cells are `factor` times as wide."""
    east_sql = f"({cell_id_col} div {ID_STRIDE} + {factor} - 1) div {factor}"
    south_sql = f"({cell_id_col} % {ID_STRIDE} + {factor} - 1) div {factor}"
    return expr(f"int(({east_sql}) * {ID_STRIDE} + {south_sql})")


def format_point(endpoint: str) -> Column:
    """Format the "pickup" or "dropoff" coordinates as a string, latitude first: "40.7 -74.0"."""
    return expr(f"concat({endpoint}_latitude, ' ', {endpoint}_longitude)")
