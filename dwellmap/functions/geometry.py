"""Grid cells and distances.

A cell is a struct of two 32-bit coordinates, ordered by ``x`` and then ``y``. Differences are
computed in 64 bits to avoid overflow, since a lookup table may contain any 32-bit value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    floor,
    greatest,
    inline,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from dwellmap.functions import ColumnOrName, as_column

ZONE_CELLS = 8
CELL_KM = 0.5
EARTH_RADIUS_KM = 6371.0

# Maximum handover distance for a stationary handset, and maximum plausible travel speed.
STATION_RANGE_KM = 5.0
MAX_SPEED_KM_PER_HOUR = 300.0


def cell(prefix: str = "") -> Column:
    """Build a cell struct from the columns ``<prefix>x`` and ``<prefix>y``."""
    return struct(col(f"{prefix}x").alias("x"), col(f"{prefix}y").alias("y"))


def _offsets(a: ColumnOrName, b: ColumnOrName) -> list[Column]:
    return [as_column(a)[axis].cast("bigint") - as_column(b)[axis] for axis in "xy"]


def steps_apart(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Chebyshev distance between two cells (a diagonal step counts as one)."""
    return greatest(*map(F.abs, _offsets(a, b)))


def is_same_or_adjacent(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return whether two cells are the same or share an edge or a corner."""
    return steps_apart(a, b) <= 1


def cell_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two cells, in cell widths."""
    dx, dy = _offsets(a, b)
    return sqrt(F.pow(dx, 2) + F.pow(dy, 2))


def max_plausible_distance_km(seconds: Column) -> Column:
    """Return the maximum plausible distance between two observations of a handset ``seconds`` apart."""
    return greatest(lit(STATION_RANGE_KM), seconds * MAX_SPEED_KM_PER_HOUR / 3600)


def is_reachable(a: ColumnOrName, b: ColumnOrName, seconds: Column) -> Column:
    """Return whether a handset could plausibly be observed in both cells ``seconds`` apart."""
    return cell_distance(a, b) * CELL_KM <= max_plausible_distance_km(seconds)


def explode_neighbour_offsets() -> Column:
    """Generate nine rows of ``dx``, ``dy`` offsets, covering a cell and its eight neighbours."""
    offsets = [
        struct(lit(dx).cast("bigint").alias("dx"), lit(dy).cast("bigint").alias("dy"))
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    ]
    return inline(array(*offsets))


def to_tile(coordinate: ColumnOrName, size: Column | int) -> Column:
    """Convert a cell coordinate to a tile coordinate, for tiles of ``size`` by ``size`` cells."""
    return floor(as_column(coordinate) / size).cast("int")


def to_zone(coordinate: ColumnOrName) -> Column:
    """Convert a cell coordinate to a planning zone coordinate."""
    return to_tile(coordinate, ZONE_CELLS)


def great_circle_km(
    lon_a: ColumnOrName, lat_a: ColumnOrName, lon_b: ColumnOrName, lat_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km between two positions given in degrees."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    half_chord = sqrt(
        haversine(lat_a, lat_b) + cos_lat_product * haversine(lon_a, lon_b)
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
