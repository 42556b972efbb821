"""Build the station dictionary from register coordinates and diff it against the previous version.

Coordinates are arbitrary-precision decimal strings. Many stations lie exactly on a cell boundary, where
floating-point rounding could assign them to either cell, so all arithmetic uses scaled integers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    pmod,
    when,
)

from dwellmap.feeds.archive import Archive
from dwellmap.feeds.dictionaries import classify_register, parse_position_strings
from dwellmap.feeds.side_files import read_grid, read_side_file
from dwellmap.functions.text import as_scaled_long, is_station_key
from dwellmap.jobs import Counters
from dwellmap.jobs.outputs import require_new_outputs
from dwellmap.sources.charsets import UTF8
from dwellmap.sources.scratch import output_path, scratch_scope, materialize
from dwellmap.sources.text import Paths, write_delimited

# (longitude, latitude) in degrees: the corner of cell (0, 0), and a cell size of about 500 m at that latitude.
ORIGIN = ("139.27", "25.25")
CELL_SIZE = ("0.0053", "0.0045")

# More decimals or smaller cells could overflow the 64-bit scaled coordinates or 32-bit cell indices.
MAX_DECIMALS = 15
MIN_CELL_SIZE = Decimal("0.000001")

Degrees = Sequence[str | float | Decimal]


@dataclass(frozen=True)
class Axis:
    """A grid axis with cells of ``size`` degrees, where cell 0 starts at ``origin``."""

    origin: Decimal
    size: Decimal

    def __post_init__(self) -> None:
        if not (abs(self.origin) <= 180 and MIN_CELL_SIZE <= self.size <= 360):
            raise ValueError(
                f"an origin must lie within ±180 and a cell size from {MIN_CELL_SIZE} to 360"
            )
        if self.decimals > MAX_DECIMALS:
            raise ValueError(
                f"origin and cell size may have at most {MAX_DECIMALS} decimals"
            )

    @property
    def decimals(self) -> int:
        """Number of decimal places needed to represent any cell boundary exactly."""
        return -min(self.origin.as_tuple().exponent, self.size.as_tuple().exponent, 0)

    def cell_of(self, coordinate: str) -> Column:
        """Map a column of decimal strings to cell indices. Boundary values belong to the higher cell."""
        origin, size = (
            lit(int(value.scaleb(self.decimals))) for value in (self.origin, self.size)
        )
        offset = as_scaled_long(coordinate, self.decimals) - origin
        return call_function("div", offset - pmod(offset, size), size).cast("int")


def grid_axes(origin: Degrees, cell_size: Degrees) -> list[Axis]:
    """Build the longitude and latitude axes from the origin and cell size pairs."""
    if not len(origin) == len(cell_size) == 2:
        raise ValueError("origin and cell size each need a longitude and a latitude")
    try:
        return [
            Axis(Decimal(str(start)), Decimal(str(size)))
            for start, size in zip(origin, cell_size)
        ]
    except InvalidOperation:
        raise ValueError(
            f"origin {origin} and cell size {cell_size} must be numbers"
        ) from None


def compute_station_cells(register_lines: DataFrame, axes: Sequence[Axis]) -> DataFrame:
    """Compute the cell (``x``, ``y``) of each ``station`` that has a position and a valid dictionary key."""
    x, y = (
        axis.cell_of(col_name) for axis, col_name in zip(axes, ("lon_text", "lat_text"))
    )
    stations = parse_position_strings(register_lines).filter(is_station_key("station"))
    return stations.select("station", x.alias("x"), y.alias("y"))


def diff_grids(new_grid: DataFrame, old_grid: DataFrame) -> DataFrame:
    """Return every station in either grid with its cell, previous cell (``old_x``, ``old_y``) and ``change``.

    ``change`` is ``added``, ``moved``, ``same`` or ``carried``. A ``carried`` station is missing from
    the new grid and retains its previous cell.
    """
    is_unchanged = (col("x") == col("old_x")) & (col("y") == col("old_y"))
    change = (
        when(isnull("old_x"), "added")
        .when(isnull("x"), "carried")
        .when(is_unchanged, "same")
    )
    cell_cols = (
        coalesce(col_name, f"old_{col_name}").alias(col_name) for col_name in ("x", "y")
    )
    joined = new_grid.join(
        old_grid.withColumnsRenamed({"x": "old_x", "y": "old_y"}), "station", "full"
    )
    return joined.select(
        "station",
        *cell_cols,
        "old_x",
        "old_y",
        change.otherwise("moved").alias("change"),
    )


def write_grid(grid: DataFrame, path: str) -> None:
    """Write the station dictionary in the grid job's input format: tab-separated ``lac_ci`` and ``x_y``."""
    write_delimited(
        grid, path, columns=["station", concat_ws("_", "x", "y")], sort_by=["station"]
    )


def run_grid_build(
    spark: SparkSession,
    register: Paths,
    origin: Degrees,
    cell_size: Degrees,
    output: str,
    earlier: str | None = None,
    changes: str | None = None,
    rejects: str | None = None,
    charset: str = UTF8,
) -> Counters:
    """Write the station dictionary for the given origin and cell size from the register's coordinates.

    If an ``earlier`` dictionary for the same grid is given, its stations without a position retain their
    cells. ``changes`` is an optional path for a Parquet table of each station's old and new cell. Run
    the presence-restatement job afterwards to update stored presence.
    """
    axes = grid_axes(origin, cell_size)
    require_new_outputs(spark, output, changes, rejects)
    old_grid = read_grid(spark, earlier, charset=charset) if earlier else None
    lines, counts = read_side_file(spark, register, classify_register, rejects, charset)
    cells = compute_station_cells(lines, axes)
    with scratch_scope(spark):
        grid = materialize(
            diff_grids(cells, old_grid.table if old_grid else cells.limit(0)), changes
        )
        write_grid(grid, output)
        change_counts = dict(grid.groupBy("change").count().collect())
    return {
        "input": counts,
        "dictionary": old_grid.counts if old_grid else {},
        "stations": change_counts,
    }


def station_grid_build(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    origin: Degrees = ORIGIN,
    cell_size: Degrees = CELL_SIZE,
) -> DataFrame:
    """Write a station dictionary from the archived register and diff it against the archived dictionary."""
    archive = Archive(spark, tables_dir)
    axes = grid_axes(origin, cell_size)
    grid = materialize(
        diff_grids(
            compute_station_cells(archive.lines("station_geo_lines"), axes),
            archive.grid(),
        )
    )
    write_grid(grid, output_path(spark, output, "grid"))
    return grid
