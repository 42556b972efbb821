"""Parsers for the tab-separated side files: station grid, number prefixes and station register.

Corrections are appended, so deduplication keeps the valid line with the highest ``line_no`` per key.
Lines that are malformed or not valid UTF-8 are skipped and never override an earlier valid line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    is_valid_utf8,
    isnull,
    make_valid_utf8,
    regexp_extract,
    substring_index,
)

from dwellmap.functions.geometry import cell
from dwellmap.functions.text import (
    TAB,
    as_decimal_number,
    as_int,
    is_decimal_within,
    is_station_key,
)
from dwellmap.operators import quality
from dwellmap.operators.fields import field, width, with_fields, with_parsed
from dwellmap.operators.lookup import deduplicate_keep_last

REGISTER_FIELDS = 9
ENGINEERING_SHEET_FIELDS = 23


def _extract_fields(lines: DataFrame, **positions: int) -> DataFrame:
    return with_fields(lines, TAB).withColumns(
        {name: field(index) for name, index in positions.items()}
    )


def _validate_fields(
    df: DataFrame, bad_field_count: Column, *checks: tuple[str, Column, str]
) -> DataFrame:
    encoding_check = (
        quality.BAD_ENCODING,
        ~is_valid_utf8("line"),
        make_valid_utf8("line"),
    )
    field_count_check = (quality.BAD_FIELD_COUNT, bad_field_count, width())
    return quality.classify(df, encoding_check, field_count_check, *checks).drop(
        "fields"
    )


def classify_lookup(lines: DataFrame, key_idx: int, value_idx: int) -> DataFrame:
    """Extract ``key`` and ``value`` by 0-based field index, flagging lines that lack either field."""
    return _validate_fields(
        _extract_fields(lines, key=key_idx, value=value_idx),
        width() <= max(key_idx, value_idx),
    )


def classify_grid(lines: DataFrame) -> DataFrame:
    """Parse and validate lines that map ``lac_ci`` (``key``) to ``x_y`` (``value``)."""
    parsed = with_parsed(
        _extract_fields(lines, key=0, value=1),
        x=as_int(substring_index("value", "_", 1)),
        y=as_int(regexp_extract("value", "(?s)_(.*)", 1)),
    )
    return _validate_fields(
        parsed,
        width() < 2,
        (quality.BAD_ENTRY, ~is_station_key("key"), "key"),
        (quality.BAD_ENTRY, isnull("x") | isnull("y"), "value"),
    )


def parse_station_grid(lines: DataFrame) -> DataFrame:
    """Return the cell ``x``, ``y`` of each ``station``. Keys are strings: ``07_1`` differs from ``7_1``."""
    entries = quality.accepted(classify_grid(lines))
    return deduplicate_keep_last(entries, "key", ["x", "y"]).toDF("station", "x", "y")


def classify_prefixes(lines: DataFrame) -> DataFrame:
    """Parse and validate lines of province, region (``value``), network and prefix (``key``)."""
    return classify_lookup(lines, key_idx=3, value_idx=1)


def parse_prefix_regions(lines: DataFrame) -> DataFrame:
    """Return the ``region`` of each number ``prefix``."""
    entries = quality.accepted(classify_prefixes(lines))
    return deduplicate_keep_last(entries, "key", ["value"]).toDF("prefix", "region")


def classify_register(lines: DataFrame) -> DataFrame:
    """Validate the field count of register lines and extract ``lac``, ``ci`` and the coordinate strings."""
    return _validate_fields(
        _extract_fields(lines, lac=2, ci=3, lon_text=5, lat_text=6),
        width() != REGISTER_FIELDS,
    )


def parse_position_strings(lines: DataFrame) -> DataFrame:
    """Return ``lon_text`` and ``lat_text`` per ``station``, from its last line with valid coordinates."""
    entries = quality.accepted(classify_register(lines)).withColumn(
        "station", concat_ws("_", "lac", "ci")
    )
    valid_entries = entries.filter(
        is_decimal_within("lon_text", 180) & is_decimal_within("lat_text", 90)
    )
    return deduplicate_keep_last(valid_entries, "station", ["lon_text", "lat_text"])


def parse_station_positions(lines: DataFrame) -> DataFrame:
    """Return the numeric ``lon`` and ``lat`` of each ``station``."""
    coordinates = (
        as_decimal_number(f"{name}_text").alias(name) for name in ("lon", "lat")
    )
    return parse_position_strings(lines).select("station", *coordinates)


def find_cosited_stations(grid: DataFrame, positions: DataFrame) -> DataFrame:
    """Infer cells for stations missing from the grid, using mapped stations at the same coordinates."""
    site_cells = (
        grid.join(positions, "station")
        .groupBy("lon", "lat")
        .agg(F.min(cell()).alias("cell"))
    )
    unmapped_stations = positions.join(grid, "station", "left_anti")
    return unmapped_stations.join(site_cells, ["lon", "lat"]).select(
        "station", "cell.*"
    )


def classify_engineering_sheet(lines: DataFrame) -> DataFrame:
    """Validate the field count of engineering sheet lines and extract the coordinate strings."""
    return _validate_fields(
        _extract_fields(lines, lat_text=7, lon_text=8),
        width() != ENGINEERING_SHEET_FIELDS,
    )
