"""Parsers for the tab-separated presence and dwell count files exchanged between location jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, coalesce, size, split, when

from dwellmap.feeds.generic import build_numeric_checks
from dwellmap.functions.text import TAB, as_int, as_long, has_id_length
from dwellmap.operators import quality
from dwellmap.operators.fields import field, width, with_fields, with_parsed


def classify_presence(lines: DataFrame) -> DataFrame:
    """Parse and validate lines of ``subscriber``, ``x``, ``y`` and ``slot``."""
    parsed = with_parsed(
        with_fields(lines, TAB),
        subscriber=field(0),
        x=as_int(field(1)),
        y=as_int(field(2)),
        slot=as_int(field(3)),
    )
    return quality.classify(
        parsed,
        (quality.BAD_FIELD_COUNT, width() != 4, width()),
        (quality.BAD_ID_LENGTH, ~has_id_length("subscriber"), "subscriber"),
        *build_numeric_checks(x=1, y=2, slot=3),
    ).drop("fields")


def unpack_dwell(df: DataFrame) -> DataFrame:
    """Expand the two ``fields`` of a packed row, ``subscriber_x_y`` and a count, into four.

    Other rows, including those whose key does not have exactly two underscores, are unchanged.
    """
    key_parts = when(width() == 2, split(field(0), "_"))
    unpacked = when(size("_key") == 3, array_append("_key", field(1)))
    fields = coalesce(unpacked, "fields")
    return with_parsed(df, _key=key_parts).withColumn("fields", fields).drop("_key")


def classify_dwell(lines: DataFrame, allow_packed: bool = True) -> DataFrame:
    """Parse and validate plain or packed lines of ``subscriber``, ``x``, ``y`` and ``times``."""
    split_lines = with_fields(lines, TAB)
    parsed = with_parsed(
        unpack_dwell(split_lines) if allow_packed else split_lines,
        subscriber=field(0),
        x=as_int(field(1)),
        y=as_int(field(2)),
        times=as_long(field(3)),
    )
    return quality.classify(
        parsed,
        (quality.BAD_FIELD_COUNT, width() != 4, width()),
        *build_numeric_checks(x=1, y=2, times=3),
    ).drop("fields")
