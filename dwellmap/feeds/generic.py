"""Generic parser for delimited files whose field count and numeric columns are given at runtime."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull

from dwellmap.functions.text import as_long
from dwellmap.operators import quality
from dwellmap.operators.fields import (
    field,
    positional_names,
    width,
    with_fields,
    with_parsed,
)


def build_numeric_checks(**positions: int) -> list[tuple[str, Column, Column]]:
    """Build checks that each named column was parsed as a number, ordered by field position."""
    ordered_names = sorted(positions, key=positions.get)
    return [
        (quality.BAD_NUMBER, isnull(name), field(positions[name]))
        for name in ordered_names
    ]


def classify_delimited(
    lines: DataFrame, separator: str, n_fields: int, measures: Sequence[int] = ()
) -> DataFrame:
    """Validate each line's field count and extract its fields as ``c0``, ``c1``, ...

    The fields at the 0-based positions in ``measures`` must be 64-bit integers; the rest remain strings.
    """
    measure_positions = dict(zip(positional_names(measures, n_fields), measures))
    column_names = positional_names(range(n_fields), n_fields)
    parsed = with_fields(lines, separator).withColumns(
        {
            name: field(index)
            for index, name in enumerate(column_names)
            if name not in measure_positions
        }
    )
    if measure_positions:
        parsed = with_parsed(
            parsed, **{name: as_long(field(i)) for name, i in measure_positions.items()}
        )
    return quality.classify(
        parsed,
        (quality.BAD_FIELD_COUNT, width() != n_fields, width()),
        *build_numeric_checks(**measure_positions),
    ).select(*lines.columns, *column_names, "reject_reason")
