"""Parse a raw ``line`` into positional ``fields`` and map them to named columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, get, inline, lit, size, struct

from dwellmap.functions.text import split_fields


def with_parsed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated only once per row.

    Catalyst pushes filters through a projection by inlining its expressions, so a line would be
    split again for every predicate on its fields. A generator blocks this pushdown, and one that
    yields a single row stays in whole-stage code generation. This more than halves parsing time.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def with_fields(lines: DataFrame, separator: str) -> DataFrame:
    """Split each ``line`` into a ``fields`` array, dropping trailing empty fields."""
    return with_parsed(lines, fields=split_fields("line", separator))


def width() -> Column:
    """Return the number of fields."""
    return size("fields")


def field(index: int) -> Column:
    """Return the field at a 0-based index, or an empty string if the index is out of range."""
    return coalesce(get("fields", index), lit(""))


def fields_from(index: int) -> Column:
    """Return an array of all fields starting at a 0-based index."""
    return F.slice("fields", index + 1, width())


def positional_names(positions: Sequence[int], n_fields: int) -> list[str]:
    """Return column names ``c0``, ``c1``, ... for 0-based positions, which must be below ``n_fields``."""
    for position in positions:
        if not 0 <= position < n_fields:
            raise ValueError(
                f"column {position} is outside a line of {n_fields} fields"
            )
    return [f"c{position}" for position in positions]


def require_fields(
    df: DataFrame, n: int, at_least: bool = False, columns: Sequence[str] | None = None
) -> DataFrame:
    """Filter to rows with ``n`` fields and expand the fields into columns, by default ``c0``, ``c1``, ...

    With ``at_least``, wider rows are also kept and their extra fields go in the array column ``rest``.
    """
    names = columns or positional_names(range(n), n)
    if len(names) != n:
        raise ValueError(f"{len(names)} names were given for {n} fields")
    field_exprs = {name: field(index) for index, name in enumerate(names)}
    if at_least:
        field_exprs["rest"] = fields_from(n)
    return (
        df.filter(width() >= n if at_least else width() == n)
        .withColumns(field_exprs)
        .drop("fields")
    )
