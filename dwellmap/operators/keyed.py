"""Generic counts and sums by key. All of them use partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from dwellmap.functions.totals import narrow_to_long, widen_to_decimal

# Types for which Spark can compute max() with hash aggregation.
_FIXED_WIDTH = (BooleanType, DatetimeType, NumericType)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union DataFrames that have the same columns by name, keeping duplicates."""
    if not batches:
        raise ValueError("at least one batch is required")
    return reduce(lambda left, right: left.unionByName(right), batches)


def _check_distinct_columns(
    df: DataFrame, keys: Sequence[str], other_cols: Sequence[str] = ()
) -> None:
    if not keys:
        raise ValueError("at least one key column is required")
    names = [*keys, *other_cols]
    if unknown := [name for name in names if name not in df.columns]:
        raise ValueError(f"unknown columns: {unknown}")
    if len(set(names)) < len(names):
        raise ValueError(f"a column is named twice in {names}")


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each combination of keys."""
    _check_distinct_columns(df, keys)
    return df.groupBy(*keys).agg(count("*").alias("n"))


def _pre_aggregate(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], payload_cols: list[str]
) -> DataFrame:
    """Hash-aggregate rows that have the same key and payload values.

    Hash aggregation supports strings as grouping keys but not as aggregated values. A leading fixed-width
    payload column, such as a date, is left out of the grouping key because only its maximum is needed.
    """
    first_is_fixed_width = isinstance(df.schema[payload_cols[0]].dataType, _FIXED_WIDTH)
    group_cols = [*keys, *(payload_cols[1:] if first_is_fixed_width else payload_cols)]
    agg_exprs = (
        (F.sum if c in measures else F.max)(c).alias(c)
        for c in df.columns
        if c not in group_cols
    )
    return df.groupBy(*group_cols).agg(*agg_exprs)


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    order_by: Sequence[str] = (),
    keep_max: Sequence[str] = (),
    hash_first: bool = False,
) -> DataFrame:
    """Aggregate to one row per key, summing each measure and preserving the column order.

    Columns in ``keep_max`` are each aggregated with max. The other (payload) columns all come from one row
    per key: the greatest by ``order_by``, then by the remaining columns from left to right. The result is
    therefore independent of row order and can be re-aggregated with new rows.

    String payload columns force Spark to sort each task's rows. ``hash_first`` adds a hash aggregation
    before the sort, at the cost of an extra shuffle. This halves the runtime when a key has hundreds of rows
    with few distinct strings, and doubles it when a key has only a few rows. The result is the same.
    """
    _check_distinct_columns(df, keys, [*measures, *order_by, *keep_max])
    if not measures:
        raise ValueError("at least one measure column is required")
    payload_cols = [
        *order_by,
        *(c for c in df.columns if c not in {*keys, *measures, *order_by, *keep_max}),
    ]
    widened = df.withColumns(
        {measure: widen_to_decimal(measure) for measure in measures}
    )
    if hash_first and payload_cols:
        widened = _pre_aggregate(widened, keys, measures, payload_cols)
    if len(payload_cols) == 1:
        keep_max, payload_cols = [*keep_max, *payload_cols], []
    agg_exprs = [
        *(narrow_to_long(F.sum(c)).alias(c) for c in measures),
        *(F.max(c).alias(c) for c in keep_max),
    ]
    if payload_cols:
        agg_exprs.append(F.max(struct(*payload_cols)).alias("_carried"))
    output_cols = (
        col("_carried")[c].alias(c) if c in payload_cols else c for c in df.columns
    )
    return widened.groupBy(*keys).agg(*agg_exprs).select(*output_cols)


def membership_flags(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys across all tables, with a boolean membership column named after each table."""
    flagged = (
        table.select(*keys, *(lit(flag == name).alias(flag) for flag in tables))
        for name, table in tables.items()
    )
    return (
        union_batches(*flagged)
        .groupBy(*keys)
        .agg(*(bool_or(f).alias(f) for f in tables))
    )
