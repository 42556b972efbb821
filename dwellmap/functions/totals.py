"""Aggregate functions: exact sums of 64-bit log measures and distinct-count sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, hll_sketch_agg, raise_error, when, xxhash64

from dwellmap.functions import ColumnOrName, as_column


def widen_to_decimal(value: ColumnOrName) -> Column:
    """Cast a 64-bit integer to decimal so that sums and products do not overflow."""
    return as_column(value).cast("decimal(19,0)")


def narrow_to_long(total: Column) -> Column:
    """Cast a decimal total to a 64-bit integer, failing the job on overflow."""
    overflow_error = when(total.isNotNull(), raise_error("a sum does not fit 64 bits"))
    return coalesce(total.try_cast("bigint"), overflow_error)


def exact_sum(value: ColumnOrName) -> Column:
    """Compute a 64-bit sum that fails if and only if the final total overflows.

    The built-in ``sum`` wraps silently with ANSI mode off. With ANSI mode on, it may fail on a
    partial sum, depending on row order.
    """
    return narrow_to_long(F.sum(widen_to_decimal(value)))


def distinct_sketch(value: ColumnOrName) -> Column:
    """Build a mergeable HyperLogLog sketch of at most 8 KB, with a standard error of about 1%.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(xxhash64(value), 13)
