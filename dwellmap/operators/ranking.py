"""Skew-resistant ranking within groups, without shuffling a large group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    desc,
    floor,
    lit,
    log1p,
    row_number,
    signum,
    struct,
    when,
)

from dwellmap.functions import ColumnOrName
from dwellmap.functions.totals import widen_to_decimal

# Splits the full 64-bit range into fewer than 90,000 log-scale bands, each 0.1% wide.
_BANDS_PER_E_FOLD = 1000


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per
    group. ``order_by`` should break all ties between distinct rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def top_n_with_share(
    df: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    tiebreakers: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows per group by weight, with their ``rank`` and ``share`` of the group total.

    Each task emits at most ``n`` rows and one partial sum per group. Both are partitioned by the same key, so
    joining them needs no extra shuffle. ``df`` is scanned twice, which is cheap if its plan ends in a shuffle.
    """
    # Joining on a struct of the keys preserves the partitioning, unlike a null-safe join on the keys.
    keyed = df.withColumn("_group", struct(*keys))
    totals = keyed.groupBy("_group").agg(
        F.sum(widen_to_decimal(weight_col)).cast("double").alias("_total")
    )
    top_rows = top_n(keyed, ["_group"], [desc(weight_col), *tiebreakers], n).join(
        totals.hint("merge"), "_group"
    )
    return top_rows.select(
        *df.columns, (col(weight_col) / col("_total")).alias("share"), "rank"
    )


def with_rows_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    band: Column,
    copies: Column,
) -> DataFrame:
    """Add the preceding row count ``rows_before`` and the group total ``group_rows``, for very large groups.

    Each row is weighted by ``copies``. ``band`` splits the sort order into a bounded number of ranges
    and must be non-decreasing along ``order_by``. Running counts are computed within each band, so the
    group-wide window only processes one total per band. ``df`` is scanned twice.
    """
    banded = df.withColumns({"_band": band, "_copies": copies})
    group_window = Window.partitionBy(*keys)
    offsets = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum("_copies").alias("_rows"))
        .select(
            *keys,
            "_band",
            (F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")).alias(
                "_offset"
            ),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    preceding_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_in_band = coalesce(F.sum("_copies").over(preceding_window), lit(0))
    return (
        banded.join(offsets, [*keys, "_band"])
        .withColumn("rows_before", col("_offset") + offset_in_band)
        .drop("_band", "_copies", "_offset")
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add the score ``1 + floor(levels * fraction of rows with a lower value)`` for each integer measure.

    Scores are exact, and equal values get equal scores. To avoid sorting a whole column in one task,
    rows are compared against the lower bound of each score. ``df`` is scanned twice.
    """
    values = df.select(
        *(value.cast("bigint").alias(name) for name, value in measures.items())
    )
    histogram = (
        values.unpivot([], None, "measure", "value").groupBy("measure", "value").count()
    )
    double_value = col("value").cast("double")
    band = floor(signum(double_value) * log1p(F.abs(double_value)) * _BANDS_PER_E_FOLD)
    ranked = with_rows_before(histogram, ["measure"], ["value"], band, col("count"))
    score = 1 + call_function("div", levels * col("rows_before"), col("group_rows"))
    cutoffs = ranked.groupBy("measure", score).agg(F.min("value")).collect()

    def build_score_expr(name: str) -> Column:
        levels_met = (
            when(measures[name] >= cutoff, level)
            for measure, level, cutoff in cutoffs
            if measure == name
        )
        return array_max(array(lit(1), *levels_met))

    return df.withColumns({name: build_score_expr(name) for name in measures})
