"""Skew-resistant operators on time-ordered rows.

A single subscriber number shared by machines can account for a third of a log, so no window here spans
all points of a key. Rows are partitioned by key and time block, and each partition is sorted separately.
Block boundaries are handled in one of two ways: rows near a boundary are replicated to the adjacent
block, or a few rows per block go through a second window whose size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    floor,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    row_number,
    sequence,
    struct,
    when,
)

from dwellmap.functions.clock import epoch_seconds, period_number, seconds_between
from dwellmap.operators.lookup import materialize_lookup

BLOCK_SECONDS = 12 * 3600

# Hot key threshold. A task easily handles this many rows for one key, even if they are all in one block.
FLOOD_ROWS = 100_000


def _replicate_to_blocks(
    df: DataFrame, back: Column | int, ahead: Column | int
) -> DataFrame:
    """Replicate each row to every ``_block`` that overlaps ``[ts - back, ts + ahead]``, in seconds."""
    ts_seconds = epoch_seconds("ts")
    first_block, last_block = (
        floor((ts_seconds + offset) / BLOCK_SECONDS) for offset in (-back, ahead)
    )
    return df.withColumn("_block", explode(sequence(first_block, last_block)))


def with_neighbours(
    points: DataFrame, key: str, values: Sequence[str], within: int, **offsets: int
) -> DataFrame:
    """Deduplicate each key's points and add their lead or lag neighbours as struct columns.

    Points are ordered by ``ts`` and then by ``values``. Each keyword argument maps a new column name
    to a row offset, e.g. ``next=1`` or ``previous=-1``. The column is null if that neighbour is
    missing or more than ``within`` seconds away.
    """
    sort_cols = ["ts", *values]
    window = Window.partitionBy(key, "_block").orderBy(*sort_cols)
    neighbours = {
        name: lead(struct(*sort_cols), offset).over(window)
        for name, offset in offsets.items()
    }
    neighbours_in_range = {
        name: when(_seconds_to(name) <= within, col(name)) for name in offsets
    }
    lookback = within if max(offsets.values()) > 0 else 0
    lookahead = within if min(offsets.values()) < 0 else 0
    return (
        _replicate_to_blocks(
            points.select(key, *sort_cols).distinct(), lookback, lookahead
        )
        .withColumns(neighbours)
        .filter(col("_block") == period_number("ts", BLOCK_SECONDS))
        .withColumns(neighbours_in_range)
        .drop("_block")
    )


def deduplicate_hot_keys(points: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows for keys with more than ``FLOOD_ROWS`` rows, without shuffling any other rows.

    ``points`` is scanned several times, so it should come from a materialized table.
    """
    hot_keys = materialize_lookup(
        points.groupBy(key)
        .count()
        .filter(col("count") > FLOOD_ROWS)
        .toDF("_key", "_rows")
    )
    join_cond = col(key).eqNullSafe(col("_key"))
    return points.join(hot_keys, join_cond, "anti").union(
        points.join(hot_keys, join_cond, "semi").distinct()
    )


def consecutive_pairs(
    points: DataFrame, key: str, values: Sequence[str], collapse_first: bool = True
) -> DataFrame:
    """Return each key's distinct points that have a ``next`` point, regardless of the time gap.

    Points are ordered by ``ts`` and then by ``values``; ``next`` is a struct of those columns.

    If ``collapse_first`` is false, duplicates are dropped only after each block is sorted. This gives the same
    rows and saves a shuffle, but hot keys must already be deduplicated; see :func:`deduplicate_hot_keys`.
    """
    sort_cols = ["ts", *values]
    block_window = Window.partitionBy(key, period_number("ts", BLOCK_SECONDS)).orderBy(
        *sort_cols
    )
    key_window = Window.partitionBy(key).orderBy(*sort_cols, "_last")
    points = points.select(key, *sort_cols)
    block_pairs = (points.distinct() if collapse_first else points).withColumns(
        {
            "next": lead(struct(*sort_cols)).over(block_window),
            "_place": row_number().over(block_window),
        }
    )
    cross_block_pairs = (
        block_pairs.withColumn("_last", isnull("next"))
        .filter(col("_last") | (col("_place") == 1))
        .withColumn("next", lead(struct(*sort_cols)).over(key_window))
        .filter("_last")
        .drop("_last")
    )
    return (
        block_pairs.unionByName(cross_block_pairs)
        .filter(col("next") != struct(*sort_cols))
        .drop("_place")
    )


def fill_as_of(
    points: DataFrame,
    key: str,
    values: Sequence[str],
    tolerance: int,
    nearest: bool = False,
) -> DataFrame:
    """Return the rows with null ``values``, forward-filled from the key's latest non-null row at or before them.

    If ``nearest`` is set, a later row is used when it is strictly closer. Timestamp ties resolve to the
    lowest values. The values stay null if there is no match within ``tolerance`` seconds.

    The cost is one sort, regardless of how many rows could match. Deduplicate the input first, since
    rows with equal timestamps cannot be split across blocks.
    """
    has_values = isnotnull(values[0])
    overlap_seconds = when(has_values, tolerance).otherwise(0)
    df = _replicate_to_blocks(
        points, back=overlap_seconds if nearest else 0, ahead=overlap_seconds
    )
    df = df.withColumn("_offer", when(has_values, struct("ts", *values)))

    def get_last_candidate(ts_order: Column) -> Column:
        window = Window.partitionBy(key, "_block").orderBy(
            ts_order, *map(desc_nulls_last, values)
        )
        return last("_offer", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    df = df.withColumn("_match", get_last_candidate(asc("ts")))
    if nearest:
        later_is_closer = isnull("_match") | (
            _seconds_to("_later") < _seconds_to("_match")
        )
        df = df.withColumn("_later", get_last_candidate(desc("ts")))
        df = df.withColumn(
            "_match", when(later_is_closer, col("_later")).otherwise(col("_match"))
        )
    match = when(_seconds_to("_match") <= tolerance, col("_match"))
    return (
        df.filter(~has_values)
        .withColumns({name: match[name] for name in values})
        .select(points.columns)
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    values: Sequence[str],
    tolerance: int,
    nearest: bool = False,
) -> DataFrame:
    """As-of join ``values`` from ``right`` onto each left row; see :func:`fill_as_of` for the matching rules."""
    combined = left.unionByName(
        right.select(key, "ts", *values).distinct(), allowMissingColumns=True
    )
    return fill_as_of(combined, key, values, tolerance, nearest)


def find_long_runs(
    points: DataFrame, key: str, values: Sequence[str], max_gap: int, min_seconds: int
) -> DataFrame:
    """Find runs of at least ``min_seconds`` in which a key's ``values`` are constant.

    Distinct points are ordered by ``ts`` and then by ``values``. A run ends when the values change
    or the gap between points exceeds ``max_gap`` seconds. Returns the key, ``start_ts``,
    ``end_ts``, the values and the number of ``points``.
    """
    value_struct = struct(*values)
    meets_min_duration = seconds_between("start_ts", "end_ts") >= min_seconds

    block_window = Window.partitionBy(key, "_block").orderBy("ts", *values)
    continues_run = (lag(value_struct).over(block_window) == value_struct) & (
        seconds_between(lag("ts").over(block_window), "ts") <= max_gap
    )
    partial_runs = (
        points.select(key, "ts", *values)
        .distinct()
        .withColumn("_block", period_number("ts", BLOCK_SECONDS))
        .withColumns(
            {
                "_goes_on": continues_run,
                "_closes": lead("ts").over(block_window).isNull(),
            }
        )
        .withColumn("_piece", _assign_run_ids(block_window))
        .groupBy(key, "_block", "_piece", *values)
        .agg(
            *_interval_bounds("ts", "ts"),
            count("*").alias("points"),
            F.max("_closes").alias("_closes"),
        )
        .filter(meets_min_duration | (col("_piece") == 1) | col("_closes"))
    )

    # Only a block's first partial run can continue the previous one, which is the last in an earlier block.
    key_window = Window.partitionBy(key).orderBy("_block", "_piece")
    continues_run = (
        (col("_piece") == 1)
        & (lag(value_struct).over(key_window) == value_struct)
        & (seconds_between(lag("end_ts").over(key_window), "start_ts") <= max_gap)
    )
    return (
        partial_runs.withColumn("_goes_on", continues_run)
        .withColumn("_run", _assign_run_ids(key_window))
        .groupBy(key, "_run", *values)
        .agg(*_interval_bounds("start_ts", "end_ts"), F.sum("points").alias("points"))
        .filter(meets_min_duration)
        .select(key, "start_ts", "end_ts", *values, "points")
    )


def sessions(points: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Sessionize each key's points, splitting at gaps over ``max_gap`` seconds; see :func:`merge_intervals`.

    Points in the same tumbling window of ``max_gap`` seconds always share a session, so they are
    pre-aggregated to one interval before sorting.
    """
    spans = points.groupBy(key, period_number("ts", max_gap)).agg(
        *_interval_bounds("ts", "ts"), count("*").alias("points")
    )
    return merge_intervals(spans, key, max_gap)


def merge_intervals(spans: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` seconds apart.

    Both input and output have the key, ``start_ts``, ``end_ts`` and a ``points`` count.
    """
    key_window = Window.partitionBy(key).orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_goes_on", seconds_between(prev_max_end, "start_ts") <= max_gap
        )
        .withColumn("_session", _assign_run_ids(key_window))
        .groupBy(key, "_session")
        .agg(*_interval_bounds("start_ts", "end_ts"), F.sum("points").alias("points"))
        .drop("_session")
    )


def _seconds_to(point_col: str) -> Column:
    return F.abs(seconds_between("ts", f"{point_col}.ts"))


def _assign_run_ids(window: WindowSpec) -> Column:
    """Assign 1-based run IDs, starting a new run wherever ``_goes_on`` is false or null."""
    return count_if(~col("_goes_on").eqNullSafe(True)).over(window)


def _interval_bounds(start: str, end: str) -> list[Column]:
    return [F.min(start).alias("start_ts"), F.max(end).alias("end_ts")]
