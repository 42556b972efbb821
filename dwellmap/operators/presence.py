"""Derive subscriber presence per grid cell and half-hour slot from signals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    concat,
    isnotnull,
    lit,
    regexp_extract,
    substring_index,
    when,
)
from pyspark.sql.types import StringType

from dwellmap.functions.clock import (
    SlotRanges,
    to_day,
    in_slots,
    slot_bit,
    slot_from_hour_minute,
    to_slot,
)
from dwellmap.operators.fields import with_parsed
from dwellmap.operators.keyed import count_by
from dwellmap.operators.lookup import broadcast_if_small
from dwellmap.operators.quality import filter_valid_subscribers

PRESENCE_COLUMNS = ("subscriber", "x", "y", "slot")

_HOUR_AND_MINUTE = r"\A[^ ]* ([+-]?[0-9]+:[+-]?[0-9]+)(?:[: ]|\z)"


def with_time_slot(df: DataFrame, time_col: str) -> DataFrame:
    """Add a ``slot`` column derived from a timestamp or a raw log time string.

    For strings, only the hour and minute are parsed: the first two colon-separated integers in the second
    token. They are not range-checked, so ``25:00`` is slot 50. Unparseable strings yield null.
    """
    if not isinstance(df.schema[time_col].dataType, StringType):
        return df.withColumn("slot", to_slot(time_col))
    df = with_parsed(df, _clock=regexp_extract(time_col, _HOUR_AND_MINUTE, 1))
    hour, minute = (
        substring_index("_clock", ":", index).try_cast("int") for index in (1, -1)
    )
    slot = when(col("_clock") != "", slot_from_hour_minute(hour, minute))
    return with_parsed(df, slot=slot).drop("_clock")


def filter_slots(df: DataFrame, ranges: SlotRanges) -> DataFrame:
    """Keep rows whose ``slot`` is in any of the inclusive ranges; overlapping ranges do not duplicate rows."""
    return df.filter(in_slots("slot", ranges))


def with_station(df: DataFrame) -> DataFrame:
    """Add a ``station`` key built from ``lac`` and ``ci``, or null if either is null."""
    lac, ci = (col(name).cast("string") for name in ("lac", "ci"))
    return df.withColumn("station", concat(lac, lit("_"), ci))


def locate_signals(
    signals: DataFrame, grid: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Join signals to the grid on ``station`` to add the cell coordinates ``x`` and ``y``.

    Unmatched rows are dropped, or kept with null coordinates if ``keep_unknown`` is set.
    """
    return signals.join(
        broadcast_if_small(grid), "station", "left" if keep_unknown else "inner"
    )


def unmatched_signals(signals: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the rows whose ``station`` is not in the grid."""
    return signals.join(broadcast_if_small(grid), "station", "left_anti")


def distinct_presence(
    df: DataFrame, per_day: bool = False, day_col: str = "day"
) -> DataFrame:
    """Deduplicate pings to one row per subscriber, cell and slot.

    Rows are deduplicated across all days unless ``per_day`` is set.
    """
    return df.select(*([day_col] if per_day else []), *PRESENCE_COLUMNS).distinct()


def with_day_and_slot(df: DataFrame) -> DataFrame:
    """Add ``day`` and ``slot`` columns derived from ``ts``."""
    return with_time_slot(df.withColumn("day", to_day("ts")), "ts")


def presences(located: DataFrame) -> DataFrame:
    """Return the distinct ``day``, ``subscriber``, cell and ``slot`` of located signals, by event time."""
    return distinct_presence(with_day_and_slot(located), per_day=True)


def locate_valid_signals(signals: DataFrame, grid: DataFrame) -> DataFrame:
    """Derive the cell, ``day`` and ``slot`` for typed rows of ``subscriber``, ``ts``, ``lac`` and ``ci``.

    As in the grid job, rows with an invalid subscriber ID, an unknown station or a null timestamp are dropped.
    """
    valid = filter_valid_subscribers(signals.filter(isnotnull("ts")), numeric=True)
    return with_day_and_slot(
        locate_signals(with_station(valid).select("subscriber", "ts", "station"), grid)
    )


def signal_presence(
    signals: DataFrame, grid: DataFrame, per_day: bool = True
) -> DataFrame:
    """Compute presence from typed signals; see :func:`locate_valid_signals`."""
    return distinct_presence(locate_valid_signals(signals, grid), per_day)


def presence_masks(located: DataFrame) -> DataFrame:
    """Aggregate presence to one row per subscriber, day and cell, with a ``slots`` bitmask.

    Counting presence from this form is cheaper because it shuffles up to 48 times fewer rows.
    """
    return located.groupBy("subscriber", to_day("ts").alias("day"), "x", "y").agg(
        bit_or(slot_bit(to_slot("ts"))).alias("slots")
    )


def online_counts(records: DataFrame) -> DataFrame:
    """Return the record count ``n`` for each subscriber whose ID has a valid length."""
    return count_by(filter_valid_subscribers(records), ["subscriber"])
