"""Half-hour slots and arithmetic on the logs' wall-clock timestamps.

Timestamps are timezone-naive and never converted to instants, so results do not depend on the
session's time zone or its daylight-saving rules.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    call_function,
    date_sub,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    shiftleft,
    shiftright,
    weekday,
)

from dwellmap.functions import ColumnOrName, as_column

SlotRanges = Sequence[tuple[int, int]]

SLOT_MINUTES = 30
SLOT_SECONDS = 60 * SLOT_MINUTES
SLOTS_PER_DAY = 48

NIGHT_SLOTS: SlotRanges = ((0, 13), (42, 47))  # 21:00 to 07:00
WORKING_SLOTS: SlotRanges = ((18, 35),)  # 09:00 to 18:00


def slot_from_hour_minute(hour: Column, minute: Column) -> Column:
    """Compute the slot for an hour and minute without a range check, wrapping on 32-bit overflow."""
    slot_bigint = hour.cast("bigint") * 2 + (minute / SLOT_MINUTES).cast("bigint")
    return shiftright(shiftleft(slot_bigint, 32), 32).cast("int")


def to_slot(ts: ColumnOrName) -> Column:
    """Return a timestamp's half-hour slot of the day, 0 to 47."""
    return slot_from_hour_minute(F.hour(ts), F.minute(ts))


def to_day(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(ts).cast("date")


def check_slot_ranges(ranges: SlotRanges) -> None:
    """Raise ``ValueError`` if ``ranges`` is empty or contains a reversed range."""
    if not ranges:
        raise ValueError("at least one slot range is required")
    for first, last in ranges:
        if first > last:
            raise ValueError(
                f"slot range {first}-{last} is reversed; a span over midnight takes two ranges"
            )


def in_slots(slot: ColumnOrName, ranges: SlotRanges) -> Column:
    """Return whether the slot is in any of the inclusive ranges."""
    check_slot_ranges(ranges)
    return reduce(or_, (as_column(slot).between(first, last) for first, last in ranges))


def slot_bit(slot: ColumnOrName) -> Column:
    """Encode a slot as one bit of a 64-bit mask, so that a day's slots fit in a single bigint."""
    return call_function("shiftleft", lit(1).cast("bigint"), as_column(slot))


def count_slots(mask: ColumnOrName, ranges: SlotRanges) -> Column:
    """Count the slots set in a daily bitmask that fall within the ranges."""
    check_slot_ranges(ranges)
    range_mask = sum(
        1 << slot
        for slot in range(SLOTS_PER_DAY)
        if any(first <= slot <= last for first, last in ranges)
    )
    return bit_count(as_column(mask).bitwiseAND(lit(range_mask)))


def count_by_slot(mask: ColumnOrName) -> Column:
    """Aggregate bitmasks into an array counting how many have each slot's bit set."""
    return array(*(F.sum(bit_get(mask, lit(slot))) for slot in range(SLOTS_PER_DAY)))


def explode_slots() -> Column:
    """Generate one row per slot, 0 to 47."""
    return explode(sequence(lit(0), lit(SLOTS_PER_DAY - 1)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return the number of whole seconds since 1970-01-01, without time zone conversion."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), ts)


def period_number(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return floor(epoch_seconds(ts) / seconds)


def period_start(ts: ColumnOrName, minutes: int) -> Column:
    """Truncate a timestamp to a multiple of ``minutes`` since midnight."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    return to_day(ts).cast("timestamp_ntz") + make_dt_interval(
        mins=minute_of_day - minute_of_day % minutes
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(day) >= 5
