"""Aggregate presence into dwell counts and derive each subscriber's anchor (most frequent cell).

A *dwell* table has ``subscriber``, ``x``, ``y`` and ``times``. An *anchor* table has the same
columns and one row per subscriber.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    col,
    count,
    date_add,
    desc,
    explode,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    stack,
    struct,
    unix_date,
    when,
)

from dwellmap.functions.clock import (
    NIGHT_SLOTS,
    WORKING_SLOTS,
    SlotRanges,
    count_slots,
    is_weekend,
    slot_bit,
)
from dwellmap.functions.geometry import cell, is_same_or_adjacent
from dwellmap.operators.keyed import sum_by, union_batches
from dwellmap.operators.presence import (
    filter_slots,
    locate_valid_signals,
    signal_presence,
)
from dwellmap.operators.quality import (
    NO_POSITIVE_COUNT,
    accepted,
    classify,
    filter_valid_subscribers,
)
from dwellmap.operators.ranking import top_n, top_n_with_share

DWELL_KEY = ("subscriber", "x", "y")
DWELL_COLUMNS = (*DWELL_KEY, "times")


def order_by_count_desc(count_col: str) -> list[Column]:
    """Return sort expressions for descending count, breaking ties by ascending ``x``, then ``y``."""
    return [desc(count_col), asc("x"), asc("y")]


def dwell_counts(presence: DataFrame, ranges: SlotRanges) -> DataFrame:
    """Count presence rows within the slot ranges per subscriber and cell, including duplicates."""
    filtered = filter_slots(filter_valid_subscribers(presence), ranges)
    return filtered.groupBy(*DWELL_KEY).agg(count("*").alias("times"))


def merge_dwell(*dwell_tables: DataFrame) -> DataFrame:
    """Sum counts across dwell tables. Merging incrementally gives the same totals as merging all at once."""
    combined = union_batches(*(dwell.select(*DWELL_COLUMNS) for dwell in dwell_tables))
    return sum_by(combined, DWELL_KEY, ["times"])


def top_cells(dwell: DataFrame, k: int = 2) -> DataFrame:
    """Return each subscriber's top ``k`` rows by positive count, with ``rank`` and ``share``."""
    positive = dwell.filter(col("times") > 0)
    ranked = top_n_with_share(positive, ["subscriber"], "times", ["x", "y"], k)
    return ranked.select("subscriber", "rank", "x", "y", "times", "share")


def classify_dominant_cell(
    dwell: DataFrame, keys: Sequence[str] = ("subscriber",)
) -> DataFrame:
    """Like :func:`dominant_cell`, but emit a rejected row for each key without a positive count."""
    order = order_by_count_desc("times")
    runner_up = lead(struct("x", "y", "times")).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    top_rows = (
        top_n(dwell, keys, order, 2)
        .withColumn("second", runner_up)
        .filter(col("rank") == 1)
    )
    include_runner_up = is_same_or_adjacent(cell(), "second") & (
        col("second.times") > 0
    )
    total_count = col("times") + when(include_runner_up, col("second.times")).otherwise(
        0
    )
    anchors = top_rows.select(*keys, "x", "y", total_count.alias("times"))
    return classify(anchors, (NO_POSITIVE_COUNT, col("times") <= 0, "times"))


def dominant_cell(dwell: DataFrame, keys: Sequence[str] = ("subscriber",)) -> DataFrame:
    """Return the row with the highest positive count for each key.

    A handset near a cell boundary is observed on both sides, so the runner-up's count is added when
    its cell is the same as or adjacent to the top cell. Ranking happens before this addition, and
    lower-ranked rows never contribute. Rows for the same cell are not pre-aggregated; use
    :func:`merge_dwell` for that.
    """
    return accepted(classify_dominant_cell(dwell, keys))


def anchor_location(presence: DataFrame, ranges: SlotRanges = NIGHT_SLOTS) -> DataFrame:
    """Return each subscriber's dominant cell within the slot ranges, from daily presence rows."""
    return dominant_cell(dwell_counts(presence, ranges))


def located_anchors(
    located: DataFrame, ranges: SlotRanges, day_col: str | None
) -> DataFrame:
    """Compute anchors, counting each distinct ``subscriber``, cell and ``slot`` once per ``day_col``.

    The first shuffle key includes cell and day, and each task emits one slot bitmask per key, so
    duplicates are collapsed map-side. The remaining rows per subscriber are bounded by the number of
    days and cells, and a second shuffle, by subscriber, is reused for both counting and ranking.
    """
    filtered = filter_slots(filter_valid_subscribers(located), ranges)
    # Slots from logs are not range-checked, so they may need more than one 64-bit mask.
    word_index = shiftright("slot", 6)
    bit = slot_bit(pmod("slot", lit(64)))
    masks = filtered.groupBy(*DWELL_KEY, word_index, *filter(None, [day_col])).agg(
        bit_or(bit).alias("slots")
    )
    counts = masks.select(*DWELL_KEY, bit_count("slots").alias("times")).repartition(
        "subscriber"
    )
    return dominant_cell(counts.groupBy(*DWELL_KEY).agg(F.sum("times").alias("times")))


def signal_anchors(
    signals: DataFrame,
    grid: DataFrame,
    ranges: SlotRanges = NIGHT_SLOTS,
    per_day: bool = True,
) -> DataFrame:
    """Compute anchors directly from typed signals with ``subscriber``, ``ts``, ``lac`` and ``ci``."""
    return located_anchors(
        locate_valid_signals(signals, grid), ranges, "day" if per_day else None
    )


def anchor_periods(
    signals: DataFrame,
    grid: DataFrame,
    ranges: SlotRanges = NIGHT_SLOTS,
    window_days: int = 7,
) -> DataFrame:
    """Compute the date ranges, ``valid_from`` to ``valid_to``, with an unchanged anchor, from typed signals.

    A date's anchor is the dominant cell over the trailing ``window_days`` ending on that date, and
    ``peak_times`` is its maximum count in the period. A subscriber has at most one count per date and
    cell regardless of signal volume, so all later steps can safely reuse one shuffle by subscriber.
    """
    if window_days < 1:
        raise ValueError("the window must have at least one day")
    daily_counts = (
        filter_slots(signal_presence(signals, grid), ranges)
        .groupBy(*DWELL_KEY, "day")
        .count()
    )
    rolling_counts = (
        daily_counts.repartition("subscriber")
        .withColumn("later", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(*DWELL_KEY, date_add("day", "later").alias("day"))
        .agg(F.sum("count").alias("times"))
    )
    period_id = unix_date("day") - row_number().over(
        Window.partitionBy(*DWELL_KEY).orderBy("day")
    )
    return (
        dominant_cell(rolling_counts, ["subscriber", "day"])
        .withColumn("run", period_id)
        .groupBy(*DWELL_KEY, "run")
        .agg(
            F.min("day").alias("valid_from"),
            F.max("day").alias("valid_to"),
            F.max("times").alias("peak_times"),
        )
        .select("subscriber", "valid_from", "valid_to", "x", "y", "peak_times")
    )


def home_cells(masks: DataFrame) -> DataFrame:
    """Return each subscriber's cell with the highest night presence count, and that count as ``times``."""
    night_counts = masks.groupBy(*DWELL_KEY).agg(
        F.sum(count_slots("slots", NIGHT_SLOTS)).alias("times")
    )
    homes = top_n(
        night_counts.filter(col("times") > 0),
        ["subscriber"],
        order_by_count_desc("times"),
        1,
    )
    return homes.drop("rank")


def home_and_work(masks: DataFrame) -> DataFrame:
    """Compute each subscriber's night anchor and weekday working-hours anchor from presence masks.

    The columns are ``home_x``, ``home_y``, ``home_times`` and their ``work`` equivalents, null when
    a subscriber has only the other anchor. A subscriber has at most one mask per day and cell
    regardless of signal volume, so all steps can safely reuse one shuffle by subscriber.
    """
    counts = (
        masks.repartition("subscriber")
        .groupBy(*DWELL_KEY)
        .agg(
            F.sum(count_slots("slots", NIGHT_SLOTS)).alias("home"),
            F.sum(when(~is_weekend("day"), count_slots("slots", WORKING_SLOTS))).alias(
                "work"
            ),
        )
    )
    # Unlike unpivot and pivot, stack and conditional aggregates preserve the partitioning.
    stacked_counts = stack(lit(2), lit("home"), "home", lit("work"), "work").alias(
        "place", "times"
    )
    dwell = counts.select(*DWELL_KEY, stacked_counts).filter(col("times") > 0)
    pivot_exprs = (
        F.max(when(col("place") == place, col(name))).alias(f"{place}_{name}")
        for place in ("home", "work")
        for name in ("x", "y", "times")
    )
    return (
        dominant_cell(dwell, ["subscriber", "place"])
        .groupBy("subscriber")
        .agg(*pivot_exprs)
    )
