"""Streaming jobs for subscriber location: presence, occupancy, last known cell and weekly anchors."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from dwellmap.feeds.signalling import classify_signals, signals, updates
from dwellmap.functions.clock import (
    NIGHT_SLOTS,
    SLOT_MINUTES,
    SlotRanges,
    to_day,
    epoch_seconds,
    period_start,
    week_start,
)
from dwellmap.operators.anchors import dominant_cell
from dwellmap.operators.keyed import sum_by
from dwellmap.operators.presence import (
    PRESENCE_COLUMNS,
    filter_slots,
    locate_signals,
    with_day_and_slot,
)
from dwellmap.operators.quality import accepted, count_outcomes
from dwellmap.sources.scratch import cached
from dwellmap.sources.store import Store, Table
from dwellmap.streaming.runner import StoreSink

_WINDOW_KEYS = ("day", "window_start", "x", "y")


def _sum_occupancy(counts: DataFrame) -> DataFrame:
    return sum_by(counts, _WINDOW_KEYS, ["subscribers"])


def _get_latest_sightings(sightings: DataFrame) -> DataFrame:
    sort_key = struct(-epoch_seconds("last_ts"), "station")
    latest_record = min_by(struct("last_ts", "station", "x", "y"), sort_key)
    return (
        sightings.groupBy("subscriber")
        .agg(latest_record.alias("latest"), F.min("first_ts").alias("first_ts"))
        .select("subscriber", "latest.*", "first_ts")
    )


PRESENCE = Table(
    "presence",
    "folder_day date, subscriber string, x int, y int, slot int",
    "folder_day",
)

OCCUPANTS = Table(
    "occupants",
    "day date, window_start timestamp_ntz, x int, y int, subscriber string",
    "day",
)
OCCUPANCY = Table(
    "occupancy",
    "day date, window_start timestamp_ntz, x int, y int, subscribers bigint",
    "day",
    combine=_sum_occupancy,
)
NOT_ON_TIME = Table(
    "not_on_time",
    "folder_day date, landed_at timestamp_ntz, subscriber string, ts timestamp_ntz, "
    "station string, x int, y int",
    "folder_day",
)

LAST_KNOWN_CELL = Table(
    "last_known_cell",
    "subscriber string, last_ts timestamp_ntz, station string, x int, y int, "
    "first_ts timestamp_ntz",
    "subscriber",
    bucketed=True,
    combine=_get_latest_sightings,
)

WEEKLY_PRESENCE = Table(
    "weekly_presence",
    "week_start date, day date, subscriber string, x int, y int, slot int",
    "week_start",
)
WEEKLY_ANCHORS = Table(
    "weekly_anchors",
    "subscriber string, week_start date, x int, y int, times bigint",
    "week_start",
    revisable=True,
)


def start_grid_presence(
    signal_lines: DataFrame, grid: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Append presence records to ``PRESENCE``, deduplicated per ``folder_day``, and count rejected lines."""

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        with cached(batch_df):
            store.append_new(PRESENCE, accepted(batch_df))
            store.count(count_outcomes(batch_df))

    classified_df = classify_signals(signal_lines, sink.frozen(grid))
    stream_df = classified_df.select("folder_day", *PRESENCE_COLUMNS, "reject_reason")
    return sink.start(stream_df, process_batch)


def start_cell_occupancy(
    signal_lines: DataFrame, grid: DataFrame, sink: StoreSink, max_delay: int = 7200
) -> StreamingQuery:
    """Maintain exact distinct subscriber counts per cell and half-hour window in ``OCCUPANCY``.

    A signal is counted if it arrived within ``max_delay`` seconds after its event time. Unlike a
    watermark, this depends only on the record, so replays are deterministic. All other signals
    are written to ``NOT_ON_TIME``.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        store.pin("max_delay", max_delay)
        with cached(batch_df):
            on_time_df = batch_df.filter("on_time").select(*_WINDOW_KEYS, "subscriber")
            new_occupants_df = store.append_new(OCCUPANTS, on_time_df)
            store.append(NOT_ON_TIME, batch_df.filter(~col("on_time")))
        store.append(
            OCCUPANCY,
            _sum_occupancy(
                new_occupants_df.select(*_WINDOW_KEYS, lit(1).alias("subscribers"))
            ),
        )

    delay = col("landed_at") - col("ts")
    stream_df = locate_signals(signals(signal_lines), sink.frozen(grid)).select(
        *NOT_ON_TIME.columns,
        to_day("ts").alias("day"),
        period_start("ts", SLOT_MINUTES).alias("window_start"),
        delay.between(timedelta(0), timedelta(seconds=max_delay))
        .eqNullSafe(True)
        .alias("on_time"),
    )
    return sink.start(stream_df, process_batch)


def start_last_known_cell(
    signal_lines: DataFrame, periodic_lines: DataFrame, grid: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Upsert each subscriber's latest location across both feeds into ``LAST_KNOWN_CELL``.

    Records dated after their ``folder_day`` indicate clock skew. They are dropped because they
    would otherwise take precedence over every valid location until that date.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        store.append(LAST_KNOWN_CELL, _get_latest_sightings(batch_df))

    events_df = signals(signal_lines).unionByName(
        updates(periodic_lines), allowMissingColumns=True
    )
    located_df = locate_signals(
        events_df.filter(to_day("ts") <= col("folder_day")), sink.frozen(grid)
    )
    stream_df = located_df.withColumns({"first_ts": col("ts"), "last_ts": col("ts")})
    return sink.start(stream_df.select(*LAST_KNOWN_CELL.columns), process_batch)


def _compute_weekly_anchors(presence: DataFrame) -> DataFrame:
    dwell_df = presence.groupBy("subscriber", "week_start", "x", "y").agg(
        count("*").alias("times")
    )
    return dominant_cell(dwell_df, ["subscriber", "week_start"])


def start_weekly_anchor(
    signal_lines: DataFrame,
    grid: DataFrame,
    sink: StoreSink,
    ranges: SlotRanges = NIGHT_SLOTS,
) -> StreamingQuery:
    """Maintain each subscriber's dominant cell per week in ``WEEKLY_ANCHORS``.

    Anchors are recomputed only for (subscriber, week) keys with new presence records.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        store.pin("ranges", ranges)
        changed_keys_df = store.append_new(WEEKLY_PRESENCE, batch_df).select(
            "subscriber", "week_start"
        )
        store.refresh(
            WEEKLY_ANCHORS, WEEKLY_PRESENCE, changed_keys_df, _compute_weekly_anchors
        )

    located_df = with_day_and_slot(
        locate_signals(signals(signal_lines), sink.frozen(grid))
    )
    stream_df = filter_slots(located_df, ranges).withColumn(
        "week_start", week_start("day")
    )
    return sink.start(stream_df.select(*WEEKLY_PRESENCE.columns), process_batch)
