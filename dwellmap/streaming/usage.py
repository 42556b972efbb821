"""Streaming jobs for subscriber usage profiles and usage by location."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dwellmap.feeds.signalling import signals
from dwellmap.feeds.usage import classify_usage, traffic_rows
from dwellmap.operators.lookup import broadcast_if_small
from dwellmap.operators.presence import locate_signals, with_day_and_slot
from dwellmap.operators.quality import accepted, count_outcomes
from dwellmap.operators.usage import USAGE_COLUMNS, usage_totals, with_region
from dwellmap.sources.scratch import cached
from dwellmap.sources.store import Store, Table
from dwellmap.streaming.runner import StoreSink

PROFILE = Table(
    "profile",
    "subscriber string, label_id string, day date, times bigint, flows bigint, attrs string, "
    "region string",
    "subscriber",
    bucketed=True,
    combine=partial(usage_totals, keep_max=["region"]),
)

LABELS_SEEN = Table(
    "labels_seen", "subscriber string, day date, slot int, label_id string", "day"
)
CELLS_SEEN = Table(
    "cells_seen", "subscriber string, day date, slot int, x int, y int", "day"
)
LABEL_CELLS = Table(
    "label_cells",
    "subscriber string, day date, slot int, label_id string, x int, y int",
    "day",
)

_SLOT_KEYS = ["subscriber", "day", "slot"]


def start_usage_profile(
    usage_lines: DataFrame, regions: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Maintain usage totals enriched with region in ``PROFILE``, and count rejected lines."""
    regions = sink.frozen(regions)

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        with cached(batch_df):
            store.append(
                PROFILE, with_region(usage_totals(accepted(batch_df)), regions)
            )
            store.count(count_outcomes(batch_df))

    stream_df = classify_usage(usage_lines).select(*USAGE_COLUMNS, "reject_reason")
    return sink.start(stream_df, process_batch)


def start_traffic_presence_join(
    traffic_lines: DataFrame, signal_lines: DataFrame, grid: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Join labels to cells on subscriber, day and half-hour slot, appending matches to ``LABEL_CELLS``.

    Both join sides are stored deduplicated. A match is new exactly when the row on either side is
    new, so it is appended once, regardless of arrival order or lateness.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        with cached(batch_df):
            affected_partitions = store.partitions_of(LABEL_CELLS, batch_df)
            existing_labels_df = store.read(LABELS_SEEN, affected_partitions)
            new_labels_df = store.append_new(
                LABELS_SEEN, batch_df.select(LABELS_SEEN.columns).dropna()
            )
            new_cells_df = store.append_new(
                CELLS_SEEN, batch_df.select(CELLS_SEEN.columns).dropna()
            )
        new_label_matches_df = store.read(CELLS_SEEN, affected_partitions).join(
            broadcast_if_small(new_labels_df), _SLOT_KEYS
        )
        new_cell_matches_df = existing_labels_df.join(
            broadcast_if_small(new_cells_df), _SLOT_KEYS
        )
        store.append(LABEL_CELLS, new_label_matches_df.unionByName(new_cell_matches_df))

    labels_df = with_day_and_slot(traffic_rows(traffic_lines)).select(
        LABELS_SEEN.columns
    )
    located_df = locate_signals(signals(signal_lines), sink.frozen(grid))
    cells_df = with_day_and_slot(located_df).select(CELLS_SEEN.columns)
    stream_df = labels_df.unionByName(cells_df, allowMissingColumns=True)
    return sink.start(stream_df, process_batch)
