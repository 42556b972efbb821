"""Streaming sessionization of periodic location updates into online sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from dwellmap.feeds.signalling import updates
from dwellmap.functions.clock import to_day
from dwellmap.operators.lookup import broadcast_if_small
from dwellmap.operators.sequences import merge_intervals, sessions
from dwellmap.sources.scratch import materialize
from dwellmap.sources.store import Store, Table
from dwellmap.streaming.runner import StoreSink

SESSIONS = Table(
    "sessions",
    "subscriber string, start_ts timestamp_ntz, end_ts timestamp_ntz, updates bigint, end_day date",
    "end_day",
    revisable=True,
)


def _get_candidate_days(sessions_df: DataFrame, max_gap: int) -> list[str]:
    """Return the dates on which a stored session could be within ``max_gap`` of the given sessions."""
    gap = lit(timedelta(seconds=max_gap))
    days = sequence(to_day(col("start_ts") - gap), to_day(col("end_ts") + gap))
    return [
        day
        for (day,) in sessions_df.select(explode(days.cast("array<string>")))
        .distinct()
        .collect()
    ]


def start_online_sessions(
    periodic_lines: DataFrame, sink: StoreSink, max_gap: int = 3600
) -> StreamingQuery:
    """Maintain subscriber sessions in ``SESSIONS``, split at inactivity gaps over ``max_gap`` seconds.

    A late update may extend a session or merge two. Sessions are partitioned by end date, and the
    store tracks each partition's earliest start date. This identifies the partitions a batch can
    affect, so old ones are pruned even if a device stays online for months. Within those partitions
    only the batch's subscribers are sorted, and only changed sessions are written.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        store.pin("max_gap", max_gap)
        earliest_start = store.progress.setdefault("earliest_start", {})
        batch_sessions_df = materialize(sessions(batch_df, "subscriber", max_gap))
        candidate_days = _get_candidate_days(batch_sessions_df, max_gap)
        affected_partitions = [
            end_day
            for end_day, start_day in earliest_start.items()
            if any(start_day <= day <= end_day for day in candidate_days)
        ]
        existing_df = store.read(
            SESSIONS,
            affected_partitions,
            broadcast_if_small(batch_sessions_df.select("subscriber")),
        )
        existing_intervals_df = existing_df.drop("end_day").toDF(
            *batch_sessions_df.columns
        )
        merged_df = merge_intervals(
            existing_intervals_df.union(batch_sessions_df), "subscriber", max_gap
        ).withColumns({"updates": col("points"), "end_day": to_day("end_ts")})
        min_start_df = (
            store.revise(SESSIONS, existing_df, merged_df)
            .groupBy("end_day")
            .agg(F.min(to_day("start_ts")))
        )
        for end_day, start_day in (map(str, row) for row in min_start_df.collect()):
            earliest_start[end_day] = min(
                start_day, earliest_start.get(end_day, start_day)
            )

    return sink.start(updates(periodic_lines).select("subscriber", "ts"), process_batch)
