"""Streaming data quality monitoring for the signalling feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from dwellmap.feeds.signalling import classify_signals, collector_name
from dwellmap.functions.clock import to_day, period_start
from dwellmap.operators.quality import SIGNAL_FAULTS
from dwellmap.sources.store import Store, Table
from dwellmap.streaming.runner import StoreSink

HOURLY_REJECTS = Table(
    "hourly_rejects",
    "day date, hour_start timestamp_ntz, collector string, n bigint, "
    + "".join(f"{reason} bigint, " for reason in SIGNAL_FAULTS)
    + "alert boolean",
    "day",
)


def start_reject_monitor(
    signal_lines: DataFrame, grid: DataFrame, sink: StoreSink, alert_percent: int = 10
) -> StreamingQuery:
    """Maintain line and error counts per collector and arrival hour in ``HOURLY_REJECTS``.

    ``alert`` is set while the hour's error rate exceeds ``alert_percent``. Lines with no arrival
    time are assigned to the first hour of their ``folder_day``.
    """

    def aggregate_hourly_counts(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy("hour_start", "collector").agg(
            *(F.sum(column).alias(column) for column in ("n", *SIGNAL_FAULTS))
        )
        error_count = sum(col(reason) for reason in SIGNAL_FAULTS)
        exceeds_threshold = error_count * 100 > col("n") * alert_percent
        return totals_df.withColumns(
            {"day": to_day("hour_start"), "alert": exceeds_threshold}
        )

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        store.pin("alert_percent", alert_percent)
        store.merge(
            HOURLY_REJECTS, aggregate_hourly_counts(batch_df), aggregate_hourly_counts
        )

    arrival_ts = coalesce("landed_at", col("folder_day").cast("timestamp_ntz"))
    stream_df = classify_signals(signal_lines, sink.frozen(grid)).select(
        period_start(arrival_ts, 60).alias("hour_start"),
        collector_name(),
        lit(1).alias("n"),
        *(
            col("reject_reason").eqNullSafe(reason).cast("int").alias(reason)
            for reason in SIGNAL_FAULTS
        ),
    )
    return sink.start(stream_df, process_batch)
