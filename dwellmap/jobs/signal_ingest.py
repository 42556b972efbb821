"""Ingest daily signalling log folders into a typed table partitioned by event date."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from dwellmap.feeds.archive import SIGNALS
from dwellmap.feeds.signalling import classify_events
from dwellmap.functions.clock import to_day
from dwellmap.jobs import Counters
from dwellmap.operators.quality import accepted, count_outcomes, filter_rejected
from dwellmap.sources.daily import (
    DailyFeed,
    TextFolderFeed,
    claim_days,
    split_into_batches,
)
from dwellmap.sources.scratch import cached
from dwellmap.sources.store import Store, Table

QUARANTINE = Table(
    "quarantine", "folder_day date, line string, reject_reason string", "folder_day"
)

_KEY = ("subscriber", "ts", "lac", "ci")


def _merge_duplicates(rows: DataFrame) -> DataFrame:
    deduplicated = rows.groupBy(*_KEY).agg(
        F.min("first_folder").alias("first_folder"), F.sum("copies").alias("copies")
    )
    return deduplicated.withColumn("day", to_day("ts"))


class SignalStore:
    """Deduplicated signals and quarantined lines stored under ``root``.

    Late-arriving records are merged into the partition for their event date. Partitions with no new
    records are not rewritten.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._open = partial(Store, spark, root)

    def apply(self, feed: DailyFeed, days: Iterable[date]) -> Counters:
        """Load ``days`` in a single commit, skipping days already processed."""
        store = self._open()
        if not (pending_days := claim_days(store, feed, days)):
            return {}
        rejected_line = when(isnotnull("reject_reason"), col("line")).alias("line")
        parsed = classify_events(feed.read(pending_days))
        with cached(
            parsed.select(*_KEY, "folder_day", rejected_line, "reject_reason")
        ) as lines:
            valid_signals = accepted(lines).select(
                *_KEY, col("folder_day").alias("first_folder"), lit(1).alias("copies")
            )
            store.merge(SIGNALS, _merge_duplicates(valid_signals), _merge_duplicates)
            store.append(QUARANTINE, filter_rejected(lines))
            counts = count_outcomes(lines)
        store.count(counts)
        store.commit()
        return {"input": counts}

    def signals(self) -> DataFrame:
        """Return distinct signals with their earliest folder (``first_folder``) and count (``copies``)."""
        return self._open().read(SIGNALS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their folder date and reject reason."""
        return self._open().read(QUARANTINE)


def run_signal_ingest(
    spark: SparkSession,
    store: str,
    root: str,
    last_day: date | None = None,
    runs: int = 1,
) -> Counters:
    """Load new daily log folders into the signal table. Counters are cumulative across all loads."""
    signal_store = SignalStore(spark, store)
    feed = TextFolderFeed(spark, root, last_day)
    for batch_days in split_into_batches(feed.days(), runs):
        signal_store.apply(feed, batch_days)
    return {"input": Store(spark, store).counters}
