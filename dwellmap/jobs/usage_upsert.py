"""Incrementally upsert daily usage into stored usage totals."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dwellmap.feeds.usage import classify_usage
from dwellmap.jobs import Counters
from dwellmap.operators.quality import RejectCounter
from dwellmap.operators.usage import usage_totals
from dwellmap.sources.daily import (
    DailyFeed,
    LineTableFeed,
    TextFolderFeed,
    claim_days,
    split_into_batches,
)
from dwellmap.sources.scratch import scratch_path
from dwellmap.sources.store import DEFAULT_BUCKETS, Store, Table
from dwellmap.sources.tables import read_table
from dwellmap.sources.text import Paths, read_lines


def _merge_totals(rows: DataFrame) -> DataFrame:
    return usage_totals(rows, keep_max=["last_folder"])


TOTALS = Table(
    "totals",
    "subscriber string, day date, label_id string, times bigint, flows bigint, attrs string, "
    "last_folder date",
    "subscriber",
    bucketed=True,
    combine=_merge_totals,
)


class UsageStore:
    """Usage totals stored under ``root``. Each update is a single commit and is idempotent.

    ``last_folder`` is the latest daily folder containing the key, or null for history-only keys.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self._open = partial(Store, spark, root, buckets)

    def load_history(self, lines: DataFrame) -> Counters:
        """Load historical usage that predates the daily folders, unless it is already loaded."""
        store = self._open()
        if not store.claim_step("history"):
            return {}
        history_df = lines.withColumn("folder_day", lit(None).cast("date"))
        return {"history": self._commit(store, history_df)}

    def apply(self, feed: DailyFeed, days: Iterable[date]) -> Counters:
        """Upsert usage for the given days, skipping days that were already applied."""
        store = self._open()
        if not (new_days := claim_days(store, feed, days)):
            return {}
        return {"input": self._commit(store, feed.read(new_days))}

    def totals(self) -> DataFrame:
        """Return the committed totals."""
        return self._open().read(TOTALS)

    def _commit(self, store: Store, lines: DataFrame) -> dict[str, int]:
        usage = RejectCounter(classify_usage(lines))
        updates_df = _merge_totals(
            usage.accepted.withColumnRenamed("folder_day", "last_folder")
        )
        store.append(TOTALS, updates_df)
        counts = usage.counts()
        store.count(counts)
        store.commit()
        return counts


def run_usage_upsert(
    spark: SparkSession,
    store: str,
    root: str,
    history: Paths = (),
    last_day: date | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> Counters:
    """Upsert historical usage and new daily folders into the stored usage totals."""
    usage_store = UsageStore(spark, store, buckets)
    feed = TextFolderFeed(spark, root, last_day)
    counters = usage_store.load_history(read_lines(spark, history)) if history else {}
    return counters | usage_store.apply(feed, feed.days())


def usage_totals_upsert(
    spark: SparkSession, tables_dir: str, runs: int = 2
) -> DataFrame:
    """Load the archived history, upsert the archived daily usage in batches, and return the totals."""
    usage_store = UsageStore(spark, scratch_path(spark, "usage"))
    usage_store.load_history(read_table(spark, tables_dir, "usage_history_lines"))
    feed = LineTableFeed(read_table(spark, tables_dir, "usage_lines"))
    for days in split_into_batches(feed.days(), runs):
        usage_store.apply(feed, days)
    return usage_store.totals()
