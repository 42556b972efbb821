"""Incremental refresh of stored dwell totals and anchors from daily presence data."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dwellmap.feeds.dwell import classify_dwell, classify_presence
from dwellmap.functions.clock import NIGHT_SLOTS, SlotRanges, check_slot_ranges
from dwellmap.jobs import Counters
from dwellmap.operators.anchors import DWELL_COLUMNS, DWELL_KEY, dominant_cell
from dwellmap.operators.keyed import sum_by
from dwellmap.operators.presence import filter_slots
from dwellmap.operators.quality import RejectCounter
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

_SCHEMA = "subscriber string, x int, y int, times bigint, last_folder date"


def _merge_totals(rows: DataFrame) -> DataFrame:
    return sum_by(rows, DWELL_KEY, ["times"], order_by=["last_folder"])


TOTALS = Table("totals", _SCHEMA, "subscriber", bucketed=True, combine=_merge_totals)
ANCHORS = Table("anchors", _SCHEMA, "subscriber", bucketed=True, revisable=True)


def _compute_anchors(totals: DataFrame) -> DataFrame:
    latest_folders = totals.groupBy("subscriber").agg(
        F.max("last_folder").alias("last_folder")
    )
    return dominant_cell(totals).join(latest_folders, "subscriber")


class AnchorStore:
    """Dwell totals and anchors stored under ``root``. Each write is a single, idempotent commit.

    ``last_folder`` is the latest daily folder that contributed to a row, or null if only history did.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ranges: SlotRanges = NIGHT_SLOTS,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        check_slot_ranges(ranges)
        self._spark = spark
        self._root = root
        self._ranges = ranges
        self._buckets = buckets

    def load_history(self, dwell_lines: DataFrame) -> Counters:
        """Backfill the dwell batches that predate the daily folders, unless already loaded."""
        store = self._begin()
        if not store.claim_step("history"):
            return {}
        dwell = RejectCounter(classify_dwell(dwell_lines))
        null_last_folder = lit(None).cast("date").alias("last_folder")
        self._commit(store, dwell.accepted.select(*DWELL_COLUMNS, null_last_folder))
        return {"history": dwell.counts()}

    def apply(self, feed: DailyFeed, days: Iterable[date]) -> Counters:
        """Update totals and anchors with the presence for ``days``, skipping days already processed."""
        store = self._begin()
        if not (pending_days := claim_days(store, feed, days)):
            return {}
        presence = RejectCounter(classify_presence(feed.read(pending_days)))
        counts = filter_slots(presence.accepted, self._ranges).select(
            *DWELL_KEY, lit(1).alias("times"), col("folder_day").alias("last_folder")
        )
        self._commit(store, counts)
        return {"input": presence.counts()}

    def totals(self) -> DataFrame:
        """Return the committed dwell totals."""
        return Store(self._spark, self._root).read(TOTALS)

    def anchors(self) -> DataFrame:
        """Return the committed anchors."""
        return Store(self._spark, self._root).read(ANCHORS)

    def _begin(self) -> Store:
        store = Store(self._spark, self._root, self._buckets)
        store.pin("ranges", self._ranges)
        return store

    def _commit(self, store: Store, counts: DataFrame) -> None:
        changes = store.append(TOTALS, _merge_totals(counts))
        store.refresh(ANCHORS, TOTALS, changes.select("subscriber"), _compute_anchors)
        store.commit()


def run_anchor_refresh(
    spark: SparkSession,
    store: str,
    root: str,
    history: Paths = (),
    last_day: date | None = None,
    ranges: SlotRanges = NIGHT_SLOTS,
    buckets: int = DEFAULT_BUCKETS,
) -> Counters:
    """Refresh stored anchors from historical dwell batches and new daily presence folders."""
    anchor_store = AnchorStore(spark, store, ranges, buckets)
    feed = TextFolderFeed(spark, root, last_day)
    counters = anchor_store.load_history(read_lines(spark, history)) if history else {}
    return counters | anchor_store.apply(feed, feed.days())


def anchor_daily_refresh(
    spark: SparkSession, tables_dir: str, runs: int = 2
) -> DataFrame:
    """Build night anchors from archived dwell batches, then refresh them with archived presence."""
    anchor_store = AnchorStore(spark, scratch_path(spark, "anchors"))
    anchor_store.load_history(read_table(spark, tables_dir, "dwell_lines"))
    feed = LineTableFeed(read_table(spark, tables_dir, "presence_lines"))
    for batch_days in split_into_batches(feed.days(), runs):
        anchor_store.apply(feed, batch_days)
    return anchor_store.anchors()
