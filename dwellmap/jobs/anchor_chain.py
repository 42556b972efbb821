"""Resumable end-to-end pipeline from raw logs to anchors.

Daily presence and merged dwell counts are checkpointed under ``<output>/stages``, with each stage
committed separately. The text output ``<output>/anchors`` is published last, once it is complete.
"""

from datetime import date
from uuid import uuid4

from pyspark.sql import SparkSession

from dwellmap.feeds.side_files import read_grid
from dwellmap.feeds.signalling import classify_signals
from dwellmap.functions.clock import SlotRanges, check_slot_ranges
from dwellmap.jobs import Counters
from dwellmap.operators.anchors import dominant_cell, dwell_counts
from dwellmap.operators.presence import distinct_presence
from dwellmap.operators.quality import RejectCounter
from dwellmap.sources.charsets import UTF8
from dwellmap.sources.daily import TextFolderFeed, split_into_batches
from dwellmap.sources.filesystem import FileSystem
from dwellmap.sources.store import Store, Table
from dwellmap.sources.text import write_delimited

PRESENCE = Table(
    "presence",
    "folder_day date, subscriber string, x int, y int, slot int",
    "folder_day",
)
DWELL = Table(
    "dwell",
    "subscriber string, x int, y int, times bigint",
    "subscriber",
    bucketed=True,
)


def run_anchor_chain(
    spark: SparkSession,
    root: str,
    dictionary: str,
    ranges: SlotRanges,
    output: str,
    runs: int = 2,
    last_day: date | None = None,
    charset: str = UTF8,
) -> Counters:
    """Compute each subscriber's anchor cell for the slot ranges from the daily logs under ``root``.

    Logs up to ``last_day`` (default: yesterday) are processed in ``runs`` batches of days. Rerunning
    with the same ``output`` resumes after the last completed batch or stage.
    """
    check_slot_ranges(ranges)
    grid = read_grid(spark, dictionary, charset=charset)
    store = Store(spark, f"{output}/stages")
    store.pin("ranges", ranges)

    # Pin the list of days on the first attempt, so a resumed run ignores folders that arrived since.
    feed = TextFolderFeed(spark, root, last_day)
    days = store.progress.setdefault("days", [day.isoformat() for day in feed.days()])
    for batch_days in split_into_batches(
        [date.fromisoformat(day) for day in days], runs
    ):
        if pending_days := store.claim(batch_days):
            parsed = RejectCounter(
                classify_signals(feed.read(pending_days), grid.table)
            )
            store.append(
                PRESENCE,
                distinct_presence(parsed.accepted, per_day=True, day_col="folder_day"),
            )
            store.count(parsed.counts())
            store.commit()

    if store.claim_step("dwell"):
        store.append(DWELL, dwell_counts(store.read(PRESENCE), ranges))
        store.commit()

    fs = FileSystem(spark)
    if not fs.exists(f"{output}/anchors"):
        staging_path = f"{output}/_draft-{uuid4().hex}"
        write_delimited(
            dominant_cell(store.read(DWELL)), staging_path, sort_by=["subscriber"]
        )
        fs.publish(staging_path, f"{output}/anchors")
    return {"input": store.counters, "dictionary": grid.counts}
