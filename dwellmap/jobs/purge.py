"""Purge subscribers who have left the network from the stored dwell and usage totals.

A reassigned number must not retain its previous owner's history. The purge rewrites each affected bucket
from all of its deltas, so no live data file contains the number, then deletes the superseded versions
written by the same run. It does not delete versions from earlier runs: it reports those that still
contain a purged number, and remains incomplete until the retention sweep has removed them.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, regexp_extract

from dwellmap.feeds.archive import AS_OF, Archive
from dwellmap.functions.text import TAB
from dwellmap.jobs import Counters, anchor_refresh, usage_upsert
from dwellmap.operators.fields import require_fields, with_fields
from dwellmap.operators.keyed import union_batches
from dwellmap.operators.lookup import broadcast_if_small
from dwellmap.operators.presence import PRESENCE_COLUMNS
from dwellmap.sources.scratch import output_path, scratch_scope
from dwellmap.sources.store import Store, Table

RETENTION_DAYS = 30

PURGED = Table(
    "purged",
    "subscriber string, last_seen date, dwell_rows bigint, usage_rows bigint",
    "subscriber",
    bucketed=True,
)

logger = logging.getLogger(__name__)


def last_seen(archive: Archive) -> DataFrame:
    """Return ``last_seen`` per ``subscriber``, using the event date for usage and the folder date otherwise."""
    presence = require_fields(
        with_fields(archive.lines("presence_lines"), TAB), 4, columns=PRESENCE_COLUMNS
    )
    folder_dated_feeds = (
        archive.dwell(),
        presence,
        archive.signals(),
        archive.updates(),
    )
    activity = union_batches(
        archive.all_usage().select("subscriber", "day"),
        *(
            feed.select("subscriber", col("folder_day").alias("day"))
            for feed in folder_dated_feeds
        ),
    )
    return activity.groupBy("subscriber").agg(F.max("day").alias("last_seen"))


def _count_stored_rows(dwell: Store, usage: Store) -> DataFrame:
    tagged_rows = union_batches(
        dwell.read(anchor_refresh.TOTALS).select(
            "subscriber", lit(True).alias("is_dwell")
        ),
        usage.read(usage_upsert.TOTALS).select(
            "subscriber", lit(False).alias("is_dwell")
        ),
    )
    return tagged_rows.groupBy("subscriber").agg(
        count_if("is_dwell").alias("dwell_rows"),
        count_if(~col("is_dwell")).alias("usage_rows"),
    )


def _delete_subscribers(
    store: Store, tables: Sequence[Table], subscribers: DataFrame, purge_id: str
) -> None:
    """Delete subscribers and record the purge in one commit, so a retry cannot delete a reactivated number."""
    if store.claim_step(f"purge {purge_id}"):
        for table in tables:
            buckets = store.partitions_of(table, subscribers)
            store.replace(
                table,
                store.read(table, buckets).join(subscribers, "subscriber", "left_anti"),
                buckets,
            )
        store.commit()
    store.discard_superseded()


def find_folders_with_subscribers(
    subscribers: DataFrame, folders: Sequence[str]
) -> list[str]:
    """Return the store folders that contain rows for any of the given ``subscribers``."""
    if not folders:
        return []
    rows = subscribers.sparkSession.read.schema("subscriber string").parquet(
        *folders, recursiveFileLookup=True
    )
    rows_with_folder = rows.withColumn(
        "folder", regexp_extract("_metadata.file_path", "(.*)/", 1)
    )
    matched_rows = rows_with_folder.join(
        broadcast_if_small(subscribers), "subscriber", "left_semi"
    )
    return sorted(
        folder for (folder,) in matched_rows.select("folder").distinct().collect()
    )


def purge_inactive(
    dwell_store: str,
    usage_store: str,
    archive: Archive,
    output: str,
    as_of: date,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete and return the subscribers last seen more than ``keep_days`` days before ``as_of``.

    The purge list is committed under ``output`` before either store is modified. Rerunning with the same
    ``output`` resumes from that list. Subscribers who never appear in the archive are retained.
    """
    if keep_days < 0:
        raise ValueError("the days to keep must not be negative")
    dwell, usage, purge_log = (
        Store(archive.spark, root) for root in (dwell_store, usage_store, output)
    )
    purge_log.pin("rule", {"as_of": as_of.isoformat(), "keep_days": keep_days})
    if purge_log.claim_step("list"):
        inactive_subscribers = last_seen(archive).filter(
            datediff(lit(as_of), "last_seen") > keep_days
        )
        purge_log.append(
            PURGED,
            _count_stored_rows(dwell, usage).join(inactive_subscribers, "subscriber"),
        )
        purge_log.commit()
    subscribers_to_purge = broadcast_if_small(
        purge_log.read(PURGED).select("subscriber")
    )
    _delete_subscribers(
        dwell,
        [anchor_refresh.TOTALS, anchor_refresh.ANCHORS],
        subscribers_to_purge,
        output,
    )
    _delete_subscribers(usage, [usage_upsert.TOTALS], subscribers_to_purge, output)
    return purge_log.read(PURGED)


def run_purge(
    spark: SparkSession,
    dwell_store: str,
    usage_store: str,
    tables_dir: str,
    output: str,
    as_of: date,
    keep_days: int = RETENTION_DAYS,
) -> Counters:
    """Purge subscribers with no recent activity in the archive from the stored anchors and usage totals.

    The purge is complete once ``with_purged_numbers`` is 0. Run the retention sweep on the logged
    folders, then rerun the job with the same output to confirm.
    """
    purged = purge_inactive(
        dwell_store, usage_store, Archive(spark, tables_dir), output, as_of, keep_days
    )
    unused = [
        folder
        for root in (dwell_store, usage_store)
        for folder in Store(spark, root).unused_folders()
    ]
    if affected_folders := find_folders_with_subscribers(
        purged.select("subscriber"), unused
    ):
        logger.warning(
            "the purge is unfinished until these earlier versions are swept: %s",
            affected_folders,
        )
    folder_counts = {
        "to_sweep": len(unused),
        "with_purged_numbers": len(affected_folders),
    }
    return {"subscribers": {"removed": purged.count()}, "folders": folder_counts}


def inactive_subscriber_purge(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    as_of: date = AS_OF,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Build dwell and usage stores from the archive, then purge and return the inactive subscribers."""
    archive = Archive(spark, tables_dir)
    root = output_path(spark, output, "purge")
    usage_batches = (
        archive.lines(table).select("line")
        for table in ("usage_history_lines", "usage_lines")
    )
    with scratch_scope(spark):
        anchor_refresh.AnchorStore(spark, f"{root}/dwell").load_history(
            archive.lines("dwell_lines")
        )
        usage_upsert.UsageStore(spark, f"{root}/usage").load_history(
            union_batches(*usage_batches)
        )
        return purge_inactive(
            f"{root}/dwell",
            f"{root}/usage",
            archive,
            f"{root}/purged",
            as_of,
            keep_days,
        )
