"""A streaming sink that commits each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dwellmap.sources.scratch import scratch_scope, materialize
from dwellmap.sources.store import DEFAULT_BUCKETS, Store


@dataclass(frozen=True)
class StoreSink:
    """A sink that writes a single stream to the store under ``root``.

    By default the query processes all available data and stops. With a trigger ``interval`` such
    as ``"5 minutes"``, it keeps running. The streaming checkpoint is also stored under ``root``,
    so Spark's batch IDs stay in sync with the store's.
    """

    root: str
    interval: str | None = None
    buckets: int = DEFAULT_BUCKETS

    def frozen(self, lookup_df: DataFrame) -> DataFrame:
        """Snapshot a lookup table so that it is not reparsed and cannot change during this run."""
        return materialize(lookup_df, f"{self.root}/dictionaries/{uuid4().hex}")

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, Store], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` for each micro-batch and commit its changes with the batch ID.

        Spark may replay the last batch after a restart; it is skipped if already committed.
        A batch's scratch tables are deleted once it has been processed.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = Store(batch_df.sparkSession, self.root, self.buckets)
            if batch_id > store.progress.get("last_batch", -1):
                with scratch_scope(batch_df.sparkSession):
                    process_batch(batch_df, store)
                store.progress["last_batch"] = batch_id
                store.commit()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.root}/stream").start()
