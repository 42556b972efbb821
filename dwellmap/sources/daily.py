"""Daily feeds for incremental jobs that ingest whole days and track which have been processed."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from math import ceil
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dwellmap.sources.filesystem import FileSystem
from dwellmap.sources.store import Store
from dwellmap.sources.text import day_folder, list_days, read_days

logger = logging.getLogger(__name__)


class DailyFeed(Protocol):
    """A source of lines partitioned by delivery date."""

    def days(self) -> list[date]:
        """Return the available delivery dates in ascending order."""

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the ``folder_day`` and ``line`` columns for the given days."""

    def sizes(self, days: Iterable[date]) -> dict[date, int]:
        """Return each day's size in bytes, where it is available without reading the data."""


@dataclass(frozen=True)
class TextFolderFeed:
    """A feed stored as text files in ``<root>/yyyy/MM/dd``.

    Each folder is ingested only once, so folders after ``last_day`` are skipped as they may be
    incomplete. ``last_day`` defaults to yesterday.
    """

    spark: SparkSession
    root: str
    last_day: date | None = None

    def days(self) -> list[date]:
        """Return the days that have a folder, up to and including ``last_day``."""
        last_day = self.last_day or date.today() - timedelta(days=1)
        return [day for day in list_days(self.spark, self.root) if day <= last_day]

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the lines from the given days' folders, which must exist."""
        return read_days(self.spark, self.root, days)

    def sizes(self, days: Iterable[date]) -> dict[date, int]:
        """Return the size in bytes of each day's folder, omitting missing folders."""
        fs = FileSystem(self.spark)
        folders = {day: day_folder(self.root, day) for day in days}
        return {
            day: fs.total_bytes(folder)
            for day, folder in folders.items()
            if fs.exists(folder)
        }


@dataclass(frozen=True)
class LineTableFeed:
    """A feed stored as a table with the columns ``folder_day`` and ``line``."""

    lines: DataFrame

    def days(self) -> list[date]:
        """Return the distinct ``folder_day`` values in ascending order."""
        return sorted(
            day for (day,) in self.lines.select("folder_day").distinct().collect()
        )

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the lines for the given days. The filter is pushed down to the scan."""
        return self.lines.filter(col("folder_day").isin(list(days))).select(
            "folder_day", "line"
        )

    def sizes(self, days: Iterable[date]) -> dict[date, int]:
        """Return an empty dict, since each day in a line table is loaded in full and is immutable."""
        return {}


def claim_days(store: Store, feed: DailyFeed, days: Iterable[date]) -> list[date]:
    """Claim the days the store has not yet applied, and warn if an applied day has changed in size."""
    days = list(days)
    recorded_sizes = store.progress.setdefault("folder_bytes", {})
    for day, size in feed.sizes(days).items():
        if (prev_size := recorded_sizes.setdefault(day.isoformat(), size)) != size:
            logger.warning(
                "%s was applied with %d bytes, now has %d, and is skipped",
                day,
                prev_size,
                size,
            )
    return store.claim(days)


def split_into_batches(days: Sequence[date], max_batches: int) -> list[Sequence[date]]:
    """Split a backlog into at most ``max_batches`` batches, so an interruption loses only one batch's work."""
    if max_batches < 1:
        raise ValueError("at least one run is required")
    batch_size = max(ceil(len(days) / max_batches), 1)
    return [
        days[start : start + batch_size] for start in range(0, len(days), batch_size)
    ]
