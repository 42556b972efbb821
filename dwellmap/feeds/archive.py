"""Read a directory of Parquet line tables as typed feeds."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dwellmap.feeds import dictionaries, signalling
from dwellmap.feeds.dwell import classify_dwell, classify_presence
from dwellmap.feeds.usage import classify_usage, traffic_rows
from dwellmap.functions.clock import to_day
from dwellmap.operators.keyed import union_batches
from dwellmap.operators.presence import locate_signals, with_station
from dwellmap.operators.quality import accepted
from dwellmap.sources.filesystem import FileSystem
from dwellmap.sources.store import Store, Table
from dwellmap.sources.tables import read_table
from dwellmap.sources.text import days_between

# Default reporting period and the dates derived from it. Reports accept these as arguments.
FIRST_DAY = date(2014, 10, 20)
LAST_DAY = date(2014, 11, 16)
LAST_WEEK_START = date(2014, 11, 10)
AS_OF = date(2014, 11, 17)

# Typed table of deduplicated signals, maintained by the ingest job.
SIGNALS = Table(
    "signals",
    "subscriber string, ts timestamp_ntz, lac string, ci string, day date, first_folder date, "
    "copies bigint",
    "day",
)


@dataclass(frozen=True)
class Archive:
    """Lazy reader for the feeds under ``tables_dir``. Parsed feeds exclude rejected lines unless noted."""

    spark: SparkSession
    tables_dir: str

    def lines(self, table: str) -> DataFrame:
        """Read a table's raw lines."""
        return read_table(self.spark, self.tables_dir, table)

    def grid(self) -> DataFrame:
        """Return the station-to-cell lookup table."""
        return dictionaries.parse_station_grid(self.lines("grid_lines"))

    def regions(self) -> DataFrame:
        """Return the lookup table from number prefix to region."""
        return dictionaries.parse_prefix_regions(self.lines("prefix_lines"))

    def positions(self) -> DataFrame:
        """Return the coordinates of each station."""
        return dictionaries.parse_station_positions(self.lines("station_geo_lines"))

    def classified_signals(self) -> DataFrame:
        """Return all event log lines, including rejected ones, with the grid job's validation result."""
        return signalling.classify_signals(self.lines("signal_lines"), self.grid())

    def signals(self) -> DataFrame:
        """Return the event log's signals, including those at unknown stations."""
        return signalling.signals(self.lines("signal_lines"))

    def signals_between(
        self, first_day: date, last_day: date, signal_store: str | None = None
    ) -> DataFrame:
        """Return ``subscriber``, ``ts`` and ``station`` for the signals in a date range.

        Use only where duplicates do not matter. If the ingest job's store is given, only the files
        for that range are read and no lines are parsed.
        """
        if signal_store is None:
            signals = self.signals().filter(to_day("ts").between(first_day, last_day))
        else:
            FileSystem(self.spark).require_present(signal_store)
            days = map(str, days_between(first_day, last_day))
            signals = with_station(Store(self.spark, signal_store).read(SIGNALS, days))
        return signals.select("subscriber", "ts", "station")

    def updates(self) -> DataFrame:
        """Return periodic location updates, including those at unknown stations."""
        return signalling.updates(self.lines("periodic_lines"))

    def sightings(self) -> DataFrame:
        """Return ``subscriber``, ``ts`` and ``station`` for the union of signals and updates."""
        feeds = (self.signals(), self.updates())
        return union_batches(
            *(feed.select("subscriber", "ts", "station") for feed in feeds)
        )

    def located_signals(self) -> DataFrame:
        """Return signals with their grid cell, excluding those at unknown stations."""
        return locate_signals(self.signals(), self.grid())

    def presence(self) -> DataFrame:
        """Return the valid rows of the archived daily presence files."""
        return accepted(classify_presence(self.lines("presence_lines")))

    def dwell(self) -> DataFrame:
        """Return the valid rows of the historical dwell batches, whether packed or plain."""
        return accepted(classify_dwell(self.lines("dwell_lines")))

    def usage(self) -> DataFrame:
        """Return the valid rows of the daily usage files."""
        return accepted(classify_usage(self.lines("usage_lines").select("line")))

    def usage_history(self) -> DataFrame:
        """Return the historical usage that predates the daily files."""
        return accepted(classify_usage(self.lines("usage_history_lines")))

    def all_usage(self) -> DataFrame:
        """Return the union of historical and daily usage."""
        return union_batches(self.usage_history(), self.usage())

    def traffic(self) -> DataFrame:
        """Return the valid data sessions."""
        return traffic_rows(self.lines("traffic_lines"))
