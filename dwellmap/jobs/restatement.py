"""Store presence partitioned by day, and restate it when the station dictionary changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, when

from dwellmap.feeds.archive import Archive
from dwellmap.feeds.dictionaries import find_cosited_stations, parse_station_grid
from dwellmap.feeds.side_files import read_grid
from dwellmap.feeds.signalling import signals
from dwellmap.jobs import Counters
from dwellmap.operators.keyed import membership_flags
from dwellmap.operators.lookup import materialize_lookup
from dwellmap.operators.presence import locate_signals, presences, with_day_and_slot
from dwellmap.sources.charsets import UTF8
from dwellmap.sources.scratch import output_path, materialize
from dwellmap.sources.store import Store, Table
from dwellmap.sources.text import Paths, read_lines

PRESENCE = Table(
    "presence",
    "subscriber string, day date, slot int, x int, y int",
    "day",
    revisable=True,
)
CHANGES = Table("changes", f"{PRESENCE.ddl}, change string", "day")

_SLOT_KEY = ["subscriber", "day", "slot"]


def _diff_presence(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference, with ``change`` set to ``added`` or ``removed``."""
    diff = membership_flags({"was": old_df, "is": new_df}, old_df.columns).filter(
        col("was") != col("is")
    )
    return diff.select(
        *old_df.columns, when(col("is"), "added").otherwise("removed").alias("change")
    )


class PresenceStore:
    """Presence and its change log, stored under ``root``. Each write is a single, idempotent commit.

    Signals need ``subscriber``, ``ts`` and ``station`` columns; grids need ``station``, ``x`` and ``y``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._open = partial(Store, spark, root)

    def load(self, events: DataFrame, grid: DataFrame) -> None:
        """Compute and store the initial presence from the signals and grid, unless already loaded."""
        store = self._open()
        if store.claim_step("load"):
            store.append(PRESENCE, presences(locate_signals(events, grid)))
            store.commit()

    def restate(
        self, events: DataFrame, old_grid: DataFrame, new_grid: DataFrame
    ) -> dict[str, int]:
        """Restate the table to match the new grid and return row counts by change type.

        Only the half-hour slots in which a subscriber used a changed station are recomputed. All signals
        in those slots are included, since another station may still produce the same presence record.
        """
        store = self._open()
        changed = materialize_lookup(
            _diff_presence(old_grid, new_grid).select("station")
        )
        slot_events = with_day_and_slot(events)
        affected = materialize_lookup(
            slot_events.join(changed, "station", "left_semi")
            .select(_SLOT_KEY)
            .distinct()
        )
        recomputed = presences(
            locate_signals(slot_events.join(affected, _SLOT_KEY, "left_semi"), new_grid)
        )
        existing = store.read(
            PRESENCE, store.partitions_of(PRESENCE, affected), affected
        )
        changes = materialize(_diff_presence(existing, recomputed))
        if change_counts := dict(changes.groupBy("change").count().collect()):
            store.append(CHANGES, changes)
            store.revise(
                PRESENCE,
                *(
                    changes.filter(col("change") == kind)
                    for kind in ("removed", "added")
                ),
            )
            store.commit()
        return change_counts

    def presence(self) -> DataFrame:
        """Return the committed presence records."""
        return self._open().read(PRESENCE)

    def changes(self) -> DataFrame:
        """Return every presence record ``added`` or ``removed`` by a restatement."""
        return self._open().read(CHANGES)


def run_presence_restatement(
    spark: SparkSession,
    store: str,
    inputs: Paths,
    old_dictionary: str,
    dictionary: str,
    charset: str = UTF8,
) -> Counters:
    """Restate the logs' stored presence with a new dictionary. A new store is first loaded with the old one."""
    old_grid, new_grid = (
        read_grid(spark, path, charset=charset).table
        for path in (old_dictionary, dictionary)
    )
    presence_store = PresenceStore(spark, store)
    events = signals(read_lines(spark, inputs))
    presence_store.load(events, old_grid)
    return {"presence": presence_store.restate(events, old_grid, new_grid)}


def presence_restatement(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Return presence changes between each station's first and last grid entry, adding co-sited stations."""
    archive = Archive(spark, tables_dir)
    old_grid = parse_station_grid(
        archive.lines("grid_lines").withColumn("line_no", bitwise_not("line_no"))
    )
    new_grid = materialize(
        archive.grid().unionByName(
            find_cosited_stations(archive.grid(), archive.positions())
        )
    )
    events = materialize(archive.signals().select("subscriber", "ts", "station"))
    presence_store = PresenceStore(spark, output_path(spark, store, "presence"))
    presence_store.load(events, old_grid)
    presence_store.restate(events, old_grid, new_grid)
    return presence_store.changes()
