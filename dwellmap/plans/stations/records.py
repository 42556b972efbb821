"""Reconcile the grid, the station register and observed traffic, and propose grid repairs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from dwellmap.feeds.archive import Archive
from dwellmap.feeds.dictionaries import find_cosited_stations
from dwellmap.functions.text import is_station_key
from dwellmap.operators.anchors import order_by_count_desc
from dwellmap.operators.keyed import union_batches
from dwellmap.operators.presence import locate_signals
from dwellmap.operators.quality import UNKNOWN_STATION
from dwellmap.operators.ranking import top_n
from dwellmap.operators.sequences import fill_as_of


def unknown_stations(classified: DataFrame) -> DataFrame:
    """Count rejected lines and affected subscribers per unknown station, with the folder date range."""
    rejected = classified.filter(col("reject_reason") == UNKNOWN_STATION)
    return rejected.groupBy("station").agg(
        count("*").alias("n"),
        count_distinct("subscriber").alias("subscribers"),
        F.min("folder_day").alias("first_folder"),
        F.max("folder_day").alias("last_folder"),
    )


def unknown_station_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the stations missing from the grid dictionary, with reject counts for each."""
    return unknown_stations(Archive(spark, tables_dir).classified_signals())


def reconcile_stations(
    grid: DataFrame, positions: DataFrame, signals: DataFrame
) -> DataFrame:
    """Return every station found in any source, with a ``status``: idle, unmapped, unregistered or ok."""
    traffic = signals.groupBy("station").agg(
        count("*").alias("signals"), F.max("ts").alias("last_seen")
    )
    status = (
        when(isnull("signals"), "idle")
        .when(isnull("x"), "unmapped")
        .when(isnull("lon"), "unregistered")
        .otherwise("ok")
    )
    return (
        grid.join(positions, "station", "full")
        .join(traffic, "station", "full")
        .select(
            "station",
            "x",
            "y",
            isnotnull("lon").alias("has_position"),
            coalesce("signals", lit(0)).alias("signals"),
            "last_seen",
            status.alias("status"),
        )
    )


def station_register_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stations that are unmapped, unregistered or idle."""
    archive = Archive(spark, tables_dir)
    return reconcile_stations(archive.grid(), archive.positions(), archive.signals())


def propose_cells(
    signals: DataFrame, grid: DataFrame, tolerance_seconds: int = 600
) -> DataFrame:
    """Infer the most likely cell for each unknown station by a plurality vote of its subscribers.

    A signal at an unknown station votes for the cell of the subscriber's located signal nearest in
    time, within ``tolerance_seconds``. Each subscriber counts once per station and cell.
    """
    located = locate_signals(signals, grid, keep_unknown=True)
    unknown_station = when(isnull("x"), col("station")).alias("station")
    points = located.select("subscriber", "ts", unknown_station, "x", "y").distinct()
    votes = (
        fill_as_of(points, "subscriber", ["x", "y"], tolerance_seconds, nearest=True)
        .filter(isnotnull("x"))
        .groupBy("station", "x", "y")
        .agg(count_distinct("subscriber").alias("votes"))
        .withColumn("total_votes", F.sum("votes").over(Window.partitionBy("station")))
    )
    return top_n(votes, ["station"], order_by_count_desc("votes"), 1).drop("rank")


def unknown_station_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose a cell for each station missing from the grid dictionary."""
    archive = Archive(spark, tables_dir)
    return propose_cells(archive.signals(), archive.grid())


def propose_grid_repairs(
    signals: DataFrame, grid: DataFrame, positions: DataFrame, min_votes: int = 2
) -> DataFrame:
    """Return a dictionary ``line`` and its ``basis`` for each missing station whose cell can be inferred.

    The cell of a mapped station that is co-sited in the register takes precedence (basis ``mast``).
    Otherwise a cell needs at least ``min_votes`` subscriber votes and an absolute majority
    (basis ``votes``).
    """
    votes = propose_cells(signals, grid)
    majority_cells = votes.filter(
        (col("votes") >= min_votes) & (2 * col("votes") > col("total_votes"))
    )
    proposals = union_batches(
        find_cosited_stations(grid, positions).withColumn("basis", lit("mast")),
        majority_cells.select("station", "x", "y", lit("votes").alias("basis")),
    )
    repairs = top_n(
        proposals.filter(is_station_key("station")),
        ["station"],
        [col("basis") != "mast"],
        1,
    )
    line = format_string("%s\t%d_%d", "station", "x", "y").alias("line")
    return repairs.select("station", "x", "y", "basis", line)


def grid_repair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the lines to append to the grid dictionary so that fewer signals are rejected."""
    archive = Archive(spark, tables_dir)
    return propose_grid_repairs(archive.signals(), archive.grid(), archive.positions())
