"""Population density by half-hour slot, day and week."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    when,
)

from dwellmap.feeds.archive import FIRST_DAY, LAST_DAY, Archive
from dwellmap.functions.clock import count_by_slot, to_day, week_start
from dwellmap.functions.geometry import cell, to_tile
from dwellmap.functions.totals import distinct_sketch
from dwellmap.operators.anchors import home_and_work
from dwellmap.operators.keyed import membership_flags
from dwellmap.operators.presence import (
    locate_signals,
    presence_masks,
    presences,
    with_day_and_slot,
)
from dwellmap.sources.scratch import checkpoint_df, output_path, materialize

TILE_SIZES = (1, 2, 4, 8, 16)


def daily_presence(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write presence from both logs, partitioned by event date, with a flag for each source log."""
    archive = Archive(spark, tables_dir)
    grid = archive.grid()
    feeds = {"in_signals": archive.signals(), "in_periodic": archive.updates()}
    located_feeds = {
        name: with_day_and_slot(locate_signals(feed, grid))
        for name, feed in feeds.items()
    }
    presence = membership_flags(located_feeds, ["subscriber", "day", "slot", "x", "y"])
    return materialize(
        presence, output_path(spark, output, "presence"), partition_by="day"
    )


def slot_population(located: DataFrame) -> DataFrame:
    """Count residents, non-resident workers and visitors per day, slot and cell."""
    masks = checkpoint_df(presence_masks(located))
    role = (
        when(cell() == cell("home_"), "residents")
        .when(cell() == cell("work_"), "workers")
        .otherwise("visitors")
    )
    return (
        masks.join(home_and_work(masks), "subscriber", "left")
        .groupBy("day", "x", "y", role.alias("role"))
        .agg(count_by_slot("slots").alias("by_slot"))
        .select("*", posexplode("by_slot").alias("slot", "people"))
        .filter(col("people") > 0)
        .groupBy("day", "slot", "x", "y")
        .agg(
            F.sum("people").alias("subscribers"),
            *(
                F.sum(when(col("role") == name, col("people")).otherwise(0)).alias(name)
                for name in ("residents", "workers", "visitors")
            ),
        )
    )


def cell_slot_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the population heat map."""
    return slot_population(Archive(spark, tables_dir).located_signals())


def aggregate_by_zoom_level(
    masks: DataFrame, tile_sizes: Sequence[int] = TILE_SIZES
) -> DataFrame:
    """Count presences and exact distinct subscribers per day and map tile, for each tile size."""
    tile_cols = (to_tile(axis, col("tile_size")).alias(f"tile_{axis}") for axis in "xy")
    return (
        masks.withColumn("tile_size", explode(lit(list(tile_sizes))))
        .groupBy("day", "tile_size", *tile_cols)
        .agg(
            F.sum(bit_count("slots")).alias("presences"),
            count_distinct("subscriber").alias("subscribers"),
        )
    )


def grid_zoom_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll daily presence up to map tiles at five zoom levels."""
    return aggregate_by_zoom_level(
        presence_masks(Archive(spark, tables_dir).located_signals())
    )


def detect_surges(
    presence: DataFrame,
    first_day: date,
    last_day: date,
    min_subscribers: int = 5,
    min_ratio: int = 4,
) -> DataFrame:
    """Find cells and slots with at least ``min_subscribers`` and ``min_ratio`` times their ``baseline``.

    The baseline is the mean subscriber count for the same cell and slot on all other days of the
    period, including days with no presence.
    """
    baseline_days = (last_day - first_day).days
    if baseline_days < 1:
        raise ValueError("a baseline needs a period of at least two days")
    subscribers = col("subscribers")
    return (
        presence.filter(col("day").between(first_day, last_day))
        .groupBy("day", "slot", "x", "y")
        .agg(count("*").alias("subscribers"))
        .withColumn(
            "others",
            F.sum(subscribers).over(Window.partitionBy("slot", "x", "y")) - subscribers,
        )
        .filter(
            (subscribers >= min_subscribers)
            & (subscribers * baseline_days >= min_ratio * col("others"))
        )
        .withColumn("baseline", col("others") / baseline_days)
        .drop("others")
    )


def crowd_surges(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    signal_store: str | None = None,
) -> DataFrame:
    """Detect crowd surges, where a cell's population far exceeds its baseline for that time of day."""
    archive = Archive(spark, tables_dir)
    located = locate_signals(
        archive.signals_between(first_day, last_day, signal_store), archive.grid()
    )
    return detect_surges(presences(located), first_day, last_day)


def daily_reach_sketches(located: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the subscribers per day and cell."""
    return located.groupBy(to_day("ts").alias("day"), "x", "y").agg(
        distinct_sketch("subscriber").alias("sketch")
    )


def weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct subscribers per week and cell by merging the daily sketches."""
    return sketches.groupBy(week_start("day").alias("week_start"), "x", "y").agg(
        count("*").cast("int").alias("days"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("reach"),
    )


def approx_cell_reach(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Store a sketch per cell and day, and estimate each week's reach from the stored sketches."""
    sketches = daily_reach_sketches(Archive(spark, tables_dir).located_signals())
    return weekly_reach(
        materialize(sketches, output_path(spark, output, "reach-sketches"))
    )
