"""Subscriber home and work locations, commute flows and relocations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stack, when

from dwellmap.feeds.archive import Archive
from dwellmap.functions.clock import NIGHT_SLOTS, SlotRanges, check_slot_ranges
from dwellmap.functions.geometry import (
    cell,
    cell_distance,
    explode_neighbour_offsets,
    is_same_or_adjacent,
    to_zone,
)
from dwellmap.operators.anchors import (
    anchor_periods,
    home_and_work,
    home_cells,
    merge_dwell,
    order_by_count_desc,
)
from dwellmap.operators.presence import presence_masks
from dwellmap.operators.ranking import top_n


def _load_anchors(archive: Archive) -> DataFrame:
    return home_and_work(presence_masks(archive.located_signals()))


def home_work_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each subscriber's night and working-hours anchors, with the distance between them."""
    anchors = _load_anchors(Archive(spark, tables_dir))
    return anchors.withColumn(
        "distance_cells", cell_distance(cell("home_"), cell("work_"))
    )


def commute_flows(anchors: DataFrame) -> DataFrame:
    """Count commuters per home and work zone, with their ``share`` of the home zone and mean distance."""
    flows = (
        anchors.dropna(subset=["home_x", "work_x"])
        .groupBy(
            to_zone("home_x").alias("home_zx"),
            to_zone("home_y").alias("home_zy"),
            to_zone("work_x").alias("work_zx"),
            to_zone("work_y").alias("work_zy"),
        )
        .agg(
            count("*").alias("commuters"),
            avg(cell_distance(cell("home_"), cell("work_"))).alias("mean_distance"),
        )
    )
    share = col("commuters") / F.sum("commuters").over(
        Window.partitionBy("home_zx", "home_zy")
    )
    return flows.select(
        "home_zx",
        "home_zy",
        "work_zx",
        "work_zy",
        "commuters",
        share.alias("share"),
        "mean_distance",
    )


def commute_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count commuters between zones, for transport planning."""
    return commute_flows(_load_anchors(Archive(spark, tables_dir)))


def residents_and_workers(anchors: DataFrame, grid: DataFrame) -> DataFrame:
    """Count residents and workers for every grid cell, both with and without its neighbouring cells."""
    places = stack(
        lit(2), lit("home"), "home_x", "home_y", lit("work"), "work_x", "work_y"
    )
    cell_counts = (
        anchors.select(places.alias("place", "x", "y"))
        .dropna()
        .groupBy("place", "x", "y")
        .count()
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    is_home = col("place") == "home"
    is_work = col("place") == "work"
    is_same_cell = (col("dx") == 0) & (col("dy") == 0)
    counts = (
        cell_counts.select("*", explode_neighbour_offsets())
        .groupBy((col("x") + col("dx")).alias("x"), (col("y") + col("dy")).alias("y"))
        .agg(
            sum_counts_if(is_home & is_same_cell).alias("residents"),
            sum_counts_if(is_work & is_same_cell).alias("workers"),
            sum_counts_if(is_home).alias("residents_near"),
            sum_counts_if(is_work).alias("workers_near"),
        )
    )
    return grid.select("x", "y").distinct().join(counts, ["x", "y"], "left").fillna(0)


def cell_residents_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report resident and worker counts per cell."""
    archive = Archive(spark, tables_dir)
    return residents_and_workers(_load_anchors(archive), archive.grid())


def find_relocations(
    old_dwell: DataFrame, new_homes: DataFrame, min_observations: int = 5
) -> DataFrame:
    """Find subscribers whose old and new home cells are neither the same nor adjacent.

    Each home must be observed at least ``min_observations`` times.
    """
    old_homes = top_n(
        merge_dwell(old_dwell), ["subscriber"], order_by_count_desc("times"), 1
    )

    def select_frequent_homes(homes: DataFrame, prefix: str) -> DataFrame:
        prefixed_cols = (
            col(name).alias(f"{prefix}_{name}") for name in ("x", "y", "times")
        )
        return homes.filter(col("times") >= min_observations).select(
            "subscriber", *prefixed_cols
        )

    joined = select_frequent_homes(old_homes, "old").join(
        select_frequent_homes(new_homes, "new"), "subscriber"
    )
    return joined.filter(~is_same_or_adjacent(cell("old_"), cell("new_")))


def anchor_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find subscribers who relocated between the historical dwell batches and the current logs."""
    archive = Archive(spark, tables_dir)
    return find_relocations(
        archive.dwell(), home_cells(presence_masks(archive.located_signals()))
    )


def anchor_history(
    spark: SparkSession,
    tables_dir: str,
    slot_ranges: SlotRanges = NIGHT_SLOTS,
    window_days: int = 7,
) -> DataFrame:
    """Build each subscriber's home cell history with validity periods, for point-in-time joins."""
    check_slot_ranges(slot_ranges)
    archive = Archive(spark, tables_dir)
    return anchor_periods(archive.signals(), archive.grid(), slot_ranges, window_days)
