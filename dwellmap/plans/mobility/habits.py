"""Subscriber mobility patterns: most frequent cell by time slot, mobility metrics and regular places."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    log2,
    row_number,
    sqrt,
    struct,
)

from dwellmap.feeds.archive import Archive
from dwellmap.functions.clock import is_weekend
from dwellmap.operators.anchors import order_by_count_desc
from dwellmap.operators.graph import with_adjacent_cell_group
from dwellmap.operators.presence import presence_masks, presences
from dwellmap.operators.ranking import top_n
from dwellmap.sources.scratch import checkpoint_df


def most_frequent_cells(presence: DataFrame) -> DataFrame:
    """Return each subscriber's most frequent cell per slot, separately for weekdays and weekends.

    ``days_there`` counts the days with a presence in that cell. ``days_seen`` counts the days with
    a presence in any cell.
    """
    group_keys = ["subscriber", "weekend", "slot"]
    day_slot_window = Window.partitionBy("subscriber", "slot", "day").orderBy("x", "y")
    cell_counts = (
        presence.repartition("subscriber", "slot")
        .withColumn("weekend", is_weekend("day"))
        .withColumn("first_of_day", row_number().over(day_slot_window) == 1)
        .groupBy(*group_keys, "x", "y")
        .agg(
            count("*").cast("int").alias("days_there"),
            count_if("first_of_day").alias("days_seen"),
        )
        .withColumn(
            "days_seen",
            F.sum("days_seen").over(Window.partitionBy(*group_keys)).cast("int"),
        )
    )
    return top_n(cell_counts, group_keys, order_by_count_desc("days_there"), 1).drop(
        "rank"
    )


def usual_cell_by_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each subscriber's usual cell per half-hour slot and how often they are seen there."""
    return most_frequent_cells(presences(Archive(spark, tables_dir).located_signals()))


def _visited_cells(masks: DataFrame) -> DataFrame:
    """Count ``presences`` and ``days`` per subscriber and cell. Grid size bounds rows per subscriber."""
    return masks.groupBy("subscriber", "x", "y").agg(
        F.sum(bit_count("slots")).alias("presences"), count("*").alias("days")
    )


def compute_mobility_metrics(masks: DataFrame) -> DataFrame:
    """Compute the cell count, centroid, radius of gyration and entropy of each subscriber's presences."""
    subscriber_window = Window.partitionBy("subscriber")
    n, total = col("presences"), col("total")
    # Subtract the centroid before squaring to avoid losing precision far from the origin.
    cells = _visited_cells(masks).withColumn("total", F.sum(n).over(subscriber_window))
    cells = cells.withColumns(
        {
            f"centre_{axis}": F.sum(n * col(axis)).over(subscriber_window) / total
            for axis in "xy"
        }
    )
    squared_distance = sum(F.pow(col(axis) - col(f"centre_{axis}"), 2) for axis in "xy")
    return cells.groupBy("subscriber").agg(
        F.sum(n).alias("presences"),
        count("*").alias("cells"),
        F.max("centre_x").alias("centre_x"),
        F.max("centre_y").alias("centre_y"),
        sqrt(F.sum(n / total * squared_distance)).alias("radius"),
        F.sum(n / total * log2(total / n)).alias("entropy"),
    )


def mobility_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the range and diversity of each subscriber's movement."""
    return compute_mobility_metrics(
        presence_masks(Archive(spark, tables_dir).located_signals())
    )


def regular_places(masks: DataFrame, min_days: int = 3) -> DataFrame:
    """Merge adjacent cells that a subscriber visited on at least ``min_days`` days into ranked places.

    Each place is identified by its cell with the most presences.
    """
    regular_cells = checkpoint_df(_visited_cells(masks).filter(col("days") >= min_days))
    places = (
        with_adjacent_cell_group(regular_cells, ["subscriber"])
        .groupBy("subscriber", "group")
        .agg(
            F.min(struct(-col("presences"), "x", "y")).alias("main"),
            count("*").alias("cells"),
            F.sum("presences").alias("presences"),
        )
        .select("subscriber", "main.x", "main.y", "cells", "presences")
    )
    rank = row_number().over(
        Window.partitionBy("subscriber").orderBy(*order_by_count_desc("presences"))
    )
    return places.select(
        "subscriber", rank.alias("rank"), "x", "y", "cells", "presences"
    )


def subscriber_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each subscriber's adjacent, regularly visited cells into any number of places."""
    return regular_places(presence_masks(Archive(spark, tables_dir).located_signals()))
