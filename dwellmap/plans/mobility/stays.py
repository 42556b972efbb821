"""Stay detection and aggregation of the trips between stays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, count, count_distinct, hour, lead, struct

from dwellmap.feeds.archive import Archive
from dwellmap.functions.clock import seconds_between
from dwellmap.functions.geometry import cell, is_same_or_adjacent, to_zone
from dwellmap.operators.sequences import find_long_runs


def find_stays(
    located: DataFrame, max_gap: int = 14_400, min_seconds: int = 1800
) -> DataFrame:
    """Find stays in one cell lasting at least ``min_seconds``, with no signal gap over ``max_gap``."""
    return find_long_runs(located, "subscriber", ["x", "y"], max_gap, min_seconds)


def stay_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment each subscriber's track into stays, each with a cell, start time and end time."""
    return find_stays(Archive(spark, tables_dir).located_signals())


def trips_between_zones(stays: DataFrame, max_seconds: int = 21_600) -> DataFrame:
    """Aggregate trips by origin zone, destination zone and departure hour.

    A trip connects a stay to the next one, provided it starts within ``max_seconds`` in a different,
    non-adjacent cell. Stays do not overlap, so the date range bounds the rows per subscriber.
    """
    next_stay = lead(struct("start_ts", "x", "y")).over(
        Window.partitionBy("subscriber").orderBy("start_ts")
    )
    duration = seconds_between("end_ts", "next.start_ts")
    return (
        stays.withColumn("next", next_stay)
        .filter(~is_same_or_adjacent(cell(), "next") & (duration <= max_seconds))
        .groupBy(
            to_zone("x").alias("from_zx"),
            to_zone("y").alias("from_zy"),
            to_zone("next.x").alias("to_zx"),
            to_zone("next.y").alias("to_zy"),
            hour("end_ts").alias("depart_hour"),
        )
        .agg(
            count("*").alias("trips"),
            count_distinct("subscriber").alias("subscribers"),
            avg(duration).alias("mean_seconds"),
        )
    )


def trip_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the origin-destination matrix of trips between stays."""
    return trips_between_zones(stay_episodes(spark, tables_dir))
