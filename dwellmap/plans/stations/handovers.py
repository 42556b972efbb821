"""Handover analysis: neighbouring stations, ping-pong handovers, centrality and implausible jumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from dwellmap.feeds.archive import Archive
from dwellmap.functions.clock import seconds_between
from dwellmap.functions.geometry import great_circle_km, max_plausible_distance_km
from dwellmap.operators.graph import page_rank
from dwellmap.operators.lookup import broadcast_if_small
from dwellmap.operators.sequences import consecutive_pairs, with_neighbours


def handover_counts(
    signals: DataFrame, max_seconds: int = 1800, max_bounce_seconds: int = 120
) -> DataFrame:
    """Count handovers, bounces and distinct subscribers for each ordered pair of stations.

    A handover is two consecutive points at different stations, at most ``max_seconds`` apart. It is
    a bounce (ping-pong handover) if the next point is back at the first station within
    ``max_bounce_seconds`` of the first point.
    """
    lookahead_seconds = max(max_seconds, max_bounce_seconds)
    points = with_neighbours(
        signals, "subscriber", ["station"], lookahead_seconds, next=1, then=2
    )
    is_handover = (col("next.station") != col("station")) & (
        seconds_between("ts", "next.ts") <= max_seconds
    )
    is_bounce = (col("then.station") == col("station")) & (
        seconds_between("ts", "then.ts") <= max_bounce_seconds
    )
    return (
        points.filter(is_handover)
        .groupBy(
            col("station").alias("from_station"),
            col("next.station").alias("to_station"),
        )
        .agg(
            count("*").alias("handovers"),
            count_if(is_bounce).alias("bounces"),
            count_distinct("subscriber").alias("subscribers"),
        )
    )


def station_handovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count handovers between stations, to identify neighbours and unstable coverage."""
    return handover_counts(Archive(spark, tables_dir).signals())


def handover_page_rank(signals: DataFrame) -> DataFrame:
    """Compute station PageRank over handovers, weighted by distinct subscribers so no device dominates."""
    edges = handover_counts(signals).select("from_station", "to_station", "subscribers")
    return page_rank(edges.toDF("src", "dst", "weight")).toDF("station", "score")


def station_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank stations by centrality in the handover graph, to prioritise maintenance."""
    return handover_page_rank(Archive(spark, tables_dir).signals())


def jumps(signals: DataFrame, positions: DataFrame) -> DataFrame:
    """Find consecutive signals whose known station positions are too far apart for the elapsed time."""
    signals_with_coords = signals.join(broadcast_if_small(positions), "station")
    pairs = consecutive_pairs(
        signals_with_coords, "subscriber", ["station", "lon", "lat"]
    )
    distance_km = great_circle_km("lon", "lat", "next.lon", "next.lat")
    has_moved = col("station") != col("next.station")
    return pairs.filter(
        has_moved
        & (distance_km > max_plausible_distance_km(seconds_between("ts", "next.ts")))
    ).select(
        "subscriber",
        col("ts").alias("from_ts"),
        col("station").alias("from_station"),
        col("next.ts").alias("to_ts"),
        col("next.station").alias("to_station"),
        distance_km.alias("km"),
    )


def impossible_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag jumps that indicate cloned numbers, decoding errors or incorrect station coordinates."""
    archive = Archive(spark, tables_dir)
    return jumps(archive.signals(), archive.positions())
