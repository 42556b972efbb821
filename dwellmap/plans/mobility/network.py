"""Graph analysis of the city, with cells as nodes and observed subscriber moves as edges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from dwellmap.feeds.archive import Archive
from dwellmap.functions.clock import seconds_between
from dwellmap.functions.geometry import cell, to_tile
from dwellmap.operators.communities import find_communities
from dwellmap.operators.graph import shortest_paths
from dwellmap.operators.moves import cell_moves, build_movement_edges
from dwellmap.operators.sequences import with_neighbours
from dwellmap.sources.scratch import checkpoint_df, materialize


def _median_durations(histogram: DataFrame, min_moves: int) -> DataFrame:
    """Compute each edge's ``cost`` as the exact lower median of its move duration histogram."""
    edge_window = Window.partitionBy("src", "dst")
    return (
        histogram.withColumn("moves", F.sum("count").over(edge_window))
        .withColumn("so_far", F.sum("count").over(edge_window.orderBy("seconds")))
        .filter((col("moves") >= min_moves) & (2 * col("so_far") >= col("moves")))
        .groupBy("src", "dst")
        .agg(F.min("seconds").alias("cost"))
    )


def travel_times(
    located: DataFrame, min_moves: int = 3, max_seconds: int = 1800
) -> DataFrame:
    """Compute the shortest travel time from the cell with the most subscribers to each reachable cell.

    An edge requires at least ``min_moves`` moves lasting 1 to ``max_seconds`` seconds. Its cost is
    their median duration.
    """
    steps = with_neighbours(
        located, "subscriber", ["x", "y"], max_seconds, next=1
    ).select(
        "subscriber",
        cell().alias("src"),
        cell("next.").alias("dst"),
        seconds_between("ts", "next.ts").alias("seconds"),
    )
    # Grouping sets compute visitors per cell and durations per edge in a single pass over the log.
    grouping_sets = [("src", "subscriber"), ("src", "dst", "seconds")]
    counts = checkpoint_df(steps.groupingSets(grouping_sets, *steps.columns).count())
    visitor_counts = counts.groupBy("src").agg(count("subscriber").alias("audience"))
    source_node = (
        visitor_counts.orderBy(desc("audience"), "src")
        .limit(1)
        .select(col("src").alias("node"))
    )
    histogram = counts.filter((col("seconds") > 0) & (col("src") != col("dst")))
    paths = shortest_paths(_median_durations(histogram, min_moves), source_node)
    return paths.select("node.*", col("cost").alias("seconds"), "hops")


def cell_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the travel time from the busiest cell to each reachable cell."""
    return travel_times(Archive(spark, tables_dir).located_signals())


def detect_districts(located: DataFrame, initial_tile_size: int = 16) -> DataFrame:
    """Group cells into connected districts by community detection, each identified by its first cell.

    An edge's weight is the number of subscribers who moved along it in either direction.
    Communities are initialised as square tiles of side ``initial_tile_size``, so the final
    modularity is never lower than that of the tiling.
    """
    edges = materialize(build_movement_edges(cell_moves(located)))
    tile = struct(
        *(to_tile(f"node.{axis}", initial_tile_size).alias(axis) for axis in "xy")
    )
    nodes = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    return find_communities(edges, nodes.withColumn("community", tile)).select(
        "node.*",
        "strength",
        col("community.x").alias("district_x"),
        col("community.y").alias("district_y"),
    )


def mobility_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divide the city into planning districts based on observed travel."""
    return detect_districts(Archive(spark, tables_dir).located_signals())
