"""Reconstruct likely cell-by-cell routes from a subscriber's sparse, noisy signals.

One subscriber's signals are too sparse to determine a route, but the moves of all subscribers
approximate the road network. Each gap is split recursively at the waypoint with the most support
from trips linking it to both endpoints. The remaining hops are interpolated linearly. A waypoint
lies in the bounding box of its endpoints, so a route is monotonic on both axes and never revisits a cell.
"""

from collections.abc import Callable
from math import pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    posexplode,
    rint,
    sequence,
    struct,
    when,
)

from dwellmap.feeds.archive import Archive
from dwellmap.feeds.dictionaries import find_cosited_stations
from dwellmap.functions.geometry import (
    CELL_KM,
    EARTH_RADIUS_KM,
    cell_distance,
    steps_apart,
    is_reachable,
)
from dwellmap.operators.graph import symmetrize_edges
from dwellmap.operators.keyed import union_batches
from dwellmap.operators.lookup import materialize_lookup
from dwellmap.operators.moves import cell_moves, build_movement_edges, remove_ping_pong
from dwellmap.operators.presence import locate_signals
from dwellmap.sources.scratch import checkpoint_df

# During a longer signal gap the subscriber could have been anywhere, so the route is only a best guess.
LONG_GAP_SECONDS = 2 * 3600
# Slower moves may include a stop elsewhere, so they are excluded when learning the road network.
DIRECT_MOVE_SECONDS = 1800

# Detour penalty: a waypoint that lengthens the route by 10% keeps about half of its support.
_DETOUR_EXPONENT = 8
_SPLITS_PER_CHECKPOINT = 8


def find_legs(located: DataFrame) -> DataFrame:
    """Return the cell transitions left after removing ping-pong handovers, classified by ``kind``.

    A leg is ``ordinary``, follows a ``long_gap``, or is a physically impossible ``jump``.
    """
    moves = cell_moves(checkpoint_df(remove_ping_pong(located)), within=None)
    seconds = col("seconds")
    is_valid_distance = cell_distance("src", "dst") * CELL_KM <= pi * EARTH_RADIUS_KM
    is_feasible = (
        (seconds > 0) & is_reachable("src", "dst", seconds) & is_valid_distance
    )
    kind = (
        when(~is_feasible, "jump")
        .when(seconds > LONG_GAP_SECONDS, "long_gap")
        .otherwise("ordinary")
    )
    return moves.withColumn("kind", kind)


def _lies_between(axis: str) -> Column:
    endpoints = (f"src.{axis}", f"dst.{axis}")
    return col(f"via.{axis}").between(least(*endpoints), greatest(*endpoints))


def _straightness(length: Callable[[str, str], Column]) -> Column:
    return F.pow(
        length("src", "dst") / (length("src", "via") + length("via", "dst")),
        _DETOUR_EXPONENT,
    )


def learn_waypoints(gaps: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the best waypoint ``via``, if any, for each gap ``src``, ``dst``, in both directions.

    A waypoint shares an edge with each endpoint and lies between them on both axes. Its score is
    higher when more subscribers used both edges, the detour in distance and cell steps is smaller,
    and the gap is split more evenly. Candidates are generated from the lower-degree endpoint to
    limit fan-out at hubs.
    """
    degrees = edges.groupBy("src").count()
    should_swap = struct("src_links", "src") > struct("dst_links", "dst")
    src, dst = col("src"), col("dst")
    oriented_gaps = (
        gaps.filter(steps_apart(src, dst) > 1)
        .join(degrees.toDF("src", "src_links"), "src")
        .join(degrees.toDF("dst", "dst_links"), "dst")
        .select(
            when(should_swap, dst).otherwise(src).alias("src"),
            when(should_swap, src).otherwise(dst).alias("dst"),
        )
        .distinct()
    )
    straightness = _straightness(cell_distance) * _straightness(steps_apart)
    split_balance = least(cell_distance("src", "via"), cell_distance("via", "dst"))
    support = straightness * split_balance * col("people_in") * col("people_out")
    # The input is small but expensive to process, so fix the partition count to prevent AQE coalescing.
    num_partitions = gaps.sparkSession.sparkContext.defaultParallelism
    return symmetrize_edges(
        oriented_gaps.repartition(num_partitions, "src", "dst")
        .join(edges.toDF("src", "via", "people_in"), "src")
        .filter(_lies_between("x") & _lies_between("y"))
        .join(edges.toDF("via", "dst", "people_out"), ["via", "dst"])
        .groupBy("src", "dst")
        .agg(max_by("via", struct(support, "via")).alias("via"))
    )


def _split_gaps_into_hops(gaps: DataFrame, waypoints: DataFrame) -> DataFrame:
    """Split each gap into hops from ``start`` to ``end``, until no hop has a waypoint left."""

    def make_hop(start: str, end: str) -> Column:
        return struct(col(start).alias("start"), col(end).alias("end"))

    sub_hops = array(make_hop("start", "via"), make_hop("via", "end"))
    split_hops = inline(
        when(isnull("via"), array(make_hop("start", "end"))).otherwise(sub_hops)
    )
    lookup = waypoints.toDF("start", "end", "via")
    hops = gaps.withColumns({"start": col("src"), "end": col("dst")})
    completed = []
    while True:
        for _ in range(_SPLITS_PER_CHECKPOINT):
            joined = hops.join(lookup, ["start", "end"], "left")
            hops = joined.select("src", "dst", split_hops, isnull("via").alias("whole"))
        hops = checkpoint_df(hops)
        completed.append(hops.filter("whole"))
        hops = hops.filter(~col("whole"))
        if hops.isEmpty():
            return union_batches(*completed)


def _rasterize_hops(hops: DataFrame) -> DataFrame:
    """Rasterize each route's hops into straight lines of adjacent cells, numbered by ``step`` from 0."""
    length, offset = col("length"), col("along")
    route_window = Window.partitionBy("src", "dst").orderBy(
        cell_distance("src", "start")
    )
    preceding_steps = F.sum(length).over(route_window) - length
    first_offset = when(col("start") == col("src"), 0).otherwise(1)

    def interpolate(axis: str) -> Column:
        start = col(f"start.{axis}")
        end = col(f"end.{axis}")
        return (start + rint((end - start) * offset / length)).cast("int").alias(axis)

    evidence = (
        when(
            (offset == 0) | ((offset == length) & (col("end") == col("dst"))),
            "observed",
        )
        .when(offset == length, "learned")
        .otherwise("interpolated")
    )
    step = (col("before") + offset).cast("int").alias("step")
    return (
        hops.withColumn("length", steps_apart("start", "end"))
        .withColumn("before", preceding_steps)
        .withColumn("along", explode(sequence(first_offset, length)))
        .select(
            "src",
            "dst",
            step,
            interpolate("x"),
            interpolate("y"),
            evidence.alias("evidence"),
        )
    )


def route_legs(legs: DataFrame, known_legs: DataFrame) -> DataFrame:
    """Expand each leg into a route of adjacent cells, using waypoints learned from ``known_legs``.

    ``evidence`` is *observed* at a leg's endpoints, *learned* at waypoints and *interpolated* in
    between. A jump yields only its two endpoints. Each distinct pair of endpoints is routed once,
    regardless of how many legs share it.
    """
    is_feasible = col("kind") != "jump"
    direct_legs = known_legs.filter(
        is_feasible & (col("seconds") <= DIRECT_MOVE_SECONDS)
    )
    edges = materialize_lookup(build_movement_edges(direct_legs))
    gaps = legs.filter(is_feasible).select("src", "dst").distinct()
    waypoints = materialize_lookup(
        learn_waypoints(gaps.union(edges.select("src", "dst")), edges)
    )
    routed = legs.filter(is_feasible).join(
        _rasterize_hops(_split_gaps_into_hops(gaps, waypoints)), ["src", "dst"]
    )
    endpoints = legs.filter(~is_feasible).select(
        "*", posexplode(array("src", "dst")).alias("step", "end")
    )
    jumps = endpoints.select(
        *legs.columns, "step", "end.*", lit("observed").alias("evidence")
    )
    return routed.unionByName(jumps).drop("src", "dst", "seconds")


def route_reconstruction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the route of every move in both signalling logs."""
    archive = Archive(spark, tables_dir)
    grid = archive.grid()
    grid = grid.unionByName(find_cosited_stations(grid, archive.positions()))
    legs = checkpoint_df(find_legs(locate_signals(archive.sightings(), grid)))
    return route_legs(legs, known_legs=legs)
