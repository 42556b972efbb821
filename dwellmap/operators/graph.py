"""Graph algorithms implemented as iterative joins and aggregations over an edge table ``src``, ``dst``.

Nodes may be of any orderable type. Each algorithm runs until convergence and truncates its lineage
by checkpointing to the shared scratch directory. Neighbours are always aggregated, never collected,
so a hub with millions of edges needs no special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    stack,
    struct,
    when,
)

from dwellmap.functions.geometry import explode_neighbour_offsets
from dwellmap.operators.lookup import materialize_lookup
from dwellmap.sources.scratch import checkpoint_df, materialize

STEPS_PER_CHECKPOINT = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    endpoints = stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in ("src", "dst"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each non-isolated ``node``, labelled with its minimum node ID.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which rewire edges
    towards lower node IDs until each component is a star. The number of edges never grows, and the
    number of iterations is logarithmic in the length of the longest path.
    """
    current_edges = edges.filter(col("src") != col("dst")).select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    while True:
        current_edges = materialize(current_edges.distinct())
        nodes = checkpoint_df(
            symmetrize_edges(current_edges)
            .groupBy(col("src").alias("node"))
            .agg(F.min(least("src", "dst")).alias("lowest"), count("*").alias("degree"))
        )
        if nodes.filter((col("lowest") < col("node")) & (col("degree") > 1)).isEmpty():
            return nodes.select("node", col("lowest").alias("component"))
        large_star = (
            current_edges.join(nodes, col("dst") == col("node"))
            .select("src", "lowest")
            .distinct()
        )
        min_neighbours = large_star.groupBy("src").agg(F.min("lowest").alias("dst"))
        leaf = when(col("lowest") == col("dst"), col("src")).otherwise(col("lowest"))
        current_edges = large_star.join(min_neighbours, "src").select(
            leaf.alias("src"), "dst"
        )


def with_adjacent_cell_group(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a ``group`` column identifying each connected component of adjacent cells, per key.

    ``cells`` has one row per key and cell, and is read several times. The group ID is a
    struct of the keys and the group's minimum cell.
    """
    nodes = cells.withColumn("node", struct(*keys, "x", "y"))
    forward_offsets = nodes.select("*", explode_neighbour_offsets()).filter(
        3 * col("dx") + col("dy") > 0
    )
    neighbour_candidates = forward_offsets.select(
        *keys,
        (col("x") + col("dx")).alias("x"),
        (col("y") + col("dy")).alias("y"),
        col("node").alias("src"),
    )
    edges = neighbour_candidates.join(nodes, [*keys, "x", "y"]).select(
        "src", col("node").alias("dst")
    )
    return nodes.join(connected_components(edges), "node", "left").select(
        *cells.columns, coalesce("component", "node").alias("group")
    )


def _propagate_until_converged(
    state: DataFrame, edges: DataFrame, results: Sequence[Column], moving: Column
) -> DataFrame:
    """Propagate node state along the edges and aggregate the messages until no node matches ``moving``."""
    edges = materialize_lookup(edges)
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            state = (
                state.join(edges, "src").groupBy(col("dst").alias("src")).agg(*results)
            )
        state = checkpoint_df(state)
        if state.filter(moving).isEmpty():
            return state


def _self_loop_value(col_name: str) -> Column:
    """Return an aggregate expression for the value a node received over its self-loop.

    With a self-loop on every node, an iteration reads the previous state only once, so the query
    plan stays linear across iterations.
    """
    return F.min(when(col("src") == col("dst"), col(col_name)))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Edges must have a positive ``weight``.

    Scores sum to 1, and each is within the relative ``tolerance`` of its limit. The iteration solves
    ``v = 1 + damping * P'v``; teleports from dangling nodes are uniform, so they only rescale ``v``.
    Once the residual is at most ``e`` for every node, each entry is within a factor ``1 +/- e`` of
    the solution, and normalising at most doubles that error.
    """
    edges = checkpoint_df(edges.withColumn("weight", col("weight").cast("double")))
    endpoints = stack(lit(2), "src", "weight", "dst", lit(0.0)).alias("src", "weight")
    nodes = (
        edges.select(endpoints).groupBy("src").agg(F.sum("weight").alias("outgoing"))
    )
    transition_prob = (col("weight") / col("outgoing")).alias("share")
    self_loops = nodes.select("src", "src", lit(0.0))
    transitions = (
        edges.join(nodes, "src").select("src", "dst", transition_prob).union(self_loops)
    )

    initial_state = nodes.select("src", lit(1 / (1 - damping)).alias("visits"))
    visits = 1 + damping * F.sum(col("visits") * col("share"))
    final_state = _propagate_until_converged(
        initial_state,
        transitions,
        results=(visits.alias("visits"), _self_loop_value("visits").alias("before")),
        moving=F.abs(col("visits") - col("before")) > tolerance / (2 + tolerance),
    )
    score = col("visits") / final_state.agg(F.sum("visits")).scalar()
    return final_state.select(col("src").alias("node"), score.alias("score"))


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from any origin to each reachable ``node``, with the fewest ``hops`` at that cost.

    Edges have a non-negative integer ``cost``; ``origins`` has the column ``node``.
    """
    source_nodes = checkpoint_df(origins.select(col("node").alias("src")))
    zero_distance = (lit(0).cast("bigint").alias("cost"), lit(0).alias("hops"))
    edge_and_self_loop = array(
        struct(
            "src", "dst", col("cost").cast("bigint").alias("cost"), lit(1).alias("hops")
        ),
        struct(col("dst").alias("src"), "dst", *zero_distance),
    )
    all_edges = (
        edges.select(inline(edge_and_self_loop))
        .union(source_nodes.select("src", "src", *zero_distance))
        .distinct()
    )

    candidate_distance = struct(
        *((col(f"best.{c}") + col(c)).alias(c) for c in ("cost", "hops"))
    )
    final_state = _propagate_until_converged(
        source_nodes.withColumn("best", struct(*zero_distance)),
        all_edges,
        results=(
            F.min(candidate_distance).alias("best"),
            _self_loop_value("best").alias("before"),
        ),
        moving=~col("best").eqNullSafe(col("before")),
    )
    return final_state.select(col("src").alias("node"), "best.*")
