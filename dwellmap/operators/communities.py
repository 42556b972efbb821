"""Detect connected communities in a weighted, undirected graph by modularity optimization.

The search refines an initial assignment and never lowers its modularity. It moves nodes to better
neighbouring communities, splits disconnected communities, and merges neighbours while modularity improves.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from dwellmap.operators.graph import connected_components
from dwellmap.sources.scratch import checkpoint_df, materialize

# Minimum modularity gain a sweep of node moves must achieve for another sweep to run.
MIN_SWEEP_GAIN = 0.01


def find_communities(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Refine a community assignment until no merge of two communities improves modularity.

    ``edges`` holds every edge in both directions as ``src``, ``dst`` and ``weight``, and is read
    many times. ``membership`` has each ``node``, its ``strength`` (weighted degree) and its
    initial ``community``. In the result, each community is labelled with its minimum node ID.
    """
    membership = materialize(membership)
    if total_weight := membership.agg(F.sum("strength")).first()[0]:
        membership = _move_nodes(edges, membership, float(total_weight))
        membership = _split_disconnected(edges, membership)
        membership = _merge_neighbours(edges, membership, float(total_weight))
    labels = membership.groupBy("community").agg(F.min("node").alias("name"))
    return membership.join(labels, "community").select(
        "node", "strength", col("name").alias("community")
    )


def _with_communities(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Add each edge's source community as ``home`` and its destination community as ``away``."""
    labels = membership.select("node", "community")
    return edges.join(labels.toDF("src", "home"), "src").join(
        labels.toDF("dst", "away"), "dst"
    )


def _move_nodes(
    edges: DataFrame, membership: DataFrame, total_weight: float
) -> DataFrame:
    """Move nodes to their best neighbouring community until the gain drops below ``MIN_SWEEP_GAIN``.

    Simultaneous moves can cancel each other out, so each sweep holds a third of the nodes fixed,
    and a sweep that lowers the modularity is discarded.
    """
    best_membership = membership
    best_modularity = -1.0
    sweep = 0
    while True:
        community_weights = checkpoint_df(
            _with_communities(edges, membership)
            .groupBy("src", "home", "away")
            .agg(F.sum("weight").alias("weight"))
        )
        modularity = _compute_modularity(community_weights, total_weight)
        if modularity < best_modularity + MIN_SWEEP_GAIN:
            return membership if modularity > best_modularity else best_membership
        best_membership = membership
        best_modularity = modularity
        sweep = sweep + 1

        volumes = (
            membership.groupBy("community")
            .agg(F.sum("strength"))
            .toDF("away", "volume")
        )
        is_same_community = col("home") == col("away")
        candidates = (
            community_weights.filter(
                is_same_community | (pmod(xxhash64("src", lit(sweep)), 3) > 0)
            )
            .union(membership.select("node", "community", "community", lit(0)))
            .join(membership.select(col("node").alias("src"), "strength"), "src")
            .join(volumes, "away")
        )
        volume_without_node = col("volume") - when(
            is_same_community, col("strength")
        ).otherwise(0)
        gain = col("weight") - col("strength") * (volume_without_node / total_weight)
        best_community = max_by("away", struct(gain, is_same_community, "away"))
        membership = materialize(
            candidates.groupBy("src", "strength")
            .agg(best_community)
            .toDF(*membership.columns)
        )


def _compute_modularity(community_weights: DataFrame, total_weight: float) -> float:
    internal_weight = F.sum(
        when(col("home") == col("away"), col("weight")).otherwise(0)
    )
    contribution = internal_weight / total_weight - F.pow(
        F.sum("weight") / total_weight, 2
    )
    return (
        community_weights.groupBy("home")
        .agg(contribution.alias("part"))
        .agg(F.sum("part"))
        .first()[0]
    )


def _split_disconnected(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Split each community into its connected components, which never lowers the modularity."""
    internal_edges = _with_communities(edges, membership).filter(
        col("home") == col("away")
    )
    components = membership.join(connected_components(internal_edges), "node", "left")
    return materialize(
        components.select(
            "node", "strength", coalesce("component", "node").alias("community")
        )
    )


def _merge_neighbours(
    edges: DataFrame, membership: DataFrame, total_weight: float
) -> DataFrame:
    """Merge communities into larger neighbours until no such merge improves modularity.

    A merge target is not itself merged into another community in the same iteration. When several
    communities share a target, each must still have a positive gain after the volume of the
    higher-ranked ones has been added.
    """
    while True:
        volumes = membership.groupBy("community").agg(F.sum("strength"))
        gain = col("weight") - col("own") * (col("other") / total_weight)
        proposals = checkpoint_df(
            _with_communities(edges, membership)
            .groupBy("home", "away")
            .agg(F.sum("weight").alias("weight"))
            .join(volumes.toDF("home", "own"), "home")
            .join(volumes.toDF("away", "other"), "away")
            .filter((gain > 0) & (struct("own", "home") < struct("other", "away")))
            .groupBy("home", "own")
            .agg(F.max(struct(gain.alias("gain"), "away", "other")).alias("wish"))
            .select("home", "own", "wish.*")
        )
        if proposals.isEmpty():
            return membership
        target_window = Window.partitionBy("away").orderBy(desc("gain"), "home")
        merges = (
            proposals.join(
                proposals.select(col("away").alias("home")), "home", "left_anti"
            )
            .withColumn("ahead", F.sum("own").over(target_window) - col("own"))
            .filter(col("gain") > col("own") * (col("ahead") / total_weight))
            .select(col("home").alias("community"), "away")
        )
        merged = membership.join(merges, "community", "left")
        membership = materialize(
            merged.select(
                "node", "strength", coalesce("away", "community").alias("community")
            )
        )
