"""Find links within a cluster of near duplicates using each row's differences from the cluster centroid.

At a threshold of ``p / q``, two sets link if ``(q + p) * |A ^ B| <= (q - p) * (|A| + |B|)``. Replacing each
set with its symmetric difference ``D`` from a centroid preserves ``A ^ B``. A row's ``excess`` is
``(q + p) * |D| - (q - p) * size``, and two rows link if and only if their excesses sum to at most
``2 * (q + p)`` times the number of differences they share. Hence:

* Pairs whose excesses sum to zero or less are guaranteed to link. A histogram counts them without a product.
* Differences unique to one row are dropped, as are rows with too few remaining differences.
* Rows with the same excess and shared differences are deduplicated into one *pattern*.
* Only the patterns are multiplied, and they have a few entries where the full sets have hundreds.

Cluster assignment (the ``crowd`` column) affects performance only, never the result.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dwellmap.llm.incidence import find_pairs_with_min_overlap, union_components
from dwellmap.operators.lookup import skew_join_groups
from dwellmap.operators.ranking import top_n
from dwellmap.sources.scratch import materialize

# Patterns are much smaller than full sets, so a block holds this many patterns in place of each full row,
# or fewer if they average more than 32 entries.
_PATTERNS_PER_ROW = 16
_PATTERN_ENTRIES = 32

# Blocks grow to that size only once a cluster has this many, so its tiles are distributed across many tasks.
_MAX_FINE_BLOCKS = 8


def find_cluster_members(
    matrix: DataFrame, leaders: DataFrame, clusters: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``row``, ``copies``, ``crowd``, ``differences`` and ``excess`` for rows near a cluster centroid.

    ``leaders`` holds each row's ``leader``, and ``clusters`` holds ``n_rows`` for each leader that seeds a
    cluster. The centroid is the set of columns present in most of that leader's rows. A near duplicate whose
    leader column was edited out has a different leader, so each row is assigned to the largest cluster whose
    centroid contains its leader, unless its own leader's centroid is closer by more than the link distance.
    """
    seed_rows = leaders.join(clusters, "leader").withColumnRenamed("leader", "crowd")
    entries = matrix.join(seed_rows.hint("shuffle_hash"), "row").withColumn(
        "column", explode("columns")
    )
    column_counts = entries.groupBy("crowd", "n_rows", "column").count()
    majority_columns = materialize(
        column_counts.filter(2 * col("count") > col("n_rows"))
    )
    centroids = materialize(
        majority_columns.groupBy("crowd").agg(collect_list("column").alias("centre"))
    )
    largest = majority_columns.groupBy("column").agg(
        max_by("crowd", struct("n_rows", "crowd")).alias("largest")
    )
    own_cluster = when(isnotnull("n_rows"), col("leader"))
    candidates = materialize(
        largest.withColumnRenamed("column", "leader")
        .join(clusters, "leader", "left")
        .select(
            "leader",
            "largest",
            explode(array_distinct(array("largest", own_cluster))).alias("crowd"),
        )
    )

    p, q = threshold.as_integer_ratio()
    size, n_differences = (
        F.size(name).cast("bigint") for name in ("columns", "differences")
    )
    differences = concat(
        array_except("centre", "columns"), array_except("columns", "centre")
    )
    scored = (
        matrix.join(leaders.join(candidates, "leader").hint("shuffle_hash"), "row")
        .join(centroids, "crowd")
        .withColumn("differences", differences)
        .withColumn("excess", (q + p) * n_differences - (q - p) * size)
        .withColumn(
            "bonus",
            when(col("crowd") == col("largest"), 2 * (q - p) * size).otherwise(0),
        )
        .withColumn("near", 2 * n_differences <= size)
    )
    best_matches = top_n(
        scored, ["row"], [desc("near"), col("excess") - col("bonus"), "crowd"], 1
    )
    return materialize(
        best_matches.filter("near").select(
            "row", "copies", "crowd", "differences", "excess"
        )
    )


def _find_guaranteed_links(members: DataFrame) -> DataFrame:
    """Find links whose excesses sum to zero or less. Any row with such a link also links to the most central row.

    Each window partition holds two rows per distinct excess, so its size is bounded by the text length.
    """
    histogram = members.groupBy("crowd", "excess").agg(
        F.sum("copies").alias("n"), F.min("row").alias("root")
    )
    limits = histogram.select("crowd", -col("excess"), lit(0), lit(None))
    running_window = Window.partitionBy("crowd").orderBy("excess")
    running_totals = (
        histogram.union(limits)
        .withColumns(
            {
                "total": F.sum("n").over(running_window),
                "root": first("root", True).over(running_window),
            }
        )
        .filter(col("n") == 0)
        .withColumn("excess", -col("excess"))
    )
    n_links = col("total") - when(col("excess") <= 0, col("copies")).otherwise(0)
    linked = members.join(materialize(running_totals), ["crowd", "excess"]).filter(
        n_links > 0
    )
    return linked.select("row", "root", n_links.alias("n_links"))


def _find_unresolved_rows(
    members: DataFrame, overlap_weight: int, count_links: bool
) -> DataFrame:
    """Return rows that could gain links from shared differences, with those differences and their ``pattern``.

    Pairs of ``in_core`` rows need no product: they are guaranteed to link, or at least to be connected.
    """
    excess_bounds = members.groupBy("crowd").agg(
        F.min("excess").alias("least"), F.max("excess").alias("most")
    )
    core_limit = lit(0) if count_links else -col("least")
    rows = members.join(
        materialize(excess_bounds.filter(col("most") > core_limit)), "crowd"
    )
    unique_differences = (
        rows.select("crowd", "row", explode("differences").alias("column"))
        .groupBy("crowd", "column")
        .agg(count("*").alias("n_rows"), F.min("row").alias("row"))
        .filter(col("n_rows") == 1)
        .groupBy("row")
        .agg(collect_list("column").alias("private"))
    )
    shared = sort_array(coalesce(array_except("differences", "private"), "differences"))
    min_pair_excess = greatest(col("excess") + col("least"), lit(1))
    hash_parts = (
        xxhash64(lit(part), "crowd", "excess", "shared").alias(part)
        for part in ("high", "low")
    )
    return (
        rows.join(unique_differences.hint("shuffle_hash"), "row", "left")
        .withColumns({"shared": shared, "in_core": col("excess") <= core_limit})
        .filter(overlap_weight * F.size("shared").cast("bigint") >= min_pair_excess)
        .select(
            "row",
            "copies",
            "crowd",
            "shared",
            "excess",
            "in_core",
            struct(*hash_parts).alias("pattern"),
        )
    )


def _assign_patterns_to_tiles(patterns: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each pattern to its tiles, keyed by blocks ``low`` and ``high``. Skip pairs of core blocks."""

    def count_blocks(in_core: bool) -> Column:
        n_entries = when(
            col("in_core") == in_core, greatest(F.size("shared"), lit(_PATTERN_ENTRIES))
        )
        n_fine_blocks = F.sum(n_entries.otherwise(0)) / (_PATTERN_ENTRIES * block_rows)
        return ceil(
            greatest(
                n_fine_blocks / _PATTERNS_PER_ROW,
                least(n_fine_blocks, lit(_MAX_FINE_BLOCKS)),
            )
        )

    sizes = patterns.groupBy("crowd").agg(
        count_blocks(False).alias("n_outer"), count_blocks(True).alias("n_core")
    )
    in_core = col("in_core")
    n_outer = col("n_outer")
    n_core = col("n_core")
    row_hash = xxhash64("row")
    own_block = when(in_core, n_outer + pmod(row_hash, n_core)).otherwise(
        pmod(row_hash, n_outer)
    )
    n_paired_blocks = when(in_core, n_outer).otherwise(n_outer + n_core)
    return (
        patterns.join(materialize(sizes.filter(n_outer > 0)), "crowd")
        .withColumn("visited", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": least(own_block, "visited"), "high": greatest(own_block, "visited")}
        )
        .withColumns(
            {"in_low": own_block == col("low"), "in_high": own_block == col("high")}
        )
        .select(
            "crowd",
            "low",
            "high",
            "in_low",
            "in_high",
            "row",
            "copies",
            "shared",
            "excess",
        )
    )


def _multiply_tiles(members: DataFrame, overlap_weight: int) -> DataFrame:
    """Return ``n_links``, excluding guaranteed links, and a connected ``root`` per tile and pattern ``row``."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        rows, copies, excess = (
            tile[name].to_numpy() for name in ("row", "copies", "excess")
        )
        in_low = tile["in_low"].to_numpy()
        in_high = tile["in_high"].to_numpy()
        sides = (np.flatnonzero(in_low), np.flatnonzero(in_high))
        is_diagonal = (in_low & in_high).any()
        roots = np.arange(len(rows))
        n_links = np.zeros(len(rows), np.int64)
        for left, right in find_pairs_with_min_overlap(
            tile["shared"].combine_chunks(), *sides, excess, overlap_weight
        ):
            np.add.at(n_links, left, copies[right])
            if not is_diagonal:
                np.add.at(n_links, right, copies[left])
            union_components(roots, left, right)
        return pa.table({"row": rows, "root": rows[roots], "n_links": n_links}).filter(
            n_links > 0
        )

    tiles = members.groupBy("crowd", "low", "high")
    return tiles.applyInArrow(multiply_tile, "row bigint, root bigint, n_links bigint")


def find_intra_cluster_links(
    members: DataFrame, threshold: Fraction, block_rows: int, count_links: bool
) -> DataFrame:
    """Return ``row`` to ``root`` edges with the same connected components as the intra-cluster links.

    With ``count_links``, summing ``n_links`` over a row's edges gives the number of documents it links to in
    other rows of its cluster. Otherwise, the core includes every row guaranteed to link to the most central row.
    """
    weight = 2 * sum(threshold.as_integer_ratio())
    guaranteed = _find_guaranteed_links(members)
    rows = materialize(_find_unresolved_rows(members, weight, count_links))
    if rows.filter(~col("in_core")).isEmpty():
        return guaranteed
    patterns = materialize(
        rows.groupBy("pattern", "crowd", "shared", "excess", "in_core").agg(
            F.min("row").alias("row"),
            F.sum("copies").alias("copies"),
            count("*").alias("n_rows"),
        )
    )
    products = materialize(
        _multiply_tiles(_assign_patterns_to_tiles(patterns, block_rows), weight)
    )
    totals = patterns.join(
        products.groupBy("row").agg(F.sum("n_links").alias("total")), "row"
    )
    linked_patterns = totals.select(
        "pattern", "n_rows", col("row").alias("root"), "total"
    )
    has_self_link = (2 * col("excess")).between(
        1, weight * F.size("shared").cast("bigint")
    )
    self_links = rows.select(
        "row", "pattern", when(has_self_link, col("copies")).otherwise(0).alias("own")
    )
    n_links = col("total") - col("own")
    row_links = skew_join_groups(
        self_links, linked_patterns, ["pattern"], "n_rows"
    ).select("row", "root", n_links)
    return guaranteed.union(row_links).union(products.withColumn("n_links", lit(0)))
