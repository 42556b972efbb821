"""Exact top-k inner product search, using a dual-tree algorithm whose top level runs in Spark.

Queries and data are indexed together: each row is assigned to the nearest of a bounded number of centres,
and each centre defines a query node and a data node with their own covering radii. An initial search of
one seed block gives each query a lower bound on its kth score. Node pairs that cannot reach the minimum
bound of their queries are pruned before their rows are shuffled, and the rest are searched tile by tile.

Large nodes are hash-partitioned into blocks of bounded size, which avoids skew even if one vector makes up
a third of the table. Each block's tree is built once and shuffled to its tiles as one serialized row.
Each tile returns at most ``k`` rows per query, which Spark then ranks.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from dwellmap.llm.corpus import read_embeddings, configure_arrow_batch_size
from dwellmap.llm.cover_tree import (
    LEAF_SIZE,
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    score_upper_bounds,
    select_separated_centres,
)
from dwellmap.operators.ranking import top_n
from dwellmap.sources.scratch import checkpoint_df, materialize

# Vector components per block: 16 MB as integers, or 32,768 vectors of 64 dimensions.
BLOCK_VALUES = 2**21

# The top level has one node per data block, capped here so that its node pairs use at most 4 MB.
MAX_TOP_NODES = 1024

# Vectors sampled per centre, with the total sample capped at ``BLOCK_VALUES`` components.
# Radii are computed over all rows, so sampling affects performance but not results.
SAMPLE_PER_NODE = 32

_TASKS_PER_CORE = 16
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class TopLevelNodes:
    """Query or data ``rows`` with their ``node``, and each node's ``centre``, ``radius`` and ``size``."""

    rows: DataFrame
    centre: np.ndarray
    radius: np.ndarray
    size: np.ndarray


def quantize_vector(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, clamped to 64 bits, or null unless all are finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(doubles, lambda x: floor(scale * x)))


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid vectors deduplicated by id, their count and their maximum dimension."""
    valid = vectors.filter(isnotnull("vec_id") & forall("vector", isnotnull))
    max_vector = F.max(col("vector").cast("array<bigint>")).alias("vector")
    deduplicated = materialize(
        valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(max_vector)
    )
    n_rows, width = deduplicated.agg(count("*"), F.max(F.size("vector"))).first()
    return deduplicated, n_rows, width or 0


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    points = np.zeros((len(vectors), width), np.int64)
    points[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return points


def _select_centres(vectors: DataFrame, width: int, n_nodes: int) -> np.ndarray:
    sample_size = min(n_nodes * SAMPLE_PER_NODE, 1 + BLOCK_VALUES // width)
    sample_rows = vectors.orderBy(xxhash64("vec_id")).limit(sample_size).collect()
    sample_vectors = pa.array([row.vector for row in sample_rows], pa.list_(pa.int64()))
    return select_separated_centres(_to_matrix(sample_vectors, width), n_nodes)


def build_top_level_nodes(vectors: DataFrame, centres: np.ndarray) -> TopLevelNodes:
    """Assign each row to its nearest centre and compute each node's radius and size."""

    @arrow_udf("struct<node: int, distance: double>")
    def find_nearest_centre(batch: pa.Array) -> pa.Array:
        points = _to_matrix(batch, centres.shape[1])
        squared_norms = (centres**2).sum(axis=1)
        chunks = np.array_split(points, 1 + len(points) * len(centres) // BLOCK_VALUES)
        nodes = np.concatenate(
            [(squared_norms - 2 * chunk @ centres.T).argmin(axis=1) for chunk in chunks]
        )
        distances = np.linalg.norm(points - centres[nodes], axis=1)
        return pa.StructArray.from_arrays(
            [nodes.astype(np.int32), distances], ["node", "distance"]
        )

    rows = materialize(
        vectors.withColumn("place", find_nearest_centre("vector")).select(
            "vec_id", "vector", "place.*"
        )
    )
    radii = np.zeros(len(centres))
    sizes = np.zeros(len(centres), np.int64)
    for node, radius, size in (
        rows.groupBy("node").agg(F.max("distance"), count("*")).collect()
    ):
        radii[node], sizes[node] = radius, size
    return TopLevelNodes(rows.drop("distance"), centres, radii, sizes)


def select_seed_node_pairs(
    queries: TopLevelNodes, data: TopLevelNodes, k: int
) -> np.ndarray:
    """Return a mask of each query node's best data node by centre score, among those with over ``k`` rows."""
    scores = np.where(data.size > k, queries.centre @ data.centre.T, -np.inf)
    return np.arange(len(data.size)) == scores.argmax(axis=1)[:, None]


def unpruned_pairs(queries: TopLevelNodes, data: TopLevelNodes) -> np.ndarray:
    """Return a mask of node pairs whose score upper bound is at least the query node's minimum ``floor``."""
    pairs = np.zeros((len(queries.size), len(data.size)), bool)
    for node, min_floor in queries.rows.groupBy("node").agg(F.min("floor")).collect():
        bounds = score_upper_bounds(
            queries.centre[node], queries.radius[node], data.centre, data.radius
        )
        pairs[node] = (bounds >= min_floor) & (data.size > 0)
    return pairs


def _block(node_sizes: np.ndarray, block_rows: int, key_col: str | None) -> Column:
    """Hash ``key_col`` to a block of the row's ``node``, or explode to all its blocks if no key is given."""
    n_blocks = lit(1 + node_sizes // block_rows)[col("node")]
    return (
        pmod(xxhash64(key_col), n_blocks)
        if key_col
        else explode(sequence(lit(0), n_blocks - 1))
    )


def block_trees(rows: DataFrame, block: str, width: int, leaf_size: int) -> DataFrame:
    """Return one row per ``node`` and block, with the block's serialized cover tree in ``tree``."""

    def build_tree(table: pa.Table) -> pa.Table:
        lower_bounds = (
            table["floor"].to_numpy() if "floor" in table.column_names else NO_SCORE
        )
        points = _to_matrix(table["vector"].combine_chunks(), width)
        tree = CoverTree(table["vec_id"].to_numpy(), points, leaf_size, lower_bounds)
        return (
            table.select(["node", block])
            .slice(0, 1)
            .append_column("tree", pa.array([tree.to_bytes()]))
        )

    return rows.groupBy("node", block).applyInArrow(
        build_tree, f"node int, {block} bigint, tree binary"
    )


def _make_tile_search_fn(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the tile search function. It captures only plain values, so executors need no other module."""

    def search_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if query_table.num_rows and data_table.num_rows:
            queries, data = (
                CoverTree.from_bytes(side["tree"][0].as_py())
                for side in (query_table, data_table)
            )
            top_k = DualTreeSearch(queries, data, k)
            match_indices = np.nonzero(top_k.scores != NO_SCORE)
            columns = [
                queries.ids[match_indices[0]],
                top_k.ids[match_indices],
                top_k.scores[match_indices],
            ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    return search_tile


class _TileSearcher:
    """Searches pairs of top-level nodes in tiles of about ``block_rows`` rows per side."""

    def __init__(
        self, data: TopLevelNodes, k: int, block_rows: int, leaf_size: int
    ) -> None:
        self.data = data
        self.k = k
        self._block_rows = block_rows
        self._leaf_size = leaf_size
        self._data_trees = checkpoint_df(
            self._trees(data.rows, data.size, "data_block")
        )

    def _trees(self, rows: DataFrame, node_sizes: np.ndarray, block: str) -> DataFrame:
        blocked_rows = rows.withColumn(
            block, _block(node_sizes, self._block_rows, "vec_id")
        )
        return block_trees(
            blocked_rows, block, self.data.centre.shape[1], self._leaf_size
        )

    def ranked(
        self, queries: TopLevelNodes, pairs: np.ndarray, whole_nodes: bool
    ) -> DataFrame:
        """Return each query's top matches in its paired nodes (one block of each unless ``whole_nodes``)."""
        query_counts = queries.size @ pairs
        data_nodes = pa.array(
            [np.flatnonzero(mask) for mask in pairs], pa.list_(pa.int32())
        )
        pair_lookup = pa.table(
            {"node": np.arange(len(pairs), dtype=np.int32), "partners": data_nodes}
        )
        paired = queries.rows.join(
            broadcast(queries.rows.sparkSession.createDataFrame(pair_lookup)), "node"
        )
        query_rows = paired.select(
            "vec_id", "vector", "floor", explode("partners").alias("node")
        )
        data_block = _block(
            self.data.size, self._block_rows, None if whole_nodes else "query_block"
        )
        query_trees = self._trees(query_rows, query_counts, "query_block").withColumn(
            "data_block", data_block
        )
        candidate_trees = self._data_trees.filter(lit(query_counts)[col("node")] > 0)
        data_trees = candidate_trees.withColumn(
            "query_block", _block(query_counts, self._block_rows, None)
        )

        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
        n_data_blocks = 1 + whole_nodes * self.data.size // self._block_rows
        n_tiles = int((1 + query_counts // self._block_rows) @ n_data_blocks)
        n_tasks = min(
            n_tiles,
            _TASKS_PER_CORE * query_rows.sparkSession.sparkContext.defaultParallelism,
        )
        tile_keys = ("node", "query_block", "data_block")
        left, right = (
            side.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
            for side in (query_trees, data_trees)
        )
        matches = left.cogroup(right).applyInArrow(
            _make_tile_search_fn(self.k), _MATCH_SCHEMA
        )
        return top_n(matches, ["query_id"], [desc("score"), "vec_id"], self.k)


def _with_score_lower_bounds(
    queries: TopLevelNodes, searcher: _TileSearcher
) -> TopLevelNodes:
    """Add the lower bound ``floor``, each query's kth best score within one seed block."""
    unbounded = replace(queries, rows=queries.rows.withColumn("floor", lit(NO_SCORE)))
    seed_matches = searcher.ranked(
        unbounded,
        select_seed_node_pairs(queries, searcher.data, searcher.k),
        whole_nodes=False,
    )
    kth_scores = seed_matches.filter(col("rank") == searcher.k).select(
        col("query_id").alias("vec_id"), "score"
    )
    lower_bound = coalesce("score", lit(NO_SCORE)).alias("floor")
    rows = queries.rows.join(kth_scores, "vec_id", "left").select(
        *queries.rows.columns, lower_bound
    )
    return replace(queries, rows=materialize(rows))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_values: int = BLOCK_VALUES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by
    ascending ``vec_id``, and a query never matches its own id. Rows with a null id, vector or component
    are dropped. Ids are deduplicated by keeping the maximum vector. Shorter vectors, including empty
    ones, are zero-padded. If either input is empty, so is the result. Scores that fit in 64 bits are
    exact regardless of vector length; all others are clamped to ±(2^63 - 2).
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = data.sparkSession
    configure_arrow_batch_size(spark)
    (queries, n_queries, query_width), (data, n_rows, data_width) = (
        _filter_valid_vectors(queries),
        _filter_valid_vectors(data),
    )
    if not n_queries or not n_rows:
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    width = max(query_width, data_width, 1)
    block_rows = max(block_values // width, 1)
    n_nodes = max(n_rows // block_rows, spark.sparkContext.defaultParallelism)
    centres = _select_centres(data.union(queries), width, min(n_nodes, MAX_TOP_NODES))

    data_nodes = build_top_level_nodes(data, centres)
    searcher = _TileSearcher(data_nodes, k, block_rows, leaf_size)
    query_nodes = _with_score_lower_bounds(
        build_top_level_nodes(queries, centres), searcher
    )
    ranked = searcher.ranked(
        query_nodes, unpruned_pairs(query_nodes, data_nodes), whole_nodes=True
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(
    spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Return the top ``k`` neighbours by quantized score for each embedding id divisible by ``every``."""
    vectors = read_embeddings(spark, tables_dir).withColumn(
        "vector", quantize_vector(col("embedding"))
    )
    return top_inner_products(vectors.filter(col("vec_id") % every == 0), vectors, k)
