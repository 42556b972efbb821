"""Build a conversation prefix trie to measure savings from shared prefixes in caching or training.

Each node is a distinct sequence of leading turns, identified by a 128-bit hash, so no text is shuffled.
Subtrees are aggregated by depth-band rollup. Levels are split into bands of fixed height, whose
*band roots* are on the last level of the previous band. A node is exploded only to its ancestors up to
its band root. The band roots form a shallower tree, whose totals are computed recursively and then
propagated up across the bands. Each node therefore expands to at most ``height + 1`` rows, and the number
of passes is logarithmic in the length of the longest conversation.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from dwellmap.llm.corpus import configure_arrow_batch_size
from dwellmap.operators.lookup import skew_join_groups
from dwellmap.operators.ranking import with_rows_before
from dwellmap.sources.scratch import materialize

BAND_HEIGHT = 32

# Limit each window partition or collected list to 4,096 consecutive turn numbers, depths or ids.
_BLOCK_BITS = 12

_HASH_COLUMNS = ("high", "low")
_TOTAL_COLUMNS = ("n_leaves", "saved_bytes")


class Trie(NamedTuple):
    """A trie's ``nodes`` and its ``ends``, which map each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def with_depth(turns: DataFrame, tie_breakers: list[str]) -> DataFrame:
    """Add ``depth``, the 1-based row number within each conversation, and the conversation's ``n_turns``.

    Rows are ordered by ``turn``, nulls first, and then by ``tie_breakers``. Long conversations are
    numbered in blocks across multiple tasks. ``turns`` is scanned twice.
    """
    block = coalesce(shiftright(col("turn").cast("bigint"), _BLOCK_BITS), lit(-(2**62)))
    ranked = with_rows_before(
        turns.hint("merge"), ["conv_id"], ["turn", *tie_breakers], block, lit(1)
    )
    depth = (col("rows_before") + 1).alias("depth")
    return ranked.select(*turns.columns, depth, col("group_rows").alias("n_turns"))


def _hash_turns(turns: DataFrame) -> DataFrame:
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    return turns.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("bigint"),
        "turn",
        digest.alias("digest"),
        octet_length(text).alias("n_bytes"),
    )


def _hash_prefixes(turns: DataFrame) -> DataFrame:
    """Compute the ``node`` and ``parent`` ids of the prefix ending at each turn.

    An id is the cumulative XOR of the turn hashes, each of which includes the turn's depth. This lets
    the blocks of a long conversation be aggregated independently and then combined.
    """
    hashes = {half: xxhash64(lit(half), "depth", "digest") for half in _HASH_COLUMNS}
    hashed = turns.withColumns({"block": shiftright("depth", _BLOCK_BITS), **hashes})
    blocks = hashed.groupBy("conv_id", "block").agg(
        *(bit_xor(half).alias(half) for half in _HASH_COLUMNS)
    )
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    prior_xor = struct(
        *(
            bit_xor(half).over(conv_window).bitwiseXOR(col(half)).alias(half)
            for half in _HASH_COLUMNS
        )
    )
    block_prefixes = blocks.select("conv_id", "block", prior_xor.alias("before"))
    block_window = Window.partitionBy("conv_id", "block").orderBy("depth")
    node = (
        bit_xor(half).over(block_window).bitwiseXOR(col("before")[half]).alias(half)
        for half in _HASH_COLUMNS
    )
    parent = (
        col("node")[half].bitwiseXOR(col(half)).alias(half) for half in _HASH_COLUMNS
    )
    return (
        hashed.join(block_prefixes.hint("merge"), ["conv_id", "block"])
        .withColumn("node", struct(*node))
        .select(
            "conv_id",
            "depth",
            "n_turns",
            "n_bytes",
            "node",
            struct(*parent).alias("parent"),
        )
    )


def _root_prefixes(
    hashed_turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return one empty-prefix row per conversation."""
    turn_counts = hashed_turns.select("conv_id", lit(1).alias("n_turns"))
    if conversations is not None:
        valid_convs = conversations.filter(isnotnull("conv_id"))
        turn_counts = turn_counts.union(
            valid_convs.select(col("conv_id").cast("bigint"), lit(0))
        )
    root = struct(*(lit(0).cast("bigint").alias(half) for half in _HASH_COLUMNS))
    conv_lengths = turn_counts.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"))
    return conv_lengths.withColumns({"depth": lit(0), "n_bytes": lit(0), "node": root})


def _with_ancestors(prefixes: DataFrame, height: int) -> DataFrame:
    """Add ``above``, the ancestors from the band root to the parent (empty for the trie root)."""
    band_window = Window.partitionBy(
        "conv_id", floor((col("depth") - 1) / height)
    ).orderBy("depth")
    return prefixes.withColumn("above", collect_list("parent").over(band_window))


def _sum_by_node(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def _subtree_totals(
    nodes: DataFrame, prefixes: DataFrame, max_depth: int, height: int
) -> DataFrame:
    """Sum per-node metrics over each subtree. Both inputs need ``depth``, ``node`` and ``above``."""
    node_metrics = nodes.select("node", *_TOTAL_COLUMNS)
    to_propagate = nodes
    if max_depth > height:
        is_band_root = col("depth") % height == 0
        band_root = get("above", 0)
        band_columns = {"depth": floor(col("depth") / height), "parent": band_root}
        band_prefixes = materialize(
            _with_ancestors(
                prefixes.filter(is_band_root).withColumns(band_columns), height
            )
        )
        band_totals = _sum_by_node(
            nodes.withColumn(
                "node", when(is_band_root, col("node")).otherwise(band_root)
            )
        )
        roots = materialize(
            band_prefixes.select("depth", "node", "above")
            .distinct()
            .join(band_totals, "node")
        )
        root_totals = _subtree_totals(roots, band_prefixes, max_depth // height, height)
        to_propagate = (
            nodes.filter(is_band_root).drop(*_TOTAL_COLUMNS).join(root_totals, "node")
        )
        to_propagate = to_propagate.unionByName(nodes.filter(~is_band_root))
    return _sum_by_node(
        node_metrics.union(to_propagate.select(explode("above"), *_TOTAL_COLUMNS))
    )


def _with_parent_child_info(nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``, using a skew join for high-fanout nodes like the root."""
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    parents = nodes.join(child_counts.hint("merge"), "node").select(
        "node", "conv_id", "n_children"
    )
    parent_lookup = parents.toDF("parent", "parent_conv_id", "n_siblings")
    joined = skew_join_groups(nodes, parent_lookup, ["parent"], "n_siblings", "left")
    return joined.join(child_counts.hint("merge"), "node", "left").fillna(
        {"n_children": 0}
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, height: int = BAND_HEIGHT
) -> Trie:
    """Build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    A node's *members* are the conversations that share its prefix. Each node has an id ``node``, a
    ``parent``, a ``depth``, its minimum member id ``conv_id``, ``parent_conv_id``, a member count
    ``n_convs`` and ``n_children``. Two metrics cover its subtree, including the node itself:
    ``n_leaves`` counts the leaves, and ``saved_bytes`` sums the UTF-8 size of each node's last text
    multiplied by ``n_convs - 1``. The root has depth 0 and no parent. ``conversations`` supplies
    additional ``conv_id`` values, which may have no turns.

    Null roles and texts are treated as empty, and long texts and conversations are not truncated. Null
    turns sort first. Rows with the same ``turn``, including duplicates, are all retained and ordered by
    a hash of role and text. Rows with a null ``conv_id`` are dropped, and extra columns are ignored.
    If there are no conversations, the trie is empty and has no root.
    """
    if height < 2:
        raise ValueError(f"a band must be at least 2 levels high, not {height}")
    hashed_turns = materialize(_hash_turns(turns))
    turn_prefixes = _hash_prefixes(with_depth(hashed_turns, ["digest"]))
    all_prefixes = turn_prefixes.unionByName(
        _root_prefixes(hashed_turns, conversations), allowMissingColumns=True
    )
    prefixes = materialize(_with_ancestors(all_prefixes, height))

    is_terminal = col("depth") == col("n_turns")
    nodes = materialize(
        prefixes.groupBy("node", "parent", "depth", "above").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            bool_and(is_terminal).cast("bigint").alias("n_leaves"),
            ((count("*") - 1) * F.max("n_bytes")).alias("saved_bytes"),
        )
    )
    totals = _subtree_totals(
        nodes, prefixes, nodes.agg(F.max("depth")).first()[0] or 0, height
    )
    enriched = _with_parent_child_info(nodes.drop("above", *_TOTAL_COLUMNS)).join(
        totals.hint("merge"), "node"
    )
    columns = (
        "node",
        "parent",
        "depth",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_TOTAL_COLUMNS,
    )
    return Trie(
        enriched.select(*columns),
        prefixes.filter(is_terminal).select("conv_id", "node"),
    )


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_blocks(blocks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(blocks)[-1])
        for *_, ids in blocks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    blocks = (block for batch in batches for block in zip(*batch.to_pydict().values()))
    digests = (
        (*node, hash_blocks(node_blocks))
        for node, node_blocks in groupby(blocks, itemgetter(0, 1))
    )
    while rows := list(islice(digests, 2**_BLOCK_BITS)):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), [*_HASH_COLUMNS, "ends_sha256"]
        )


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the conversation ids that end at each node.

    Ids are sorted ascending and comma-joined in bounded blocks across multiple tasks. SHA-256 cannot be
    parallelized, so each node's blocks are hashed incrementally without holding the full list in memory.
    """
    configure_arrow_batch_size(trie.ends.sparkSession)
    joined_ids = (
        array_join(sort_array(collect_list("conv_id")), ",").cast("binary").alias("ids")
    )
    digests = (
        trie.ends.groupBy(
            "node.high", "node.low", shiftright("conv_id", _BLOCK_BITS).alias("block")
        )
        .agg(joined_ids)
        .repartition(*_HASH_COLUMNS)
        .sortWithinPartitions(*_HASH_COLUMNS, "block")
        .mapInArrow(_hash_id_lists, "high bigint, low bigint, ends_sha256 string")
        .select(struct(*_HASH_COLUMNS).alias("node"), "ends_sha256")
    )
    return trie.nodes.join(digests.hint("merge"), "node", "left").fillna(
        hashlib.sha256().hexdigest()
    )
