"""N-gram Jaccard similarity join, computed as a blocked sparse product of the incidence matrix and its transpose.

Rows are documents and columns are word n-grams, so the product holds the overlap of every pair. Three
filters derived from the set sizes prune most pairs up front, without false negatives:

* Overlap filter: a row must share ``threshold * size`` columns with a match, so it is dropped if too
  many of its columns are unique to it.
* Prefix filter: matching rows share one of their ``size - ceil(threshold * size) + 1`` rarest columns
  (the prefix), so a row is compared only with row blocks whose prefixes overlap its own.
* Positional filter: the two set sizes determine the required overlap, and both rows must have that many
  columns left starting at their rarest shared column. This prunes pairs that only share a long passage.

Identical sets are deduplicated into one row. Within a cluster of near duplicates, only the differences
from the centroid are multiplied; see :mod:`dwellmap.llm.crowds`.
Block sizes are bounded, and each tile (a pair of blocks) returns a link count and one edge per row
instead of all matching pairs. N-grams are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from dwellmap.llm.batches import iter_slices
from dwellmap.llm.corpus import (
    read_documents,
    row_key,
    configure_arrow_batch_size,
    sanitized_text,
    join_findings,
)
from dwellmap.llm.crowds import find_intra_cluster_links, find_cluster_members
from dwellmap.llm.incidence import (
    lone_entries,
    propagate_min_labels,
    pack_entries,
    assign_entries_to_blocks,
    shingle_sets,
    meets_jaccard_threshold,
    unpack_entries,
)
from dwellmap.operators.graph import connected_components
from dwellmap.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Target number of rows per row block. Blocks hold fewer if rows average more than 512 entries.
BLOCK_ROWS = 1024
_ROW_ENTRIES = 512

# Rows with the same leader form a cluster once they exceed this fraction of a block. A cluster is split
# into blocks of that size, up to _MAX_FINE_BLOCKS, so its tiles are distributed across many tasks.
_CLUSTER_FRACTION = 1 / 8
_MAX_FINE_BLOCKS = 16

# Approximate maximum entries per column block, and the minimum block count that keeps tasks balanced.
_COLUMN_BLOCK_ENTRIES = 2**20
_MIN_COLUMN_BLOCKS = 128

# At this fan-out, a slice of text has about ten entries per block. Larger fan-outs use a two-stage shuffle.
_MAX_FAN_OUT = 2**15

_PACKED_ENTRIES_SCHEMA = "block bigint, digests array<int>, owners array<bigint>"
_WIDE_PACKED_ENTRIES_SCHEMA = (
    "block bigint, digests array<bigint>, owners array<bigint>"
)


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return ``ceil(threshold * size)``, which is also the minimum size of a matching set."""
    scaled = size.cast("bigint") * threshold.numerator + threshold.denominator - 1
    return call_function("div", scaled, lit(threshold.denominator))


def _owner_id(doc_id: Column) -> Column:
    return coalesce(doc_id.cast("bigint"), lit(0)).alias("owner")


def _summarize_shingle_sets(docs: DataFrame, n: int) -> DataFrame:
    """Return each row's ``key``, shingle set ``size``, and a 128-bit ``fingerprint`` of the set.

    Empty sets must not match each other, so their fingerprint is derived from the key.
    """

    @arrow_udf("struct<size: bigint, fingerprint: binary>")
    def summarize(texts: pa.Array) -> pa.Array:
        sets = (
            shingles
            for rows in iter_slices(texts)
            for shingles in shingle_sets(texts[rows], n)
        )
        summaries = [
            (len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()))
            for shingles in sets
        ]
        return pa.array(
            summaries, pa.struct({"size": pa.int64(), "fingerprint": pa.binary()})
        )

    rows = docs.select(
        row_key().alias("key"), summarize(sanitized_text()).alias("set")
    ).select("key", "set.*")
    key_bytes = to_json("key").cast("binary")
    return rows.withColumn(
        "fingerprint", when(col("size") > 0, col("fingerprint")).otherwise(key_bytes)
    )


def _pack_column_blocks(docs: DataFrame, n: int, n_blocks: int) -> DataFrame:
    """Pack the matrix entries into rows that each hold many entries of one column ``block``.

    With more blocks than a slice of text can fill, every entry would become its own row. In that case,
    entries are first shuffled by block range, so each of the two stages has a fan-out of about ``sqrt(n_blocks)``.
    """
    span = isqrt(n_blocks) + 1 if n_blocks > _MAX_FAN_OUT else 1

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                sets = shingle_sets(batch["text"][rows], n)
                yield pack_entries(
                    *assign_entries_to_blocks(batch["owner"][rows], sets, n_blocks),
                    span,
                )

    def repack_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pack_entries(*unpack_entries(batch)) for batch in batches)

    texts = docs.select(_owner_id(col("doc_id")), sanitized_text().alias("text"))
    if span == 1:
        return texts.mapInArrow(pack_batches, _PACKED_ENTRIES_SCHEMA)
    rebalanced = texts.mapInArrow(pack_batches, _WIDE_PACKED_ENTRIES_SCHEMA).hint(
        "rebalance", "block"
    )
    return rebalanced.sortWithinPartitions("block").mapInArrow(
        repack_by_block, _PACKED_ENTRIES_SCHEMA
    )


def _count_unique_columns(docs: DataFrame, n: int, n_blocks: int) -> DataFrame:
    """Return ``n_private`` per ``owner`` id: a lower bound on the number of columns found in no other row.

    This is the only step that shuffles the entire matrix, at a few bytes per entry.
    """
    return (
        _pack_column_blocks(docs, n, n_blocks)
        .groupBy("block")
        .applyInArrow(lone_entries, "owner bigint")
        .groupBy("owner")
        .agg(count("*").alias("n_private"))
    )


def _build_incidence_matrix(
    docs: DataFrame, rows: DataFrame, sets: DataFrame, n: int, threshold: Fraction
) -> DataFrame:
    """Return ``row``, ``copies`` and ``columns`` for the distinct sets that pass the overlap filter.

    Rows that share an id skip the filter because their unique column counts are aggregated together.
    """

    @arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes = [
            shingles
            for chunk in iter_slices(texts)
            for shingles in shingle_sets(texts[chunk], n)
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    n_entries = rows.agg(F.sum("size")).first()[0] or 0
    unique_counts = _count_unique_columns(
        docs, n, max(n_entries // _COLUMN_BLOCK_ENTRIES, _MIN_COLUMN_BLOCKS)
    )
    duplicate_ids = (
        rows.groupBy(_owner_id(col("key.doc_id"))).count().filter(col("count") > 1)
    )
    n_unique = when(isnull("count"), col("n_private"))
    candidates = (
        sets.select("*", _owner_id(col("first.key.doc_id")))
        .join(unique_counts, "owner", "left")
        .join(duplicate_ids, "owner", "left")
        .filter(
            col("size") - coalesce(n_unique, lit(0))
            >= _min_overlap(col("size"), threshold)
        )
        .filter(col("size") > 0)
    )
    joined, found_col = join_findings(
        docs, candidates.select("first.key", struct("row", "copies").alias("found"))
    )
    matched = (
        joined.filter(isnotnull(found_col))
        .select(f"{found_col}.*", sanitized_text().alias("text"))
        .distinct()
    )
    return matched.select("row", "copies", hash_shingles("text").alias("columns"))


def _build_prefixes(matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``size``, shared prefix columns (``probes``) and a ``leader`` for each ``row`` that has any probes.

    A probe's ``reach`` is its rank in the row by descending column frequency. The leader is the rarest
    probe in the row's highest log2 frequency bucket. Near duplicates usually have the same leader, which
    co-locates them in the same blocks and reduces the number of tiles.
    """
    entries = matrix.select(
        "row", F.size("columns").alias("size"), explode("columns").alias("column")
    )
    shared = materialize(
        entries.groupBy("column")
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    frequency_window = Window.partitionBy("row").orderBy(desc("n_rows"), desc("column"))
    leader = min_by("column", struct(-floor(log2("n_rows")), "n_rows", "column"))
    return (
        entries.join(shared, "column")
        .withColumn("reach", row_number().over(frequency_window))
        .filter(col("reach") >= _min_overlap(col("size"), threshold))
        .groupBy("row", "size")
        .agg(
            collect_list(struct("column", "reach")).alias("probes"),
            leader.alias("leader"),
        )
    )


def _find_clusters(
    matrix: DataFrame,
    prefixes: DataFrame,
    threshold: Fraction,
    block_rows: int,
    count_links: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return cluster assignments (``row``, ``crowd``) and intra-cluster links in :func:`_multiply_tiles` format."""
    leaders = prefixes.select("row", "leader")
    leader_counts = leaders.groupBy("leader").agg(count("*").alias("n_rows"))
    clusters = materialize(
        leader_counts.filter(col("n_rows") > _CLUSTER_FRACTION * block_rows)
    )
    if clusters.isEmpty():
        empty = leaders.limit(0)
        return empty.toDF("row", "crowd"), empty.toDF("row", "root").withColumn(
            "n_links", lit(0)
        )
    members = find_cluster_members(matrix, leaders, clusters, threshold)
    return members.select("row", "crowd"), find_intra_cluster_links(
        members, threshold, block_rows, count_links
    )


def _build_probes(
    prefixes: DataFrame, cluster_members: DataFrame, block_rows: int
) -> DataFrame:
    """Explode prefixes into one record per ``row`` and ``column``, with the row's ``family`` and its ``n_blocks``.

    ``family`` is the blocking key. It identifies a cluster, or the unclustered rows that share a leader.
    """
    blocking_key = xxhash64(coalesce("crowd", "leader"), isnull("crowd"))
    rows = prefixes.join(cluster_members, "row", "left").withColumn(
        "family", blocking_key
    )
    n_full_blocks = F.sum(greatest("size", lit(_ROW_ENTRIES))) / (
        _ROW_ENTRIES * block_rows
    )
    n_blocks = ceil(
        greatest(
            n_full_blocks,
            least(n_full_blocks / _CLUSTER_FRACTION, lit(_MAX_FINE_BLOCKS)),
        )
    )
    block_counts = materialize(rows.groupBy("family").agg(n_blocks.alias("n_blocks")))
    joined = rows.join(block_counts, "family")
    return materialize(
        joined.select("row", "size", "crowd", "family", "n_blocks", inline("probes"))
    )


def _assign_rows_to_tiles(probes: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``row`` to its tiles, keyed by blocks ``low`` and ``high``, with ``in_low`` marking its side."""
    inverted_index = materialize(
        probes.groupBy("column", "family", "n_blocks")
        .agg(F.min("size"), F.max("size"), F.max("reach"), count("*"))
        .toDF(
            "column",
            "other",
            "other_blocks",
            "smallest",
            "largest",
            "other_reach",
            "n_rows",
        )
    )
    min_match_size = greatest("smallest", _min_overlap(col("size"), threshold))
    required_overlap = _min_overlap(
        col("size") + min_match_size, threshold / (1 + threshold)
    )
    own_block = xxhash64("family", pmod(xxhash64("row"), "n_blocks"))
    other_block = xxhash64("other", "part")
    return (
        probes.join(inverted_index, "column")
        .filter(
            (col("largest") >= min_match_size)
            & (least("reach", "other_reach") >= required_overlap)
        )
        .filter(
            (col("other") != col("family")) | (isnull("crowd") & (col("n_rows") > 1))
        )
        .select("row", "family", "n_blocks", "other", "other_blocks")
        .distinct()
        .withColumn("part", explode(sequence(lit(0), col("other_blocks") - 1)))
        .select(
            "row",
            least(own_block, other_block),
            greatest(own_block, other_block),
            own_block <= other_block,
        )
        .toDF("row", "low", "high", "in_low")
    )


def _multiply_tiles(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the linked document count ``n_links`` and minimum connected row ``root`` per tile and linked ``row``."""

    def multiply_tile(block_ids: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        is_diagonal = block_ids[0] == block_ids[1]
        in_low = tile["in_low"].to_numpy()
        sides = (
            (tile, tile) if is_diagonal else (tile.filter(in_low), tile.filter(~in_low))
        )
        rows, copies = (
            [side[name].to_numpy() for side in sides] for name in ("row", "copies")
        )
        adjacency = meets_jaccard_threshold(
            *(side["columns"].combine_chunks() for side in sides), threshold
        )
        roots = propagate_min_labels(adjacency, *rows)
        if is_diagonal:
            result = rows[0], roots[0], adjacency @ copies[0] - copies[0]
        else:
            result = [
                *map(
                    np.concatenate,
                    (rows, roots, (adjacency @ copies[1], copies[0] @ adjacency)),
                )
            ]
        return pa.table(list(result), ["row", "root", "n_links"]).filter(result[2] > 0)

    return members.groupBy("low", "high").applyInArrow(
        multiply_tile, "row bigint, root bigint, n_links bigint"
    )


def _find_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the key of the component's ``first`` document and ``n_links`` for each ``fingerprint``."""
    components = connected_components(
        links.select(col("row").alias("src"), col("root").alias("dst"))
    )
    linked = materialize(
        sets.join(links.groupBy("row").agg(F.sum("n_links").alias("n_near")), "row")
        .join(components, col("row") == col("node"))
        .select("row", "first", "n_near", "component")
    )
    representatives = materialize(
        linked.groupBy("component").agg(F.min("first").alias("earliest"))
    )
    n_exact_duplicates = when(col("size") > 0, col("copies") - 1).otherwise(0)
    return sets.join(
        linked.drop("first").join(representatives, "component"), "row", "left"
    ).select(
        "fingerprint",
        coalesce("earliest.key", "first.key").alias("first"),
        (n_exact_duplicates + coalesce("n_near", lit(0))).alias("n_links"),
    )


def _assign_components(
    docs: DataFrame, n: int, threshold: float, block_rows: int, count_links: bool
) -> DataFrame:
    """Return each row's ``key``, ``size``, its component's ``first`` document key, and optionally ``n_links``."""
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    configure_arrow_batch_size(docs.sparkSession)
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    rows = materialize(_summarize_shingle_sets(docs, n))
    first_doc = F.min(struct(isnull("key.doc_id"), "key")).alias("first")
    distinct_sets = rows.groupBy("fingerprint", "size").agg(
        first_doc, count("*").alias("copies")
    )
    sets = materialize(distinct_sets.withColumn("row", monotonically_increasing_id()))

    matrix = materialize(_build_incidence_matrix(docs, rows, sets, n, threshold_ratio))
    prefixes = materialize(_build_prefixes(matrix, threshold_ratio))
    cluster_members, intra_cluster_links = _find_clusters(
        matrix, prefixes, threshold_ratio, block_rows, count_links
    )
    tile_members = _assign_rows_to_tiles(
        _build_probes(prefixes, cluster_members, block_rows), threshold_ratio
    )
    products = _multiply_tiles(
        matrix.join(tile_members.hint("shuffle_hash"), "row"), threshold_ratio
    )
    links = materialize(products.union(intra_cluster_links))
    components = _find_components(sets, links)
    return rows.join(
        materialize(components if count_links else components.drop("n_links")),
        "fingerprint",
    )


def similarity_classes(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and the link count ``n_links`` for each row.

    A document's shingle set holds its distinct word ``n``-grams with ASCII letters lowercased, or its entire
    word sequence if it has fewer than ``n`` words. Rows link if their Jaccard similarity is at least
    ``threshold``, and each connected component is identified by its minimum id. Texts are never truncated.

    Null, empty and blank texts have no shingles or links. Duplicate rows link to each other, and different
    texts with the same id are separate documents. ``component_id`` is null only if every id in the component
    is null. Empty input produces an empty result, and other columns are ignored.
    """
    components = _assign_components(docs, n, threshold, block_rows, count_links=True)
    return components.select("key.doc_id", "size", "first.doc_id", "n_links").toDF(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the row with the minimum id from each component of :func:`similarity_classes`, unchanged.

    Texts without words have no links, so they are kept. Rows with the same id and text are deduplicated
    using the other columns as a tiebreaker.
    """
    keep_flags = (
        _assign_components(docs, n, threshold, block_rows, count_links=False)
        .groupBy("key")
        .agg(
            bool_and(col("key") == col("first")).alias("found"),
            count("*").alias("n_rows"),
        )
    )
    joined, keep_col = join_findings(
        docs, keep_flags.filter(~col("found") | (col("n_rows") > 1))
    )
    duplicates = joined.filter(col(keep_col)).drop(keep_col)
    keyed_rows = duplicates.select(row_key().alias("key"), struct("*").alias("whole"))
    deduplicated = keyed_rows.groupBy("key").agg(
        min_by("whole", to_json("whole")).alias("whole")
    )
    return (
        joined.filter(isnull(keep_col))
        .drop(keep_col)
        .union(deduplicated.select("whole.*"))
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a component using four-word shingles and a Jaccard threshold of 0.85."""
    return similarity_classes(read_documents(spark, tables_dir), n=4, threshold=0.85)
