"""Bin-pack document pieces into training sequences, using lower bounds to guide repacking.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. Dual feasible functions give a lower bound on its sequence count; a partition that meets
the bound is optimal and final. Partitions with an optimality gap keep their full sequences, while
their underfilled sequences are shuffled into new partitions and repacked. Repacking never increases
the sequence count.
"""

import logging
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dwellmap.llm.corpus import (
    unique_column_name,
    read_documents,
    resolve_tokenizer_path,
)
from dwellmap.llm.token_ids import tokenize_into_chunks
from dwellmap.operators.lookup import materialize_lookup
from dwellmap.operators.ranking import with_rows_before
from dwellmap.sources.scratch import materialize

CAPACITY = 2048
PARTITION_PIECES = 8192
TOKENIZER = "byte_bpe_50k.json"

_CERTIFICATE_COLUMNS = (
    "partition",
    "partition_sequences",
    "partition_bound",
    "partition_full",
)
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "sequence_length", *_CERTIFICATE_COLUMNS)

logger = logging.getLogger(__name__)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first into the fullest bin that fits."""
    bins = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if (index := bisect_left(free_sizes, length)) == len(free_sizes):
            bin_id = n_bins
            free_size = capacity
            n_bins = n_bins + 1
        else:
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        bins[item], offsets[item] = bin_id, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def lower_bound(
    lengths: np.ndarray, capacity: int, copies: np.ndarray | None = None
) -> int:
    """Compute a lower bound on the bin count using dual feasible functions (Fekete and Schepers, 2001).

    A dual feasible function transforms sizes so that any items that fit into a bin still fit. This
    takes the best bound from two families: one drops items below a threshold and rounds their
    complements up to a full bin, and the other rounds down to multiples of ``1 / k`` of a bin. If
    given, ``copies`` holds the number of items of each length.
    """
    counts = np.bincount(lengths, copies, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_volume = np.cumsum(counts * sizes)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    medium_volume = cum_volume[capacity - thresholds] - cum_volume[thresholds - 1]
    bounds = [
        (
            cum_counts[-1]
            - cum_counts[capacity - thresholds]
            + -(-medium_volume // capacity)
        ).max()
    ]
    for k in range(1, 33):
        steps, remainder = np.divmod((k + 1) * sizes, capacity)
        bounds.append(
            -(
                -(counts @ np.where(remainder == 0, k * steps, (k + 1) * steps))
                // (k * (k + 1))
            )
        )
    return int(max(bounds))


def _pack_partitions(pieces: DataFrame, partition: Column, capacity: int) -> DataFrame:
    """Pack each partition and add its certificate. Keep the previous packing if it uses fewer sequences."""
    passthrough_cols = [
        name for name in pieces.columns if name not in _PLACEMENT_COLUMNS
    ]

    def pack(table: pa.Table) -> pa.Table:
        sort_cols = (
            field.name for field in table.schema if not pa.types.is_nested(field.type)
        )
        table = table.sort_by([(name, "ascending") for name in sort_cols])
        lengths = table["length"].to_numpy().astype(np.int64)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        if "sequence_id" in table.column_names:
            previous_bins = np.unique(
                table["sequence_id"].to_numpy(), return_inverse=True
            )[1]
            if previous_bins.max() < bins.max():
                bins, offsets = previous_bins, table["offset"].to_numpy()
        partition_id = table["partition"][0].as_py()
        bin_loads = np.bincount(bins, lengths).astype(np.int64)
        certificate = (
            partition_id,
            len(bin_loads),
            lower_bound(lengths, capacity),
            (bin_loads == capacity).sum(),
        )
        placement = [(partition_id << 32) + bins, offsets, bin_loads[bins]]
        placement += [np.full(len(bins), value) for value in certificate]
        return pa.table(
            [*table.select(passthrough_cols).columns, *placement],
            [*passthrough_cols, *_PLACEMENT_COLUMNS],
        )

    schema = pieces.select(
        *passthrough_cols,
        *(lit(None).cast("bigint").alias(name) for name in _PLACEMENT_COLUMNS),
    ).schema
    return materialize(
        pieces.withColumn("partition", partition)
        .groupBy("partition")
        .applyInArrow(pack, schema)
    )


def _with_initial_partition(pieces: DataFrame, partition_pieces: int) -> DataFrame:
    """Add a ``partition`` hash to materialized pieces, salting skewed keys that could overfill a partition."""
    salt_col = unique_column_name(pieces, "salt")
    count_col = unique_column_name(pieces, "copies")
    row_id = xxhash64("_metadata.file_name", "_metadata.row_index")
    hashed = pieces.withColumns(
        {"partition": xxhash64("doc_id", "piece", "length"), salt_col: row_id}
    )
    key_counts = hashed.groupBy("partition").agg(count("*").alias(count_col))
    skewed_keys = materialize_lookup(
        key_counts.filter(col(count_col) > partition_pieces // 8)
    )
    salted_key = xxhash64("partition", when(isnotnull(count_col), col(salt_col)))
    return hashed.join(skewed_keys, "partition", "left").select(
        *pieces.columns, salted_key.alias("partition")
    )


def _count_and_bound(pieces: DataFrame, capacity: int) -> tuple[int, int]:
    """Return the piece count and a lower bound on the sequence count, using a length histogram."""
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    lengths, counts = (
        np.fromiter(column, np.int64) for column in (histogram, histogram.values())
    )
    return int(counts.sum()), lower_bound(lengths, capacity, counts)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    partition_pieces: int = PARTITION_PIECES,
    tolerance: float = 0.0,
) -> DataFrame:
    """Pack pieces contiguously into sequences, adding ``sequence_id``, ``offset`` and ``sequence_length``.

    Pieces must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Repacking stops once a
    round saves no sequences or, if ``tolerance`` is set, at most that fraction of all sequences.

    Each piece also gets the optimality certificate of its final ``partition``: the sequence count
    ``partition_sequences``, the number of full sequences ``partition_full``, and the lower bound
    ``partition_bound``. ``total_bound`` is the lower bound on the sequence count for the entire input.

    Ties in length are broken by the other columns. Duplicate rows and null ids are packed normally,
    empty input gives empty output, and existing columns with the output names are overwritten.
    """
    if tolerance < 0:
        raise ValueError(f"the tolerance must not be negative, not {tolerance}")
    pieces = materialize(pieces.drop(*_PLACEMENT_COLUMNS))
    n_pieces, total_bound = _count_and_bound(pieces, capacity)
    has_gap = col("partition_sequences") > col("partition_bound")
    needs_repack = has_gap & (col("sequence_length") < capacity)
    is_first = col("offset") == 0
    # Once its underfilled sequences are removed, a partition has only full ones and is therefore optimal.
    certificate_updates = {
        name: when(has_gap, col("partition_full")).otherwise(col(name))
        for name in ("partition_sequences", "partition_bound")
    }

    pending = _with_initial_partition(pieces, partition_pieces)
    partition_key = col("partition")
    finalized = []
    n_final = 0
    partition_offset = 0
    n_before = None
    while True:
        n_partitions = 1 + n_pieces // partition_pieces
        packed = _pack_partitions(
            pending, partition_offset + pmod(partition_key, lit(n_partitions)), capacity
        )
        n_after, n_repack, n_pieces = packed.agg(
            *map(count_if, (is_first, is_first & needs_repack, needs_repack))
        ).first()
        logger.info(
            "%d sequences, %d open to exchange, %d needed",
            n_final + n_after,
            n_repack,
            total_bound,
        )
        converged = n_before is not None and n_before - n_after <= tolerance * (
            n_final + n_after
        )
        if (
            converged
            or n_partitions == 1
            or not n_repack
            or n_final + n_after == total_bound
        ):
            result = reduce(DataFrame.union, finalized, packed)
            return result.withColumn("total_bound", lit(total_bound).cast("bigint"))
        finalized.append(packed.filter(~needs_repack).withColumns(certificate_updates))
        pending = packed.filter(needs_repack)
        partition_key = xxhash64("sequence_id")
        n_final = n_final + n_after - n_repack
        partition_offset = partition_offset + n_partitions
        n_before = n_repack


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id``, concatenating ``ids`` and listing ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def sequence_layout(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int = CAPACITY
) -> DataFrame:
    """Return the placement of each document piece, with an ``ids_crc32`` checksum instead of its token ids.

    A null or empty text gives one piece containing only the end token, and long texts are split into as
    many pieces as needed. Duplicate rows and null ids are packed normally, other columns are ignored,
    and empty input gives no pieces.
    """
    pieces = tokenize_into_chunks(docs, tokenizer_path, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def place_pieces(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int = CAPACITY
) -> DataFrame:
    """Return the same layout as :func:`sequence_layout`, edge cases included, plus ``ids`` and ``copy``.

    ``copy`` is a zero-based index among duplicates of the same piece of a ``doc_id``. Texts are tokenized
    twice so that token ids stay out of the repacking rounds and are shuffled only once, deduplicated.
    """
    piece_key = struct("doc_id", "piece", "start", xxhash64("ids").alias("ids_hash"))
    pieces = tokenize_into_chunks(docs, tokenizer_path, capacity).withColumn(
        "name", piece_key
    )
    layout = pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )
    order_cols = ["sequence_id", "offset"]
    numbered = with_rows_before(
        layout.hint("merge"), ["name"], order_cols, col("partition"), lit(1)
    )
    with_ids = numbered.join(
        pieces.select("name", "ids").dropDuplicates(["name"]).hint("merge"), "name"
    )
    return with_ids.select(
        *layout.drop("name").columns, col("rows_before").alias("copy"), "ids"
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize, split and pack documents; see :func:`place_pieces` and :func:`assemble_sequences`."""
    return assemble_sequences(place_pieces(docs, tokenizer_path, capacity))


def packed_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the layout of all documents packed into sequences of 2,048 tokens."""
    return sequence_layout(
        read_documents(spark, tables_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
