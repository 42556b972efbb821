"""Maglev consistent hashing (Eisenbud et al., 2016) for sharding, using only built-in Spark functions.

Slot counts differ by at most one between shards, and adding or removing a shard reassigns few of
the other shards' slots. A document's shard depends only on its own key.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from dwellmap.llm.corpus import read_documents
from dwellmap.sources.scratch import output_path

N_SHARDS = 64
TABLE_SIZE = 65_537

# Limits the broadcast table to a few megabytes while still giving 10,000 shards 100 slots each.
MAX_TABLE_SIZE = 2**20


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. With a prime size, any stride visits them all."""
    stride, offset = divmod(
        int.from_bytes(sha256(str(shard).encode()).digest(), "big"), table_size
    )
    stride = stride % (table_size - 1) + 1
    return ((offset + step * stride) % table_size for step in range(table_size))


def build_maglev_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot, assigning shards their preferred free slot in round-robin order."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(f"give between 1 and {size} different shards")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, size)) for shard in sorted(shards)]
    )
    for shard, preferred_slots in islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in preferred_slots if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def build_shard_lookup(
    spark: SparkSession, shards: Sequence[int], size: int = TABLE_SIZE
) -> DataFrame:
    """Return the Maglev lookup table as a DataFrame of ``slot`` and ``shard``."""
    slot_to_shard = from_json(lit(str(build_maglev_table(shards, size))), "array<int>")
    return spark.range(1, numPartitions=1).select(
        posexplode(slot_to_shard).alias("slot", "shard")
    )


def with_shard(
    docs: DataFrame,
    shards: Sequence[int] = range(N_SHARDS),
    table_size: int = TABLE_SIZE,
    key: Column | None = None,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns to each document without a shuffle.

    The key defaults to ``doc_id``, so a skewed source or a group of duplicates is spread across all
    shards. A null ``doc_id`` falls back to the full text, regardless of length. Duplicate rows are kept and
    share a shard, as do null keys. Empty input gives empty output, and same-named columns are overwritten.
    """
    if key is None:
        key = struct(col("doc_id").cast("bigint"), when(isnull("doc_id"), col("text")))
    hashed_df = docs.withColumn(
        "slot", pmod(xxhash64(key), lit(table_size)).cast("int")
    ).drop("shard")
    lookup_df = build_shard_lookup(docs.sparkSession, shards, table_size)
    return hashed_df.join(
        broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"], "left"
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, output: str) -> DataFrame:
    """Write a new Parquet table partitioned by ``shard`` and read it back.

    The rebalance hint splits oversized shards across multiple tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output, compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output)


def sharded_documents(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to 64 shards, in the shared directory by default, and read them back."""
    return write_shards(
        with_shard(read_documents(spark, tables_dir)),
        output_path(spark, output, "shards"),
    )
