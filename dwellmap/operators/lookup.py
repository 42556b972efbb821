"""Deduplication and join helpers for lookup tables and other small tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
)

from dwellmap.sources.filesystem import FileSystem
from dwellmap.sources.scratch import materialize

# About 800,000 stations as text, or a few million as Parquet; the hash table fits on any executor.
MAX_BROADCAST_FILE_BYTES = 16 * 1024 * 1024

# How many of the largest groups to salt, and salt buckets per group. Any other group has under 0.1% of the rows.
_SPLIT_GROUPS = 1024
_GROUP_PARTS = 256


def deduplicate_keep_last(
    entries: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the values from the row with the highest ``line_no``.

    Keys are unique in the result, so joining to it never causes fan-out.
    """
    latest = max_by(struct(*value_cols), "line_no").alias("latest")
    return entries.groupBy(key).agg(latest).select(key, "latest.*")


def broadcast_if_small(
    table: DataFrame, max_file_bytes: int = MAX_BROADCAST_FILE_BYTES
) -> DataFrame:
    """Add a broadcast hint if the table's input files are small.

    Intended for materialized tables and lookup files with at most one row per line, where
    file size bounds table size. Larger tables fall back to a shuffle join, in which adaptive
    query execution (AQE) splits skewed partitions.
    """
    files = table.inputFiles()
    if files and FileSystem(table.sparkSession).fit_in(files, max_file_bytes):
        return broadcast(table)
    return table


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a table that is expected to be small, and add a broadcast hint if it is.

    AQE would also switch to a broadcast join, but only after shuffling the large side.
    """
    return broadcast_if_small(materialize(df))


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their group-level aggregates, salting the largest groups to avoid skew.

    ``groups`` has one row per key, with the key's row count in ``size_col``. It may be as large
    as ``df``. The salt is a hash of all columns in the row.
    """
    groups = materialize(groups)
    largest = (
        groups.filter(col(size_col) > _GROUP_PARTS)
        .orderBy(desc(size_col), *keys)
        .limit(_SPLIT_GROUPS)
    )
    hot_keys = broadcast(largest.select(*keys, lit(_GROUP_PARTS).alias("_part")))
    num_salts = coalesce("_part", lit(1))
    salted = df.join(hot_keys, list(keys), "left").withColumn(
        "_part", pmod(F.hash(*df.columns), num_salts)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = groups.join(hot_keys, list(keys), "left").withColumn(
        "_part", all_salts
    )
    return salted.join(replicated.hint("merge"), [*keys, "_part"], how).drop("_part")
