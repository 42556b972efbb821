"""Shared Spark helpers for corpus operators: table readers, join keys, word splitting and spans."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    make_valid_utf8,
    sha2,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from dwellmap.operators.lookup import broadcast_if_small
from dwellmap.sources.scratch import materialize
from dwellmap.sources.tables import table_path

WHITE_SPACE = r"\x20\x09-\x0D"

# Findings grow with the corpus. Above roughly 150,000 rows, fall back to a shuffle join.
MAX_BROADCAST_FINDINGS_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a size.

    Several copies of each batch are held off-heap, so the 64 MB default costs hundreds of megabytes
    per task. Plans are evaluated lazily, so the setting must remain in place after a plan is built.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "2m")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(tables_dir, "embeddings"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a tokenizer file's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return array_remove(split(text, f"[{WHITE_SPACE}]"), "")


def row_key() -> Column:
    """Build a document's join key from its id and a hash of its text.

    The key is never null, and distinguishes different texts even when their ids are null or duplicated.
    """
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, overwriting any with the same name. Later filters do not recompute it."""
    temp_col = unique_column_name(df, "record")
    exploded_df = df.select("*", explode(array(struct_col)).alias(temp_col))
    fields = exploded_df.schema[temp_col].dataType.names
    return exploded_df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join the ``found`` column of ``findings`` (one row per ``key``) onto the documents.

    Returns the joined DataFrame and the name of the new column, which is null for unmatched rows.
    Findings known to be small are broadcast to avoid a shuffle. Otherwise a shuffle hash join shuffles
    the columns used downstream without sorting them, so process the text before this join.
    """
    left_key, right_key, found_col = (
        unique_column_name(docs, name) for name in ("own", "key", "found")
    )
    materialized_df = materialize(
        findings.select(col("key").alias(right_key), col("found").alias(found_col))
    )
    right_df = broadcast_if_small(materialized_df, MAX_BROADCAST_FINDINGS_BYTES)
    if right_df is materialized_df:
        right_df = materialized_df.hint("shuffle_hash")
    return (
        docs.withColumn(left_key, row_key())
        .join(right_df, col(left_key) == col(right_key), "left")
        .drop(left_key, right_key),
        found_col,
    )


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def summarize_spans(scanned_df: DataFrame, kinds: list[str]) -> DataFrame:
    """Return per-document span counts for each of ``kinds``, a digest of those spans, and all spans."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return scanned_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
