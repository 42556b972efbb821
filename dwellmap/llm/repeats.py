"""Remove all long duplicate substrings using bucket-pointer refinement of the corpus's suffixes.

A *window* is the first ``length`` bytes of a suffix. It is a duplicate if and only if the suffix shares
its suffix array bucket at that depth. Spark builds the initial buckets: each window is keyed by one of its
q-grams, chosen by content, so a run of adjacent windows, a *passage*, is shuffled as one narrow row.

Singleton buckets need no further work, and identical passages are deduplicated into one weighted row.
The remaining buckets are joined to their text and refined within tasks using the bucket pointers of later
offsets. A bucket contains all occurrences of its windows, so one that is too large for a task can be
rebucketed recursively with longer q-grams.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from dwellmap.llm.batches import offsets_to_parent_indices, iter_slices, text_bytes
from dwellmap.llm.corpus import (
    read_documents,
    row_key,
    configure_arrow_batch_size,
    join_findings,
)
from dwellmap.llm.suffix_buckets import bucket_pointers, split_into_passages
from dwellmap.operators.lookup import skew_join_groups
from dwellmap.sources.scratch import scratch_path, scratch_scope, materialize

MIN_LENGTH = 400

# Target size of a group of passages refined together. Working arrays use about 60 times as much memory.
BUCKET_BYTES = 256 * 1024

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_RUN_SCHEMA = "first bigint, n_windows bigint"


def _text() -> Column:
    return coalesce(col("text").cast("string").cast("binary"), lit(b""))


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(texts.cast(pa.large_binary()).view(pa.large_string()))


def _schema_with_key(texts: DataFrame, columns: str) -> str:
    return f"key {texts.schema['key'].dataType.simpleString()}, {columns}"


def _hash_byte_ranges(
    hash_fn: Callable, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list:
    view = memoryview(data)
    return [
        hash_fn(view[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _bucket_passages(
    batches: Iterator[pa.RecordBatch], length: int, q: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per passage, run-length encoding consecutive identical passages as ``copies``."""
    for texts in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        data, offsets = _to_byte_buffer(texts["text"])
        rows, starts, counts, anchors = split_into_passages(data, offsets, length, q)
        hashes = np.array(
            _hash_byte_ranges(
                xxhash.xxh3_128_digest, data, starts, starts + counts + length - 1
            ),
            "V16",
        )
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        copies = np.diff(np.flatnonzero(is_boundary))
        rows, starts, counts, anchors, hashes = (
            a[is_boundary[:-1]] for a in (rows, starts, counts, anchors, hashes)
        )
        buckets = np.array(
            _hash_byte_ranges(xxhash.xxh3_64_intdigest, data, anchors, anchors + q),
            np.uint64,
        )
        yield pa.record_batch(
            {
                "key": texts["key"].take(rows),
                "first": starts - offsets[rows],
                "n_windows": counts,
                "copies": copies,
                "weight": copies * texts["weight"].to_numpy()[rows],
                "bucket": buckets.view(np.int64),
                "passage": pa.array(hashes.tolist(), pa.binary()),
            }
        )


def _find_candidate_passages(texts: DataFrame, length: int, q: int) -> DataFrame:
    """Return the passages whose initial bucket has a total weight greater than one."""
    schema = _schema_with_key(
        texts,
        f"{_RUN_SCHEMA}, copies bigint, weight bigint, bucket bigint, passage binary",
    )
    output_path = scratch_path(texts.sparkSession, "passages")
    with scratch_scope(texts.sparkSession):
        passages = materialize(
            texts.mapInArrow(partial(_bucket_passages, length=length, q=q), schema)
        )
        buckets = (
            passages.groupBy("bucket")
            .agg(F.sum("weight").alias("size"))
            .filter(col("size") > 1)
        )
        return materialize(
            skew_join_groups(passages, buckets, ["bucket"], "size", "left_semi"),
            output_path,
        )


def _extract_passage_bytes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = _to_byte_buffer(batch["text"])
        rows = batch["wanted"].value_parent_indices()
        passages = batch["wanted"].flatten()
        starts = offsets[rows.to_numpy()] + passages.field("first").to_numpy()
        texts = _hash_byte_ranges(
            bytes,
            data,
            starts,
            starts + passages.field("n_windows").to_numpy() + length - 1,
        )
        columns = [
            batch["key"].take(rows),
            *passages.flatten(),
            pa.array(texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["key", *passages.type.names, "text"])


def _with_passage_text(passages: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add each passage's ``text``, deduplicating in case its source row appears more than once."""
    passage_list = collect_list(
        struct("first", "n_windows", "weight", "bucket", "size")
    ).alias("wanted")
    joined = texts.drop("weight").join(
        passages.groupBy("key").agg(passage_list).hint("shuffle_hash"), "key"
    )
    schema = _schema_with_key(
        texts, f"{_RUN_SCHEMA}, weight bigint, bucket bigint, size bigint, text binary"
    )
    return materialize(
        joined.mapInArrow(
            partial(_extract_passage_bytes, length=length), schema
        ).distinct()
    )


def _refined(passages: DataFrame, length: int, n_lots: int) -> DataFrame:
    """Refine complete buckets and return the runs of duplicate windows in passages that occur once."""

    def refine_group(group: pa.Table) -> pa.Table:
        data, offsets = _to_byte_buffer(group["text"].combine_chunks())
        pointers = bucket_pointers(data, offsets, length)
        parent_indices = offsets_to_parent_indices(offsets)
        windows = np.flatnonzero(pointers >= 0)
        is_duplicate = np.bincount(pointers[windows])[pointers[windows]] > 1
        repeated = windows[
            is_duplicate & (group["weight"].to_numpy()[parent_indices[windows]] == 1)
        ]
        run_starts = np.flatnonzero(
            np.diff(repeated + parent_indices[repeated], prepend=-2) != 1
        )
        starts = repeated[run_starts]
        rows = parent_indices[repeated[run_starts]]
        first = group["first"].to_numpy()[rows] + starts - offsets[rows]
        counts = np.diff(run_starts, append=len(repeated))
        return pa.table(
            {"key": group["key"].take(rows), "first": first, "n_windows": counts}
        )

    groups = passages.withColumn("lot", pmod("bucket", lit(n_lots))).groupBy("lot")
    return groups.applyInArrow(refine_group, _schema_with_key(passages, _RUN_SCHEMA))


def _find_repeated_windows(
    texts: DataFrame, length: int, q: int, lot_bytes: int
) -> DataFrame:
    """Find runs of ``n_windows`` duplicate windows at offset ``first``; texts need ``key`` and ``weight``."""
    candidates = _find_candidate_passages(texts, length, q)
    representative = F.min(struct("key", "first", "n_windows")).alias("example")
    aggregated = candidates.groupBy("bucket", "passage").agg(
        F.sum("weight").alias("weight"), representative
    )
    deduplicated = materialize(aggregated.select("example.*", "weight", "bucket"))
    singletons = deduplicated.filter(col("weight") == 1).hint("merge")
    total_windows = (col("n_windows") * col("copies")).alias("n_windows")
    duplicates = candidates.join(singletons, ["key", "first"], "left_anti").select(
        "key", "first", total_windows
    )

    buckets = deduplicated.groupBy("bucket").agg(
        count("*").alias("size"), F.min("weight").alias("least")
    )
    unresolved = buckets.filter(col("least") == 1).drop("least")
    passages = _with_passage_text(
        skew_join_groups(deduplicated, unresolved, ["bucket"], "size"), texts, length
    )
    rows_per_group = 1 + lot_bytes // length
    is_oversized = (col("size") > rows_per_group) & lit(q < length)
    n_oversized, n_regular = passages.agg(
        count_if(is_oversized), count_if(~is_oversized)
    ).first()
    runs = duplicates.union(
        _refined(
            passages.filter(~is_oversized), length, 1 + n_regular // rows_per_group
        )
    )
    if not n_oversized:
        return runs
    oversized = passages.filter(is_oversized).select(
        struct("key", "first").alias("key"), "text", "weight"
    )
    nested_runs = _find_repeated_windows(
        oversized, length, length - (length - q) // 16, lot_bytes
    )
    return runs.union(
        nested_runs.select("key.key", col("key.first") + col("first"), "n_windows")
    )


def find_repeated_spans(
    docs: DataFrame, length: int = MIN_LENGTH, lot_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the ``key`` of each document with repeats, and their merged byte spans as ``found``."""
    if min(length, lot_bytes) < 1:
        raise ValueError("the length and the size of a lot must be positive")
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(row_key(), _text(), lit(1)).toDF("key", "text", "weight")
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    output_path = scratch_path(docs.sparkSession, "repeats")
    with scratch_scope(docs.sparkSession):
        spans = (
            _find_repeated_windows(
                texts.filter(F.length("text") >= length),
                length,
                (length + 1) // 2,
                lot_bytes,
            )
            .withColumns(
                {
                    "start": col("first"),
                    "end": col("first") + col("n_windows") + length - 1,
                }
            )
            .withColumn("opens", col("start") > prev_max_end)
            .withColumn("span", count_if("opens").over(doc_window))
            .groupBy("key", "span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        )
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("found")
        return materialize(spans.groupBy("key").agg(sorted_spans), output_path)


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    """Return the text's bytes with the spans removed. Only texts with spans are sent to Python."""

    def strip_spans(text: bytes, byte_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(offset for span in byte_spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        parts = (text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [text and strip_spans(text, spans) for text, spans in rows], pa.binary()
        )

    return coalesce(strip_spans_udf(when(size(spans) > 0, _text()), spans), _text())


def with_repeats(
    docs: DataFrame, length: int = MIN_LENGTH, lot_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add ``spans``, the ``start`` and ``end`` byte offsets of repeats, and ``kept``, the remaining bytes.

    A repeat is a substring of ``length`` UTF-8 bytes that also occurs elsewhere in the same or another
    document. All occurrences are removed, including overlapping ones, and none crosses a document
    boundary. Duplicate passages are detected by 128-bit hashes; all other comparisons use the raw bytes.

    Null or empty texts and texts shorter than ``length`` have no spans; ``kept`` is empty for null text.
    Long texts are not truncated, and invalid UTF-8 is processed as is. All rows are preserved, including
    those with null or duplicate ids, and duplicate rows count as repeats of each other. No occurrence is
    preferred, so no tie-breaking is needed. Empty input produces empty output, and existing columns with
    the output names are overwritten.
    """
    joined, findings_col = join_findings(
        docs, find_repeated_spans(docs, length, lot_bytes)
    )
    spans = coalesce(findings_col, array().cast(_SPANS_SCHEMA))
    return joined.withColumns(
        {"spans": spans, "kept": _remove_spans(spans, whole_characters=False)}
    ).drop(findings_col)


def drop_repeats(docs: DataFrame, length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by :func:`with_repeats` from ``text``, along with any characters they split.

    All rows and other columns are preserved, and null text stays null.
    """
    joined, findings_col = join_findings(docs, find_repeated_spans(docs, length))
    cleaned_text = _remove_spans(col(findings_col), whole_characters=True).cast(
        "string"
    )
    return joined.withColumn("text", when(isnotnull("text"), cleaned_text)).drop(
        findings_col
    )


def removed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's total and removed byte counts, span count and digest of the remaining bytes."""
    return with_repeats(read_documents(spark, tables_dir)).select(
        "doc_id",
        F.length(_text()).cast("bigint").alias("n_bytes"),
        (F.length(_text()) - F.length("kept")).cast("bigint").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
