"""Compute the byte offsets of selected lines in text files, which Spark's reader does not expose.

Each file split is read sequentially by one task, so that task can sum the line lengths between the
selected lines. It emits only the selected lines and one row per split.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    decode,
    encode,
    isnotnull,
    length,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    split,
    substring,
    when,
    xxhash64,
)

from dwellmap.operators.ranking import with_rows_before
from dwellmap.sources.scratch import materialize
from dwellmap.sources.text import Paths, scan_text

_BOM_LENGTH = 3

# Maps every byte to one character, so non-UTF-8 text can be split losslessly.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def _read_lines_with_sizes(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each ``line`` with its ``file``, ``split``, increasing row ID (``place``) and ``n_bytes``.

    ``n_bytes`` includes the line ending. By default Spark hides whether a line ends in CR, LF or CRLF,
    so the reader splits on LF only and CR is handled here.
    """
    record = col("value").cast("binary")
    crlf = col("value").endswith("\r").cast("int")
    records = scan_text(spark, paths, line_end="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split"),
        crlf.alias("crlf"),
        substring(record, 1, length(record) - crlf).cast("string").alias("body"),
    )
    has_cr = col("body").contains("\r")
    parts = when(has_cr, split(decode("body", _SINGLE_BYTE_CHARSET), "\r")).otherwise(
        array("body")
    )
    lines = records.withColumn("parts", parts).select(
        "*", posexplode("parts").alias("part", "text")
    )
    line = when(has_cr, encode("text", _SINGLE_BYTE_CHARSET).cast("string")).otherwise(
        col("text")
    )
    eol_length = 1 + when(col("part") == size("parts") - 1, col("crlf")).otherwise(0)
    n_bytes = (octet_length(line) + eol_length).cast("bigint").alias("n_bytes")
    row_id = monotonically_increasing_id().alias("place")
    return lines.select(
        "file", "file_size", "split", row_id, n_bytes, line.alias("line")
    )


def _collapse_line_runs(marked: DataFrame) -> DataFrame:
    """Collapse each run of consecutive lines into its last row, with the run's total bytes in ``stretch``.

    A run ends at a marked line or a split boundary. It also ends wherever row IDs are not consecutive,
    so the sums remain correct even if marking shuffled the lines.
    """

    def collapse_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            lines = pa.concat_batches([*pending, batch])
            file_diff, split_diff, row_diff = (
                np.diff(lines[c].to_numpy()) for c in ("file_id", "split", "place")
            )
            is_run_end = np.append(
                (file_diff != 0) | (split_diff != 0) | (row_diff != 1), True
            )
            is_run_end |= lines["mark"].is_valid().to_numpy(zero_copy_only=False)
            run_sizes = np.diff(
                np.cumsum(lines["stretch"].to_numpy())[is_run_end], prepend=0
            )
            runs = (
                lines.drop_columns("stretch")
                .filter(is_run_end)
                .append_column("stretch", pa.array(run_sizes))
            )
            yield runs[:-1]
            pending = [runs[-1:]]
        yield from pending

    file_id = xxhash64("file").alias("file_id")
    run_bytes = col("n_bytes").alias("stretch")
    projected = marked.select(
        file_id, "file_size", "split", "place", "n_bytes", "mark", run_bytes
    )
    return projected.mapInArrow(collapse_runs, projected.schema.toNullable())


def marked_offsets(
    spark: SparkSession, paths: Paths, mark_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the ``mark`` and ``byte_offset`` of every line marked by ``mark_fn``.

    ``mark_fn`` receives a DataFrame that includes ``file`` and ``line``. It must preserve all rows and
    columns, and add a ``mark`` column that is null for lines to skip. For compressed files, offsets
    refer to the uncompressed bytes.
    """
    runs = materialize(
        _collapse_line_runs(mark_fn(_read_lines_with_sizes(spark, paths)))
    )
    cumulative = with_rows_before(
        runs, ["file_id"], ["place"], band=col("split"), copies=col("stretch")
    )
    # The reader strips the byte order mark, so infer it from the file size, allowing for a missing final newline.
    size_diff = col("file_size") - col("group_rows")
    bom_bytes = when(
        size_diff.between(_BOM_LENGTH - 1, _BOM_LENGTH), _BOM_LENGTH
    ).otherwise(0)
    offset = bom_bytes + col("rows_before") + col("stretch") - col("n_bytes")
    return cumulative.filter(isnotnull("mark")).select(
        "mark", offset.alias("byte_offset")
    )
