"""Load lookup tables and station sheets from text without silently dropping or corrupting lines.

These files are edited by hand and often not saved as UTF-8, so every reader takes a ``charset``. Lines
that cannot be decoded would yield a wrong region or station, so they are dropped like malformed lines.
Dropped lines are counted, logged by file and reason, and optionally written to a new ``rejects`` directory.
"""

import logging
from collections import Counter
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, is_valid_utf8, make_valid_utf8, when

from dwellmap.feeds import dictionaries
from dwellmap.feeds.rejects import Parser, read_rejected_lines
from dwellmap.functions.text import TAB, count_fields
from dwellmap.operators.lookup import deduplicate_keep_last
from dwellmap.operators.quality import OK, accepted
from dwellmap.sources.charsets import UTF8, as_utf8
from dwellmap.sources.filesystem import FileSystem
from dwellmap.sources.scratch import scratch_scope
from dwellmap.sources.text import Paths, read_numbered_lines

REJECTS_SCHEMA = (
    "file string, byte_offset bigint, line string, reason string, bad_value string, "
    "width int, line_hex string"
)

logger = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """A loaded ``table`` and its line ``counts`` by validation outcome."""

    table: DataFrame
    counts: dict[str, int]


def read_side_file_rejects(
    spark: SparkSession, paths: Paths, classify: Parser, charset: str = UTF8
) -> DataFrame:
    """Return rejected side file lines with their field count (``width``) and raw bytes (``line_hex``).

    Lines that are invalid in ``charset`` have a null width, with U+FFFD in place of undecodable bytes.
    """
    decoded_line = as_utf8("line", charset)

    def classify_preserving_raw_line(lines: DataFrame) -> DataFrame:
        classified = classify(
            lines.withColumns({"saved": col("line"), "line": decoded_line})
        )
        return classified.withColumn("line", col("saved"))

    return read_rejected_lines(spark, paths, classify_preserving_raw_line).withColumns(
        {
            "width": when(is_valid_utf8(decoded_line), count_fields(decoded_line, TAB)),
            "line_hex": F.hex(col("line").cast("binary")),
            "line": make_valid_utf8(decoded_line),
        }
    )


def read_side_file(
    spark: SparkSession,
    paths: Paths,
    classify: Parser,
    rejects: str | None = None,
    charset: str = UTF8,
) -> LoadResult:
    """Read all lines with line numbers, counting and reporting those the parser will reject."""
    lines = read_numbered_lines(spark, paths).withColumn(
        "line", as_utf8("line", charset)
    )
    if rejects:
        FileSystem(spark).require_absent(rejects)
        with scratch_scope(spark):
            read_side_file_rejects(spark, paths, classify, charset).write.parquet(
                rejects
            )
    counts = Counter()
    for file, reason, n in (
        classify(lines).groupBy("line_no.file_path", "reject_reason").count().collect()
    ):
        counts[reason or OK] += n
        if reason:
            logger.warning("dropped %d lines of %s as %s", n, file, reason)
    return LoadResult(lines, dict(counts))


def read_lookup(
    spark: SparkSession,
    path: str,
    key_idx: int,
    value_idx: int,
    rejects: str | None = None,
    charset: str = UTF8,
) -> LoadResult:
    """Load a tab-separated lookup table with one ``value`` per ``key``, given their 0-based field indexes."""
    if min(key_idx, value_idx) < 0:
        raise ValueError("the positions of key and value start at 0")
    classify = partial(
        dictionaries.classify_lookup, key_idx=key_idx, value_idx=value_idx
    )
    lines, counts = read_side_file(spark, path, classify, rejects, charset)
    return LoadResult(
        deduplicate_keep_last(accepted(classify(lines)), "key", ["value"]), counts
    )


def read_grid(
    spark: SparkSession, path: str, rejects: str | None = None, charset: str = UTF8
) -> LoadResult:
    """Load the cell ``x``, ``y`` of each ``station``."""
    lines, counts = read_side_file(
        spark, path, dictionaries.classify_grid, rejects, charset
    )
    return LoadResult(dictionaries.parse_station_grid(lines), counts)


def read_prefixes(
    spark: SparkSession, path: str, rejects: str | None = None, charset: str = UTF8
) -> LoadResult:
    """Load the ``region`` of each number ``prefix``."""
    lines, counts = read_side_file(
        spark, path, dictionaries.classify_prefixes, rejects, charset
    )
    return LoadResult(dictionaries.parse_prefix_regions(lines), counts)
