"""Locate rejected lines in their input files so that they can be fixed at the source."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from dwellmap.sources.offsets import marked_offsets
from dwellmap.sources.scratch import scratch_scope
from dwellmap.sources.text import Paths

Parser = Callable[[DataFrame], DataFrame]


def read_rejected_lines(
    spark: SparkSession, inputs: Paths, classify: Parser
) -> DataFrame:
    """Return ``file``, ``byte_offset``, raw ``line``, ``reason`` and ``bad_value`` for each rejected line.

    This runs a separate scan. Accepted lines are neither shuffled nor stored.
    """

    def mark_rejects(lines: DataFrame) -> DataFrame:
        classified = classify(lines.withColumn("bad_value", lit("")))
        reject_details = struct(
            "file", "line", col("reject_reason").alias("reason"), "bad_value"
        )
        return classified.withColumn(
            "mark", when(isnotnull("reject_reason"), reject_details)
        )

    rejected = marked_offsets(spark, inputs, mark_rejects)
    return rejected.select(
        "mark.file", "byte_offset", "mark.line", "mark.reason", "mark.bad_value"
    )


def write_rejects(
    spark: SparkSession, inputs: Paths, classify: Parser, output_dir: str | None
) -> None:
    """Write the result of :func:`read_rejected_lines` as a new Parquet table if ``output_dir`` is set."""
    if output_dir:
        with scratch_scope(spark):
            read_rejected_lines(spark, inputs, classify).write.parquet(output_dir)
