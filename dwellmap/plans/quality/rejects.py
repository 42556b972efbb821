"""Reports on rejected records and early signs of schema drift."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, max_by

from dwellmap.feeds.archive import Archive
from dwellmap.feeds.dictionaries import classify_grid, classify_prefixes
from dwellmap.feeds.dwell import classify_dwell, classify_presence
from dwellmap.feeds.signalling import classify_periodic
from dwellmap.feeds.usage import classify_traffic, classify_usage
from dwellmap.functions.text import PIPE, TAB, count_fields
from dwellmap.operators.keyed import union_batches
from dwellmap.operators.quality import (
    accepted,
    count_outcomes,
    reject_counts,
    filter_rejected,
)
from dwellmap.sources.scratch import output_path, materialize

logger = logging.getLogger(__name__)

DAILY_FEED_SEPARATORS = {
    "signal_lines": PIPE,
    "periodic_lines": PIPE,
    "usage_lines": TAB,
    "traffic_lines": TAB,
}


def _union_reports(reports: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Union the reports, prepending a ``label_col`` column that holds each report's name."""
    return union_batches(
        *(df.select(lit(name).alias(label_col), "*") for name, df in reports.items())
    )


def signal_quarantine(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines rejected by the grid job, partitioned by ``folder_day``, for repair and replay."""
    rejected_lines = filter_rejected(Archive(spark, tables_dir).classified_signals())
    quarantine = rejected_lines.select(
        "folder_day", "collector", "line", "reject_reason"
    )
    return materialize(
        quarantine, output_path(spark, output, "quarantine"), partition_by="folder_day"
    )


def reject_counts_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each feed's accepted (``ok``) lines and its rejected lines by reason."""
    archive = Archive(spark, tables_dir)
    classifiers = {
        "periodic_lines": classify_periodic,
        "presence_lines": classify_presence,
        "dwell_lines": classify_dwell,
        "usage_lines": classify_usage,
        "usage_history_lines": classify_usage,
        "traffic_lines": classify_traffic,
    }
    feeds = {
        name: classify(archive.lines(name)) for name, classify in classifiers.items()
    }
    feeds["signal_lines"] = archive.classified_signals()
    return _union_reports(
        {name: reject_counts(lines) for name, lines in feeds.items()}, "feed"
    )


def width_profile(lines: DataFrame, separator: str) -> DataFrame:
    """Count lines per ``folder_day`` and field count.

    ``raw_width`` includes trailing empty fields; ``width`` excludes them.
    """
    return lines.groupBy(
        "folder_day",
        count_fields("line", separator).alias("width"),
        count_fields("line", separator, keep_trailing_empty=True).alias("raw_width"),
    ).agg(
        count("*").alias("n"), coalesce(F.max(length("line")), lit(0)).alias("longest")
    )


def field_width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each daily feed's field counts, to detect schema drift before jobs reject its lines."""
    archive = Archive(spark, tables_dir)
    profiles = {
        name: width_profile(archive.lines(name), separator)
        for name, separator in DAILY_FEED_SEPARATORS.items()
    }
    return _union_reports(profiles, "feed")


def resolve_lookup_entries(entries: DataFrame) -> DataFrame:
    """Return each key's last value by line number, with its ``entries`` and ``distinct_values`` counts."""
    value_counts = entries.groupBy("key", "value").agg(
        F.max("line_no").alias("line_no"), count("*").alias("entries")
    )
    return value_counts.groupBy(col("key").alias("lookup_key")).agg(
        max_by("value", "line_no").alias("lookup_value"),
        F.sum("entries").alias("entries"),
        count("*").alias("distinct_values"),
    )


def lookup_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the grid and prefix lookups as the jobs do, reporting conflicts and logging skipped lines."""
    archive = Archive(spark, tables_dir)
    lookups = {
        "grid": classify_grid(archive.lines("grid_lines")),
        "prefix": classify_prefixes(archive.lines("prefix_lines")),
    }
    for name, lines in lookups.items():
        if skipped := count_outcomes(filter_rejected(lines)):
            logger.warning(
                "skipped %d lines of the %s dictionary: %s",
                sum(skipped.values()),
                name,
                skipped,
            )
    resolved = {
        name: resolve_lookup_entries(accepted(lines)) for name, lines in lookups.items()
    }
    return _union_reports(resolved, "dictionary")
