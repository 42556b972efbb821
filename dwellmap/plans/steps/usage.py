"""Steps of the usage and keyed aggregation jobs, run on the archived feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dwellmap.feeds.archive import AS_OF, Archive
from dwellmap.feeds.generic import classify_delimited
from dwellmap.feeds.signalling import SIGNAL_FIELDS
from dwellmap.feeds.usage import (
    TRAFFIC_FIELDS,
    TRAFFIC_KEYS,
    TRAFFIC_MEASURES,
    classify_traffic,
)
from dwellmap.functions.text import PIPE
from dwellmap.operators import usage
from dwellmap.operators.fields import positional_names
from dwellmap.operators.keyed import count_by, sum_by
from dwellmap.operators.quality import accepted


def all_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the union of the historical and daily usage rows."""
    return Archive(spark, tables_dir).all_usage().select(*usage.USAGE_COLUMNS)


def usage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate visits, traffic, last usage date and latest attributes per subscriber and label."""
    return usage.usage_totals(Archive(spark, tables_dir).all_usage())


def history_recency(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the days since last use for each usage history row."""
    history = Archive(spark, tables_dir).usage_history().select(*usage.USAGE_KEY, "day")
    return usage.with_recency(history, as_of)


def subscriber_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the region of every subscriber number with any usage."""
    archive = Archive(spark, tables_dir)
    return usage.with_region(
        archive.all_usage().select("subscriber").distinct(), archive.regions()
    )


def usage_profile(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return usage totals enriched with days since last use and the subscriber's region."""
    archive = Archive(spark, tables_dir)
    return usage.usage_profile(archive.all_usage(), archive.regions(), as_of)


def lines_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count event log lines by ``lac`` and ``ci``."""
    lines = Archive(spark, tables_dir).lines("signal_lines")
    valid = accepted(classify_delimited(lines, PIPE, SIGNAL_FIELDS))
    return count_by(valid, ["c3", "c4"]).toDF("lac", "ci", "n")


def traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum data session measures by subscriber and label, preserving the feed's column layout."""
    lines = Archive(spark, tables_dir).lines("traffic_lines").select("line")
    return sum_by(
        accepted(classify_traffic(lines)).drop("line"),
        positional_names(TRAFFIC_KEYS, TRAFFIC_FIELDS),
        positional_names(TRAFFIC_MEASURES, TRAFFIC_FIELDS),
    )
