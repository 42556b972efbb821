"""Feed completeness checks: by collector and day, by subscriber, and across feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    min_by,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from dwellmap.feeds.archive import Archive
from dwellmap.feeds.signalling import classify_events, collector_name
from dwellmap.functions.clock import to_day
from dwellmap.functions.text import is_valid_subscriber_id
from dwellmap.operators.keyed import membership_flags
from dwellmap.operators.usage import with_region
from dwellmap.sources.scratch import checkpoint_df

DELAY_BUCKETS = {
    "10 minutes": timedelta(minutes=10),
    "2 hours": timedelta(hours=2),
    "1 day": timedelta(days=1),
    "3 days": timedelta(days=3),
}


def daily_delivery_stats(signal_lines: DataFrame) -> DataFrame:
    """Count lines, distinct lines, signals and late signals per collector and calendar day.

    Days on which a collector delivered nothing are filled with zeros.
    """
    line_counts = signal_lines.groupBy(collector_name(), "folder_day", "line").agg(
        count("*").alias("copies")
    )
    valid_count = when(isnull("reject_reason"), col("copies"))
    daily_stats = checkpoint_df(
        classify_events(line_counts)
        .groupBy("collector", "folder_day")
        .agg(
            F.sum("copies").alias("n"),
            count("line").alias("distinct_lines"),
            F.sum(valid_count).alias("signals"),
            F.sum(when(to_day("ts") < col("folder_day"), valid_count)).alias(
                "late_signals"
            ),
        )
    )
    date_spine = daily_stats.agg(
        sequence(F.min("folder_day"), F.max("folder_day"))
    ).scalar()
    expected_days = (
        daily_stats.select("collector").distinct().withColumn("days", date_spine)
    )
    return (
        expected_days.select("collector", explode("days").alias("folder_day"))
        .join(daily_stats, ["collector", "folder_day"], "left")
        .fillna(0)
    )


def collector_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each collector's daily deliveries to reveal missing days, late data and duplicates."""
    return daily_delivery_stats(Archive(spark, tables_dir).lines("signal_lines"))


def landing_delays(signals: DataFrame) -> DataFrame:
    """Compute the count and ``share`` of each collector's signals per event-to-landing ``delay`` bucket."""
    latency = col("landed_at") - col("ts")
    delay_bucket = when(latency.isNull(), "unknown").when(
        latency < timedelta(0), "negative"
    )
    for label, upper_bound in DELAY_BUCKETS.items():
        delay_bucket = delay_bucket.when(latency <= upper_bound, label)
    return (
        signals.groupBy(
            collector_name(), delay_bucket.otherwise("longer").alias("delay")
        )
        .agg(count("*").alias("signals"))
        .withColumn(
            "share",
            col("signals") / F.sum("signals").over(Window.partitionBy("collector")),
        )
    )


def collector_landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ingestion latency, to decide how long live maps and daily runs wait for late data."""
    return landing_delays(Archive(spark, tables_dir).signals())


def subscriber_feed_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count subscribers by region and feed membership, to measure join coverage between feeds."""
    archive = Archive(spark, tables_dir)
    feeds = {
        "in_signals": archive.signals(),
        "in_periodic": archive.updates(),
        "in_usage": archive.usage().filter(is_valid_subscriber_id("subscriber")),
    }
    subscribers = with_region(
        membership_flags(feeds, ["subscriber"]), archive.regions()
    )
    return subscribers.groupBy("region", *feeds).agg(count("*").alias("subscribers"))


def day_streaks(events: DataFrame) -> DataFrame:
    """Summarise each subscriber's days online and streaks of consecutive days.

    Ties for the longest streak are broken by earliest start date.
    """
    active_days = events.select("subscriber", to_day("ts").alias("day")).distinct()
    # Gaps and islands: date minus row number is constant within a streak, so it is the streak ID.
    row_num = row_number().over(Window.partitionBy("subscriber").orderBy("day"))
    streaks = (
        active_days.withColumn("streak", unix_date("day") - row_num)
        .groupBy("subscriber", "streak")
        .agg(
            count("*").alias("length"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
    )
    return streaks.groupBy("subscriber").agg(
        F.sum("length").cast("int").alias("days_online"),
        F.max("end").alias("last_day"),
        count("*").cast("int").alias("streaks"),
        F.max("length").cast("int").alias("longest_streak"),
        min_by("start", struct(-col("length"), "start")).alias("longest_start"),
    )


def online_day_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute activity streaks from periodic updates, to separate regular and transient subscribers."""
    return day_streaks(Archive(spark, tables_dir).updates())
