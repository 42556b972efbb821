"""Service label metrics: trends, retention, affinity and session sizes."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from dwellmap.feeds.archive import FIRST_DAY, LAST_DAY, Archive
from dwellmap.functions.clock import week_start
from dwellmap.functions.text import is_valid_subscriber_id
from dwellmap.functions.totals import exact_sum, narrow_to_long, widen_to_decimal
from dwellmap.operators.usage import USAGE_KEY, label_cooccurrence
from dwellmap.sources.scratch import checkpoint_df

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The KLL sketch is exact for up to this many values; beyond that, its rank error is within 0.04%.
_QUANTILE_SKETCH_SIZE = 8192


def daily_trend(usage: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute daily users and traffic per label, with a rolling seven-day total and week-over-week growth.

    Days in the range with no usage are filled with zeros.
    """
    daily = (
        usage.filter(col("day").between(first_day, last_day))
        .groupBy("label_id", "day")
        .agg(
            count_distinct("subscriber").alias("users"),
            exact_sum("flows").alias("flows"),
        )
    )
    metrics_by_day = map_from_entries(
        collect_list(struct("day", struct("users", "flows")))
    )
    metrics = try_element_at("by_day", "day")
    filled = (
        daily.groupBy("label_id")
        .agg(metrics_by_day.alias("by_day"))
        .withColumn("day", explode(sequence(lit(first_day), lit(last_day))))
        .select(
            "label_id",
            "day",
            *(coalesce(metrics[c], lit(0)).alias(c) for c in ("users", "flows"))
        )
    )
    label_window = Window.partitionBy("label_id").orderBy("day")
    has_full_week = datediff("day", lit(first_day)) >= 6
    week_total = narrow_to_long(
        F.sum(widen_to_decimal("flows")).over(label_window.rowsBetween(-6, 0))
    )
    prev_week_total = lag("flows_7d", 7).over(label_window)
    growth = (widen_to_decimal("flows_7d") - prev_week_total).cast(
        "double"
    ) / prev_week_total
    weekly = filled.withColumn("flows_7d", when(has_full_week, week_total))
    return weekly.withColumn("growth", when(prev_week_total > 0, growth))


def label_daily_trend(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Report each label's daily traffic and week-over-week growth."""
    return daily_trend(Archive(spark, tables_dir).usage(), first_day, last_day)


def cohort_retention(usage: DataFrame, history: DataFrame) -> DataFrame:
    """Compute weekly retention per label, with cohorts defined by the week of first use.

    Subscribers who already have the label in ``history`` are not new users and are excluded.
    """
    active_weeks = (
        usage.filter(is_valid_subscriber_id("subscriber"))
        .select(*USAGE_KEY, week_start("day").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(*USAGE_KEY)))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return (
        active_weeks.join(
            history.select(*USAGE_KEY).distinct(), list(USAGE_KEY), "left_anti"
        )
        .groupBy("label_id", "cohort_week", weeks_later)
        .agg(count("*").alias("users"))
        .withColumn(
            "cohort_size",
            F.max("users").over(Window.partitionBy("label_id", "cohort_week")),
        )
        .withColumn("retention", col("users") / col("cohort_size"))
    )


def label_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report weekly cohort retention for each label's new users."""
    archive = Archive(spark, tables_dir)
    return cohort_retention(archive.usage(), archive.usage_history())


def compute_label_affinity(
    usage: DataFrame, min_users: int = 2, min_percent: int = 1
) -> DataFrame:
    """Compute confidence and lift for label pairs that meet the minimum support.

    A pair must be shared by at least ``min_users`` users and ``min_percent`` percent of all users.
    """
    user_labels = checkpoint_df(
        usage.filter(is_valid_subscriber_id("subscriber")).select(*USAGE_KEY).distinct()
    )
    total_users = user_labels.select("subscriber").distinct().count()
    pairs = label_cooccurrence(
        user_labels, max(min_users, math.ceil(total_users * min_percent / 100))
    )
    confidence = col("both_users") / col("users_a")
    lift = confidence * total_users / col("users_b")
    return pairs.select(
        "label_a",
        "label_b",
        "both_users",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def label_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of services used by the same subscribers."""
    return compute_label_affinity(Archive(spark, tables_dir).usage())


def flow_quantiles(traffic: DataFrame) -> DataFrame:
    """Compute the session count and approximate session size quantiles for each label.

    The sketch stores 64-bit values without loss of precision, so every estimate is an observed size.
    """
    sketches = traffic.groupBy("label_id").agg(
        count("*").alias("sessions"),
        kll_sketch_agg_bigint("flows", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = (
        kll_sketch_get_quantile_bigint("sketch", lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    )
    return sketches.select("label_id", "sessions", *estimates)


def approx_flow_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate median and tail session sizes, for capacity and tariff planning."""
    return flow_quantiles(Archive(spark, tables_dir).traffic())
