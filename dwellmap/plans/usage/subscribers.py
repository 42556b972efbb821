"""Subscriber profiling and segmentation by service usage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from dwellmap.feeds.archive import AS_OF, Archive
from dwellmap.functions.text import is_valid_subscriber_id
from dwellmap.functions.totals import widen_to_decimal
from dwellmap.operators.lookup import materialize_lookup
from dwellmap.operators.ranking import top_n, top_n_with_share, with_quantile_scores
from dwellmap.operators.usage import (
    label_totals,
    usage_measures,
    with_recency,
    with_region,
)
from dwellmap.sources.scratch import checkpoint_df


def rank_subscriber_labels(usage: DataFrame, n: int = 3) -> DataFrame:
    """Return each subscriber's ``n`` most visited labels, with their share of the subscriber's visits."""
    visited = checkpoint_df(label_totals(usage).filter(col("times") > 0).drop("day"))
    ranked = top_n_with_share(
        visited, ["subscriber"], "times", [desc("flows"), "label_id"], n
    )
    return ranked.select("subscriber", "rank", "label_id", "times", "flows", "share")


def top_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each subscriber's three most visited labels."""
    return rank_subscriber_labels(Archive(spark, tables_dir).all_usage())


def value_scores(usage: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, visits and traffic per subscriber, with an exact quintile score for each measure."""
    totals = (
        usage.filter(is_valid_subscriber_id("subscriber"))
        .groupBy("subscriber")
        .agg(*usage_measures())
    )
    subscriber_metrics = with_recency(totals, as_of).select(
        "subscriber", "days_since", "times", "flows"
    )
    measures = {
        "recency_score": -col("days_since"),
        "times_score": col("times"),
        "flows_score": col("flows"),
    }
    return with_quantile_scores(checkpoint_df(subscriber_metrics), measures, levels=5)


def usage_value_scores(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score every subscriber from 1 to 5 on recency, visits and traffic, for campaign selection."""
    return value_scores(Archive(spark, tables_dir).all_usage(), as_of)


def lapsed_users(
    usage: DataFrame, as_of: date, lapsed_days: int = 30, active_days: int = 7
) -> DataFrame:
    """Find frequent users of a label who have lapsed from it but are still active on a ``current_label``.

    Frequent users have at least the label's average number of visits per subscriber. Lapsed means
    last used at least ``lapsed_days`` ago, and active means last used within ``active_days``.
    """
    if active_days >= lapsed_days:
        raise ValueError("active_days must be less than lapsed_days")
    totals = checkpoint_df(
        with_recency(label_totals(usage), as_of).drop("day", "flows")
    )
    label_stats = totals.groupBy("label_id").agg(
        count("*").alias("users"), F.sum(widen_to_decimal("times")).alias("visits")
    )
    active = totals.filter(col("days_since") <= active_days)
    current_labels = top_n(active, ["subscriber"], [desc("times"), "label_id"], 1)
    return (
        totals.filter(col("days_since") >= lapsed_days)
        .join(materialize_lookup(label_stats), "label_id")
        .filter(widen_to_decimal("times") * col("users") >= col("visits"))
        .join(
            current_labels.select("subscriber", col("label_id").alias("current_label")),
            "subscriber",
        )
        .select("subscriber", "label_id", "times", "days_since", "current_label")
    )


def lapsed_label_users(
    spark: SparkSession, tables_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Select a win-back audience of lapsed users, with each subscriber's region."""
    archive = Archive(spark, tables_dir)
    return with_region(lapsed_users(archive.all_usage(), as_of), archive.regions())
