"""Detect subscriber numbers that do not behave like a single person: machines, shared numbers and clones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    percentile,
    sqrt,
    struct,
    when,
)

from dwellmap.feeds.archive import Archive
from dwellmap.functions.clock import to_day, seconds_between, slot_bit, to_slot
from dwellmap.functions.geometry import cell, is_reachable
from dwellmap.functions.text import is_valid_subscriber_id
from dwellmap.operators.presence import locate_signals
from dwellmap.operators.sequences import with_neighbours
from dwellmap.sources.scratch import checkpoint_df

FEATURE_COLUMNS = (
    "signals_per_day",
    "slots_per_day",
    "jumps_per_day",
    "labels_per_day",
    "kilobytes_per_day",
)

# Lower bound on a feature's log-scale spread. Prevents a single occurrence from looking extreme
# when the feature, such as jumps, is zero for almost every subscriber.
_MIN_SPREAD = 0.1
_ONE_SIGMA_QUANTILE = 0.84
_JUMP_WINDOW_SECONDS = 1800


def build_subscriber_features(
    sightings_df: DataFrame, usage_df: DataFrame
) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` as means over each subscriber's active days; null if absent from a feed.

    ``sightings_df`` contains signals and updates with their cell, which may be null.
    """
    points_df = with_neighbours(
        sightings_df, "subscriber", ["x", "y"], _JUMP_WINDOW_SECONDS, next=1
    )
    is_jump = ~is_reachable(cell(), "next", seconds_between("ts", "next.ts"))
    signal_features_df = (
        points_df.groupBy("subscriber", to_day("ts"))
        .agg(
            count("*").alias("signals"),
            bit_count(bit_or(slot_bit(to_slot("ts")))).alias("slots"),
            count_if(is_jump).alias("jumps"),
        )
        .groupBy("subscriber")
        .agg(
            *(
                avg(name).alias(f"{name}_per_day")
                for name in ("signals", "slots", "jumps")
            )
        )
    )
    usage_features_df = (
        usage_df.filter(is_valid_subscriber_id("subscriber"))
        .groupBy("subscriber", "day")
        .agg(
            count_distinct("label_id").alias("labels"),
            greatest(F.sum(col("flows") / 1000), lit(0.0)).alias("kilobytes"),
        )
        .groupBy("subscriber")
        .agg(*(avg(name).alias(f"{name}_per_day") for name in ("labels", "kilobytes")))
    )
    return signal_features_df.join(usage_features_df, "subscriber", "full")


def score_anomalies(features_df: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Add an anomaly ``score``, its top contributing feature (``main_trait``) and an ``unusual`` flag.

    Each log-transformed feature is converted to a robust z-score and clipped at zero, since low activity
    is not anomalous. The score is the L2 norm of these z-scores.
    The median and spread are based on quantiles, which makes them robust to outliers.
    """
    features_df = checkpoint_df(features_df)
    # Rounding to two decimals leaves a few thousand distinct values, which makes exact quantiles cheap.
    quantile_exprs = (
        percentile(F.round(log1p(name), 2), [0.5, _ONE_SIGMA_QUANTILE])
        for name in FEATURE_COLUMNS
    )
    z_scores = {}
    for feature, quantiles in zip(
        FEATURE_COLUMNS, features_df.agg(*quantile_exprs).first()
    ):
        median, upper = quantiles or (0.0, 0.0)
        z_scores[feature] = greatest(
            (log1p(feature) - median) / max(upper - median, _MIN_SPREAD), lit(0.0)
        )
    score = sqrt(sum(z * z for z in z_scores.values()))
    contributions = (
        struct(z.alias("excess"), lit(name).alias("trait"))
        for name, z in z_scores.items()
    )
    return features_df.select(
        "subscriber",
        score.alias("score"),
        (score >= threshold).alias("unusual"),
        when(score > 0, greatest(*contributions)["trait"]).alias("main_trait"),
        *FEATURE_COLUMNS,
    )


def unusual_subscriber_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute an anomaly score per subscriber, for excluding outliers from population counts."""
    archive = Archive(spark, tables_dir)
    sightings_df = locate_signals(
        archive.sightings(), archive.grid(), keep_unknown=True
    )
    return score_anomalies(build_subscriber_features(sightings_df, archive.usage()))
