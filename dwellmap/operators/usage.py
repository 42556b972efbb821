"""Subscriber usage totals per service label, enriched with recency and the phone number's region."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    curdate,
    datediff,
    length,
    lit,
    stack,
    substring,
)

from dwellmap.functions.totals import exact_sum
from dwellmap.operators.keyed import sum_by, union_batches
from dwellmap.operators.lookup import materialize_lookup, broadcast_if_small
from dwellmap.operators.pairs import drop_singleton_groups, tiled_join
from dwellmap.sources.scratch import checkpoint_df

USAGE_KEY = ("subscriber", "label_id")
USAGE_COLUMNS = ("subscriber", "day", "label_id", "times", "flows", "attrs")

# The first seven characters identify a phone number's range. The default region is Chinese for "unknown".
PREFIX_LENGTH = 7
UNKNOWN_REGION = "未知"


def usage_totals(
    *usages: DataFrame, keep_max: Sequence[str] = (), hash_first: bool = False
) -> DataFrame:
    """Sum ``times`` and ``flows`` per subscriber and label, keeping the latest ``day`` and its ``attrs``.

    Ties on the latest day resolve to the greatest ``attrs``. The output has the same columns as the
    input, so earlier totals can be re-aggregated with new rows. Columns in ``keep_max`` are
    aggregated with max. ``hash_first`` hash-aggregates days with equal ``attrs`` first to avoid
    sorting raw rows; this helps when a key has hundreds of rows, as in a multi-month total.
    """
    usage = union_batches(
        *(batch.select(*USAGE_COLUMNS, *keep_max) for batch in usages)
    )
    return sum_by(usage, USAGE_KEY, ["times", "flows"], ["day"], keep_max, hash_first)


def label_totals(usage: DataFrame) -> DataFrame:
    """Compute :func:`usage_totals` without ``attrs``, so Spark can use hash instead of sort aggregation."""
    return usage.groupBy(*USAGE_KEY).agg(*usage_measures())


def usage_measures() -> list[Column]:
    """Return aggregate expressions for the latest ``day`` and the sums of ``times`` and ``flows``."""
    return [
        F.max("day").alias("day"),
        *(exact_sum(m).alias(m) for m in ("times", "flows")),
    ]


def with_recency(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``days_since``, the number of calendar days from ``day`` to ``as_of`` (default: today)."""
    return df.withColumn(
        "days_since", datediff(lit(as_of) if as_of else curdate(), "day")
    )


def with_region(
    df: DataFrame, regions: DataFrame, default: str = UNKNOWN_REGION
) -> DataFrame:
    """Add the ``region`` of each ``subscriber`` from a lookup table of ``prefix`` and ``region``."""
    prefix_lookup = broadcast_if_small(
        regions.filter(length("prefix") == PREFIX_LENGTH)
    )
    return (
        df.withColumn("prefix", substring("subscriber", 1, PREFIX_LENGTH))
        .join(prefix_lookup, "prefix", "left")
        .select(*df.columns, coalesce("region", lit(default)).alias("region"))
    )


def usage_profile(
    usage: DataFrame,
    regions: DataFrame,
    as_of: date | None = None,
    hash_first: bool = False,
) -> DataFrame:
    """Return usage totals with ``days_since`` and ``region``, looked up once per aggregated row."""
    profile = with_region(
        with_recency(usage_totals(usage, hash_first=hash_first), as_of), regions
    )
    return profile.select(
        "subscriber",
        "day",
        "label_id",
        "times",
        "flows",
        "days_since",
        "attrs",
        "region",
    )


def label_cooccurrence(usage: DataFrame, min_users: int) -> DataFrame:
    """Return the ordered pairs (``label_a``, ``label_b``) with at least ``min_users`` subscribers in common.

    ``usage`` has distinct rows of subscriber and label, and is scanned twice. The result includes the
    pair count ``both_users`` and the per-label counts ``users_a`` and ``users_b``. A pair cannot be more
    frequent than either label, so infrequent labels are pruned before pairing. Pair generation for a
    subscriber with a very large basket is spread across tasks.
    """
    user_counts = usage.groupBy("label_id").agg(count("*").alias("users"))
    frequent_labels = materialize_lookup(user_counts.filter(col("users") >= min_users))
    baskets = checkpoint_df(
        drop_singleton_groups(
            usage.join(frequent_labels, "label_id", "left_semi"), ["subscriber"]
        )
    )
    symmetric_pairs = stack(lit(2), "one", "other", "other", "one").alias(
        "label_a", "label_b"
    )
    return (
        tiled_join(baskets, baskets, ["subscriber"])
        .filter(col("a.label_id") < col("b.label_id"))
        .groupBy(col("a.label_id").alias("one"), col("b.label_id").alias("other"))
        .agg(count("*").alias("both_users"))
        .filter(col("both_users") >= min_users)
        .select(symmetric_pairs, "both_users")
        .join(frequent_labels.toDF("label_a", "users_a"), "label_a")
        .join(frequent_labels.toDF("label_b", "users_b"), "label_b")
    )
