"""Heavy-hitter detection for subscribers and stations in the signalling log."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from dwellmap.feeds.archive import Archive
from dwellmap.feeds.signalling import SIGNAL_FIELDS, split_signalling
from dwellmap.operators.fields import width
from dwellmap.operators.ranking import top_n


def _heavy_hitter_candidates(df: DataFrame, min_share: float) -> dict[str, list[str]]:
    """Return up to ``k = ceil(4 / min_share)`` values per column, including all that reach ``min_share``.

    Approximate top-k counts are computed per partition and summed by value. Any value's share is
    underestimated by less than ``min_share / 2``, so too few other values can outrank a heavy
    hitter to push it out of the top k.
    """
    k = ceil(4 / min_share)
    sketch_args = lit(k), lit(4 * k)
    top_k_aggs = (
        call_function("approx_top_k", name, *sketch_args).alias(name)
        for name in df.columns
    )
    merged_counts = (
        df.withColumn("_partition", spark_partition_id())
        .groupBy("_partition")
        .agg(*top_k_aggs)
        .unpivot([], df.columns, "kind", "commonest")
        .select("kind", inline("commonest"))
        .groupBy("kind", "item")
        .agg(F.sum("count").alias("count"))
    )
    candidates = top_n(merged_counts, ["kind"], [desc("count"), "item"], k)
    return dict(candidates.groupBy("kind").agg(collect_list("item")).collect())


def find_heavy_hitters(df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find and count the values in each string column that occur in at least ``min_share`` of all rows.

    The first pass finds candidates with a fixed-size frequent-items sketch, with no false
    negatives. The second pass counts only those candidates. Neither pass stores or shuffles a
    count for every key.
    """
    candidates = _heavy_hitter_candidates(df, min_share)
    candidate_cols = (
        when(col(name).isin(candidates.get(name, [])), col(name)).alias(name)
        for name in df.columns
    )
    return (
        df.select(*candidate_cols)
        .unpivot([], None, "kind", "key_value")
        .groupBy("kind", "key_value")
        .agg(count("*").alias("estimate"))
        .withColumn("total", F.sum("estimate").over(Window.partitionBy("kind")))
        .filter(isnotnull("key_value") & (col("estimate") / col("total") >= min_share))
    )


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find subscribers and stations in at least 0.5% of event log lines with the expected field count."""
    lines = split_signalling(Archive(spark, tables_dir).lines("signal_lines"))
    return find_heavy_hitters(
        lines.filter(width() == SIGNAL_FIELDS).select("subscriber", "station")
    )
