"""Recommend services that a subscriber has not used yet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from dwellmap.feeds.archive import LAST_WEEK_START, Archive
from dwellmap.functions.text import is_valid_subscriber_id
from dwellmap.operators.lookup import materialize_lookup
from dwellmap.operators.ranking import top_n, with_rows_before
from dwellmap.operators.usage import USAGE_KEY, label_cooccurrence
from dwellmap.sources.scratch import checkpoint_df

BASKET_CHUNK_SIZE = 32


def repartition_baskets(interactions: DataFrame) -> DataFrame:
    """Repartition by subscriber, salting large baskets into chunks of about ``BASKET_CHUNK_SIZE`` labels.

    Each row fans out to one candidate per related label, and a chunk's candidates are partially
    aggregated before any shuffle.
    """
    chunk_counts = interactions.groupBy("subscriber").agg(
        ceil(count("*") / BASKET_CHUNK_SIZE).alias("parts")
    )
    joined = interactions.join(
        materialize_lookup(chunk_counts.filter(col("parts") > 1)), "subscriber", "left"
    )
    salt = pmod(xxhash64("label_id"), coalesce("parts", lit(1)))
    # The input is small but expensive to process, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        interactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return joined.repartition(num_partitions, "subscriber", salt).select(*USAGE_KEY)


def _similar_label_candidates(interactions: DataFrame) -> DataFrame:
    """Return the labels that co-occur with each of a subscriber's labels, scored by cosine similarity."""
    cosine = col("both_users") / sqrt(col("users_a").cast("double") * col("users_b"))
    # Integer sums are order-independent, which keeps tie-breaking deterministic across runs.
    score = ceil(cosine * 10**7).alias("score")
    model = materialize_lookup(
        label_cooccurrence(interactions, 1).select(
            "label_a", col("label_b").alias("label_id"), score
        )
    )
    return (
        repartition_baskets(interactions)
        .withColumnRenamed("label_id", "label_a")
        .join(model, "label_a")
        .drop("label_a")
    )


def _popular_label_candidates(interactions: DataFrame, n: int) -> DataFrame:
    """Return enough of the most popular labels per subscriber to include ``n`` unused ones."""
    user_counts = interactions.groupBy("label_id").agg(count("*").alias("users"))
    ranked = with_rows_before(
        user_counts, [], ["label_id"], band=-col("users"), copies=lit(1)
    )
    popularity_lookup = materialize_lookup(
        ranked.select("label_id", col("rows_before").alias("place"))
    )
    ranks = explode(sequence(lit(0), col("count") + n - 1)).alias("place")
    return (
        interactions.groupBy("subscriber")
        .count()
        .select("subscriber", ranks)
        .join(popularity_lookup, "place")
    )


def recommend_labels(usage: DataFrame, n: int = 5) -> DataFrame:
    """Return each subscriber's top ``n`` unused labels by item-based collaborative filtering over all labels.

    A label's score is the sum of its similarities to the subscriber's labels. Short lists are padded
    with popular labels, so a list has fewer than ``n`` entries only if no unused labels remain.
    """
    interactions = checkpoint_df(
        usage.filter(is_valid_subscriber_id("subscriber")).select(*USAGE_KEY).distinct()
    )
    candidates = _similar_label_candidates(interactions)
    for extra_rows in (
        _popular_label_candidates(interactions, n),
        interactions.withColumn("used", lit(True)),
    ):
        candidates = candidates.unionByName(extra_rows, allowMissingColumns=True)
    scored = candidates.groupBy(*USAGE_KEY).agg(
        F.sum("score").alias("score"),
        F.min("place").alias("place"),
        F.max("used").alias("used"),
    )
    order = [desc_nulls_last("score"), asc_nulls_last("place"), "label_id"]
    top_labels = top_n(scored.filter(isnull("used")), ["subscriber"], order, n)
    return top_labels.select("subscriber", "rank", "label_id")


def label_recommendations(
    spark: SparkSession, tables_dir: str, cutoff: date = LAST_WEEK_START
) -> DataFrame:
    """Recommend five services to each subscriber based on usage before ``cutoff``."""
    return recommend_labels(
        Archive(spark, tables_dir).usage().filter(col("day") < cutoff)
    )
