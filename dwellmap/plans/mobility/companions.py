"""Related subscriber detection: households, secondary devices and lookalikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dwellmap.feeds.archive import Archive
from dwellmap.functions.clock import period_number
from dwellmap.operators.graph import connected_components
from dwellmap.operators.pairs import PAIR_KEY, find_colocated_pairs, find_similar_sets


def find_companions(
    signals: DataFrame, min_days: int = 3, min_stations: int = 3
) -> DataFrame:
    """Find subscriber pairs co-located (same station and minute) across multiple days and stations."""
    visits = signals.withColumn("minute", period_number("ts", 60))
    return find_colocated_pairs(visits, min_days, min_stations)


def companion_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find subscribers who repeatedly travel together, so population counts can be adjusted."""
    return find_companions(Archive(spark, tables_dir).signals())


def group_companions(pairs: DataFrame) -> DataFrame:
    """Group pairs into connected components, using the lowest subscriber ID as the group ID."""
    members = connected_components(pairs.select(*PAIR_KEY).toDF("src", "dst"))
    members = members.toDF("subscriber", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return members.join(group_sizes, "group_id").select(
        "subscriber", "group_id", "group_size"
    )


def companion_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge companion pairs into groups, to count travel groups rather than devices."""
    return group_companions(companion_pairs(spark, tables_dir))


def similar_footprints(
    signals: DataFrame, threshold: float = 0.4, min_stations: int = 10
) -> DataFrame:
    """Find subscriber pairs with similar station sets, each of at least ``min_stations`` stations."""
    return find_similar_sets(
        signals.withColumnRenamed("station", "item"), threshold, min_stations
    )


def approx_similar_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find subscribers who use mostly the same stations, indicating lookalikes or secondary numbers."""
    return similar_footprints(Archive(spark, tables_dir).signals())
