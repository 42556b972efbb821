"""Usage by geography: subscriber region, home zone and the cell where the usage occurred."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    unix_date,
)

from dwellmap.feeds.archive import Archive
from dwellmap.functions.geometry import to_zone
from dwellmap.functions.totals import (
    distinct_sketch,
    exact_sum,
    narrow_to_long,
    widen_to_decimal,
)
from dwellmap.operators.anchors import home_cells
from dwellmap.operators.presence import presence_masks
from dwellmap.operators.sequences import as_of_join
from dwellmap.operators.usage import label_totals, with_region
from dwellmap.sources.scratch import checkpoint_df

# Indexed by Spark's grouping ID for a cube over region and label.
ROLLUP_LEVELS = ["region_label", "region", "label", "total"]


def regional_totals(usage: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute exact subscriber, visit and traffic totals at every level of a region and label cube."""
    return (
        with_region(label_totals(usage), regions)
        .cube("region", "label_id")
        .agg(
            get(lit(ROLLUP_LEVELS), grouping_id().cast("int")).alias("level"),
            count_distinct("subscriber").alias("subscribers"),
            exact_sum("times").alias("times"),
            exact_sum("flows").alias("flows"),
        )
        .select("level", "region", "label_id", "subscribers", "times", "flows")
    )


def region_label_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report usage by region and label, with subtotals and a grand total."""
    archive = Archive(spark, tables_dir)
    return regional_totals(archive.all_usage(), archive.regions())


def rolling_reach(usage: DataFrame, regions: DataFrame) -> DataFrame:
    """Estimate trailing seven-day distinct users per region and label, for each day with usage."""
    daily = (
        with_region(usage, regions)
        .groupBy("region", "label_id", "day")
        .agg(distinct_sketch("subscriber").alias("sketch"))
    )
    window_7d = (
        Window.partitionBy("region", "label_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-6, 0)
    )
    reach = hll_sketch_estimate(hll_union_agg("sketch").over(window_7d))
    return daily.select("region", "label_id", "day", reach.alias("reach_7d"))


def approx_label_rolling_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each label's weekly active users by region, for each day with usage."""
    archive = Archive(spark, tables_dir)
    return rolling_reach(archive.usage(), archive.regions())


def zone_label_mix(usage: DataFrame, homes: DataFrame) -> DataFrame:
    """Compute each label's ``penetration`` among a zone's residents and its ``lift`` over the citywide rate.

    Only subscribers with both a home cell and some usage are included.
    """
    zones = homes.select(
        "subscriber", to_zone("x").alias("zx"), to_zone("y").alias("zy")
    )
    counts = checkpoint_df(
        label_totals(usage)
        .join(zones, "subscriber")
        .groupingSets([("zx", "zy", "label_id"), ("zx", "zy")], "zx", "zy", "label_id")
        .agg(
            count_distinct("subscriber").alias("users"),
            exact_sum("flows").alias("flows"),
        )
    )
    label_counts = counts.filter(isnotnull("label_id"))
    zone_counts = counts.filter(isnull("label_id")).select(
        "zx", "zy", col("users").alias("members")
    )
    total_users = zone_counts.agg(F.sum("members")).scalar()
    return (
        label_counts.withColumn(
            "city_users", F.sum("users").over(Window.partitionBy("label_id"))
        )
        .join(zone_counts, ["zx", "zy"])
        .withColumn("penetration", col("users") / col("members"))
        .withColumn("lift", col("penetration") * total_users / col("city_users"))
        .drop("city_users", "members")
    )


def home_zone_label_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare service penetration among each zone's residents with the citywide rate."""
    archive = Archive(spark, tables_dir)
    return zone_label_mix(
        archive.usage(), home_cells(presence_masks(archive.located_signals()))
    )


def attribute_traffic_to_cells(
    traffic: DataFrame, located: DataFrame, max_age: int = 7200
) -> DataFrame:
    """Aggregate traffic by label and cell, using an as-of join to the subscriber's latest signal.

    Sessions with no signal in the preceding ``max_age`` seconds get a null cell, so the totals
    still match the feed.
    """
    session_totals = traffic.groupBy("subscriber", "ts", "label_id").agg(
        count("*").alias("sessions"), F.sum(widen_to_decimal("flows")).alias("flows")
    )
    return (
        as_of_join(session_totals, located, "subscriber", ["x", "y"], max_age)
        .groupBy("x", "y", "label_id")
        .agg(
            F.sum("sessions").alias("sessions"),
            count_distinct("subscriber").alias("subscribers"),
            narrow_to_long(F.sum("flows")).alias("flows"),
        )
    )


def traffic_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report traffic by cell and label, attributing each session to its subscriber's last known cell."""
    archive = Archive(spark, tables_dir)
    return attribute_traffic_to_cells(archive.traffic(), archive.located_signals())
