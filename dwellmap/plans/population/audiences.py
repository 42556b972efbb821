"""Cell audience reports: visitors by region of origin and hotspot detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from dwellmap.feeds.archive import Archive
from dwellmap.operators.graph import with_adjacent_cell_group
from dwellmap.operators.lookup import materialize_lookup
from dwellmap.operators.ranking import top_n_with_share
from dwellmap.operators.usage import with_region
from dwellmap.sources.scratch import checkpoint_df


def visitor_regions(located: DataFrame, regions: DataFrame, n: int = 5) -> DataFrame:
    """Return each cell's top ``n`` regions by subscriber count, with their share of the cell total."""
    visitors = with_region(located.select("subscriber", "x", "y").distinct(), regions)
    counts = visitors.groupBy("x", "y", "region").agg(count("*").alias("subscribers"))
    top_regions = top_n_with_share(counts, ["x", "y"], "subscribers", ["region"], n)
    return top_regions.select("x", "y", "rank", "region", "subscribers", "share")


def cell_visitor_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report where each cell's visitors come from, based on the region of their phone number."""
    archive = Archive(spark, tables_dir)
    return visitor_regions(archive.located_signals(), archive.regions())


def find_hotspots(located: DataFrame) -> DataFrame:
    """Find cells with at least the mean distinct visitor count and group adjacent ones into areas.

    Each area is identified by its first cell. Subscribers are deduplicated across its cells.
    """
    visitors = checkpoint_df(located.select("subscriber", "x", "y").distinct())
    visitor_counts = visitors.groupBy("x", "y").agg(count("*").alias("audience"))
    mean_visitors = visitor_counts.agg(F.sum("audience") / count("*")).scalar()
    hotspot_cells = checkpoint_df(
        visitor_counts.filter(col("audience") >= mean_visitors).select("x", "y")
    )
    cell_areas = materialize_lookup(with_adjacent_cell_group(hotspot_cells))
    area_sizes = cell_areas.groupBy("group").agg(count("*").alias("area_cells"))
    area_reach = (
        visitors.join(cell_areas, ["x", "y"])
        .groupBy("group")
        .agg(count_distinct("subscriber").alias("area_subscribers"))
    )
    return cell_areas.join(area_sizes.join(area_reach, "group"), "group").select(
        "x",
        "y",
        col("group.x").alias("area_x"),
        col("group.y").alias("area_y"),
        "area_cells",
        "area_subscribers",
    )


def hotspot_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge adjacent busy cells into hotspot areas and count each area's distinct subscribers."""
    return find_hotspots(Archive(spark, tables_dir).located_signals())
