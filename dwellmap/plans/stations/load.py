"""Station load metrics and outage detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    min_by,
    struct,
    to_json,
    when,
)

from dwellmap.feeds.archive import FIRST_DAY, LAST_DAY, Archive
from dwellmap.functions.clock import period_number, seconds_between, to_slot
from dwellmap.sources.scratch import checkpoint_df, output_path
from dwellmap.sources.text import write_delimited


def station_load(signals: DataFrame, positions: DataFrame) -> DataFrame:
    """Return distinct signal and subscriber counts and the ``peak_slot`` for each station with a position."""
    deduplicated = signals.select("station", "subscriber", "ts").distinct()
    grouped_counts = (
        deduplicated.withColumn("slot", to_slot("ts"))
        .groupingSets(
            [("station", "slot"), ("station", "subscriber")],
            "station",
            "slot",
            "subscriber",
        )
        .agg(count("*").alias("n"))
    )
    is_slot_row = isnotnull("slot")
    load = grouped_counts.groupBy("station").agg(
        F.sum(when(is_slot_row, col("n"))).alias("signals"),
        count("subscriber").alias("subscribers"),
        min_by("slot", when(is_slot_row, struct(-col("n"), "slot"))).alias("peak_slot"),
    )
    return positions.join(load, "station", "left").fillna(0, ["signals", "subscribers"])


def write_load_points(load: DataFrame, path: str) -> None:
    """Write the result of :func:`station_load` as JSON map points, one per line."""
    point = struct(
        col("station").alias("name"),
        array("lon", "lat").alias("geoCoord"),
        "signals",
        "subscribers",
        "peak_slot",
    )
    write_delimited(load, path, columns=[to_json(point)])


def station_load_map(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Export station load metrics as map points and return the metrics as a DataFrame."""
    archive = Archive(spark, tables_dir)
    load = checkpoint_df(station_load(archive.signals(), archive.positions()))
    write_load_points(load, output_path(spark, output, "station-load"))
    return load


def find_signal_gaps(
    signals: DataFrame, min_seconds: int = 21_600, mean_gap_factor: int = 10
) -> DataFrame:
    """Find signal gaps of at least ``min_seconds`` and ``mean_gap_factor`` times the station's mean gap.

    Such a gap cannot fit inside one time bucket of ``min_seconds``, so only the first and last
    timestamps of each bucket need sorting, regardless of the station's signal volume.
    """
    buckets = signals.groupBy("station", period_number("ts", min_seconds)).agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        count_distinct("ts").alias("times"),
    )
    by_station = Window.partitionBy("station")
    gaps = buckets.select(
        "station",
        lag("last").over(by_station.orderBy("first")).alias("silent_from"),
        col("first").alias("silent_to"),
        seconds_between(
            F.min("first").over(by_station), F.max("last").over(by_station)
        ).alias("span"),
        (F.sum("times").over(by_station) - 1).alias("gaps"),
    )
    duration = seconds_between("silent_from", "silent_to")
    is_outage = (duration >= min_seconds) & (
        duration * col("gaps") >= mean_gap_factor * col("span")
    )
    return gaps.filter(is_outage).select(
        "station",
        "silent_from",
        "silent_to",
        duration.alias("gap_seconds"),
        (col("span") / col("gaps")).alias("mean_gap_seconds"),
    )


def station_outages(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    signal_store: str | None = None,
) -> DataFrame:
    """Find likely outages in a date range. Signals dated outside it are excluded as clock errors."""
    return find_signal_gaps(
        Archive(spark, tables_dir).signals_between(first_day, last_day, signal_store)
    )
