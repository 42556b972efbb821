"""Subscriber tracks: resampling to half-hour slots and text export for downstream systems."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc,
    explode,
    floor,
    lead,
    least,
    lit,
    pmod,
    sequence,
)

from dwellmap.feeds.archive import Archive
from dwellmap.functions.clock import SLOT_SECONDS, SLOTS_PER_DAY, period_number
from dwellmap.operators.presence import locate_signals
from dwellmap.operators.ranking import top_n
from dwellmap.sources.scratch import output_path
from dwellmap.sources.text import read_lines, write_delimited


def forward_fill_slots(located: DataFrame, max_fill_slots: int = 4) -> DataFrame:
    """Return each subscriber's last cell per slot, forward-filling up to ``max_fill_slots`` empty slots.

    Signals are first reduced to one per half-hour slot, so the date range bounds the size of each
    subscriber's window partition.
    """
    slotted = located.select(
        "subscriber", "ts", "x", "y", period_number("ts", SLOT_SECONDS).alias("half")
    )
    latest_per_slot = top_n(slotted, ["subscriber", "half"], [desc("ts"), "x", "y"], 1)
    gap_slots = (
        lead("half").over(Window.partitionBy("subscriber").orderBy("half"))
        - col("half")
        - 1
    )
    epoch_slot = col("half") + col("age_slots")
    return (
        latest_per_slot.withColumn(
            "carried", least(gap_slots, lit(max_fill_slots)).cast("int")
        )
        .withColumn("age_slots", explode(sequence(lit(0), "carried")))
        .select(
            "subscriber",
            date_from_unix_date(floor(epoch_slot / SLOTS_PER_DAY).cast("int")).alias(
                "day"
            ),
            pmod(epoch_slot, SLOTS_PER_DAY).cast("int").alias("slot"),
            "x",
            "y",
            "age_slots",
        )
    )


def slot_position_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each subscriber one cell per half-hour slot, using both signalling logs."""
    archive = Archive(spark, tables_dir)
    return forward_fill_slots(locate_signals(archive.sightings(), archive.grid()))


def export_tracks(
    signals: DataFrame, grid: DataFrame, path: str, num_files: int
) -> None:
    """Write every signal with its cell, if known, globally sorted by subscriber and timestamp."""
    tracks = locate_signals(signals, grid, keep_unknown=True)
    export_df = tracks.select("subscriber", "ts", "station", "x", "y")
    write_delimited(export_df, path, sort_by=["subscriber", "ts"], num_files=num_files)


def track_text_export(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """Export all tracks (one file per core by default) and return the lines read back from the output."""
    archive = Archive(spark, tables_dir)
    output = output_path(spark, output, "tracks")
    if num_files is None:
        num_files = spark.sparkContext.defaultParallelism
    export_tracks(archive.signals(), archive.grid(), output, num_files)
    return read_lines(spark, output)
