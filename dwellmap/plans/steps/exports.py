"""Text exports of archived feeds. Each export writes files, reads them back and returns their lines.

If ``output`` is omitted, the files are written to a new folder in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from dwellmap.feeds.archive import Archive
from dwellmap.jobs.stations import export_station_json, export_station_pairs
from dwellmap.operators.anchors import DWELL_KEY, merge_dwell
from dwellmap.sources.scratch import output_path
from dwellmap.sources.text import read_lines, write_delimited


def dwell_text(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the dwell batches and export them as a single batch in the plain layout."""
    output = output_path(spark, output, "dwell")
    write_delimited(
        merge_dwell(Archive(spark, tables_dir).dwell()), output, sort_by=DWELL_KEY
    )
    return read_lines(spark, output)


def station_pairs(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Export a coordinate ``pair`` for each complete record in the engineering sheet."""
    output = output_path(spark, output, "station-pairs")
    export_station_pairs(Archive(spark, tables_dir).lines("station_wide_lines"), output)
    return read_lines(spark, output).toDF("pair")


def station_points(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Export a JSON map ``point`` for each complete record in the station register."""
    output = output_path(spark, output, "station-points")
    export_station_json(Archive(spark, tables_dir).lines("station_geo_lines"), output)
    return read_lines(spark, output).toDF("point")
