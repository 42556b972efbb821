"""Jobs that load raw lines into the Parquet archive tables used by the reports."""

from datetime import date
from uuid import uuid4

from pyspark.sql import SparkSession, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import StructType

from dwellmap.jobs import Counters
from dwellmap.sources.charsets import UTF8, as_utf8
from dwellmap.sources.daily import TextFolderFeed
from dwellmap.sources.filesystem import FileSystem
from dwellmap.sources.scratch import materialize
from dwellmap.sources.tables import SCHEMAS, table_path, write_partitioned
from dwellmap.sources.text import read_numbered_lines


def _get_columns(table: str, daily: bool) -> list[str]:
    columns = StructType.fromDDL(SCHEMAS[table]).fieldNames()
    if ("folder_day" in columns) != daily:
        raise ValueError(
            f"{table} is {'not ' if daily else ''}delivered in daily folders"
        )
    return columns


def run_archive_days(
    spark: SparkSession,
    root: str,
    table: str,
    tables_dir: str,
    last_day: date | None = None,
) -> Counters:
    """Load the daily folders missing from an archive table. Each day's partition is published atomically."""
    columns = _get_columns(table, daily=True)
    fs = FileSystem(spark)
    target_path = table_path(tables_dir, table)
    existing_partitions = fs.matching(target_path, "folder_day=*")
    feed = TextFolderFeed(spark, root, last_day)
    new_partitions = []
    if pending_days := [
        day for day in feed.days() if f"folder_day={day}" not in existing_partitions
    ]:
        staging_path = f"{target_path}/_draft-{uuid4().hex}"
        write_partitioned(
            feed.read(pending_days).select(columns), staging_path, "folder_day"
        )
        new_partitions = fs.matching(staging_path, "folder_day=*")
        for partition in new_partitions:
            fs.publish(f"{staging_path}/{partition}", f"{target_path}/{partition}")
    return {"days": {"kept": len(existing_partitions), "added": len(new_partitions)}}


def run_archive_file(
    spark: SparkSession, file: str, table: str, tables_dir: str, charset: str = UTF8
) -> Counters:
    """Create an archive table from a dictionary file or the historical usage data."""
    columns = _get_columns(table, daily=False)
    target_path = table_path(tables_dir, table)
    FileSystem(spark).require_absent(target_path)
    lines = read_numbered_lines(spark, file).withColumn(
        "line", as_utf8("line", charset)
    )
    if "line_no" in columns and len(lines.inputFiles()) > 1:
        raise ValueError(f"a dictionary must be a single file: {file}")
    # An input split of n bytes has at most n + 1 lines, so line numbers never overlap between splits.
    split_window = Window.partitionBy("line_no.file_block_start").orderBy("line_no.row")
    line_no = 2 * col("line_no.file_block_start") + row_number().over(split_window)
    return {
        "input": {
            "ok": materialize(
                lines.withColumn("line_no", line_no).select(columns), target_path
            ).count()
        }
    }
