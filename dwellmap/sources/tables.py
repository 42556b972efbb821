"""Parquet tables that hold the feeds' raw lines, one line per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

_NUMBERED_LINES_SCHEMA = "line_no bigint, line string"
_DAILY_LINES_SCHEMA = "folder_day date, line string"
_LANDED_LINES_SCHEMA = "folder_day date, landed_at timestamp_ntz, line string"

SCHEMAS = {
    "signal_lines": "folder_day date, collector string, landed_at timestamp_ntz, line string",
    "periodic_lines": _LANDED_LINES_SCHEMA,
    "traffic_lines": _LANDED_LINES_SCHEMA,
    "presence_lines": _DAILY_LINES_SCHEMA,
    "dwell_lines": _DAILY_LINES_SCHEMA,
    "usage_lines": _DAILY_LINES_SCHEMA,
    "usage_history_lines": "line string",
    "grid_lines": _NUMBERED_LINES_SCHEMA,
    "prefix_lines": _NUMBERED_LINES_SCHEMA,
    "station_geo_lines": _NUMBERED_LINES_SCHEMA,
    "station_wide_lines": _NUMBERED_LINES_SCHEMA,
}


def table_path(tables_dir: str, table_name: str) -> str:
    """Return the path of a table in an archive, which may be a file or a directory."""
    return f"{tables_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table from an archive using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(tables_dir, table_name)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that ingests every new file, regardless of its modification time.

    By default Spark skips files over a week older than the newest, such as a restored backlog.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of ``table_name``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir)
    )


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write a new Parquet table partitioned by ``partition_column``.

    Rebalancing avoids one small file per task and partition, while still splitting skewed partitions.
    """
    df.hint("rebalance", partition_column).write.partitionBy(partition_column).parquet(
        path
    )
