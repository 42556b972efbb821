"""I/O for delimited UTF-8 text without quoting or headers, and for logs in ``yyyy/MM/dd`` directories."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    spark_partition_id,
    struct,
    substring_index,
)

from dwellmap.functions import ColumnOrName, as_column
from dwellmap.functions.text import split_fields
from dwellmap.sources.filesystem import FileSystem
from dwellmap.sources.scratch import checkpoint_df
from dwellmap.sources.tables import create_file_stream_reader

Paths = str | Sequence[str]

_DAY_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"


def normalize_paths(paths: Paths) -> list[str]:
    """Return one or more input paths as a list, raising if there are none."""
    if not paths:
        raise ValueError("at least one input path is required")
    return [paths] if isinstance(paths, str) else list(paths)


def scan_text(
    spark: SparkSession, paths: Paths, line_end: str | None = None
) -> DataFrame:
    """Recursively read files and directories as text, accepting any line ending by default."""
    return spark.read.text(
        normalize_paths(paths), lineSep=line_end, recursiveFileLookup=True
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Recursively read files and directories into a DataFrame with a single ``line`` column."""
    return scan_text(spark, paths).toDF("line")


def read_delimited(
    spark: SparkSession, paths: Paths, sep: str, keep_trailing_empty: bool = False
) -> DataFrame:
    """Read each ``line`` and split it into ``fields`` on the regular expression ``sep``."""
    fields = split_fields("line", sep, keep_trailing_empty)
    return read_lines(spark, paths).withColumn("fields", fields)


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read a lookup file with a ``line_no`` that sorts in file order, regardless of input splits.

    Multiple files, including those in a directory, are ordered by path.
    """
    for path in normalize_paths(paths):
        FileSystem(spark).require_matched(path)
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return scan_text(spark, paths).select(
        sort_key.alias("line_no"), col("value").alias("line")
    )


def day_folder(root: str, day: date) -> str:
    """Return the ``yyyy/MM/dd`` directory for ``day`` under ``root``."""
    return f"{root}/{day.isoformat().replace('-', '/')}"


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date in an inclusive range, raising if the start is after the end."""
    if start_date > end_date:
        raise ValueError(f"the first day {start_date} is after the last day {end_date}")
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def list_days(spark: SparkSession, root: str) -> list[date]:
    """Return the sorted dates that have a directory under ``root``."""
    fs = FileSystem(spark)
    fs.require_present(root)
    return [
        date(*map(int, day_dir.split("/")))
        for day_dir in fs.matching(root, _DAY_FOLDER_GLOB)
    ]


def relative_path(spark: SparkSession, root: str, uri: ColumnOrName) -> Column:
    """Extract a file's path relative to ``root`` from its URI, regardless of how either is qualified."""
    depth = FileSystem(spark).depth(root)
    return regexp_extract(uri, f"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*)", 1)


def parse_folder_day(path: Column) -> Column:
    """Parse the date from a path that starts with ``yyyy/MM/dd``."""
    return replace(substring_index(path, "/", 3), lit("/"), lit("-")).cast("date")


def _with_file_metadata(text_df: DataFrame, root: str) -> DataFrame:
    """Select each ``line`` with its source file's metadata, using the line table schema.

    ``collector`` is the file name up to the first dot. ``landed_at`` is the file's modification
    time in the session time zone, which should match the time zone of the logs.
    """
    return text_df.select(
        parse_folder_day(
            relative_path(text_df.sparkSession, root, "_metadata.file_path")
        ).alias("folder_day"),
        substring_index("_metadata.file_name", ".", 1).alias("collector"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        col("value").alias("line"),
    )


def read_days(spark: SparkSession, root: str, days: Sequence[date]) -> DataFrame:
    """Recursively read the directories for ``days`` as a line table, without listing any others.

    A missing directory is an error because it indicates a lost delivery. Empty ones are allowed.
    """
    fs = FileSystem(spark)
    day_dirs = [day_folder(root, day) for day in days]
    for day_dir in day_dirs:
        fs.require_present(day_dir)
    return _with_file_metadata(scan_text(spark, day_dirs), root)


def read_day_range(
    spark: SparkSession, root: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the daily directories in an inclusive date range; see :func:`read_days`."""
    return read_days(spark, root, days_between(start_date, end_date))


def stream_days(spark: SparkSession, root: str, files_per_batch: int) -> DataFrame:
    """Stream text files from the daily directories as a line table."""
    text_df = create_file_stream_reader(spark, files_per_batch).text(
        f"{root}/{_DAY_FOLDER_GLOB}", recursiveFileLookup=True
    )
    return _with_file_metadata(text_df, root)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    *,
    columns: Sequence[ColumnOrName] = (),
    sort_by: Sequence[str] = (),
    num_files: int | None = None,
    line_end: str = "\n",
) -> None:
    """Write ``columns`` (all by default) as delimited text files in a new directory.

    Values are not quoted or trimmed, and nulls become empty fields. Each file is sorted by
    ``sort_by``. With ``num_files``, at most that many files of similar size are written, and the
    sort order holds globally when they are read in file name order.
    """
    if num_files is not None and num_files < 1:
        raise ValueError("num_files must be at least 1")
    FileSystem(df.sparkSession).require_absent(path)
    string_columns = [
        coalesce(as_column(c).cast("string"), lit("")) for c in columns or df.columns
    ]
    if num_files and sort_by:
        # Checkpoint because range partitioning samples its bounds in a separate pass. The source
        # partition ID breaks ties, so even heavily skewed keys are spread across files.
        df = checkpoint_df(df.withColumn("_source", spark_partition_id()))
        df = df.repartitionByRange(num_files, *sort_by, "_source")
    elif num_files:
        df = df.repartition(num_files)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.select(concat_ws(sep, *string_columns)).write.text(path, lineSep=line_end)
