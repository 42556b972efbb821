"""Output path validation, run before a job reads any data."""

from pyspark.sql import SparkSession

from dwellmap.sources.filesystem import FileSystem


def require_new_outputs(
    spark: SparkSession, output: str, *optional_outputs: str | None
) -> None:
    """Raise an error if any output path is duplicated or already exists."""
    paths = [output, *filter(None, optional_outputs)]
    if len(set(paths)) < len(paths):
        raise ValueError(f"each output needs a folder of its own: {paths}")
    for path in paths:
        FileSystem(spark).require_absent(path)
