"""Export station coordinates for mapping tools. Values pass through as text, without validation or rounding.

Sheets are decoded with ``charset`` and exported as UTF-8. Lines with the wrong field count or encoding
are rejected. If a ``rejects`` path is given, they are written there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat_ws, struct, to_json

from dwellmap.feeds.dictionaries import classify_engineering_sheet, classify_register
from dwellmap.feeds.side_files import read_side_file
from dwellmap.jobs import Counters
from dwellmap.jobs.outputs import require_new_outputs
from dwellmap.operators.quality import accepted
from dwellmap.sources.charsets import UTF8
from dwellmap.sources.text import Paths, write_delimited

CRLF = "\r\n"


def export_station_pairs(sheet_lines: DataFrame, path: str) -> None:
    """Write a CRLF-terminated ``longitude,latitude`` pair for each valid line of the engineering sheet."""
    valid_rows = accepted(classify_engineering_sheet(sheet_lines))
    write_delimited(
        valid_rows, path, ",", columns=["lon_text", "lat_text"], line_end=CRLF
    )


def export_station_json(
    register_lines: DataFrame, path: str, fragment: bool = False
) -> None:
    """Write a map point with ``name`` and ``geoCoord`` for each valid line of the register.

    The output is JSON Lines. If ``fragment`` is set, each object ends with a comma and CRLF instead,
    so the output can be pasted into an array.
    """
    valid_rows = accepted(classify_register(register_lines))
    point = struct(
        concat_ws("-", "lac", "ci").alias("name"),
        array("lon_text", "lat_text").alias("geoCoord"),
    )
    line_end = "," + CRLF if fragment else "\n"
    write_delimited(valid_rows, path, columns=[to_json(point)], line_end=line_end)


def run_station_pairs(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    rejects: str | None = None,
    charset: str = UTF8,
) -> Counters:
    """Export the coordinate pairs from an engineering sheet."""
    require_new_outputs(spark, output, rejects)
    lines, counts = read_side_file(
        spark, inputs, classify_engineering_sheet, rejects, charset
    )
    export_station_pairs(lines, output)
    return {"input": counts}


def run_station_json(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    fragment: bool = False,
    rejects: str | None = None,
    charset: str = UTF8,
) -> Counters:
    """Export a station register as JSON map points."""
    require_new_outputs(spark, output, rejects)
    lines, counts = read_side_file(spark, inputs, classify_register, rejects, charset)
    export_station_json(lines, output, fragment)
    return {"input": counts}
