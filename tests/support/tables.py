"""Helpers for creating test input as DataFrames, text files and Parquet line tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellmap.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_df(spark, rows, ddl):
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def lines(spark, texts):
    """Create a DataFrame of raw lines, numbered in input order."""
    return create_df(spark, enumerate(texts), "line_no bigint, line string")


def write_table(path, name, rows):
    """Write dictionaries as a Parquet file with the schema of the line table ``name``."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(tables_dir, tables):
    """Write every line table, leaving those missing from ``tables`` empty."""
    for name in SCHEMAS:
        write_table(tables_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(tables_dir)


def write_text(path, texts):
    """Write lines to a new text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text or ''}\n" for text in texts), encoding="utf-8")
    return str(path)


def write_day_folders(root, rows):
    """Write the rows of a line table as text, partitioned into ``yyyy/MM/dd`` directories."""
    for day in {row["folder_day"] for row in rows}:
        texts = [row["line"] for row in rows if row["folder_day"] == day]
        write_text(root / f"{day:%Y/%m/%d}" / "north.log", texts)
    return str(root)


def read_part_files(output_dir):
    """Return the contents of each part file a job wrote, sorted by file name."""
    return [
        path.read_bytes().decode() for path in sorted(Path(output_dir).glob("part-*"))
    ]


def read_output_lines(output_dir):
    """Return all lines a job wrote, in part file order."""
    return "".join(read_part_files(output_dir)).split("\n")[:-1]
