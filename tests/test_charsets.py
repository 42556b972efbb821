"""Test that side files in other charsets give the same results as UTF-8 files.

All lines are synthetic, and some are deliberately corrupted.
"""

import json
import random

import pytest
from pyspark.sql.functions import col, try_validate_utf8

from dwellmap.feeds.side_files import read_lookup
from dwellmap.sources.charsets import as_utf8
from tests.support.results import assert_rows
from tests.support.tables import read_output_lines, write_text

SUBSCRIBER_ID = "13000000001"


def write_encoded_lines(path, charset, *lines):
    path.write_bytes(b"".join(line.encode(charset) + b"\r\n" for line in lines))
    return path


def decode_or_none(raw_bytes, charset):
    try:
        return None if raw_bytes is None else raw_bytes.decode(charset)
    except UnicodeDecodeError:
        return None


@pytest.mark.parametrize(
    "charset", ["GBK", "gb18030", "shift_jis", "windows-1252", "UTF8"]
)
def test_random_bytes_are_decoded_or_remain_invalid(spark, charset):
    rng = random.Random(0)
    lines = [None, *(rng.randbytes(rng.randrange(6)) for _ in range(3000))]
    raw_df = spark.createDataFrame(
        list(enumerate(lines)), "n int, saved binary"
    ).coalesce(1)
    decoded_df = raw_df.withColumn(
        "text", as_utf8(col("saved").cast("string"), charset)
    )
    validated_df = decoded_df.select("n", try_validate_utf8("text"))
    assert_rows(
        validated_df,
        [(n, decode_or_none(line, charset)) for n, line in enumerate(lines)],
    )


def test_rejects_preserve_source_offsets_and_raw_bytes(spark, tmp_path):
    lines = [
        "甲\t北京".encode("gbk"),
        "上海".encode("gbk"),
        "甲\t广州".encode("gbk")[:-1],
    ]
    (tmp_path / "lookup").write_bytes(b"\r\n".join(lines))
    lookup_df, counts = read_lookup(
        spark, f"{tmp_path}/lookup", 0, 1, f"{tmp_path}/rejects", "gbk"
    )
    assert_rows(lookup_df, [("甲", "北京")])
    assert counts == {"ok": 1, "bad_field_count": 1, "bad_encoding": 1}
    short_row, truncated_row = (
        spark.read.parquet(f"{tmp_path}/rejects").orderBy("byte_offset").collect()
    )
    assert (short_row.byte_offset, short_row.line, short_row.width) == (9, "上海", 1)
    assert (truncated_row.byte_offset, truncated_row.line[:4], truncated_row.width) == (
        15,
        "甲\t广\N{REPLACEMENT CHARACTER}",
        None,
    )
    assert [bytes.fromhex(row.line_hex) for row in (short_row, truncated_row)] == lines[
        1:
    ]


def test_usage_profile_reads_regions_from_gbk_file(job, tmp_path):
    prefixes_path = write_encoded_lines(
        tmp_path / "prefixes", "gbk", "1\t北京\tz\t1300000", "1\t上海\tz\t1300000"
    )
    usage_path = write_text(
        tmp_path / "usage", [f"{SUBSCRIBER_ID}\t20240101\t501\t2\t100"]
    )
    options = {"prefixes": prefixes_path, "charset": "gbk", "output": tmp_path / "out"}
    assert job("usage-profile", history=usage_path, recent=usage_path, **options)[
        "dictionary"
    ] == {"ok": 2}
    assert read_output_lines(tmp_path / "out")[0].endswith("\t上海")


def test_station_with_gbk_note_resolves_to_grid_cell(job, tmp_path):
    grid_path = write_encoded_lines(
        tmp_path / "grid", "gbk", "1_1\t5_5", "1_1\t6_6\t北京"
    )
    log_path = write_text(
        tmp_path / "log", [f"h|e2024-01-01 00:00:00|{SUBSCRIBER_ID}|1|1|a|b|c|d"]
    )
    job(
        "grid-presence",
        dictionary=grid_path,
        charset="gbk",
        inputs=log_path,
        output=tmp_path / "out",
    )
    assert read_output_lines(tmp_path / "out") == [f"{SUBSCRIBER_ID}\t6\t6\t0"]


def test_station_registry_is_exported_and_archived_as_utf8(spark, job, tmp_path):
    line = "城区\t基站\t1\t东2\tLTE\t116.4\t39.9\t0\t宏站"
    registry_path = write_encoded_lines(tmp_path / "register", "gb18030", line)
    job(
        "station-json", inputs=registry_path, charset="gb18030", output=tmp_path / "out"
    )
    assert json.loads(*read_output_lines(tmp_path / "out")) == {
        "name": "1-东2",
        "geoCoord": ["116.4", "39.9"],
    }
    job(
        "archive-file",
        file=registry_path,
        charset="gb18030",
        table="station_geo_lines",
        tables_dir=tmp_path,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/station_geo_lines.parquet").select("line"),
        [(line,)],
    )


@pytest.mark.parametrize(
    "charset", ["utf-16", "iso2022_jp", "cp037", "base64", "no-such"]
)
def test_unsupported_charset_is_rejected_before_any_write(job, tmp_path, charset):
    input_path = write_encoded_lines(tmp_path / "sheet", "ascii", "a")
    output_dirs = {"output": tmp_path / "out", "rejects": tmp_path / "rejects"}
    assert charset in job(
        "station-pairs", inputs=input_path, charset=charset, **output_dirs
    )
    assert list(tmp_path.iterdir()) == [input_path]
