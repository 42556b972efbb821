"""Lookup and station sheet readers report every rejected line. Inputs are synthetic and include corrupt lines."""

from itertools import accumulate

import pytest

from dwellmap.feeds.side_files import read_grid, read_lookup
from tests.support.results import assert_rows
from tests.support.tables import read_output_lines, write_text

SUBSCRIBER_ID = "13000000001"


def write_reject_cases(path, cases):
    """Write one line per ``(bytes, reason, width)`` case and return the expected reject rows."""
    path.write_bytes(b"".join(line + b"\n" for line, *_ in cases))
    offsets = accumulate((len(line) + 1 for line, *_ in cases), initial=0)
    return [
        (offset, reason, n, line.hex().upper())
        for offset, (line, reason, n) in zip(offsets, cases)
        if reason
    ]


def assert_rejects(spark, folder, expected):
    rejects_df = spark.read.parquet(str(folder))
    assert_rows(
        rejects_df.select("byte_offset", "reason", "width", "line_hex"), expected
    )


def test_rejected_grid_line_does_not_override_valid_entry(spark, job, tmp_path):
    cases = [
        (b"1_1\t5_5", None, 2),
        ("1_1\t6_6\t北京".encode("gb18030"), "bad_encoding", None),
        (b"\xff", "bad_encoding", None),
        (b"", "bad_field_count", 0),
        (b"1_1\t\t", "bad_field_count", 1),
        (b"1_1\t7_x\tnote", "bad_entry", 3),
        (b"1_1_1\t7_7", "bad_entry", 2),
        ("1_\N{REPLACEMENT CHARACTER}\t8_8".encode(), None, 2),
    ]
    expected = write_reject_cases(tmp_path / "grid", cases)
    log_path = write_text(
        tmp_path / "log", [f"h|e2024-01-01 00:00:00|{SUBSCRIBER_ID}|1|1|a|b|c|d"]
    )
    output_dirs = {
        "output": tmp_path / "out",
        "dictionary_rejects": tmp_path / "rejects",
    }
    counters = job(
        "grid-presence", dictionary=tmp_path / "grid", inputs=log_path, **output_dirs
    )
    assert counters["dictionary"] == {
        "ok": 2,
        "bad_encoding": 2,
        "bad_field_count": 2,
        "bad_entry": 2,
    }
    assert read_output_lines(tmp_path / "out") == [f"{SUBSCRIBER_ID}\t5\t5\t0"]
    assert_rejects(spark, tmp_path / "rejects", expected)


def test_non_utf8_region_is_rejected(spark, job, tmp_path):
    non_utf8_case = ("1\t上海\tz\t1300000".encode("gb18030"), "bad_encoding", None)
    expected = write_reject_cases(
        tmp_path / "prefixes",
        [("1\t北京\tz\t1300000".encode(), None, 4), non_utf8_case],
    )
    usage_path = write_text(
        tmp_path / "usage", [f"{SUBSCRIBER_ID}\t20240101\t501\t2\t100"]
    )
    output_dirs = {
        "output": tmp_path / "out",
        "dictionary_rejects": tmp_path / "rejects",
    }
    job(
        "usage-profile",
        history=usage_path,
        recent=usage_path,
        prefixes=tmp_path / "prefixes",
        **output_dirs,
    )
    assert read_output_lines(tmp_path / "out")[0].endswith("\t北京")
    assert_rejects(spark, tmp_path / "rejects", expected)


@pytest.mark.parametrize(
    ("name", "width"), [("station-pairs", 23), ("station-json", 9)]
)
def test_exported_and_rejected_counts_sum_to_input_count(
    spark, job, tmp_path, name, width
):
    valid_line = "\t".join(["基站"] * width)
    cases = [
        (valid_line.encode(), None, width),
        (valid_line.encode("gb18030"), "bad_encoding", None),
        (f"{valid_line}\tmore".encode(), "bad_field_count", width + 1),
        (valid_line.removesuffix("基站").encode(), "bad_field_count", width - 1),
    ]
    expected = write_reject_cases(tmp_path / "sheet.tsv", cases * 2)
    counters = job(
        name,
        inputs=tmp_path / "*.tsv",
        output=tmp_path / "out",
        rejects=tmp_path / "rejects",
    )
    assert counters == {"input": {"ok": 2, "bad_encoding": 2, "bad_field_count": 4}}
    assert len(read_output_lines(tmp_path / "out")) + len(expected) == 2 * len(cases)
    assert_rejects(spark, tmp_path / "rejects", expected)
    assert "already exists" in job(
        name, inputs=tmp_path / "*.tsv", output=tmp_path / "new", rejects=tmp_path
    )


def test_lookup_reports_rejects_by_file_and_reason(spark, tmp_path, caplog):
    write_text(tmp_path / "parts/a", ["k\t1\tx", "short", "k\t2"])
    write_text(tmp_path / "parts/b", ["k\t3\ty", ""])
    lookup_df, counts = read_lookup(
        spark, f"{tmp_path}/parts", 0, 2, rejects=f"{tmp_path}/rejects"
    )
    assert_rows(lookup_df, [("k", "y")])
    assert counts == {"ok": 2, "bad_field_count": 3}
    assert sorted((r.args[1][-1], r.args[0]) for r in caplog.records) == [
        ("a", 2),
        ("b", 1),
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejects").select("line"),
        [("short",), ("k\t2",), ("",)],
    )


def test_valid_file_produces_empty_rejects_table(spark, tmp_path):
    grid_path = write_text(tmp_path / "grid", ["1_1\t5_5"])
    assert read_grid(spark, grid_path, f"{tmp_path}/rejects").counts == {"ok": 1}
    assert_rejects(spark, tmp_path / "rejects", [])
    with pytest.raises(FileExistsError):
        read_grid(spark, grid_path, f"{tmp_path}/rejects")
