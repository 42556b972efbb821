"""CLI tests for the file jobs: output contents, counters and validation errors."""

from itertools import cycle, islice

import pytest

from dwellmap import catalog
from dwellmap.cli import build_parser, main
from dwellmap.jobs.location import run_slot_dwell
from dwellmap.plans.steps.location import anchor_location
from tests.support.results import assert_rows
from tests.support.tables import read_output_lines, read_part_files, write_text

# All subscriber numbers and log lines in these tests are synthetic.
ANN, BOB = "13000000001", "13000010002"


def test_location_pipeline_end_to_end(job, tmp_path):
    grid = write_text(
        tmp_path / "grid", ["1_1\t9_9", "1_1\t10_20", "1_2\t11_21", "broken"]
    )
    signals = [
        ("23:59", 2),
        ("00:01", 1),
        ("00:29", 1),
        ("00:30", 1),
        ("12:00", 2),
        ("00:00", 7),
    ]
    log = write_text(
        tmp_path / "log",
        [f"h|e2024-01-01 {t}:00|{ANN}|1|{ci}|a|b|c|d" for t, ci in signals],
    )
    presence, dwell, merged, anchors = (
        tmp_path / name for name in ("p", "d", "m", "a")
    )

    assert job("grid-presence", dictionary=grid, inputs=log, output=presence) == {
        "input": {"ok": 5, "unknown_station": 1},
        "dictionary": {"ok": 3, "bad_field_count": 1},
    }
    cell_slots = ["10\t20\t0", "10\t20\t1", "11\t21\t24", "11\t21\t47"]
    assert read_output_lines(presence) == [
        f"{ANN}\t{cell_slot}" for cell_slot in cell_slots
    ]

    history = write_text(
        tmp_path / "kept", [f"{ANN}\t10\t20\t0", "130\t1\t1\t1", f"{ANN}\t1\t1\tx"]
    )
    counters = job(
        "slot-dwell", inputs=[presence, history], output=dwell, ranges=["0,13", "42,47"]
    )
    assert counters == {"input": {"ok": 5, "bad_id_length": 1, "bad_number": 1}}
    assert read_output_lines(dwell) == [f"{ANN}\t10\t20\t3", f"{ANN}\t11\t21\t1"]

    packed = write_text(
        tmp_path / "packed", [f"{ANN}_11_21\t1", f"{BOB}_5_5\t0", "a_1\t1"]
    )
    counters = job("dwell-merge", inputs=[dwell, packed], output=merged)
    assert counters == {"input": {"ok": 4, "bad_field_count": 1}}

    assert job("dominant-cell", inputs=[merged, packed], output=anchors) == {
        "input": {"ok": 3, "bad_field_count": 3},
        "subscribers": {"ok": 1, "no_positive_count": 1},
    }
    assert read_output_lines(anchors) == [f"{ANN}\t10\t20\t5"]


def test_lines_are_counted_even_if_all_are_rejected(job, tmp_path):
    malformed_input = write_text(tmp_path / "in", ["a,b", "c,d"])
    counters = job("dominant-cell", inputs=malformed_input, output=tmp_path / "out")
    assert counters == {"input": {"bad_field_count": 2}, "subscribers": {}}
    assert read_output_lines(tmp_path / "out") == []


def test_online_count(job, tmp_path):
    for day in ("01", "02", "03"):
        write_text(
            tmp_path / "2024/01" / day / "log",
            [f"h|t|{ANN}|1|1", "h|t|+130000000x|1|1", "h|t|1|1|1"],
        )
    date_range = {"first_day": "2024-01-02", "last_day": "2024-01-03"}
    counters = job("online-count", root=tmp_path, output=tmp_path / "out", **date_range)
    assert counters == {"input": {"ok": 4, "bad_id_length": 2}}
    assert read_output_lines(tmp_path / "out") == ["+130000000x\t2", f"{ANN}\t2"]


def test_keyed_count(job, tmp_path):
    inputs = write_text(tmp_path / "in", ["a; x;1", "a;y;2", "a;x;3", ";x;4", "a;x;"])
    options = {"separator": "; ?", "keys": [1, 0], "n_fields": 3}
    counters = job("keyed-count", inputs=inputs, output=tmp_path / "out", **options)
    assert counters == {"input": {"ok": 4, "bad_field_count": 1}}
    assert read_output_lines(tmp_path / "out") == ["x,\t1", "x,a\t2", "y,a\t1"]


def test_keyed_sum_preserves_empty_fields_and_is_idempotent(job, tmp_path):
    inputs = write_text(
        tmp_path / "in", ["k\t\t1\t p", "k\t\t-4\tq ", "m\t\tx\tr", "m"]
    )
    options = {"keys": 0, "measures": 2, "n_fields": 4}
    counters = job("keyed-sum", inputs=inputs, output=tmp_path / "once", **options)
    assert counters == {"input": {"ok": 2, "bad_field_count": 1, "bad_number": 1}}
    job(
        "keyed-sum",
        inputs=tmp_path / "once",
        output=tmp_path / "twice",
        hash_first=[],
        **options,
    )
    assert (
        read_output_lines(tmp_path / "once")
        == read_output_lines(tmp_path / "twice")
        == ["k\t\t-3\tq "]
    )


def test_usage_profile_reads_usage_totals_as_history(job, tmp_path):
    history = write_text(
        tmp_path / "old",
        [f"{ANN}\t20240101\t501\t2\t100\tchat\told", f"{ANN}\t20240101\t501"],
    )
    recent = write_text(tmp_path / "new", [f"{ANN}\t20240105\t501\t3\t50\tchat\tnew"])
    counters = job(
        "usage-totals", history=history, recent=recent, output=tmp_path / "totals"
    )
    assert counters == {"input": {"ok": 2, "bad_field_count": 1}}
    assert read_output_lines(tmp_path / "totals") == [
        f"{ANN}\t20240105\t501\t5\t150\tchat\tnew"
    ]

    counters = job(
        "usage-profile",
        history=tmp_path / "totals",
        recent=write_text(tmp_path / "newer", [f"{BOB}\t20240103\t502\t1\t7"]),
        prefixes=write_text(tmp_path / "prefixes", ["short", "1\tNorth\tz\t1300000"]),
        as_of="2024-01-10",
        hash_first=[],
        output=tmp_path / "profile",
    )
    assert counters == {
        "input": {"ok": 2},
        "dictionary": {"ok": 1, "bad_field_count": 1},
    }
    assert read_output_lines(tmp_path / "profile") == [
        f"{ANN}\t20240105\t501\t5\t150\t5\tchat\tnew\tNorth",
        f"{BOB}\t20240103\t502\t1\t7\t7\t未知",
    ]


def test_station_pairs(job, tmp_path):
    fields = [*"abcdefg", "34.20", "108.90", *"x" * 14]
    sheet = write_text(
        tmp_path / "sheet", ["\t".join(fields), "\t".join([*fields[:-1], ""])]
    )
    counters = job("station-pairs", inputs=sheet, output=tmp_path / "out")
    assert counters == {"input": {"ok": 1, "bad_field_count": 1}}
    assert "".join(read_part_files(tmp_path / "out")) == "108.90,34.20\r\n"


@pytest.mark.parametrize(
    ("form", "line_end"), [({}, "\n"), ({"fragment": []}, ",\r\n")]
)
def test_station_json(job, tmp_path, form, line_end):
    register = write_text(
        tmp_path / "register", ['a\tb\t100\t<"站\\>\tc\t108.90\t\td\te']
    )
    job("station-json", inputs=register, output=tmp_path / "out", **form)
    expected_json = r'{"name":"100-<\"站\\>","geoCoord":["108.90",""]}'
    assert "".join(read_part_files(tmp_path / "out")) == expected_json + line_end


def test_jobs_validate_arguments_before_reading_or_writing(job, tmp_path):
    missing = tmp_path / "missing"
    output = tmp_path / "out"
    assert "reversed" in job(
        "slot-dwell", inputs=missing, output=output, ranges="42,13"
    )
    assert "reversed" in job(
        "anchor-chain", root=missing, dictionary=missing, output=output, ranges="2,1"
    )
    assert "outside" in job(
        "keyed-count", inputs=missing, output=output, separator=",", keys=3, n_fields=3
    )
    assert "does not exist" in job(
        "grid-presence", dictionary=missing, inputs=tmp_path, output=output
    )
    usage_inputs = {"history": tmp_path, "recent": tmp_path}
    assert "does not exist" in job(
        "usage-profile", prefixes=missing, output=output, **usage_inputs
    )
    assert "already exists" in job("dwell-merge", inputs=missing, output=tmp_path)
    assert not output.exists()


def test_typed_output_distinguishes_keys_containing_commas(spark, job, tmp_path):
    options = {
        "separator": ";",
        "keys": [0, 1],
        "n_fields": 2,
        "typed_output": tmp_path / "typed",
    }
    inputs = write_text(tmp_path / "in", ["a,b;c", "a;b,c", "a;b,c"])
    job("keyed-count", inputs=inputs, output=tmp_path / "out", **options)
    assert sorted(read_output_lines(tmp_path / "out")) == ["a,b,c\t1", "a,b,c\t2"]
    assert_rows(
        spark.read.parquet(str(tmp_path / "typed")), [("a,b", "c", 1), ("a", "b,c", 2)]
    )


@pytest.mark.parametrize(("head", "tail"), [("", "\n"), ("\ufeff", ""), ("", "\r")])
def test_rejects_record_byte_offsets_and_reconcile_with_input_count(
    spark, tmp_path, head, tail
):
    """Read deliberately malformed lines with mixed line endings across many input splits."""
    errors_by_line = {
        f"{ANN}\t1\t2\t3": None,
        "": ("bad_field_count", "0"),
        "站\t1\t2\t3": ("bad_id_length", "站"),
        f"{ANN}\t1\t 2\tx": ("bad_number", " 2"),
        "long" * 100: ("bad_field_count", "1"),
    }
    lines = list(errors_by_line) * 20
    content = head.encode()
    expected = []
    for line, line_end in zip(
        lines, [*islice(cycle(["\n", "\r", "\r\n"]), len(lines) - 1), tail]
    ):
        expected += (
            [(len(content), line, *errors_by_line[line])]
            if errors_by_line[line]
            else []
        )
        content += f"{line}{line_end}".encode()
    (tmp_path / "in").write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    inputs, output, rejects = (
        str(tmp_path / name) for name in ("in", "out", "rejects")
    )
    counters = run_slot_dwell(session, inputs, output, [(0, 47)], rejects)
    assert_rows(spark.read.parquet(rejects).drop("file"), expected)
    assert counters["input"]["ok"] + len(expected) == len(lines)


def test_reports_read_archived_tables(spark, job, tmp_path):
    archive = str(tmp_path / "archive")
    grid = write_text(tmp_path / "grid", ["1_1\t9_9", "1_1\t10_20"])
    assert job("archive-file", file=grid, table="grid_lines", tables_dir=archive) == {
        "input": {"ok": 2}
    }
    for n_archived_days, day in enumerate(["01", "02"]):
        write_text(
            tmp_path / "logs/2024/01" / day / "log",
            [f"h|e2024-01-{day} 01:00:00|{ANN}|1|1|a|b|c|d"],
        )
        counters = job(
            "archive-days",
            root=tmp_path / "logs",
            table="signal_lines",
            tables_dir=archive,
        )
        assert counters == {"days": {"kept": n_archived_days, "added": 1}}
    assert_rows(anchor_location(spark, archive), [(ANN, 10, 20, 2)])


def test_report_saves_to_parquet(spark, hostile_dir, tmp_path):
    output = str(tmp_path / "saved")
    assert (
        main(
            [
                "report",
                "top-cells",
                "--tables-dir",
                hostile_dir,
                "--k",
                "3",
                "--save",
                output,
            ]
        )
        == 0
    )
    assert {row.rank for row in spark.read.parquet(output).collect()} == {1, 2, 3}


def test_every_command_has_help(capsys):
    parser = build_parser()
    commands = {
        "job": catalog.jobs(),
        "stream": catalog.get_streams(),
        "report": catalog.reports(),
    }
    for command, names in commands.items():
        for name in names:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([command, name.replace("_", "-"), "--help"])
            assert "options:" in capsys.readouterr().out
