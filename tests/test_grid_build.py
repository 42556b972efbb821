"""Tests for building the grid dictionary from a synthetic station register, using exact arithmetic."""

import random
from decimal import Decimal, localcontext
from fractions import Fraction

import pytest

from dwellmap.feeds.side_files import read_grid
from dwellmap.jobs.grid_build import (
    CELL_SIZE,
    ORIGIN,
    grid_axes,
    compute_station_cells,
    station_grid_build,
)
from tests.support.results import assert_rows
from tests.support.tables import lines, read_output_lines, write_text


def make_station_register_line(lac, ci, lon, lat):
    return f"area\tsite\t{lac}\t{ci}\t4G\t{lon}\t{lat}\t90\tmacro"


@pytest.mark.parametrize(
    ("origin", "size"),
    [
        (ORIGIN, CELL_SIZE),
        ((0, -90), (1, "1e1")),
        (("-180", "0.000000000000001"), ("0.000001", 0.1)),
    ],
)
def test_cell_assignment_is_exact_at_and_near_boundaries(spark, origin, size):
    rng = random.Random(3)
    axes = grid_axes(origin, size)

    def sample_near_boundary(axis, limit):
        boundary = (
            axis.origin
            + (rng.randint(10 - limit, limit - 10) - axis.origin)
            // axis.size
            * axis.size
        )
        with localcontext(prec=99):
            return f"{boundary + rng.choice([-1, 0, 1]) * Decimal(1).scaleb(-rng.choice([4, 7, 18, 60])):f}"

    points = [
        (sample_near_boundary(axes[0], 180), sample_near_boundary(axes[1], 90))
        for _ in range(400)
    ]
    points += [
        ("180", "-90.000"),
        ("-180.0", "90"),
        ("-0.0", "-0.00000001"),
        ("0" * 50 + "7.5", "-007"),
    ]
    expected = [
        (
            f"1_{n}",
            *(
                (Fraction(coord) - Fraction(a.origin)) // Fraction(a.size)
                for coord, a in zip(point, axes)
            ),
        )
        for n, point in enumerate(points)
    ]
    points += [
        ("180." + "0" * 30 + "1", "0"),
        ("0", "-90.1"),
        ("9" * 30, "0"),
        ("1e1", "0"),
        ("+1", "1."),
    ]
    register_df = lines(
        spark,
        [make_station_register_line(1, n, *point) for n, point in enumerate(points)],
    )
    assert_rows(compute_station_cells(register_df, axes), expected)


def test_grid_build_reports_changes_and_is_idempotent(spark, job, tmp_path):
    stations = [
        ("1", "same", 0.5, 0.5),
        ("1", "moved", 0, 0),
        ("1", "moved", -0.1, 2),
        ("1", "moved", "", 1),
    ]
    stations += [
        ("01", "same", 3, 3),
        ("1", "kept", 200, 1),
        ("", "1", 1, 1),
        ("1", "a_b", 1, 1),
    ]
    register = write_text(
        tmp_path / "register",
        [*(make_station_register_line(*row) for row in stations), "short"],
    )
    previous = write_text(
        tmp_path / "earlier", ["1_same\t1_0", "1_moved\t0_0", "1_kept\t9_9", "broken"]
    )
    options = {"register": register, "origin": [0, 0], "cell_size": [0.5, 1]}

    assert job(
        "grid-build",
        earlier=previous,
        output=tmp_path / "a",
        changes=tmp_path / "diff",
        **options,
    ) == {
        "input": {"ok": 8, "bad_field_count": 1},
        "dictionary": {"ok": 3, "bad_field_count": 1},
        "stations": {"same": 1, "moved": 1, "carried": 1, "added": 1},
    }
    assert read_output_lines(tmp_path / "a") == [
        "01_same\t6_3",
        "1_kept\t9_9",
        "1_moved\t-1_2",
        "1_same\t1_0",
    ]
    moved_df = spark.read.parquet(f"{tmp_path}/diff").filter("change = 'moved'")
    assert_rows(moved_df, [("1_moved", -1, 2, 0, 0, "moved")])

    rerun_counters = job(
        "grid-build", earlier=tmp_path / "a", output=tmp_path / "b", **options
    )
    assert rerun_counters["stations"] == {"same": 3, "carried": 1}
    assert read_output_lines(tmp_path / "b") == read_output_lines(tmp_path / "a")
    assert job("grid-build", output=tmp_path / "c", **options)["stations"] == {
        "added": 3
    }


def test_written_dictionary_matches_report(spark, hostile_dir, tmp_path):
    report = (
        station_grid_build(spark, hostile_dir, f"{tmp_path}/grid")
        .select("station", "x", "y")
        .collect()
    )
    grid_df, counts = read_grid(spark, f"{tmp_path}/grid")
    assert_rows(grid_df, report)
    assert counts == {"ok": len(report)}


@pytest.mark.parametrize(
    "size", [(1,), (0, 1), (-1, 1), ("wide", 1), ("nan", 1), ("0.1234567890123456", 1)]
)
def test_invalid_cell_size_is_rejected(size):
    with pytest.raises(ValueError, match="cell size"):
        grid_axes((0, 0), size)
