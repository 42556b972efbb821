"""Test report side effects: output tables, files and log messages."""

import json

import pytest

from dwellmap.plans.mobility.tracks import track_text_export
from dwellmap.plans.population.density import daily_presence
from dwellmap.plans.quality.rejects import lookup_last_wins, signal_quarantine
from dwellmap.plans.stations.load import station_load_map
from tests.support.results import run_sql
from tests.support.tables import read_output_lines, read_part_files


@pytest.mark.parametrize(
    ("report", "column"), [(signal_quarantine, "folder_day"), (daily_presence, "day")]
)
def test_report_output_is_partitioned_by_day(
    spark, hostile_dir, tmp_path, report, column
):
    days = {
        row[column]
        for row in report(spark, hostile_dir, str(tmp_path / "table")).collect()
    }
    assert {path.name for path in (tmp_path / "table").glob("*=*")} == {
        f"{column}={day}" for day in days
    }


def test_station_load_json_matches_report_rows(spark, hostile_dir, tmp_path):
    expected = station_load_map(spark, hostile_dir, str(tmp_path / "points")).collect()
    points = map(json.loads, read_output_lines(tmp_path / "points"))
    actual = [
        (p["name"], *p["geoCoord"], p["signals"], p["subscribers"], p.get("peak_slot"))
        for p in points
    ]
    assert sorted(actual) == sorted(expected)


def test_track_export_is_globally_sorted_and_respects_num_files(
    spark, hostile_dir, tmp_path
):
    output = tmp_path / "tracks"
    track_text_export(spark, hostile_dir, str(output), num_files=3)
    keys = [line.split("\t")[:2] for line in read_output_lines(output)]
    assert len(read_part_files(output)) == 3 and keys == sorted(keys)
    with pytest.raises(FileExistsError):
        track_text_export(spark, hostile_dir, str(output))


def test_skipped_lookup_lines_are_logged(spark, hostile_dir, caplog):
    skipped_sql = (
        "SELECT (SELECT count(*) FROM grid_lines) - (SELECT count(*) FROM grid_entries)"
    )
    ((skipped,),) = run_sql(hostile_dir, skipped_sql)
    lookup_last_wins(spark, hostile_dir)
    assert f"skipped {skipped} lines of the grid dictionary" in caplog.text
