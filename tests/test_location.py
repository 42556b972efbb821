"""Tests for deriving anchor locations from logs, using synthetic inputs and hand-computed results."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import substring

from dwellmap.feeds.dictionaries import (
    classify_grid,
    find_cosited_stations,
    parse_station_grid,
)
from dwellmap.feeds.dwell import classify_dwell
from dwellmap.feeds.signalling import classify_signals, grid_presence
from dwellmap.operators import anchors, presence, quality
from tests.support.results import assert_rows
from tests.support.tables import create_df, lines

DWELL_SCHEMA = "subscriber string, x int, y int, times bigint"
GRID = [
    "100_1\t10_20",
    "100_2\t10_20",
    "100_3\t99_99",
    "100_3\t11_21",
    "100_4\t30_40",
    "100_3\tpending",
]

# Synthetic log lines and their expected reject reasons. All but the first six are deliberately invalid.
LOG = {
    "h|e2024-01-01 00:01:44|13000000001|100|1|a|b|c|d": None,
    "h|e2024-01-01 00:29:59|13000000001|100|2|a|b|c|d": None,
    "h|e2024-01-01 00:30:00|13000000001|100|1|a|b|c|d": None,
    "h|e2024-01-01 23:59:59|13000000001|100|3|a|b|c|d": None,
    "h|e2024-01-01 12:00:00|13000000001|100|4|a|b|c|d||": None,
    "h|e2024-01-02 00:10:00|13000000001|100|1|a|b|c|d": None,
    None: "bad_field_count",
    "h|e2024-01-01 00:01:44|13000000001|100|1": "bad_field_count",
    "h|e2024-01-01 00:01:44|13000000001|100|1|a|b|c|": "bad_field_count",
    "h|e2024-01-01 00:01:44|1300|100|1|a|b|c|d": "bad_id_length",
    "h|e2024-01-01 00:01:44|1300000000 |100|1|a|b|c|d": "bad_id_format",
    "h|nonsense|13000000001|0100|1|a|b|c|d": "unknown_station",
    "h|nonsense|13000000001|100|1|a|b|c|d": "bad_time",
}


@pytest.fixture(scope="module")
def grid(spark):
    return parse_station_grid(lines(spark, GRID))


def test_grid_keeps_last_valid_entry_per_station(grid):
    assert_rows(
        grid,
        [("100_1", 10, 20), ("100_2", 10, 20), ("100_3", 11, 21), ("100_4", 30, 40)],
    )


def test_malformed_grid_lines_are_counted(spark):
    classified_df = classify_grid(
        lines(spark, ["1_1\t-1_+2\textra", "1_1", None, "_1\t1_1", "1_1\t1_1_1"])
    )
    assert quality.count_outcomes(classified_df) == {
        "ok": 1,
        "bad_field_count": 2,
        "bad_entry": 2,
    }


def test_unmapped_station_inherits_cell_from_cosited_station(spark, grid):
    stations = [("100_1", 1.0, 2.0), ("100_9", 1.0, 2.0), ("100_8", 1.0, 3.0)]
    positions_df = create_df(spark, stations, "station string, lon double, lat double")
    assert_rows(find_cosited_stations(grid, positions_df), [("100_9", 10, 20)])


def test_reject_reason_is_first_failed_check(spark, grid):
    assert_rows(
        classify_signals(lines(spark, LOG), grid).select("line", "reject_reason"),
        LOG.items(),
    )


def test_log_field_count_is_configurable(spark, grid):
    valid_df = quality.accepted(classify_signals(lines(spark, LOG), grid, n_fields=5))
    assert_rows(
        valid_df.select(*presence.PRESENCE_COLUMNS), [("13000000001", 10, 20, 0)]
    )


def test_slots_from_text_are_not_range_checked(spark):
    cases = {"d 25:00": 50, "d 0:29:x": 0, "d +1:30 z": 3, "d -1:-45": -3, " 7:90": 17}
    cases |= dict.fromkeys([None, "d  7:00", "7:00", "d 7", "d 7:x", "d 2147483648:0"])
    cases |= {
        "d 2147483647:0": -2,
        "d 1073741824:00": -(2**31),
        "d -2147483648:-30": -1,
    }
    slots_df = presence.with_time_slot(
        create_df(spark, [(text,) for text in cases], "time string"), "time"
    )
    assert_rows(slots_df, cases.items())


def test_numeric_ids_are_normalized(spark):
    ids = ["13000000001", "03000000001", "+3000000001", "1300000000😀", "130", None]
    df = create_df(spark, [(value,) for value in ids], "subscriber string")
    assert_rows(quality.filter_valid_subscribers(df), [(value,) for value in ids[:4]])
    normalized_ids = [("13000000001",), ("3000000001",), ("3000000001",)]
    assert_rows(quality.filter_valid_subscribers(df, numeric=True), normalized_ids)


def test_overlapping_slot_ranges_do_not_duplicate_rows(spark):
    slots_df = create_df(spark, [(slot,) for slot in range(-1, 8)], "slot int")
    assert_rows(
        presence.filter_slots(slots_df, [(1, 3), (3, 4)]), [(1,), (2,), (3,), (4,)]
    )


@pytest.mark.parametrize(
    ("per_day", "presences", "times"), [(False, 4, 3), (True, 5, 4)]
)
def test_anchor_location_from_log_lines(spark, grid, per_day, presences, times):
    log_df = lines(spark, LOG).withColumn(
        "folder_day", substring("line", 4, 10).try_cast("date")
    )
    presence_df = grid_presence(log_df, grid, per_day)
    assert presence_df.count() == presences
    assert_rows(anchors.anchor_location(presence_df), [("13000000001", 10, 20, times)])


@pytest.mark.parametrize("per_day", [False, True])
def test_typed_and_text_signals_produce_same_results(spark, grid, per_day):
    timestamps = [datetime(2024, 1, day, hour) for day in (1, 2) for hour in (0, 3, 12)]
    ids = ["13000000001", "+3000000001", "1300000000x", "130"]
    records = [
        (sub_id, ts, *row.station.split("_"))
        for sub_id in ids
        for ts in timestamps
        for row in grid.collect()
    ]
    records += [(ids[0], None, *records[0][2:]), (ids[0], timestamps[0], "no", "where")]
    signals_df = create_df(
        spark, records, "subscriber string, ts timestamp_ntz, lac string, ci string"
    )
    log_rows = [
        (ts and ts.date(), f"h|e{ts}|{sub_id}|{lac}|{ci}|a|b|c|d")
        for sub_id, ts, lac, ci in records
    ]
    expected_df = grid_presence(
        create_df(spark, log_rows, "folder_day date, line string"), grid, per_day
    )
    assert_rows(
        presence.signal_presence(signals_df, grid, per_day), expected_df.collect()
    )
    (anchor,) = anchors.anchor_location(expected_df).collect()
    assert_rows(anchors.signal_anchors(signals_df, grid, per_day=per_day), [anchor])
    with pytest.raises(ValueError, match="reversed"):
        anchors.anchor_periods(signals_df, grid, [(42, 13)])


def test_dominant_cell(spark):
    cases = {
        "diagonal neighbour adds": ([(5, 5, 9), (6, 6, 4)], (5, 5, 13)),
        "distant runner-up does not": ([(5, 5, 9), (7, 5, 4)], (5, 5, 9)),
        "third place never adds": ([(5, 5, 9), (9, 9, 4), (5, 6, 3)], (5, 5, 9)),
        "winner is chosen before adding": (
            [(5, 5, 9), (1, 1, 8), (1, 2, 7)],
            (5, 5, 9),
        ),
        "single cell": ([(1, 1, 3)], (1, 1, 3)),
        "same cell three times": ([(5, 5, 4), (5, 5, 4), (5, 5, 4)], (5, 5, 8)),
        "tie goes to the lowest cell": ([(8, 8, 4), (2, 9, 4), (2, 2, 4)], (2, 2, 4)),
        "negative neighbour does not subtract": ([(5, 5, 4), (5, 6, -1)], (5, 5, 4)),
        "opposite ends of the grid": (
            [(2**31 - 1, 0, 2), (-(2**31), 0, 1)],
            (2**31 - 1, 0, 2),
        ),
        "no positive count": ([(5, 5, 0), (5, 6, -2)], None),
    }
    dwell_df = create_df(
        spark,
        [(name, *row) for name, (counts, _) in cases.items() for row in counts],
        DWELL_SCHEMA,
    )
    expected = [(name, *anchor) for name, (_, anchor) in cases.items() if anchor]
    assert_rows(anchors.dominant_cell(dwell_df), expected)


def test_merge_dwell_is_associative_across_packed_and_plain_batches(spark):
    def parse_batch(*raw_lines):
        return quality.accepted(classify_dwell(lines(spark, raw_lines)))

    batches = [
        parse_batch("a_5_5\t2", "a_b_5_5\t9"),
        parse_batch("a\t+5\t05\t3", "a_b\t5\t5\t-1"),
        parse_batch("a_5_5\tx"),
    ]
    expected = [("a", 5, 5, 5), ("a_b", 5, 5, -1)]
    assert_rows(anchors.merge_dwell(*batches), expected)
    assert_rows(
        anchors.merge_dwell(batches[0], anchors.merge_dwell(*batches[1:])), expected
    )


@pytest.mark.parametrize("day_col", ["day", None])
def test_bitmask_anchors_match_distinct_presence_anchors(spark, day_col):
    rng = random.Random(6)
    ranges = [(-(2**31), 0), (47, 2**31 - 1)]
    choices = [[f"130000000{n}" for n in range(10, 30)], range(3), range(2), range(3)]
    choices.append([-(2**31), -64, -1, 0, 20, 47, 63, 64, 127, 2**31 - 1])
    records = [tuple(map(rng.choice, choices)) for _ in range(1500)] + [
        ("130", 0, 0, 0, 0)
    ]
    located_df = create_df(
        spark, records, "subscriber string, x int, y int, day int, slot int"
    )
    expected_df = anchors.anchor_location(
        presence.distinct_presence(located_df, per_day=bool(day_col)), ranges
    )
    assert_rows(
        anchors.located_anchors(located_df, ranges, day_col), expected_df.collect()
    )
