"""Tests for column expressions, using synthetic inputs and hand-computed results."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, struct

from dwellmap.functions import clock, geometry, text
from dwellmap.functions.totals import exact_sum
from tests.support.tables import create_df


def evaluate(spark, expression, cases, data_type="string"):
    """Load the inputs in ``cases`` as column ``v`` and map each to its ``expression`` result."""
    df = create_df(spark, [(value,) for value in cases], f"v {data_type}")
    return dict(df.select("v", expression).collect())


@pytest.mark.parametrize(
    ("separator", "cases"),
    [
        (
            text.PIPE,
            {
                None: [],
                "": [],
                "|||": [],
                "a||b||": ["a", "", "b"],
                "| a| ": ["", " a", " "],
            },
        ),
        (text.TAB, {'"a\tb"\t': ['"a', 'b"']}),
        (r"\.", {"a.b.": ["a", "b"]}),
        ("[,;] *", {None: [], "a,  b;c;, ": ["a", "b", "c"], ";": []}),
        ("::", {"a:::": ["a", ":"]}),
    ],
)
def test_split_drops_only_trailing_empty_fields(spark, separator, cases):
    assert evaluate(spark, text.split_fields("v", separator), cases) == cases
    counts = {line: len(fields) for line, fields in cases.items()}
    assert evaluate(spark, text.count_fields("v", separator), cases) == counts


def test_split_can_keep_trailing_empty_fields(spark):
    cases = {"a||": ["a", "", ""], "|": ["", ""], "": []}
    assert (
        evaluate(
            spark, text.split_fields("v", text.PIPE, keep_trailing_empty=True), cases
        )
        == cases
    )


def test_integer_parsing_accepts_only_optional_sign_and_ascii_digits(spark):
    cases = {"007": 7, "+7": 7, "-0": 0, str(-(2**63)): -(2**63), str(2**31): 2**31}
    cases |= dict.fromkeys(
        [None, "", "+", " 7", "7 ", "7\n", "7.0", "1e3", "٧", "+-7", str(2**63)]
    )
    assert evaluate(spark, text.as_long("v"), cases) == cases
    int32_cases = {str(2**31 - 1): 2**31 - 1, str(2**31): None}
    assert evaluate(spark, text.as_int("v"), int32_cases) == int32_cases


def test_invalid_dates_parse_to_null(spark):
    cases = {"20240229": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        ["20230229", "2024-01-01", "2024011", "202401011", "00000101", "20241301"]
    )
    assert evaluate(spark, text.as_compact_date("v"), cases) == cases


def test_incomplete_or_invalid_timestamps_parse_to_null(spark):
    cases = {"2014-03-09 02:30:00": datetime(2014, 3, 9, 2, 30)}
    cases |= dict.fromkeys(
        [
            "2014-10-20 24:00:00",
            "2014-10-20 10:00:60",
            "2014-10-20T10:00:00",
            "2014-10-20 10:00",
        ]
    )
    assert evaluate(spark, text.as_timestamp("v"), cases) == cases


def test_subscriber_id_validation(spark):
    cases = {"13000000001": True}
    cases |= dict.fromkeys(
        ["03000000001", "+3000000001", "1300000000", "13000000001\n"], False
    )
    assert evaluate(spark, text.is_valid_subscriber_id("v"), cases) == cases


def test_time_functions_ignore_dst_and_handle_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2014, 3, 9, 2, 45),
        datetime(2014, 11, 2, 1, 29),
        datetime(1969, 12, 31, 23, 59),
    ]
    time_fields = struct(
        clock.to_slot("v"), clock.epoch_seconds("v"), clock.period_start("v", 30)
    )
    for ts, (slot, seconds, start) in evaluate(
        spark, time_fields, timestamps, "timestamp_ntz"
    ).items():
        assert slot == ts.hour * 2 + ts.minute // 30
        assert seconds == (ts - datetime(1970, 1, 1)).total_seconds()
        assert start == ts.replace(minute=ts.minute // 30 * 30)


@pytest.mark.parametrize("ranges", [[], [(42, 13)], [(0, 13), (5, 4)]])
def test_missing_or_reversed_slot_ranges_are_rejected(ranges):
    with pytest.raises(ValueError, match="range"):
        clock.check_slot_ranges(ranges)


def test_to_zone_floors_negative_coordinates(spark):
    cases = {-9: -2, -8: -1, -1: -1, 0: 0, 7: 0, 8: 1}
    assert evaluate(spark, geometry.to_zone("v"), cases, "int") == cases


def test_great_circle_distance(spark):
    distance_km = geometry.great_circle_km(lit(0.0), lit(0.0), "v", lit(0.0))
    cases = {0.0: 0.0, 90.0: 10_007.543, 180.0: 20_015.087, 359.0: 111.195}
    assert evaluate(spark, distance_km, cases, "double") == pytest.approx(
        cases, abs=1e-3
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exact_sum_raises_only_when_final_total_overflows(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = create_df(session, [(2**63 - 1,), (5,), (-6,)], "v bigint").coalesce(1)
    assert df.agg(exact_sum("v")).first()[0] == 2**63 - 2
    with pytest.raises(PySparkException, match="64 bits"):
        df.filter("v > 0").agg(exact_sum("v")).first()
