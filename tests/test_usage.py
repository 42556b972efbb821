"""Tests for usage totals, region lookup and keyed aggregation, using synthetic data and hand-computed results."""

import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import curdate, date_sub

from dwellmap.feeds.dictionaries import parse_prefix_regions
from dwellmap.feeds.usage import classify_usage
from dwellmap.operators import keyed, quality, usage
from dwellmap.operators.fields import require_fields, with_fields
from tests.support.results import assert_rows
from tests.support.tables import create_df, lines


def test_totals_use_max_attributes_from_latest_day(spark):
    input_lines = [
        "a\t20240105\t1\t3\t-50\tnew-ish\tx_y",
        "a\t20240105\t1\t1\t0\tnew",
        "a\t20240101\t1\t2\t100\tzzz",
        "a\t20240103\t\t1\t7",
        "a\t2024-01-09\t1\t1\t7",
        "a\t20240231\t1\t1\t7",
        "a\t20240231\t1\tmany\t7",
        "a\t20240101\t1",
    ]
    classified_df = classify_usage(lines(spark, input_lines))
    expected_counts = {"ok": 4, "bad_date": 2, "bad_number": 1, "bad_field_count": 1}
    assert quality.count_outcomes(classified_df) == expected_counts
    assert_rows(
        usage.usage_totals(quality.accepted(classified_df)),
        [
            ("a", date(2024, 1, 5), "1", 6, 50, "new-ish\tx_y"),
            ("a", date(2024, 1, 3), "", 1, 7, ""),
        ],
    )


def test_recency_counts_calendar_days(spark):
    days_df = create_df(spark, [(date(2024, 3, 9),), (date(2024, 3, 12),)], "day date")
    assert_rows(
        usage.with_recency(days_df, date(2024, 3, 11)).select("days_since"),
        [(2,), (-1,)],
    )


def test_recency_reference_date_defaults_to_today(spark):
    last_week_df = spark.range(1).select(date_sub(curdate(), 7).alias("day"))
    assert usage.with_recency(last_week_df).first().days_since == 7


def test_region_by_prefix(spark):
    entries = [
        "p\tOld\tn\t1300000",
        "p\tNorth\tn\t1300000",
        "p\t\tn\t1300001",
        "p\tShort\tn\t130",
        "p\tx",
    ]
    cases = {
        "13000000001": "North",
        "1300000": "North",
        "13000010002": "",
        "13999": "未知",
        "130": "未知",
    }
    subscribers_df = create_df(
        spark, [(number,) for number in cases], "subscriber string"
    )
    assert_rows(
        usage.with_region(subscribers_df, parse_prefix_regions(lines(spark, entries))),
        cases.items(),
    )


def test_count_by_counts_each_composite_key_separately(spark):
    df = create_df(
        spark,
        [("a", "x"), ("a", "y"), ("a", "x"), ("a,b", "c"), ("a", "b,c")],
        "k string, l string",
    )
    expected = [("a", "x", 2), ("a", "y", 1), ("a,b", "c", 1), ("a", "b,c", 1)]
    assert_rows(keyed.count_by(df, ["k", "l"]), expected)


def test_passthrough_columns_come_from_same_row(spark):
    records = [("k", "p", 1, "z"), ("k", "q", -4, "a"), ("m", "", 5, " ")]
    df = create_df(spark, records, "key string, first string, n bigint, last string")
    assert_rows(keyed.sum_by(df, ["key"], ["n"]), [("k", "q", -3, "a"), records[2]])
    assert_rows(
        keyed.sum_by(df, ["key"], ["n"], order_by=["last"]),
        [("k", "p", -3, "z"), records[2]],
    )


@pytest.mark.parametrize("hash_first", [False, True])
@pytest.mark.parametrize(
    "carried", [["day", "note"], ["note", "day"], ["day"], ["note"]]
)
def test_sum_by_matches_reference_with_and_without_hash_first(
    spark, carried, hash_first
):
    """Intermediate sums can overflow 64 bits, but the large values cancel out in the final totals."""
    rng, groups = random.Random(4), defaultdict(list)
    choices = {
        "key": [None, *range(20)],
        "day": [None, 1, 2],
        "note": [None, "", "é", "z"],
        "seen": range(9),
    }
    for n in range(60):
        samples = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(2)
        ]
        groups[samples[0]["key"]] += [
            samples[0] | {"n": 2**62 + n},
            samples[1] | {"n": -(2**62)},
        ] * 2

    def aggregate_group(key, group):
        max_row = max(
            group,
            key=lambda row: [(row[name] is not None, row[name]) for name in carried],
        )
        return (
            key,
            sum(row["n"] for row in group),
            max(row["seen"] for row in group),
            *map(max_row.get, carried),
        )

    records = [
        (key, r["n"], r["seen"], r["day"], r["note"])
        for key, group in groups.items()
        for r in group
    ]
    df = create_df(spark, records, "key int, n bigint, seen int, day int, note string")
    totals_df = keyed.sum_by(
        df.select("key", "n", "seen", *carried),
        ["key"],
        ["n"],
        [],
        ["seen"],
        hash_first,
    )
    assert_rows(totals_df, [aggregate_group(*item) for item in groups.items()])


@pytest.mark.parametrize(
    ("keys", "measures"), [([], ["n"]), (["k"], []), (["k"], ["k"]), (["x"], ["n"])]
)
def test_sum_by_rejects_invalid_keys_and_measures(spark, keys, measures):
    with pytest.raises(ValueError, match="column"):
        keyed.sum_by(create_df(spark, [], "k string, n bigint"), keys, measures)


def test_require_fields(spark):
    fields_df = with_fields(lines(spark, ["a,b", "a,b,c,d", "a,", None]), ",").select(
        "fields"
    )
    assert [row.asDict() for row in require_fields(fields_df, 2).collect()] == [
        {"c0": "a", "c1": "b"}
    ]
    assert_rows(
        require_fields(fields_df, 2, at_least=True),
        [("a", "b", []), ("a", "b", ["c", "d"])],
    )
