"""Test that distributed ranking matches the results of a global sort."""

import random

from pyspark.sql.functions import col, floor

from dwellmap.operators.ranking import (
    top_n_with_share,
    with_quantile_scores,
    with_rows_before,
)
from tests.support.results import assert_rows
from tests.support.tables import create_df


def test_top_n_shares_use_full_total_of_large_group(spark):
    records = [("hot", item, item % 100) for item in range(10_000)] + [
        (None, 1, 3),
        (None, 2, 1),
    ]
    df = create_df(spark, records, "key string, item int, n bigint")
    actual = top_n_with_share(df, ["key"], "n", ["item"], 2).select(
        "key", "rank", "item", "share"
    )
    hot_key_rows = [("hot", 1, 99, 99 / 495_000), ("hot", 2, 199, 99 / 495_000)]
    assert_rows(actual, [*hot_key_rows, (None, 1, 1, 0.75), (None, 2, 2, 0.25)])


def test_rows_before(spark):
    rng = random.Random(1)
    records = [
        (rng.choice("aab"), value, rng.randrange(1, 4))
        for value in rng.sample(range(-99, 99), 80)
    ]

    def sum_weights_below(key, upper_bound):
        return sum(
            n for row_key, value, n in records if row_key == key and value < upper_bound
        )

    df = create_df(spark, records, "key string, value int, n int")
    actual = with_rows_before(
        df, ["key"], ["value"], floor(col("value") / 10), col("n")
    )
    expected = [
        (key, value, sum_weights_below(key, value), sum_weights_below(key, 100))
        for key, value, _ in records
    ]
    assert_rows(actual.select("key", "value", "rows_before", "group_rows"), expected)


def test_quantile_scores_are_exact_for_ties_and_extremes(spark):
    rng = random.Random(2)
    consecutive_longs = [2**62 + n for n in range(40)]
    values = (
        [0] * 50
        + consecutive_longs
        + [2**63 - 1, -(2**63)]
        + [rng.randrange(-5, 5) for _ in range(31)]
    )
    actual = with_quantile_scores(
        create_df(spark, zip(values), "v bigint"), {"score": col("v")}, levels=5
    )
    assert_rows(
        actual,
        [
            (v, 1 + 5 * sum(other < v for other in values) // len(values))
            for v in values
        ],
    )
