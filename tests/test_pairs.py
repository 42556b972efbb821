"""Test co-location and similarity joins against brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations
from math import ceil

import pytest
from pyspark.sql.functions import array, col, floor, inline, lit, struct

from dwellmap.operators import pairs
from dwellmap.plans.mobility.companions import approx_similar_footprints
from tests.support.results import assert_rows, rows, run_sql
from tests.support.tables import create_df

VISITS_SCHEMA = "subscriber string, station string, minute bigint"
MINUTES_PER_DAY = 24 * 60


def find_similar_pairs(sets, threshold):
    all_pairs = combinations(sorted(sets), 2)
    scored = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in all_pairs
    )
    return {pair for pair in scored if pair[2] >= threshold}


def test_colocated_pairs_match_brute_force_for_large_and_small_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(pairs, "TILE_ROWS", 4)
    rng = random.Random(1)
    hot_keys = [(f"arena{n % 4}", n % 5 * MINUTES_PER_DAY + n) for n in range(12)]
    cold_keys = [(f"street{n % 9}", n % 7 * MINUTES_PER_DAY - n) for n in range(150)]
    visits = {
        f"fan{n}": set(rng.sample(hot_keys, rng.randrange(1, 7))) for n in range(60)
    }
    visits |= {
        f"local{n}": {*rng.sample(cold_keys, 30), *rng.sample(hot_keys, 3)}
        for n in range(12)
    }
    visits["machine"] = {*hot_keys, *cold_keys}

    expected = []
    for a, b in combinations(sorted(visits), 2):
        shared = visits[a] & visits[b]
        days = len({minute // MINUTES_PER_DAY for _, minute in shared})
        stations = len({station for station, _ in shared})
        if days >= 3 and stations >= 3:
            expected.append((a, b, len(shared), days, stations))
    records = [
        (sub_id, *visit)
        for sub_id, subscriber_visits in visits.items()
        for visit in subscriber_visits
    ] * 2
    assert_rows(
        pairs.find_colocated_pairs(create_df(spark, records, VISITS_SCHEMA), 3, 3),
        expected,
    )


def test_hot_keys_are_not_expanded_into_all_pairs(spark):
    """Thirty groups of 10,000 at one station would yield 1.5 billion pairs. Only one pair meets both thresholds."""
    skewed_visits = spark.range(100_000).select(
        col("id").cast("string").alias("subscriber"),
        inline(
            array(
                *(
                    struct(lit("hub"), col("id") % 10 + day * MINUTES_PER_DAY)
                    for day in range(3)
                ),
                struct(lit("east"), floor(col("id") / 2)),
                struct(lit("west"), col("id") % 50_000),
            )
        ),
    )
    visits = create_df(
        spark, [("0", "west", -1), ("10", "west", -1), ("0", "east", 5)], VISITS_SCHEMA
    ).union(skewed_visits)
    assert_rows(pairs.find_colocated_pairs(visits, 3, 3), [("0", "10", 5, 4, 3)])


def test_similar_sets_include_all_duplicate_sets(spark):
    sets = {f"copy{n}": set(range(20)) for n in range(6)}
    sets |= {
        "near": set(range(2, 22)),
        "far": set(range(17, 40)),
        "alone": set(range(100, 120)),
    }
    records = [(sub_id, item) for sub_id, items in sets.items() for item in items] * 2
    df = create_df(spark, records, "subscriber string, item int")
    assert_rows(pairs.find_similar_sets(df, 0.4), find_similar_pairs(sets, 0.4))


def test_similar_sets_have_high_recall_at_threshold(spark):
    """Each of the 1,000 pairs of sets shares 8 of 20 items, a Jaccard similarity of exactly 0.4."""
    sets = spark.range(2000).selectExpr(
        "string(id) AS subscriber", "id * 10 - id % 2 * 4 AS first"
    )
    items = sets.selectExpr(
        "subscriber", "explode(sequence(first, first + 13)) AS item"
    )
    actual = pairs.find_similar_sets(items, 0.4).collect()
    assert {pair.similarity for pair in actual} == {0.4}
    assert 980 <= len(actual) <= 1000


@pytest.mark.parametrize("tables", ["large_dir", "hostile_dir"])
def test_similar_footprints_have_no_false_positives_and_high_recall(
    spark, request, tables
):
    tables_dir = request.getfixturevalue(tables)
    footprints = defaultdict(set)
    for sub_id, station in run_sql(
        tables_dir, "SELECT DISTINCT subscriber, station FROM signals"
    ):
        footprints[sub_id].add(station)
    expected = find_similar_pairs(
        {
            sub_id: stations
            for sub_id, stations in footprints.items()
            if len(stations) >= 10
        },
        0.4,
    )
    actual = rows(approx_similar_footprints(spark, tables_dir))
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(expected) - len(actual) <= ceil(len(expected) / 10) < len(expected)
