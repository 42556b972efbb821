"""Compare operators that partition by time block with pure-Python reference implementations over full tracks."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from dwellmap.operators import sequences
from tests.support.results import assert_rows
from tests.support.tables import create_df

POINTS_SCHEMA = "key string, ts timestamp_ntz, place int"


def generate_track_points(seed):
    """Generate tracks that cross many block boundaries, with tied timestamps, duplicates and long gaps."""
    rng = random.Random(seed)
    points = []
    for key, count in {"hot": 600, "busy": 150, "rare": 6, "once": 1}.items():
        ts, place = datetime(1969, 12, 31, 23), 0
        for _ in range(count):
            points += [(key, ts, place)] * rng.choice([1, 1, 2])
            ts += timedelta(seconds=rng.choice([0, 50, 50, 100, 100, 150, 200, 950]))
            place = rng.randrange(3) if rng.random() < 0.25 else place
    return points


def group_into_tracks(points):
    tracks = defaultdict(list)
    for key, ts, place in sorted(set(points)):
        tracks[key].append((ts, place))
    return tracks


def seconds(start, end):
    return (end - start).total_seconds()


@pytest.fixture(params=[100, 700], autouse=True)
def short_blocks(request, monkeypatch):
    """Run each test with block sizes below and above the gap thresholds."""
    monkeypatch.setattr(sequences, "BLOCK_SECONDS", request.param)


def test_neighbours(spark):
    points = generate_track_points(1)

    def get_neighbour(track, index, offset):
        in_bounds = 0 <= index + offset < len(track)
        within_max_gap = (
            in_bounds and abs(seconds(track[index][0], track[index + offset][0])) <= 150
        )
        return track[index + offset] if within_max_gap else (None, None)

    expected = [
        (
            key,
            *track[index],
            *get_neighbour(track, index, -1),
            *get_neighbour(track, index, 2),
        )
        for key, track in group_into_tracks(points).items()
        for index in range(len(track))
    ]
    result_df = sequences.with_neighbours(
        create_df(spark, points, POINTS_SCHEMA), "key", ["place"], 150, back=-1, on=2
    )
    assert_rows(result_df.select("key", "ts", "place", "back.*", "on.*"), expected)


def test_consecutive_pairs(spark):
    points = generate_track_points(2)
    expected = [
        (key, *a, *b)
        for key, track in group_into_tracks(points).items()
        for a, b in pairwise(track)
    ]
    result_df = sequences.consecutive_pairs(
        create_df(spark, points, POINTS_SCHEMA), "key", ["place"]
    )
    assert_rows(result_df.select("key", "ts", "place", "next.*"), expected)


def test_only_hot_keys_need_deduplication_before_pairing(spark, monkeypatch):
    monkeypatch.setattr(sequences, "FLOOD_ROWS", 500)
    points = generate_track_points(2)
    hot_key_points = {point for point in points if point[0] == "hot"}
    deduplicated_df = sequences.deduplicate_hot_keys(
        create_df(spark, points, POINTS_SCHEMA), "key"
    )
    assert_rows(
        deduplicated_df,
        [*hot_key_points, *(point for point in points if point not in hot_key_points)],
    )
    expected = [
        (key, *a, *b)
        for key, track in group_into_tracks(points).items()
        for a, b in pairwise(track)
    ]
    result_df = sequences.consecutive_pairs(
        deduplicated_df, "key", ["place"], collapse_first=False
    )
    assert_rows(result_df.select("key", "ts", "place", "next.*"), expected)


@pytest.mark.parametrize("nearest", [False, True])
def test_as_of_join(spark, nearest):
    right = generate_track_points(3)
    left = [(key, ts) for key, ts, _ in generate_track_points(4)] + [
        ("absent", right[0][1])
    ]
    tracks = group_into_tracks(right)

    def find_match(key, ts):
        min_age = -150 if nearest else 0
        points_with_age = (
            (seconds(right_ts, ts), right_ts, place) for right_ts, place in tracks[key]
        )
        candidates = [
            (abs(age), right_ts, place)
            for age, right_ts, place in points_with_age
            if min_age <= age <= 150
        ]
        return min(candidates)[2] if candidates else None

    input_dfs = create_df(spark, left, "key string, ts timestamp_ntz"), create_df(
        spark, right, POINTS_SCHEMA
    )
    result_df = sequences.as_of_join(*input_dfs, "key", ["place"], 150, nearest)
    assert_rows(result_df, [(key, ts, find_match(key, ts)) for key, ts in left])


def test_long_runs(spark):
    points, runs = generate_track_points(5), []
    for key, ts, place in sorted(set(points)):
        start, count = ts, 0
        if (
            runs
            and (runs[-1][0], runs[-1][3]) == (key, place)
            and seconds(runs[-1][2], ts) <= 200
        ):
            _, start, _, _, count = runs.pop()
        runs.append((key, start, ts, place, count + 1))
    result_df = sequences.find_long_runs(
        create_df(spark, points, POINTS_SCHEMA),
        "key",
        ["place"],
        max_gap=200,
        min_seconds=300,
    )
    assert_rows(result_df, [run for run in runs if seconds(run[1], run[2]) >= 300])
