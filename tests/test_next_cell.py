"""Test next-cell prediction against a reference implementation, and its disk usage. All tracks are synthetic."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest

from dwellmap.feeds.archive import LAST_WEEK_START
from dwellmap.models import next_cell
from dwellmap.sources.scratch import (
    SHUFFLE_CLEANUP,
    shared_folder,
    new_shuffle_cleanup_session,
)
from tests.support.results import assert_rows, rows
from tests.support.tables import create_df

POINTS_SCHEMA = "subscriber string, ts timestamp_ntz, x int, y int"


def generate_track_points():
    """Yield track points with duplicates, equal timestamps, tied votes and coordinates at the int32 limits."""
    rng = random.Random(5)
    coordinates = [0, -1, 7, -(2**31), 2**31 - 1]
    cells = [(x, y) for x in coordinates for y in coordinates]
    for sub_id in range(40):
        ts = datetime(2014, 11, 5 + sub_id % 6)
        for cell in rng.choices(cells, [1 / (1 + n) for n in range(len(cells))], k=90):
            ts += timedelta(hours=rng.choice([0, 1, 1, 2, 6]))
            yield from [(str(sub_id), ts, *cell)] * rng.choice([1, 1, 2])
    yield from (
        ("stranger", datetime(2014, 11, 12, hour), 99, hour) for hour in range(3)
    )


def reference_moves(points):
    origins = {}
    for (sub_id, ts, *src), (next_sub_id, next_ts, *dst) in pairwise(
        sorted(set(points))
    ):
        if sub_id == next_sub_id and src != dst:
            features = {
                "subscriber": sub_id,
                "here": tuple(src),
                "came_from": origins.get((sub_id, ts.date())),
            }
            origins[sub_id, ts.date()] = features["here"]
            contexts = [
                (columns, *map(features.get, columns))
                for columns in next_cell.CONTEXT_WEIGHTS
            ]
            yield features, contexts, ts, next_ts, tuple(dst)


def reference_predictions(points):
    successors = defaultdict(Counter)
    for _, contexts, _, next_ts, dst in reference_moves(points):
        if next_ts.date() < LAST_WEEK_START:
            for context in contexts:
                successors[context][dst] += 1
    for features, contexts, ts, _, dst in reference_moves(points):
        if ts.date() >= LAST_WEEK_START:
            votes = Counter()
            for context in contexts:
                weight = next_cell.CONTEXT_WEIGHTS[context[0]]
                counts = successors[context]
                for cell, n in counts.items():
                    votes[cell] += math.ceil(
                        10**9 * weight * n / (counts.total() + next_cell.PRIOR_MOVES)
                    )
            del votes[features["here"]]
            predicted_cell = max(
                sorted(votes),
                key=votes.get,
                default=features["came_from"] or features["here"],
            )
            yield features["subscriber"], ts, *features["here"], *dst, *predicted_cell


@pytest.mark.parametrize("depth", [1, 4])
def test_predictions_match_reference_regardless_of_initial_depth(
    spark, monkeypatch, depth
):
    monkeypatch.setattr(next_cell, "FIRST_DEPTH", depth)
    points = list(generate_track_points())
    assert_rows(
        next_cell.predict_moves(
            create_df(spark, points, POINTS_SCHEMA), LAST_WEEK_START
        ),
        reference_predictions(points),
    )


def test_hub_successors_are_not_shuffled_for_every_visitor(spark, monkeypatch):
    hub = (0, 0)
    top_successor = (1, 0)
    n_visitors = 200
    points = [
        (str(sub_id), datetime(2014, 11, day, hour), *cell)
        for sub_id in range(n_visitors)
        for day, track in {
            1: [hub, (2, sub_id), hub, top_successor, hub, top_successor],
            12: [hub, top_successor],
        }.items()
        for hour, cell in enumerate(track)
    ]
    located = create_df(spark, points, POINTS_SCHEMA)
    shuffled_row_counts = []
    repartition = type(located).repartition

    def spy_repartition(df, *columns):
        shuffled_row_counts.append(df.count())
        return repartition(df, *columns)

    monkeypatch.setattr(type(located), "repartition", spy_repartition)
    shared_dir = Path(shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    result = next_cell.predict_moves(located, LAST_WEEK_START)
    assert [row[6:] for row in rows(result)] == [top_successor] * n_visitors
    assert sum(shuffled_row_counts) == n_visitors * len(next_cell.CONTEXT_WEIGHTS)
    assert [
        path.name.split("-")[0] for path in set(shared_dir.iterdir()) - existing_paths
    ] == ["predictions"]
    assert result.sparkSession is spark


def test_shuffle_cleanup_is_set_on_a_copy_of_the_session(spark):
    session = spark.newSession()
    settings = {"spark.sql.shuffle.partitions": "3", "fs.example.endpoint": "made-up"}
    for key, value in {**settings, SHUFFLE_CLEANUP: "false"}.items():
        session.conf.set(key, value)
    assert {**settings, SHUFFLE_CLEANUP: "true"}.items() <= new_shuffle_cleanup_session(
        session
    ).conf.getAll.items()
    assert session.conf.get(SHUFFLE_CLEANUP) == "false"
