"""Evaluate models on held-out data and check that it does not leak into their predictions."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, datediff, lit

from dwellmap.feeds.archive import LAST_WEEK_START, Archive
from dwellmap.models import (
    anomalies,
    churn,
    clusters,
    forecast,
    next_cell,
    recommendations,
    routes,
)
from dwellmap.operators.moves import remove_ping_pong
from dwellmap.sources.scratch import checkpoint_df
from tests.support.results import assert_rows, rows, run_sql
from tests.support.tables import create_df

POINTS_SCHEMA = "subscriber string, ts timestamp_ntz, x int, y int"
USAGE_SCHEMA = "subscriber string, day date, label_id string, flows bigint"


def build_profiles(counts):
    """Pivot (key, dimension, count) rows into one profile per key, normalized to sum to 1."""
    pivoted = pd.DataFrame(counts).pivot(index=0, columns=1, values=2).fillna(0)
    return pivoted.div(pivoted.sum(axis=1), axis=0)


def assert_good_clusters(profiles, assignments, k, max_variance_ratio):
    """Assert that all clusters are used, most points are nearest their own centroid, and variance drops enough."""
    assert set(assignments) == set(profiles.index)
    points = profiles.to_numpy()
    labels = np.array([assignments[key] for key in profiles.index])
    assert set(labels) == set(range(k))
    centroids = [points[labels == cluster].mean(axis=0) for cluster in range(k)]
    distances = np.array(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = distances[labels, np.arange(len(points))]
    assert np.mean(assigned_distances <= distances.min(axis=0) + 1e-12) >= 0.95
    assert np.sum(assigned_distances**2) <= max_variance_ratio * np.sum(
        (points - points.mean(axis=0)) ** 2
    )
    return dict(zip(profiles.index, assigned_distances))


@pytest.fixture(params=["small_dir", "large_dir", "hostile_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_rhythm_clusters(spark, any_dir):
    counts_sql = """
        SELECT x || '_' || y, slot, count(*) FROM presences GROUP BY x, y, slot
        QUALIFY sum(count(*)) OVER (PARTITION BY x, y) >= 48
    """
    actual = {
        f"{row.x}_{row.y}": row
        for row in clusters.cell_rhythm_clusters(spark, any_dir).collect()
    }
    assignments = {key: row.cluster for key, row in actual.items()}
    distances = assert_good_clusters(
        build_profiles(run_sql(any_dir, counts_sql)), assignments, 4, 0.85
    )
    assert {key: row.distance for key, row in actual.items()} == pytest.approx(
        distances
    )


def test_usage_segments(spark, any_dir):
    counts_sql = """
        SELECT subscriber, label_id, count(DISTINCT day) FROM daily_usage_rows WHERE proper_id GROUP BY ALL
    """
    assignments = {
        row.subscriber: row.segment
        for row in clusters.usage_segments(spark, any_dir).collect()
    }
    assert_good_clusters(
        build_profiles(run_sql(any_dir, counts_sql)), assignments, 6, 0.9
    )


def test_usage_segments_with_more_labels_than_max_dimensions(
    spark, hostile_dir, monkeypatch
):
    monkeypatch.setattr(clusters, "MAX_DIMENSIONS", 4)
    test_usage_segments(spark, hostile_dir)


@pytest.mark.parametrize("labels", ["a", "a" * 200 + "bc", "a" * 200 + "bcdef"])
def test_up_to_k_distinct_profiles_get_separate_segments(spark, labels):
    """Each synthetic subscriber uses a single label."""
    records = [
        (str(13_000_000_000 + n), LAST_WEEK_START, label, 1)
        for n, label in enumerate(labels)
    ]
    usage = create_df(spark, records, USAGE_SCHEMA)
    assert len(
        {
            row.segment
            for row in clusters.cluster_subscribers_by_usage(usage, 6).collect()
        }
    ) == len(set(labels))


def test_clustering_raises_when_fit_does_not_converge(spark, hostile_dir, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(clusters, "MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        clusters.usage_segments(spark, hostile_dir)


def test_churn_risk_has_high_auc_and_is_calibrated(spark, large_dir):
    scores = churn.churn_prediction(spark, large_dir).toPandas()
    ground_truth_sql = """
        SELECT subscriber, max(day) < '2014-11-10' FROM daily_usage_rows
        WHERE proper_id AND day BETWEEN '2014-10-27' AND '2014-11-16'
        GROUP BY 1 HAVING min(day) < '2014-11-10'
    """
    assert sorted(zip(scores.subscriber, scores.churned)) == sorted(
        run_sql(large_dir, ground_truth_sql)
    )
    churned_risk = scores.risk[scores.churned].to_numpy()
    retained_risk = scores.risk[~scores.churned].to_numpy()
    area_under_curve = (np.sign(churned_risk[:, None] - retained_risk).mean() + 1) / 2
    assert area_under_curve >= 0.8
    assert abs(scores.risk.mean() - scores.churned.mean()) <= 0.1


def test_churn_risk_has_no_leakage_from_target_week(spark, hostile_dir):
    usage = Archive(spark, hostile_dir).usage()
    expected = rows(
        churn.predict_churn_risk(
            usage.where(col("day") < LAST_WEEK_START), LAST_WEEK_START
        ).drop("churned")
    )
    assert expected and all(0 <= risk <= 1 for _, risk in expected)
    assert_rows(
        churn.predict_churn_risk(usage, LAST_WEEK_START).drop("churned"), expected
    )


def test_next_cell_beats_most_frequent_successor_baseline(spark, small_dir):
    moves_sql = """
        SELECT subscriber, ts - to_seconds(seconds) AS left_at, last_x, last_y, x, y
        FROM cell_steps WHERE (x <> last_x OR y <> last_y)
    """
    train_moves = run_sql(small_dir, f"{moves_sql} AND ts < '{LAST_WEEK_START}'")
    holdout_moves = run_sql(
        small_dir, f"{moves_sql} AND left_at >= '{LAST_WEEK_START}'"
    )
    successors = defaultdict(Counter)
    for move in train_moves:
        successors[move[2:4]][move[4:6]] += 1
    top_successor = {
        cell: max(sorted(counts), key=counts.get) for cell, counts in successors.items()
    }
    baseline_hits = sum(
        top_successor.get(move[2:4]) == move[4:6] for move in holdout_moves
    )

    predictions = rows(next_cell.next_cell_prediction(spark, small_dir))
    assert sorted(row[:6] for row in predictions) == sorted(holdout_moves)
    assert sum(row[6:] == row[4:6] for row in predictions) > 1.1 * baseline_hits


def test_next_cell_has_no_leakage_from_future_points(spark, hostile_dir):
    located = Archive(spark, hostile_dir).located_signals()
    truncated = located.where(col("ts").cast("date") <= LAST_WEEK_START)
    partial, full = (
        set(rows(next_cell.predict_moves(points, LAST_WEEK_START)))
        for points in (truncated, located)
    )
    assert partial and partial < full
    assert {row[6:] for row in full} <= set(
        run_sql(hostile_dir, "SELECT x, y FROM grid")
    )


def test_next_cell_can_predict_cell_ranked_fourth_in_every_context(spark, monkeypatch):
    monkeypatch.setattr(
        next_cell, "CONTEXT_WEIGHTS", {("subscriber",): 1.0, ("here",): 1.0}
    )
    home, hub, fourth_ranked = (0, 0), (1, 1), (9, 9)

    def build_track(start, top_cells):
        return [
            cell for dst in top_cells * 5 + [fourth_ranked] * 4 for cell in (start, dst)
        ]

    visited_cells = [
        cell for cell in build_track(home, [(2, 0), (3, 0), (4, 0)]) if cell != home
    ][:15]
    for index in (3, 7, 11, 15):
        visited_cells.insert(index, fourth_ranked)
    tracks = {
        "me": [home, *visited_cells],
        "other": build_track(hub, [(0, 2), (0, 3), (0, 4)]),
    }
    train_ts = datetime(2014, 11, 1)
    holdout_ts = datetime(2014, 11, 12)
    points = [
        (sub_id, train_ts + timedelta(minutes=n), *c)
        for sub_id in tracks
        for n, c in enumerate(tracks[sub_id])
    ]
    points += [
        ("me", holdout_ts, *hub),
        ("me", holdout_ts + timedelta(minutes=1), *home),
    ]
    assert (
        rows(
            next_cell.predict_moves(
                create_df(spark, points, POINTS_SCHEMA), LAST_WEEK_START
            )
        )[0][6:]
        == fourth_ranked
    )


def test_niche_label_is_recommended_ahead_of_popular_labels(spark):
    """Two rare labels co-occur for just one of 3,000 synthetic subscribers."""
    interactions = [(n, f"popular{n % 7}") for n in range(2, 3000)] + [
        (0, "rare"),
        (1, "rare"),
        (1, "niche"),
    ]
    usage = create_df(
        spark,
        [
            (str(13_000_000_000 + n), LAST_WEEK_START, label, 1)
            for n, label in interactions
        ],
        USAGE_SCHEMA,
    )
    top_ranked = recommendations.recommend_labels(usage).where(
        "subscriber = '13000000000' AND rank = 1"
    )
    assert top_ranked.first().label_id == "niche"


def get_labels_by_subscriber(tables_dir, predicate):
    query = f"SELECT subscriber, list(label_id) FROM daily_usage_rows WHERE proper_id AND {predicate} GROUP BY 1"
    return defaultdict(
        set, {sub_id: set(labels) for sub_id, labels in run_sql(tables_dir, query)}
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    train, holdout = (
        get_labels_by_subscriber(large_dir, f"day {op} '{LAST_WEEK_START}'")
        for op in ("<", ">=")
    )
    user_counts = Counter(label for labels in train.values() for label in labels)
    ranked_labels = sorted(user_counts, key=lambda label: (-user_counts[label], label))
    baseline = {
        sub_id: [label for label in ranked_labels if label not in seen][:5]
        for sub_id, seen in train.items()
    }
    baseline_hits = sum(
        label in holdout[sub_id]
        for sub_id, labels in baseline.items()
        for label in labels
    )
    recommended = rows(recommendations.label_recommendations(spark, large_dir))
    assert (
        sum(label in holdout[sub_id] for sub_id, _, label in recommended)
        > 1.2 * baseline_hits
    )


def test_each_subscriber_gets_five_unseen_labels_unless_fewer_exist(spark, tables_dir):
    train = get_labels_by_subscriber(tables_dir, f"day < '{LAST_WEEK_START}'")
    all_labels = set().union(*train.values())
    recommended = defaultdict(dict)
    for sub_id, rank, label in rows(
        recommendations.label_recommendations(spark, tables_dir)
    ):
        recommended[sub_id][rank] = label
    assert set(recommended) <= set(train)
    for sub_id, seen in train.items():
        expected_count = min(5, len(all_labels - seen))
        assert sorted(recommended[sub_id]) == list(range(1, expected_count + 1))
        assert (
            len({*recommended[sub_id].values()} & (all_labels - seen)) == expected_count
        )


def test_forecast_beats_seasonal_naive_baseline(spark, small_dir):
    counts_sql = "SELECT x // 8, y // 8, day, slot, count(DISTINCT subscriber) FROM presences GROUP BY ALL"
    load = Counter({row[:4]: row[4] for row in run_sql(small_dir, counts_sql)})
    zones = {key[:2] for key in load if 0 < (LAST_WEEK_START - key[2]).days <= 21}
    predictions = rows(forecast.zone_load_forecast(spark, small_dir))
    assert (
        len({row[:4] for row in predictions}) == len(predictions) == len(zones) * 7 * 48
    )
    assert all(row[4] == load[row[:4]] and row[5] >= 0 for row in predictions)
    naive_sse = sum(
        (n - load[zx, zy, day - timedelta(days=7), slot]) ** 2
        for zx, zy, day, slot, n, _ in predictions
    )
    assert (
        sum((actual - predicted) ** 2 for *_, actual, predicted in predictions)
        <= 0.9 * naive_sse
    )


def test_forecast_ignores_dates_outside_training_window(spark, hostile_dir):
    located = Archive(spark, hostile_dir).located_signals()
    training = located.where(datediff(lit(LAST_WEEK_START), "ts").between(1, 21))
    expected = rows(forecast.forecast_zones(training, LAST_WEEK_START).drop("actual"))
    assert expected
    assert_rows(
        forecast.forecast_zones(located, LAST_WEEK_START).drop("actual"), expected
    )


def test_flags_machine_clone_and_shared_account_as_anomalies(spark):
    """The subscriber IDs and their activity are synthetic."""
    start = datetime(2024, 1, 1, 8)
    sub_ids = [str(13_000_000_000 + n) for n in range(60)]
    machine_id, clone_id, shared_id, low_activity_id = sub_ids[:4]
    points = [
        (sub_id, start + timedelta(hours=hour), hour, 0)
        for n, sub_id in enumerate(sub_ids)
        for hour in range(1 if sub_id == low_activity_id else 5 + n % 9)
    ]
    points += [
        (machine_id, start + timedelta(minutes=minute), 0, 0)
        for minute in range(1, 2000)
    ]
    points += [
        (clone_id, start + timedelta(hours=hour, seconds=30), 90, 90)
        for hour in range(4)
    ]
    day = start.date()
    usage = [
        (sub_id, day, str(label), 10**6)
        for n, sub_id in enumerate(sub_ids)
        for label in range(1 + n % 3)
    ]
    usage += [(shared_id, day, str(label), 1) for label in range(80)]

    features = anomalies.build_subscriber_features(
        create_df(spark, points, POINTS_SCHEMA), create_df(spark, usage, USAGE_SCHEMA)
    )
    assert_rows(
        anomalies.score_anomalies(features)
        .where("unusual")
        .select("subscriber", "main_trait"),
        [
            (machine_id, "signals_per_day"),
            (clone_id, "jumps_per_day"),
            (shared_id, "labels_per_day"),
        ],
    )


def test_anomaly_features_are_averaged_over_active_days(spark, hostile_dir):
    expected_sql = """
        SELECT subscriber, points / days, slots / days, labels
        FROM (
            SELECT subscriber, count(DISTINCT day) AS days, count(DISTINCT (ts, x, y)) AS points,
                   count(DISTINCT (day, slot)) AS slots
            FROM timed_lines LEFT JOIN grid USING (station) GROUP BY subscriber
        ) FULL JOIN (
            SELECT subscriber, count(DISTINCT (day, label_id)) / count(DISTINCT day) AS labels
            FROM daily_usage_rows WHERE proper_id GROUP BY subscriber
        ) USING (subscriber)
    """
    scored = anomalies.unusual_subscriber_scores(spark, hostile_dir).where(
        "score BETWEEN 0 AND 1000"
    )
    features = scored.select(
        "subscriber", "signals_per_day", "slots_per_day", "labels_per_day"
    )
    assert_rows(features, run_sql(hostile_dir, expected_sql))


def test_most_active_subscriber_is_flagged_and_anomaly_rate_is_low(spark, small_dir):
    ((most_active_id,),) = run_sql(small_dir, "SELECT mode(subscriber) FROM signals")
    scores = anomalies.unusual_subscriber_scores(spark, small_dir).collect()
    flagged_ids = {row.subscriber for row in scores if row.unusual}
    assert most_active_id in flagged_ids and len(flagged_ids) < 0.05 * len(scores)


def test_route_follows_learned_waypoints_and_ignores_ping_pong(spark):
    start = datetime(2024, 1, 1, 8)
    road = [(0, 0), (4, 0), (4, 4)]
    points = [
        ("other", start + timedelta(minutes=5 * n), *cell)
        for n, cell in enumerate(road)
    ]
    track = {0: (0, 0), 10: (0, 1), 20: (0, 0), 3600: (4, 4), 3601: (900, 900)}
    points += [
        ("sparse", start + timedelta(seconds=second), *cell)
        for second, cell in track.items()
    ]
    legs = checkpoint_df(routes.find_legs(create_df(spark, points, POINTS_SCHEMA)))
    sparse_route = routes.route_legs(legs, legs).where("subscriber = 'sparse'")
    *path, jump_start, jump_end = sparse_route.orderBy("depart_ts", "step").collect()
    assert [(row.kind, row.x) for row in (jump_start, jump_end)] == [
        ("jump", 4),
        ("jump", 900),
    ]
    assert [(row.x, row.y) for row in path] == [(x, 0) for x in range(5)] + [
        (4, y) for y in range(1, 5)
    ]
    interpolated = ["interpolated"] * 3
    assert [row.evidence for row in path] == [
        "observed",
        *interpolated,
        "learned",
        *interpolated,
        "observed",
    ]


def test_routes_recover_held_out_waypoints_better_than_straight_lines(spark, large_dir):
    legs = checkpoint_df(routes.find_legs(Archive(spark, large_dir).located_signals()))
    is_holdout = col("subscriber").endswith("7")
    masked_waypoints = {}
    for first, second in pairwise(sorted(legs.where(is_holdout).collect())):
        can_merge = (first.subscriber, first.arrive_ts) == (
            second.subscriber,
            second.depart_ts,
        )
        distances = np.abs(
            np.diff([first.src, first.dst, second.dst, first.src], axis=0)
        ).max(axis=1)
        can_merge = can_merge and first.kind == second.kind == "ordinary"
        if can_merge and min(distances) > 2 and first.seconds + second.seconds < 2400:
            leg = (
                first.subscriber,
                first.depart_ts,
                second.arrive_ts,
                first.src,
                second.dst,
                0,
                "ordinary",
            )
            masked_waypoints[leg] = first.dst

    def count_hits_and_cells(train_legs):
        routed = routes.route_legs(
            spark.createDataFrame(list(masked_waypoints), legs.schema), train_legs
        )
        cells = rows(routed.select("subscriber", "depart_ts", "x", "y"))
        return len(
            {(*leg[:2], *cell) for leg, cell in masked_waypoints.items()}.intersection(
                cells
            )
        ), len(cells)

    hit_ratio, cell_ratio = np.divide(
        count_hits_and_cells(legs.where(~is_holdout)),
        count_hits_and_cells(legs.limit(0)),
    )
    assert len(masked_waypoints) > 500
    assert cell_ratio >= 1 and hit_ratio / cell_ratio > 1.5


def test_legs_are_split_until_no_waypoints_remain(spark):
    """Each cell of a synthetic road links to the next and the final cell, so each split adds only one waypoint."""
    start, end_x = datetime(2024, 1, 1, 8), 40
    trips = [(x, dst, 600) for x in range(0, end_x, 2) for dst in (x + 2, end_x)] + [
        (0, end_x, 3 * 86_400)
    ]
    points = [
        (str(n), start + timedelta(seconds=second), x, 0)
        for n, (src, dst, seconds) in enumerate(trips)
        for second, x in ((0, src), (seconds, dst))
    ]
    legs = checkpoint_df(routes.find_legs(create_df(spark, points, POINTS_SCHEMA)))
    learned = routes.route_legs(legs, legs).where(
        "kind = 'long_gap' AND evidence = 'learned'"
    )
    assert_rows(learned.select("x"), [(x,) for x in range(2, end_x, 2)])


def test_every_cell_transition_has_a_contiguous_acyclic_route(spark, tables_dir):
    located = Archive(spark, tables_dir).located_signals()
    legs = checkpoint_df(routes.find_legs(located))
    paths = defaultdict(list)
    for row in (
        routes.route_legs(legs.withColumn("origin", col("src")), legs)
        .orderBy("step")
        .collect()
    ):
        paths[row.subscriber, row.depart_ts, *row.origin].append(row)
    point_pairs = pairwise(sorted(rows(remove_ping_pong(located))))
    transitions = {a: b[2:] for a, b in point_pairs if a[0] == b[0] and a[2:] != b[2:]}
    assert (
        transitions
        and {leg: (path[-1].x, path[-1].y) for leg, path in paths.items()}
        == transitions
    )
    for path in paths.values():
        assert [row.step for row in path] == list(
            range(len({(row.x, row.y) for row in path}))
        )
        assert path[0].evidence == path[-1].evidence == "observed"
        is_contiguous = all(
            max(abs(a.x - b.x), abs(a.y - b.y)) == 1 for a, b in pairwise(path)
        )
        assert len(path) == 2 if path[0].kind == "jump" else is_contiguous
