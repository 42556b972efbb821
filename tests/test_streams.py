"""Streaming results match batch results despite out-of-order input and restarts."""

import os
import random
import time
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from dwellmap.cli import main
from dwellmap.feeds.archive import Archive
from dwellmap.operators.quality import SIGNAL_FAULTS
from dwellmap.sources.store import Store
from dwellmap.sources.tables import stream_table
from dwellmap.streaming import location, quality, sessions, usage
from dwellmap.streaming.runner import StoreSink
from tests.support.hostile import generate_adversarial_tables
from tests.support.results import assert_rows, run_sql
from tests.support.stops import stopped_at_commit
from tests.support.tables import write_table, write_text

NUM_BATCHES = 3


@pytest.fixture
def run_stream(spark, hostile_dir, tmp_path):
    """Run a stream over randomly ordered feeds, injecting one failure before a commit and one just after."""

    def create_input_stream(name):
        records = generate_adversarial_tables()[name]
        random.Random(name).shuffle(records)
        for batch in range(NUM_BATCHES):
            write_table(
                tmp_path / name / f"{batch}.parquet", name, records[batch::NUM_BATCHES]
            )
        return stream_table(spark, str(tmp_path / name), name, files_per_batch=1)

    def run(start_query, *inputs):
        archive = Archive(spark, hostile_dir)
        input_dfs = [
            create_input_stream(source) if isinstance(source, str) else source(archive)
            for source in inputs
        ]
        sink = StoreSink(str(tmp_path / "store"), buckets=2)
        with stopped_at_commit(2):
            start_query(*input_dfs, sink).awaitTermination()
        with stopped_at_commit(1, after=True):
            start_query(*input_dfs, sink).awaitTermination()
        start_query(*input_dfs, sink).awaitTermination()
        store = Store(spark, sink.root)
        assert store.progress["last_batch"] == NUM_BATCHES - 1
        return store

    return run


@pytest.fixture
def sql(hostile_dir):
    return lambda query: run_sql(hostile_dir, query)


def test_grid_presence(run_stream, sql):
    store = run_stream(location.start_grid_presence, "signal_lines", Archive.grid)
    presence_sql = "SELECT DISTINCT folder_day, subscriber, x, y, slot FROM checked_signal_lines WHERE fault IS NULL"
    assert_rows(store.read(location.PRESENCE), sql(presence_sql))
    outcomes_sql = (
        "SELECT coalesce(fault, 'ok'), count(*) FROM checked_signal_lines GROUP BY ALL"
    )
    assert store.counters == dict(sql(outcomes_sql))


def test_cell_occupancy(run_stream, sql):
    store = run_stream(location.start_cell_occupancy, "signal_lines", Archive.grid)
    on_time = "coalesce(landed_at BETWEEN ts AND ts + INTERVAL 2 HOUR, false)"
    counts_sql = "SELECT day, day + to_minutes(30 * slot), x, y, count(DISTINCT subscriber) FROM located"
    assert_rows(
        store.read(location.OCCUPANCY),
        sql(f"{counts_sql} WHERE {on_time} GROUP BY ALL"),
    )
    not_on_time_sql = f"SELECT folder_day, landed_at, subscriber, ts, station, x, y FROM located WHERE NOT {on_time}"
    assert_rows(store.read(location.NOT_ON_TIME), sql(not_on_time_sql))


def test_last_known_cell(run_stream, sql):
    store = run_stream(
        location.start_last_known_cell, "signal_lines", "periodic_lines", Archive.grid
    )
    expected = sql("""
        SELECT subscriber, ts, station, x, y, min(ts) OVER (PARTITION BY subscriber)
        FROM timed_lines JOIN grid USING (station) WHERE day <= folder_day
        QUALIFY row_number() OVER (PARTITION BY subscriber ORDER BY ts DESC, station) = 1
    """)
    assert_rows(store.read(location.LAST_KNOWN_CELL), expected)


def test_weekly_anchor(run_stream, sql):
    store = run_stream(location.start_weekly_anchor, "signal_lines", Archive.grid)
    night_counts = defaultdict(Counter)
    for subscriber, day, x, y in sql(
        "SELECT subscriber, day, x, y FROM presences WHERE at_night"
    ):
        night_counts[subscriber, day - timedelta(days=day.weekday())][x, y] += 1
    expected = []
    for key, counts in night_counts.items():
        top_cells = sorted(counts, key=lambda cell: (-counts[cell], cell))[:2]
        x, y = top_cells[0]
        nearby_cells = (
            cell
            for cell in top_cells
            if abs(cell[0] - x) <= 1 and abs(cell[1] - y) <= 1
        )
        expected.append((*key, x, y, sum(counts[cell] for cell in nearby_cells)))
    assert_rows(store.read(location.WEEKLY_ANCHORS), expected)


def test_online_sessions(run_stream, sql):
    store = run_stream(sessions.start_online_sessions, "periodic_lines")
    expected = []
    for subscriber, ts in sorted(sql("SELECT subscriber, ts FROM updates")):
        start, update_count = ts, 0
        if (
            expected
            and expected[-1][0] == subscriber
            and ts - expected[-1][2] <= timedelta(hours=1)
        ):
            _, start, _, update_count, _ = expected.pop()
        expected.append((subscriber, start, ts, update_count + 1, ts.date()))
    assert_rows(store.read(sessions.SESSIONS), expected)


def test_late_update_merges_with_session_ending_days_later(spark, tmp_path):
    """Run the stream through the CLI on synthetic text files."""

    def ingest_file(name, times):
        write_text(
            tmp_path / "logs/2024/01/09" / name,
            [f"h|e2024-01-{t}:00|13000000001|1|1" for t in times],
        )
        options = [
            "--periodic-lines",
            str(tmp_path / "logs"),
            "--store",
            str(tmp_path / "store"),
        ]
        assert main(["stream", "online-sessions", *options]) == 0
        return Store(spark, str(tmp_path / "store")).read(sessions.SESSIONS)

    hourly_times = [f"0{day} {hour:02d}:30" for day in (5, 6, 7) for hour in range(24)]
    before_df = ingest_file("first.log", ["01 12:00", "04 22:30", *hourly_times])
    after_df = ingest_file("second.log", ["04 23:30"])
    assert before_df.count() == 3
    assert_rows(
        after_df.selectExpr("day(start_ts)", "day(end_ts)", "updates"),
        [(1, 1, 1), (4, 7, 74)],
    )
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    assert sum("end_day=2024-01-01" in file for file in after_df.inputFiles()) == 1


@pytest.mark.parametrize("form", [[], ["--parquet"]])
def test_backdated_file_arriving_after_restart_is_processed_exactly_once(
    spark, tmp_path, form
):
    """Each synthetic file contains one update. For text input, the late file is nested under its daily folder."""
    line = "h|e2024-01-09 10:00:00|13000000001|1|1"
    landing_dir = tmp_path / "logs"
    for name, age_seconds in (
        ("fresh", 0),
        ("restored/old", 30 * 86_400),
        ("again", 0),
    ):
        path = landing_dir / (name.replace("/", "-") if form else f"2024/01/09/{name}")
        if form:
            write_table(path, "periodic_lines", [{"line": line}])
        else:
            write_text(path, [line])
        os.utime(path, (time.time() - age_seconds,) * 2)
        options = [
            "--periodic-lines",
            str(landing_dir),
            "--store",
            str(tmp_path / "store"),
            *form,
        ]
        assert main(["stream", "online-sessions", *options]) == 0
    assert_rows(
        Store(spark, str(tmp_path / "store")).read(sessions.SESSIONS).select("updates"),
        [(3,)],
    )


def test_reject_monitor(run_stream, sql):
    store = run_stream(quality.start_reject_monitor, "signal_lines", Archive.grid)
    fault_counts_sql = ", ".join(
        f"count(*) FILTER (fault = '{fault}')" for fault in SIGNAL_FAULTS
    )
    expected = sql(f"""
        SELECT date_trunc('hour', coalesce(landed_at, folder_day::TIMESTAMP)), coalesce(collector, ''),
               count(*), {fault_counts_sql}, count(fault) > count(*) / 10
        FROM checked_signal_lines GROUP BY 1, 2
    """)
    assert_rows(store.read(quality.HOURLY_REJECTS).drop("day"), expected)


def test_reject_monitor_streams_text_files_with_grid_lookup_file(spark, tmp_path):
    """The log lines are synthetic, and one is deliberately malformed."""
    log_lines = [
        f"h|e2024-01-09 10:00:00|13000000001|1|{ci}|a|b|c|d" for ci in (1, 1, 2)
    ]
    write_text(tmp_path / "logs/2024/01/09/north.1.log", [*log_lines, "cut short"])
    grid_path = write_text(tmp_path / "grid", ["1_1\t5_5"])
    options = ["--signal-lines", str(tmp_path / "logs"), "--grid", grid_path]
    assert (
        main(["stream", "reject-monitor", *options, "--store", str(tmp_path / "store")])
        == 0
    )
    result_df = Store(spark, str(tmp_path / "store")).read(quality.HOURLY_REJECTS)
    assert_rows(
        result_df.drop("day", "hour_start"), [("north", 4, 1, 0, 0, 1, 0, True)]
    )


def test_usage_profile(run_stream, sql):
    store = run_stream(usage.start_usage_profile, "usage_lines", Archive.regions)
    expected = sql("""
        SELECT subscriber, label_id, max(day), sum(times), sum(flows),
               first(attrs ORDER BY day DESC, attrs DESC), region
        FROM daily_usage_rows GROUP BY ALL
    """)
    assert_rows(store.read(usage.PROFILE), expected)
    assert sum(store.counters.values()) == len(
        generate_adversarial_tables()["usage_lines"]
    )


def test_traffic_presence_join(run_stream, sql):
    store = run_stream(
        usage.start_traffic_presence_join, "traffic_lines", "signal_lines", Archive.grid
    )
    expected = sql("""
        SELECT DISTINCT subscriber, day, slot, label_id, x, y
        FROM traffic_rows JOIN presences USING (subscriber)
        WHERE ts::DATE = day AND hour(ts) * 2 + minute(ts) // 30 = slot
    """)
    assert expected
    assert_rows(store.read(usage.LABEL_CELLS), expected)
