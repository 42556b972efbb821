"""Stateful jobs produce the same results as an uninterrupted run after failures, restarts and replays."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dwellmap.feeds.archive import AS_OF, Archive
from dwellmap.functions.clock import NIGHT_SLOTS
from dwellmap.jobs import anchor_chain
from dwellmap.jobs.anchor_refresh import (
    AnchorStore,
    anchor_daily_refresh,
    run_anchor_refresh,
)
from dwellmap.jobs.purge import inactive_subscriber_purge, run_purge
from dwellmap.jobs.restatement import PresenceStore, run_presence_restatement
from dwellmap.jobs.signal_ingest import SignalStore, run_signal_ingest
from dwellmap.jobs.usage_upsert import UsageStore, run_usage_upsert, usage_totals_upsert
from dwellmap.models.forecast import zone_load_forecast
from dwellmap.plans.population.density import crowd_surges
from dwellmap.plans.stations.load import station_outages
from dwellmap.plans.steps.location import anchor_location
from dwellmap.sources.daily import LineTableFeed, TextFolderFeed
from dwellmap.sources.store import Store
from dwellmap.specs import spec_path
from tests.support.hostile import generate_adversarial_tables
from tests.support.results import assert_rows, rows, run_sql
from tests.support.stops import stopped_at_commit
from tests.support.tables import read_output_lines, write_day_folders, write_text

TABLES = generate_adversarial_tables()


def run_spec_sql(tables_dir, report):
    return run_sql(tables_dir, spec_path(report).read_text())


def write_table_as_text(path, table):
    sorted_rows = sorted(TABLES[table], key=lambda row: row.get("line_no", 0))
    return write_text(path, [row["line"] for row in sorted_rows])


@pytest.fixture(scope="module")
def signal_store(spark, hostile_dir, tmp_path_factory):
    store_path = str(tmp_path_factory.mktemp("signals"))
    feed = LineTableFeed(Archive(spark, hostile_dir).lines("signal_lines"))
    SignalStore(spark, store_path).apply(feed, feed.days())
    return store_path


def test_anchor_chain_resumes_without_rerunning_completed_stages(
    spark, hostile_dir, tmp_path
):
    root = write_day_folders(tmp_path / "logs", TABLES["signal_lines"])
    args = (
        spark,
        root,
        write_table_as_text(tmp_path / "grid", "grid_lines"),
        NIGHT_SLOTS,
        str(tmp_path / "out"),
    )

    def list_presence_files():
        return set(
            Store(spark, str(tmp_path / "out/stages"))
            .read(anchor_chain.PRESENCE)
            .inputFiles()
        )

    with stopped_at_commit(2):
        anchor_chain.run_anchor_chain(*args)
    first_run_files = list_presence_files()
    write_text(
        Path(root, "2014/12/01/late"), [row["line"] for row in TABLES["signal_lines"]]
    )
    with stopped_at_commit(2, after=True):
        anchor_chain.run_anchor_chain(*args)
    assert first_run_files and first_run_files < list_presence_files()
    assert not (tmp_path / "out/anchors").exists()

    counters = anchor_chain.run_anchor_chain(*args)
    assert sum(counters["input"].values()) == len(TABLES["signal_lines"])
    expected = [
        "\t".join(map(str, row)) for row in run_spec_sql(hostile_dir, anchor_location)
    ]
    assert sorted(read_output_lines(tmp_path / "out/anchors")) == sorted(expected)

    files = set((tmp_path / "out").rglob("*"))
    assert anchor_chain.run_anchor_chain(*args) == counters
    assert set((tmp_path / "out").rglob("*")) == files


def test_anchor_refresh(spark, hostile_dir, tmp_path):
    store_path = str(tmp_path / "store")
    history_path = write_table_as_text(tmp_path / "history", "dwell_lines")
    root = write_day_folders(tmp_path / "presence", TABLES["presence_lines"])
    run_anchor_refresh(
        spark, store_path, root, history_path, last_day=date(2014, 10, 21), buckets=2
    )
    before = rows(AnchorStore(spark, store_path).anchors())
    with stopped_at_commit(1):
        run_anchor_refresh(spark, store_path, root, history_path)
    assert_rows(AnchorStore(spark, store_path).anchors(), before)

    assert list(run_anchor_refresh(spark, store_path, root, history_path)) == ["input"]
    assert run_anchor_refresh(spark, store_path, root, history_path) == {}
    assert_rows(
        AnchorStore(spark, store_path).anchors(),
        run_spec_sql(hostile_dir, anchor_daily_refresh),
    )


def test_usage_upsert_handles_out_of_order_days(spark, hostile_dir, tmp_path):
    store_path = str(tmp_path / "store")
    history_path = write_table_as_text(tmp_path / "history", "usage_history_lines")
    feed = TextFolderFeed(
        spark, write_day_folders(tmp_path / "usage", TABLES["usage_lines"])
    )
    store = UsageStore(spark, store_path, buckets=2)
    store.apply(feed, feed.days()[::-2])
    before = rows(store.totals())
    with stopped_at_commit(1):
        store.apply(feed, feed.days())
    assert_rows(store.totals(), before)

    run_usage_upsert(spark, store_path, feed.root, history_path)
    assert run_usage_upsert(spark, store_path, feed.root, history_path) == {}
    assert_rows(store.totals(), run_spec_sql(hostile_dir, usage_totals_upsert))
    total_lines = len(TABLES["usage_lines"]) + len(TABLES["usage_history_lines"])
    assert sum(Store(spark, store_path).counters.values()) == total_lines


def test_signal_ingest_accounts_for_every_line(spark, hostile_dir, tmp_path):
    store_path = str(tmp_path / "store")
    root = write_day_folders(tmp_path / "logs", TABLES["signal_lines"])
    with stopped_at_commit(2):
        run_signal_ingest(spark, store_path, root, runs=2)
    counts = run_signal_ingest(spark, store_path, root)["input"]

    store = SignalStore(spark, store_path)
    expected_sql = "SELECT subscriber, ts, lac, ci, day, min(folder_day), count(*) FROM signals GROUP BY ALL"
    assert_rows(store.signals(), run_sql(hostile_dir, expected_sql))
    assert counts["ok"] == sum(row.copies for row in store.signals().collect())
    assert (
        counts["ok"] + store.quarantine().count()
        == sum(counts.values())
        == len(TABLES["signal_lines"])
    )


def test_late_signal_rewrites_only_its_date_partition(spark, tmp_path):
    monday = date(2024, 1, 1)
    tuesday = monday + timedelta(days=1)
    friday = monday + timedelta(days=4)

    def ingest_folder(folder_day, *event_days):
        """Ingest a daily folder containing one synthetic signal per event day."""
        log_lines = [f"h|e{day} 10:00:00|13000000001|1|1|a|b|c|d" for day in event_days]
        write_text(tmp_path / f"logs/{folder_day:%Y/%m/%d}/log", log_lines)
        run_signal_ingest(spark, str(tmp_path / "store"), str(tmp_path / "logs"))
        return SignalStore(spark, str(tmp_path / "store")).signals()

    before_df = ingest_folder(tuesday, monday, tuesday)
    after_df = ingest_folder(friday, monday)
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert f"day={tuesday}" in unchanged_file
    assert_rows(
        after_df.select("day", "first_folder", "copies"),
        [(monday, tuesday, 2), (tuesday, tuesday, 1)],
    )


@pytest.mark.parametrize("report", [station_outages, crowd_surges, zone_load_forecast])
def test_reports_match_with_and_without_signal_store(
    spark, hostile_dir, signal_store, report
):
    assert_rows(
        report(spark, hostile_dir, signal_store=signal_store),
        rows(report(spark, hostile_dir)),
    )


def test_signal_table_read_prunes_partitions_outside_period(
    spark, hostile_dir, signal_store
):
    period = (date(2014, 10, 21), date(2014, 10, 22))
    files = station_outages(spark, hostile_dir, *period, signal_store).inputFiles()
    assert {Path(file).parent.name for file in files} == {
        f"day={day}" for day in period
    }


def test_presence_restatement_matches_full_run_and_is_idempotent(
    spark, hostile_dir, tmp_path
):
    archive = Archive(spark, hostile_dir)
    store = PresenceStore(spark, str(tmp_path / "store"))
    log_path, new_grid = (
        write_table_as_text(tmp_path / table, table)
        for table in ("signal_lines", "grid_lines")
    )
    cells = sorted(rows(archive.grid()))[1:]
    old_grid = write_text(
        tmp_path / "old",
        [f"{s}\t{x}_{y if n % 3 else 0}" for n, (s, x, y) in enumerate(cells)],
    )
    args = (spark, str(tmp_path / "store"), log_path, old_grid, new_grid)
    with stopped_at_commit(2):
        run_presence_restatement(*args)
    before = set(rows(store.presence()))
    assert set(run_presence_restatement(*args)["presence"]) == {"added", "removed"}
    assert run_presence_restatement(*args) == {"presence": {}}

    after = set(
        run_sql(hostile_dir, "SELECT subscriber, day, slot, x, y FROM presences")
    )
    assert_rows(store.presence(), after)
    assert_rows(
        store.changes(),
        [(*row, "added" if row in after else "removed") for row in before ^ after],
    )


def find_folders_with_subscribers(subscribers, root):
    """Return folders in either store containing any of the subscribers, scanning unreferenced Parquet files too."""
    files = [
        file
        for store in ("dwell", "usage")
        for file in (root / store).rglob("*.parquet")
    ]
    return {
        file.parent
        for file in files
        if subscribers & set(pq.read_table(file)["subscriber"].to_pylist())
    }


def test_purge_resumes_after_failure_between_stores(spark, small_dir, tmp_path):
    dwell_store = AnchorStore(spark, f"{tmp_path}/dwell")
    usage_store = UsageStore(spark, f"{tmp_path}/usage")
    expected = run_spec_sql(small_dir, inactive_subscriber_purge)
    purged_subscribers = {row[0] for row in expected}
    with stopped_at_commit(5):
        inactive_subscriber_purge(spark, small_dir, str(tmp_path))
    usage_before = rows(usage_store.totals())
    assert purged_subscribers & {row[0] for row in usage_before}

    assert_rows(inactive_subscriber_purge(spark, small_dir, str(tmp_path)), expected)
    assert_rows(
        usage_store.totals(),
        [row for row in usage_before if row[0] not in purged_subscribers],
    )
    retained_rows = [
        row
        for row in run_sql(small_dir, "FROM dwell_totals")
        if row[0] not in purged_subscribers
    ]
    assert_rows(dwell_store.totals().drop("last_folder"), retained_rows)
    rerun_counters = run_purge(
        spark,
        f"{tmp_path}/dwell",
        f"{tmp_path}/usage",
        small_dir,
        f"{tmp_path}/again",
        AS_OF,
    )
    assert rerun_counters == {
        "subscribers": {"removed": 0},
        "folders": {"to_sweep": 0, "with_purged_numbers": 0},
    }
    assert purged_subscribers and not find_folders_with_subscribers(
        purged_subscribers, tmp_path
    )


def test_purge_logs_but_does_not_delete_versions_from_earlier_runs(
    spark, small_dir, tmp_path, caplog
):
    with pytest.MonkeyPatch.context() as earlier_run_patch, stopped_at_commit(3):
        earlier_run_patch.setattr("dwellmap.sources.store._written_by_this_run", set())
        inactive_subscriber_purge(spark, small_dir, str(tmp_path))
    store_paths = (f"{tmp_path}/dwell", f"{tmp_path}/usage")
    counters = run_purge(spark, *store_paths, small_dir, f"{tmp_path}/purged", AS_OF)
    stale_folders = find_folders_with_subscribers(
        {row[0] for row in run_spec_sql(small_dir, inactive_subscriber_purge)}, tmp_path
    )
    assert counters["folders"]["with_purged_numbers"] == len(stale_folders) > 0
    assert "unfinished" in caplog.text and all(
        str(folder) in caplog.text for folder in stale_folders
    )
