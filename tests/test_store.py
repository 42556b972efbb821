"""Store commits are atomic, and writes modify only the affected partitions."""

import re
import shutil
from datetime import date

import pytest

from dwellmap.operators.keyed import sum_by
from dwellmap.operators.lookup import materialize_lookup
from dwellmap.sources import store as store_module
from dwellmap.sources.filesystem import FileSystem
from dwellmap.sources.store import Store, Table
from tests.support.results import assert_rows
from tests.support.tables import create_df

DAILY_TABLE = Table("daily", "day date, key string, n bigint", "day")
BUCKETED_TABLE = Table("keyed", DAILY_TABLE.ddl, "key", bucketed=True)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def add_up(df):
    return sum_by(df, ["day", "key"], ["n"])


TOTALS_TABLE = Table("totals", DAILY_TABLE.ddl, "key", bucketed=True, combine=add_up)
REVISABLE_TABLE = Table("revisable", DAILY_TABLE.ddl, "day", revisable=True)


def create_distinct_keys_df(spark, num_keys):
    return create_df(
        spark, [(MONDAY, str(key), 1) for key in range(num_keys)], DAILY_TABLE.ddl
    )


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "a store")


def test_uncommitted_changes_are_not_visible(spark, root):
    writer = Store(spark, root)
    writer.append(DAILY_TABLE, create_df(spark, [(MONDAY, "a", 1)], DAILY_TABLE.ddl))
    assert writer.claim([MONDAY, MONDAY]) == [MONDAY]
    assert_rows(Store(spark, root).read(DAILY_TABLE), [])
    assert Store(spark, root).claim([MONDAY]) == [MONDAY]
    writer.commit()
    assert_rows(Store(spark, root).read(DAILY_TABLE), [(MONDAY, "a", 1)])
    assert Store(spark, root).claim([MONDAY, TUESDAY]) == [TUESDAY]


def test_merge_rewrites_only_affected_partitions_and_lists_replaced_folders(
    spark, root
):
    store = Store(spark, root)
    store.merge(
        DAILY_TABLE,
        create_df(spark, [(MONDAY, "a", 1), (TUESDAY, "a", 1)], DAILY_TABLE.ddl),
        add_up,
    )
    monday_files = store.read(DAILY_TABLE, [str(MONDAY)]).inputFiles()
    store.merge(
        DAILY_TABLE,
        create_df(spark, [(TUESDAY, "a", 2), (TUESDAY, "b", 5)], DAILY_TABLE.ddl),
        add_up,
    )
    store.commit()
    assert store.read(DAILY_TABLE, [str(MONDAY)]).inputFiles() == monday_files
    (replaced_folder,) = store.unused_folders()
    shutil.rmtree(replaced_folder)
    assert_rows(
        Store(spark, root).read(DAILY_TABLE),
        [(MONDAY, "a", 1), (TUESDAY, "a", 3), (TUESDAY, "b", 5)],
    )


def test_reopened_store_keeps_original_bucket_count(spark, root):
    records = [(MONDAY, key, 1) for key in "abcdef"]
    for num_buckets in (2, 5):
        store = Store(spark, root, num_buckets)
        store.merge(
            BUCKETED_TABLE, create_df(spark, records, BUCKETED_TABLE.ddl), add_up
        )
        store.commit()
    assert_rows(
        store.read(BUCKETED_TABLE, ["0", "1"]), [(MONDAY, key, 2) for key in "abcdef"]
    )


def test_append_new_deduplicates_rows_and_compacts_small_files(
    spark, root, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 2)
    store = Store(spark, root)
    for n in range(3):
        batch_df = create_df(
            spark, [(MONDAY, "a", value) for value in range(n + 1)] * 2, DAILY_TABLE.ddl
        )
        assert_rows(store.append_new(DAILY_TABLE, batch_df), [(MONDAY, "a", n)])
    assert len(store.read(DAILY_TABLE).inputFiles()) == 1
    assert store.read(DAILY_TABLE).count() == 3


def test_second_concurrent_writer_fails_to_commit(spark, root):
    first_writer = Store(spark, root)
    second_writer = Store(spark, root)
    first_writer.count({"ok": 1})
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert Store(spark, root).counters == {"ok": 1}


def test_pinned_setting_cannot_change(spark, root):
    store = Store(spark, root)
    store.pin("ranges", ((0, 13),))
    store.commit()
    Store(spark, root).pin("ranges", [(0, 13)])
    with pytest.raises(ValueError, match="ranges"):
        Store(spark, root).pin("ranges", [(0, 12)])


def test_small_upserts_and_compaction_do_not_rewrite_base_files(
    spark, root, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 3)
    store = Store(spark, root, buckets=2)
    base_files = set(
        store.append(TOTALS_TABLE, create_distinct_keys_df(spark, 20_000)).inputFiles()
    )
    for _ in range(4):
        store.append(TOTALS_TABLE, create_distinct_keys_df(spark, 50))
        assert (
            base_files < set(files := store.read(TOTALS_TABLE).inputFiles())
            and len(files) <= 2 * 3
        )
    assert_rows(store.read(TOTALS_TABLE).groupBy("n").count(), [(1, 19_950), (5, 50)])


def test_revision_writes_only_changed_rows_and_survives_compaction(
    spark, root, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 2)
    store = Store(spark, root)
    store.append(REVISABLE_TABLE, create_distinct_keys_df(spark, 5000))
    for n in (2, 3):
        old_df = store.read(REVISABLE_TABLE).filter("key IN ('0', '1', '2')")
        added_df = store.revise(
            REVISABLE_TABLE,
            old_df,
            create_df(spark, [(MONDAY, "0", 1), (MONDAY, "1", n)], DAILY_TABLE.ddl),
        )
        assert_rows(added_df, [(MONDAY, "1", n)])
    assert_rows(store.read(REVISABLE_TABLE).groupBy("n").count(), [(1, 4998), (3, 1)])


def test_stored_rows_are_filtered_by_broadcast_join_before_any_shuffle(
    spark, root, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    store = Store(session, root)
    for table in (DAILY_TABLE, TOTALS_TABLE, TOTALS_TABLE):
        store.append(table, create_distinct_keys_df(session, 100))
    batch_df = create_distinct_keys_df(session, 3)
    keys_df = materialize_lookup(batch_df.select("key"))
    for filtered_df in (
        store.unknown_rows(DAILY_TABLE, batch_df),
        store.read(TOTALS_TABLE, keys=keys_df),
    ):
        filtered_df.explain()
        plan_above_scan = re.split("FileScan.*write=", capsys.readouterr().out)[0]
        assert (
            re.findall("Exchange|BroadcastHashJoin", plan_above_scan)[-1]
            == "BroadcastHashJoin"
        )


def test_opening_store_lists_only_latest_commits(spark, root, tmp_path, monkeypatch):
    store = Store(spark, root)
    store._state["version"] = 997
    for _ in range(3):
        store.count({"ok": 1})
        store.commit()
    (tmp_path / "a store/commits/000/002").mkdir()
    listed_paths = []
    original_matching = FileSystem.matching
    monkeypatch.setattr(
        FileSystem,
        "matching",
        lambda *args: listed_paths.append(args[1]) or original_matching(*args),
    )
    assert Store(spark, root).counters == {"ok": 3}
    assert f"{root}/commits/000/000" not in listed_paths


def test_legacy_store_with_flat_commits_and_unsigned_rows_can_be_updated(
    spark, root, tmp_path
):
    legacy_store = Store(spark, root)
    legacy_store.append(
        Table(REVISABLE_TABLE.name, REVISABLE_TABLE.ddl, "day"),
        create_distinct_keys_df(spark, 3),
    )
    legacy_store.commit()
    commits_dir = tmp_path / "a store/commits"
    (commits_dir / "000/000/000000001.json").rename(commits_dir / "000000000001.json")

    store = Store(spark, root)
    store.revise(
        REVISABLE_TABLE,
        create_distinct_keys_df(spark, 2),
        create_distinct_keys_df(spark, 1),
    )
    store.commit()
    assert_rows(
        Store(spark, root).read(REVISABLE_TABLE).select("key"), [("0",), ("2",)]
    )
