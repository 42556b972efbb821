"""Tests for text sources, text sinks and scratch storage."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from dwellmap.feeds.side_files import read_lookup
from dwellmap.jobs.archiving import run_archive_file
from dwellmap.sources import scratch, text
from dwellmap.sources.daily import TextFolderFeed, claim_days, split_into_batches
from dwellmap.sources.store import Store
from dwellmap.sources.tables import read_table
from tests.support.results import assert_rows
from tests.support.tables import (
    create_df,
    read_output_lines,
    read_part_files,
    write_text,
)


def test_reads_multiple_paths_into_one_dataframe(spark, tmp_path):
    write_text(tmp_path / "one" / "deep" / "file", ["a|b|"])
    paths = [str(tmp_path / "one"), write_text(tmp_path / "two.txt", ["站|"])]
    assert_rows(
        text.read_delimited(spark, paths, r"\|"),
        [("a|b|", ["a", "b"]), ("站|", ["站"])],
    )


def test_day_range_reads_only_folders_in_range(spark, tmp_path):
    for day in ("2014/10/30", "2014/10/31", "2014/11/02"):
        write_text(tmp_path / day / "north.1.log", [day])
    (tmp_path / "2014/11/01").mkdir()
    result_df = text.read_day_range(
        spark, str(tmp_path), date(2014, 10, 31), date(2014, 11, 2)
    )
    expected = [
        (date(2014, 10, 31), "north", "2014/10/31"),
        (date(2014, 11, 2), "north", "2014/11/02"),
    ]
    assert_rows(result_df.drop("landed_at"), expected)
    assert TextFolderFeed(spark, str(tmp_path), last_day=date(2014, 10, 30)).days() == [
        date(2014, 10, 30)
    ]
    with pytest.raises(FileNotFoundError, match="2014/11/03"):
        text.read_day_range(spark, str(tmp_path), date(2014, 11, 2), date(2014, 11, 3))
    with pytest.raises(ValueError, match="after"):
        text.read_day_range(spark, str(tmp_path), date(2014, 11, 2), date(2014, 11, 1))


def test_subfolders_inherit_folder_day_regardless_of_name(spark, tmp_path):
    root = tmp_path / "2001/02/03/raw logs"
    for name in ("top", "north/log", "1999/12/31/log", "hour=7/log"):
        write_text(root / "2014/11/01" / name, [name])
    result_df = text.read_days(spark, f"{root}/", [date(2014, 11, 1)])
    assert_rows(result_df.groupBy("folder_day").count(), [(date(2014, 11, 1), 4)])


def test_claim_days_skips_today_and_logs_modified_folders(spark, tmp_path, caplog):
    past_day = date.today() - timedelta(days=2)
    for day in (past_day, date.today()):
        write_text(tmp_path / f"logs/{day:%Y/%m/%d}/first", ["a line"])
    feed = TextFolderFeed(spark, str(tmp_path / "logs"))
    store = Store(spark, str(tmp_path / "store"))
    assert claim_days(store, feed, feed.days()) == [past_day]
    assert claim_days(store, feed, feed.days()) == [] and not caplog.records
    write_text(tmp_path / f"logs/{past_day:%Y/%m/%d}/second", ["a late line"])
    assert (
        claim_days(store, feed, feed.days()) == []
        and f"{past_day} was applied" in caplog.text
    )


def test_lookup_keeps_last_line_per_key_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    path = write_text(
        tmp_path / "a dictionary", [*(f"{n % 7}\t{n}" for n in range(2000)), "3"]
    )
    assert_rows(
        read_lookup(session, path, 0, 1).table,
        [(str(n % 7), str(n)) for n in range(1993, 2000)],
    )


def test_archiving_preserves_line_order_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    input_lines = [""] * 250 + [str(n) for n in range(300)]
    run_archive_file(
        session, write_text(tmp_path / "grid", input_lines), "grid_lines", str(tmp_path)
    )
    archived_lines = dict(read_table(spark, str(tmp_path), "grid_lines").collect())
    assert [
        archived_lines[line_no] for line_no in sorted(archived_lines)
    ] == input_lines


def test_write_delimited_does_not_quote_or_trim_values(spark, tmp_path):
    df = create_df(
        spark,
        [(" a ", None, '"q"', "", 5)],
        "a string, b string, c string, d string, e int",
    )
    text.write_delimited(df, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [' a \t\t"q"\t\t5']
    with pytest.raises(FileExistsError):
        text.write_delimited(df, str(tmp_path / "out"))


def test_sorted_write_is_globally_ordered_and_splits_hot_key_across_files(
    spark, tmp_path
):
    df = spark.range(0, 3000, 1, 12).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 1500 ELSE id END AS key"
    )
    text.write_delimited(df, str(tmp_path / "out"), sort_by=["key"], num_files=4)
    line_counts = [content.count("\n") for content in read_part_files(tmp_path / "out")]
    assert len(line_counts) <= 4 and max(line_counts) < 1200
    assert list(map(int, read_output_lines(tmp_path / "out"))) == sorted(
        row.key for row in df.collect()
    )


def test_scratch_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(scratch.scratch_path(spark, "name")).parent == Path(checkpoint_dir)
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint_df(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_default_output_path_is_logged(spark, caplog):
    assert (
        scratch.output_path(spark, "chosen", "map") == "chosen" and not caplog.records
    )
    assert scratch.output_path(spark, None, "map") in caplog.text


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_backlog_is_split_into_batches():
    days = text.days_between(date(2024, 2, 27), date(2024, 3, 2))
    assert split_into_batches(days, 2) == [days[:3], days[3:]]
    assert split_into_batches(days[:1], 2) == [days[:1]]
    assert split_into_batches([], 2) == []


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(1))
    result_path = scratch.scratch_path(spark, "result")
    with pytest.raises(RuntimeError, match="on purpose"), scratch.scratch_scope(spark):
        inner_path = Path(scratch.scratch_path(spark, "inner"))
        with scratch.scratch_scope(spark):
            scratch.materialize(scratch.materialize(spark.range(2)), str(inner_path))
        assert list(inner_path.parent.iterdir()) == [inner_path]
        result_df = scratch.materialize(
            spark.read.parquet(str(inner_path)), result_path
        )
        raise RuntimeError("stopped on purpose")
    assert not inner_path.parent.exists() and (outer_df.count(), result_df.count()) == (
        1,
        2,
    )


def test_unused_scratch_scope_does_not_access_session():
    with scratch.scratch_scope(SimpleNamespace()):
        pass
