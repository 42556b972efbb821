"""Test that rejected lines have exact offsets and counts. All lines are synthetic, many deliberately malformed."""

import gzip
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, udf, when

from dwellmap.feeds.dwell import classify_dwell
from dwellmap.operators.quality import RejectCounter
from dwellmap.sources.offsets import marked_offsets
from dwellmap.sources.text import read_lines
from tests.support.results import assert_rows
from tests.support.tables import write_text

SPLIT_BYTES = 4096


@pytest.fixture(scope="module")
def small_splits(spark):
    """Return a session that reads each file in many splits and each split in many Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session


def generate_mixed_newline_text(seed, n_lines):
    """Return bytes with mixed line endings, plus the bytes and offset of each line that starts with ``!``."""
    rng = random.Random(seed)
    content = bytearray()
    marked = []
    sample_lines = [b"plain", "站".encode(), b"\xff\xe7\xab", b"!", b"!\xb1\xb1"]
    for line in rng.choices(sample_lines, [40, 40, 40, 1, 1], k=n_lines):
        marked += [(line, len(content))] if line.startswith(b"!") else []
        content += line + rng.choice([b"\n", b"\n", b"\r\n", b"\r"])
    return bytes(content), marked


def mark_exclaimed(lines):
    return lines.withColumn(
        "mark", when(col("line").startswith("!"), col("line").cast("binary"))
    )


def test_scan_emits_only_marked_lines_and_one_row_per_split(small_splits, tmp_path):
    content, marked = generate_mixed_newline_text(1, 5000)
    (tmp_path / "log").write_bytes(content)
    actual = marked_offsets(small_splits, str(tmp_path), mark_exclaimed)
    assert_rows(actual, marked)
    n_splits = -(-len(content) // SPLIT_BYTES)
    assert (
        small_splits.read.parquet(*actual.inputFiles()).count()
        <= len(marked) + n_splits
        < 200
    )


def test_offsets_are_correct_with_shuffle_multiple_files_and_compression(
    small_splits, tmp_path
):
    (content_a, marked_a), (content_b, marked_b) = generate_mixed_newline_text(
        2, 2000
    ), generate_mixed_newline_text(3, 500)
    (tmp_path / "one.log").write_bytes(content_a)
    (tmp_path / "other.log.gz").write_bytes(gzip.compress(content_b))
    (tmp_path / "empty.log").write_bytes(b"")
    actual = marked_offsets(
        small_splits,
        str(tmp_path),
        lambda df: mark_exclaimed(df.repartition(3, "line")),
    )
    assert_rows(actual, marked_a + marked_b)


def test_counts_need_no_rescan_without_task_retries(
    small_splits, tmp_path, monkeypatch
):
    monkeypatch.setattr("dwellmap.operators.quality.count_outcomes", None)
    lines = read_lines(
        small_splits, write_text(tmp_path / "log", ["a\t1\t1\t1", "broken"] * 1000)
    )
    counter = RejectCounter(classify_dwell(lines.union(lines)))
    counter.accepted.groupBy("subscriber").count().collect()
    assert counter.counts() == {"ok": 2000, "bad_field_count": 2000}


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        if time.monotonic() > deadline:
            raise TimeoutError("the job did not get there")
        time.sleep(0.05)


def test_counts_are_exact_when_completed_stage_is_recomputed(
    small_splits, tmp_path, caplog
):
    """Block one side of a join and unregister the other side's shuffle output to force recomputation."""
    sc = small_splits.sparkContext
    release_file = tmp_path / "gate"
    log_path = write_text(
        tmp_path / "log", ["a\t1\t1\t1", "a\t1\t1\tx", "broken"] * 1000
    )
    counter = RejectCounter(classify_dwell(read_lines(small_splits, log_path)))

    @udf("string")
    def wait_for_release(_):
        while not release_file.exists():
            time.sleep(0.05)
        return "a"

    def run_join():
        sc.setJobGroup(str(release_file), "a join that loses one side")
        blocked_df = small_splits.range(1, numPartitions=1).select(
            wait_for_release("id").alias("subscriber")
        )
        return counter.accepted.join(blocked_df.hint("merge"), "subscriber").count()

    def is_log_shuffle_complete():
        tracker = sc.statusTracker()
        return "SUCCEEDED" in (
            tracker.getJobInfo(job_id).status
            for job_id in tracker.getJobIdsForGroup(str(release_file))
        )

    with ThreadPoolExecutor(1) as pool:
        join_future = pool.submit(run_join)
        try:
            wait_until(is_log_shuffle_complete)
            sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
        finally:
            release_file.touch()
    assert join_future.result() == 1000
    assert counter.counts() == {"ok": 1000, "bad_number": 1000, "bad_field_count": 1000}
    assert "tasks were repeated" in caplog.text
