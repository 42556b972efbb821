"""Test the Maglev lookup table's balance and stability, and the resulting shard assignment."""

import re
from collections import Counter
from hashlib import sha256

import pytest

from dwellmap.llm.corpus import read_documents
from dwellmap.llm.sharding import (
    build_maglev_table,
    sharded_documents,
    with_shard,
    write_shards,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
)
from tests.support.results import assert_rows


@pytest.mark.parametrize(
    ("n_shards", "size"), [(1, 2), (7, 7), (10, 101), (64, 65_537)]
)
def test_slots_are_balanced_across_shards(n_shards, size):
    slot_counts = Counter(build_maglev_table(range(n_shards), size))
    assert (
        len(slot_counts) == n_shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([0], 2), ([3, 1, 9], 7), (range(10), 211)]
)
def test_table_matches_round_robin_reference(shards, size):
    table, preferences = [None] * size, {}
    for shard in sorted(shards):
        shard_hash = int(sha256(str(shard).encode()).hexdigest(), 16)
        preferences[shard] = [
            (shard_hash + n * (shard_hash // size % (size - 1) + 1)) % size
            for n in range(size)
        ]
        assert sorted(preferences[shard]) == list(range(size))
    for shard in (sorted(shards) * size)[:size]:
        table[[slot for slot in preferences[shard] if table[slot] is None][0]] = shard
    assert build_maglev_table(shards, size) == table


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_maglev_table(range(64))
    after = build_maglev_table([shard for shard in range(64) if shard != 17])
    assert sum(old not in (17, new) for old, new in zip(before, after)) < 0.02 * len(
        before
    )
    assert build_maglev_table(range(63, -1, -1)) == before


@pytest.mark.parametrize(
    ("shards", "size"), [([0], 100), ([0], 1), ([], 7), ([1, 1], 7), (range(8), 7)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_maglev_table(shards, size)


def test_edge_case_rows_are_assigned_by_shard_key(spark):
    rows = make_edge_case_rows("end")
    table = build_maglev_table(range(5), 10_007)
    sharded_df = with_shard(documents(spark, rows, clashing=True), range(5), 10_007)
    assert_extra_columns_preserved(sharded_df, ["slot", "shard"])
    assignments = sharded_df.select("doc_id", "slot", "shard").collect()
    assert len(assignments) == len(rows) and all(
        table[row.slot] == row.shard for row in assignments
    )
    assert len({row.slot for row in assignments if row.doc_id == 9003}) == 1
    assert len({row.slot for row in assignments if row.doc_id is None}) == 3


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(with_shard(documents(spark, [])), str(tmp_path / "none")).count()
        == 0
    )


def test_sample_round_trips_and_assignment_needs_no_python_udf_or_shuffle(
    spark, small_dir, tmp_path
):
    docs = read_documents(spark, small_dir)
    assert not re.search(
        r"Python|Arrow|RDD|\bExchange", get_executed_plan(with_shard(docs))
    )
    stored_df = sharded_documents(spark, small_dir, str(tmp_path / "shards"))
    assert_rows(stored_df.select(docs.columns), docs.collect())
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 64
