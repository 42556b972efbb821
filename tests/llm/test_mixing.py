"""Test source mix targets against exact rational arithmetic, and check pivotal rounding invariants."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from dwellmap.llm.mixing import mix_sources, pivot, plan_mix, source_mix
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    split,
)
from tests.support.results import assert_rows


def exact_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    targets, remaining = {}, Fraction(3, 2) * sum(sizes.values())
    while capped_sources := [
        s
        for s in weights
        if remaining * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets | {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_meets_targets(plan):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = exact_targets(sizes)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.copies <= 2 and (
            not row.size or abs(row.copies - row.target / row.source_size) < 1
        )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )


def reference_copies(rows, fan_in):
    """Return the copy count per item for one source, computing the whole reduction tree in memory."""
    base_copies, share = divmod(rows[0].target / (rows[0].source_size or 1), 1)
    n_nodes = -(-len(rows) // fan_in)
    copies = {row.item: base_copies if row.size else 0 for row in rows}
    level = [
        (r.item % n_nodes, {"item": r.item, "size": r.size, "share": share})
        for r in rows
        if r.size
    ]
    while share and len(level) > 1:
        nodes = defaultdict(list)
        for node, item in sorted(level, key=lambda entry: entry[1]["item"]):
            if nodes[node]:
                rounded, item = pivot(nodes[node].pop(), item)
                copies[rounded["item"]] += rounded["share"]
            nodes[node].append(item)
        level = [(node // fan_in, item) for node, (item,) in nodes.items()]
    return copies | {
        item["item"]: base_copies + (item["share"] >= 0.5) for _, item in level
    }


def test_pivot_preserves_weighted_total_and_expected_shares():
    mean_share = 0
    for item in range(20_000):
        pair = pivot(
            {"item": item, "size": 10, "share": 0.3},
            {"item": -1, "size": 4, "share": 0.6},
        )
        assert pair[0]["share"] in (0, 1) and 0 <= pair[1]["share"] <= 1
        assert sum(entry["share"] * entry["size"] for entry in pair) == pytest.approx(
            5.4
        )
        mean_share += (
            next(entry["share"] for entry in pair if entry["item"] == item) / 20_000
        )
    assert mean_share == pytest.approx(0.3, abs=0.01)


def test_deep_tree_with_skewed_source_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Z", "a", "é", "～", "😀", "", None, "src10", "src2"]
    rows = [
        (i, "word " * rng.randrange(30), rng.choice(sources)) for i in range(1200)
    ] + [(-1, None, "mute")]
    docs = documents(spark, rows)
    plan = plan_mix(docs, fan_in=8).collect()
    sizes = sorted((doc_id, len(split(text))) for doc_id, text, _ in rows)
    assert sorted((row.doc_id, row.size) for row in plan) == sizes
    assert_meets_targets(plan)
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        assert {row.item: row.copies for row in source_rows} == reference_copies(
            source_rows, 8
        )
    assert_rows(plan_mix(docs.repartition(5, "text"), fan_in=8), plan)


def test_duplicate_rows_are_sampled_within_one_document_of_target(spark, monkeypatch):
    monkeypatch.setattr("dwellmap.llm.mixing._BLOCK_ROWS", 64)
    docs = documents(
        spark,
        [(1, "word " * 100, "web")] * 1000 + [(2, "other " * 100, "web")],
        clashing=True,
    )
    plan = plan_mix(docs).collect()
    assert_meets_targets(plan)
    mixed = mix_sources(docs)
    assert len(plan) == 1001
    assert_rows(
        mixed.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.copies)],
    )
    assert_extra_columns_preserved(mixed)


def test_mix_upsamples_edge_case_rows_using_per_source_weights(spark):
    rows = [(*row, None) for row in make_edge_case_rows("end")] + [
        (1, "unwanted words", "other")
    ]
    mixed = mix_sources(documents(spark, rows, clashing=True), {None: 1}, budget=2)
    assert_extra_columns_preserved(mixed)
    assert_rows(
        mixed.select("doc_id", "text"),
        [row for row in make_edge_case_rows("end") if split(row[1])] * 2,
    )


def test_handles_empty_table_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), weights=(1, -1))


def test_sample_meets_targets(spark, small_dir):
    plan = source_mix(spark, small_dir).collect()
    assert_meets_targets(plan)
    assert len(plan) == 1000 and all(row.taken == row.copies * row.size for row in plan)
