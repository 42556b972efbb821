"""Test Jaccard similarity via block matrix multiplication against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from dwellmap.llm import crowds, incidence, jaccard
from dwellmap.llm.incidence import (
    count_overlaps,
    find_pairs_with_min_overlap,
    union_components,
)
from dwellmap.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_classes,
    similarity_classes,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split,
    run_spec_sql,
)
from tests.support.results import assert_rows


def reference_shingle_sets(rows, n):
    tokenized = [split((text or "").encode().lower().decode()) for _, text in rows]
    return [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()
        for w in tokenized
    ]


def brute_force_clusters(rows, n, threshold):
    sets = reference_shingle_sets(rows, n)
    neighbors = [
        [
            j
            for j, b in enumerate(sets)
            if j != i and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {j for member in frontier for j in neighbors[member]} - visited
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        yield doc_id, len(sets[i]), component_id, len(neighbors[i])


def edited(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"edit{rng.randrange(5)}"
        ] * rng.randrange(3)
    return " ".join(words)


def replace_words(rng, text, n_words, prefix):
    words = text.split()
    for position in rng.sample(range(len(words)), n_words):
        words[position] = f"{prefix}at{position}"
    return " ".join(words)


@pytest.fixture
def products(monkeypatch):
    """Spy on the tile multiplications of full shingle sets and of differences within near-duplicate groups."""
    spies = [Mock(wraps=module._multiply_tiles) for module in (jaccard, crowds)]
    for module, spy in zip((jaccard, crowds), spies):
        monkeypatch.setattr(module, "_multiply_tiles", spy)
    return spies


@pytest.mark.parametrize(("n_columns", "longest"), [(30, 12), (400, 300)])
def test_min_overlap_pairs_match_brute_force(monkeypatch, n_columns, longest):
    monkeypatch.setattr(incidence, "_STRIPE_CELLS", 600)
    monkeypatch.setattr(incidence, "_STEP_CELLS", 300)
    rng = random.Random(longest)
    sets = [
        set(rng.sample(range(n_columns), rng.randint(1, longest))) for _ in range(120)
    ]
    thresholds = np.array([rng.randint(-longest, 2 * longest) for _ in sets])
    left, right = np.arange(70), np.arange(50, 120)
    pair_batches = find_pairs_with_min_overlap(
        pa.array(map(list, sets)), left, right, thresholds, 7
    )
    expected = [
        (a, b)
        for a in left
        for b in right
        if 0 < thresholds[a] + thresholds[b] <= 7 * len(sets[a] & sets[b])
    ]
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == expected


def test_incremental_unions_use_min_index_as_component_root():
    chains = np.random.default_rng(0).permutation(300).reshape(3, 100)
    roots = np.arange(300)
    for step in range(4):
        union_components(
            roots, chains[:, step:-1:4].ravel(), chains[:, step + 1 :: 4].ravel()
        )
    assert (roots[chains] == chains.min(axis=1, keepdims=True)).all()


def test_overlap_counts_include_sparse_and_dense_columns():
    rng = random.Random(0)
    rows = [
        set(rng.sample(range(1500), 700)) | set(rng.sample(range(2000, 9000), 300))
        for _ in range(50)
    ]
    left, right = (
        pa.array(map(sorted, part), pa.list_(pa.int64()))
        for part in (rows[:30], rows[20:])
    )
    assert count_overlaps(left, right).tolist() == [
        [len(a & b) for b in rows[20:]] for a in rows[:30]
    ]


@pytest.mark.parametrize("fan_out", [1000, 10])
def test_unique_column_counts_match_reference_in_one_or_two_stages(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(jaccard, "_MAX_FAN_OUT", fan_out)
    rows = [
        (i, f"{generate_text(i % 25, 40)} {generate_text(100 + i, i)}")
        for i in range(1, 60)
    ] + make_edge_case_rows("end")[:-1]
    sets = reference_shingle_sets(rows, 4)
    doc_freq = Counter(shingle for shingles in sets for shingle in shingles)
    doc_ids = (
        doc_id or 0
        for (doc_id, _), shingles in zip(rows, sets)
        for shingle in shingles
        if doc_freq[shingle] == 1
    )
    assert_rows(
        jaccard._count_unique_columns(documents(spark, rows), 4, 1000),
        Counter(doc_ids).items(),
    )
    assert jaccard._count_unique_columns(
        documents(spark, [(1, None), (2, "")]), 4, 1000
    ).isEmpty()


def test_two_stage_packing_emits_fewer_rows_when_blocks_outnumber_task_entries(
    spark, monkeypatch
):
    docs = documents(
        spark, [(i, generate_text(i, 300)) for i in range(40)]
    ).repartition(40, "doc_id")
    single_stage_count = jaccard._pack_column_blocks(docs, 4, 900).count()
    monkeypatch.setattr(jaccard, "_MAX_FAN_OUT", 30)
    assert (
        jaccard._pack_column_blocks(docs, 4, 900).count()
        <= 900
        < single_stage_count / 5
    )


@pytest.mark.parametrize(
    ("n", "threshold", "block_rows"), [(4, "0.85", 16), (1, "0.5", 1024)]
)
def test_clusters_and_link_counts_match_brute_force(spark, n, threshold, block_rows):
    rng = random.Random(n)
    words = generate_text(9, 400).split()
    texts = [edited(rng, generate_text(0, 100), rng.randrange(4)) for _ in range(120)]
    texts += [
        edited(rng, generate_text(10 + i % 20, 20 + 5 * (i % 20)), rng.randrange(3))
        for i in range(80)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [" ".join(words[300:end]) for end in (319, 320, 323)]
    texts += [
        " ".join(rng.choices(["a", "A", "b", "é", "É", "c"], k=rng.randrange(7)))
        for _ in range(60)
    ]
    rows = [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *make_edge_case_rows("end")[:-1],
    ]
    actual = similarity_classes(
        documents(spark, rows, clashing=True), n, float(threshold), block_rows
    )
    assert_rows(actual, brute_force_clusters(rows, n, Fraction(threshold)))


def test_duplicates_near_duplicates_and_shared_passage_skip_multiplication(
    spark, products
):
    """The 20,000 near duplicates alone form 200 million pairs."""
    full_spy, diff_spy = products
    page, notice, passage = (generate_text(seed, 60) for seed in range(3))
    rows = [(i, f"{page} visitor{i}" if i % 3 else notice) for i in range(30_000)]
    rows += [(i, f"{passage} {generate_text(i, 10)}") for i in range(30_000, 30_500)]
    actual = (
        similarity_classes(documents(spark, rows))
        .groupBy("component_id", "n_links")
        .count()
    )
    singletons = [(i, 0, 1) for i in range(30_000, 30_500)]
    assert_rows(actual, [(0, 9_999, 10_000), (1, 19_999, 20_000), *singletons])
    assert full_spy.call_args.args[0].isEmpty() and not diff_spy.called


def test_deduplicating_copies_linked_only_to_original_skips_multiplication(
    spark, products
):
    full_spy, diff_spy = products
    page = generate_text(0, 100)
    rows = [
        (5000, page),
        *((i, f"{page} visitor{i} {generate_text(i + 1, 19)}") for i in range(3000)),
    ]
    assert_rows(drop_near_duplicates(documents(spark, rows)).select("doc_id"), [(0,)])
    assert full_spy.call_args.args[0].isEmpty() and not diff_spy.called


def test_copies_with_three_words_changed_multiply_only_their_differences(
    spark, products
):
    full_spy, diff_spy = products
    rng = random.Random(0)
    page = generate_text(0, 200)
    rows = [(i, replace_words(rng, page, 3, f"copy{i}")) for i in range(400)]
    actual = similarity_classes(documents(spark, rows), 4, 0.85, block_rows=64)
    expected = list(brute_force_clusters(rows, 4, Fraction("0.85")))
    assert_rows(actual, expected)
    assert any(n_links for *_, n_links in expected)
    assert full_spy.call_args.args[0].isEmpty()
    assert diff_spy.call_args.args[0].filter("size(shared) > 12").isEmpty()


def test_rows_with_the_same_shared_differences_are_multiplied_once(spark, products):
    """Use a page and two variants, with a unique word appended to each copy and every tenth copy duplicated."""
    page = generate_text(0, 100)
    variants = [
        page,
        page,
        page,
        f"{page} {generate_text(1, 14)}",
        f"{generate_text(2, 14)} {page}",
    ]
    rows = [(i, f"{variants[i % 5]} visitor{i}") for i in range(200)]
    rows += [(1000 + i, text) for i, text in rows[3::10]]
    actual = similarity_classes(documents(spark, rows), block_rows=64)
    assert_rows(actual, brute_force_clusters(rows, 5, Fraction("0.8")))
    assert products[1].call_args.args[0].count() == 2


def test_deduplication_of_randomly_edited_copies_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (i, edited(rng, generate_text(i % 2, 100), rng.randrange(i % 2, 6)))
        for i in range(300)
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows), block_rows=16).select(
        "doc_id"
    )
    assert_rows(
        deduplicated,
        {
            (component,)
            for _, _, component, _ in brute_force_clusters(rows, 5, Fraction("0.8"))
        },
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    edge_cases = make_edge_case_rows("end")
    copies = [
        (9500, edge_cases[-1][1].upper().replace("É", "é").replace("Ü", "ü")),
        (9501, edge_cases[3][1] + " more"),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, edge_cases + copies, clashing=True)
    )
    assert_extra_columns_preserved(deduplicated)
    assert_rows(deduplicated.select("doc_id", "text"), set(edge_cases))


def test_empty_table_has_no_clusters(spark):
    assert similarity_classes(documents(spark, [])).collect() == []


def test_sample_matches_sql_spec(spark, small_dir):
    assert_rows(
        near_duplicate_classes(spark, small_dir),
        run_spec_sql(near_duplicate_classes, small_dir),
    )
