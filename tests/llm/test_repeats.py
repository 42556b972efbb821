"""Test repeated substring detection against brute-force window counts. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dwellmap.llm import repeats, suffix_buckets
from dwellmap.llm.batches import lengths_to_offsets
from dwellmap.llm.repeats import drop_repeats, removed_repeats, with_repeats
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    run_spec_sql,
)
from tests.support.results import assert_rows

BYTE_STRINGS = st.lists(
    st.text("ab\0", max_size=60).map(str.encode), min_size=1, max_size=5
)


def windows(text, length):
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def reference_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        window for text in texts for window in windows(text, length)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start, window in enumerate(windows(text, length)):
            if window_counts[window] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_matches_reference(result, rows, length):
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(reference_repeats(rows, length), key=repr)


def concat_with_offsets(texts):
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        [len(text) for text in texts]
    )


def windows_by_offset(texts, length):
    offsets = concat_with_offsets(texts)[1].tolist()
    return {
        offset + i: window
        for offset, text in zip(offsets, texts)
        for i, window in enumerate(windows(text, length))
    }


@settings(deadline=None, max_examples=300)
@given(BYTE_STRINGS, st.integers(1, 40))
def test_suffixes_share_a_pointer_iff_their_windows_are_equal(texts, length):
    texts = [*texts, texts[0][1:] + texts[-1]]
    pointers = suffix_buckets.bucket_pointers(*concat_with_offsets(texts), length)
    offset_to_window = windows_by_offset(texts, length)
    assert np.flatnonzero(pointers >= 0).tolist() == list(offset_to_window)
    pairs = {(pointers[start], window) for start, window in offset_to_window.items()}
    assert (
        len(pairs)
        == len({pointer for pointer, _ in pairs})
        == len(set(offset_to_window.values()))
    )


@settings(deadline=None, max_examples=300)
@given(BYTE_STRINGS, st.integers(1, 12), st.integers(0, 12))
def test_every_window_is_in_one_passage_and_equal_windows_have_equal_anchors(
    texts, q, slack
):
    offset_to_window = windows_by_offset(texts, q + slack)
    anchors = {}
    covered = []
    for _, first, count, anchor in zip(
        *suffix_buckets.split_into_passages(*concat_with_offsets(texts), q + slack, q)
    ):
        for start in range(first, first + count):
            assert (
                0
                <= anchors.setdefault(offset_to_window[start], anchor - start)
                == anchor - start
                <= slack
            )
            covered.append(start)
    assert covered == list(offset_to_window)


def test_handles_duplicates_shared_passages_periodic_text_and_edge_cases(spark):
    page = generate_text(10, 900)
    boilerplate = generate_text(11, 90)
    letters = "".join(random.Random(1).choices("abcdef", k=1199))
    rows = [
        *((i, page) for i in range(3)),
        (3, page[:1500] + "edited" + page[1500:2100] + "!" + page[2400:]),
        *(
            (
                10 + i,
                f"{generate_text(20 + i, 70)} {boilerplate} {generate_text(40 + i, i)}",
            )
            for i in range(8)
        ),
        (20, f"<{letters[:399]}> ({letters[399:799]}) {letters[799:]}"),
        (21, f"[{letters[:399]}] {letters[399:]}"),
        (22, "=" * 400),
        (23, "-" * 401),
        (24, "start " + "😀 ha" * 30_000 + " end"),
        (25, f"{generate_text(12, 80)} between {generate_text(12, 80)}"),
        (26, letters[::-1][:300]),
        (27, letters[::-1][300:600]),
        (28, letters[::-1][:600]),
        *make_edge_case_rows(boilerplate),
    ]
    result = with_repeats(documents(spark, rows, clashing=True))
    assert_matches_reference(result, rows, 400)
    assert_extra_columns_preserved(result, replaced=["spans", "kept"])


@pytest.mark.parametrize("length", [1, 40])
def test_skewed_bucket_is_rebucketed_before_refinement(spark, monkeypatch, length):
    rng, max_bucket_sizes = random.Random(length), []

    def random_padding():
        return "".join(rng.choices("ab", k=rng.randrange(30)))

    def refine_spy(passages, *args, refine=repeats._refined):
        max_bucket_sizes.append(
            passages.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
        )
        return refine(passages, *args)

    monkeypatch.setattr(repeats, "_refined", refine_spy)
    rows = [
        (i, f"{random_padding()}a footer that all these pages share{random_padding()}")
        for i in range(300)
    ] + [(300, "?")]
    assert_matches_reference(
        with_repeats(documents(spark, rows), length, lot_bytes=2 * length), rows, length
    )
    assert max(max_bucket_sizes) <= 3 and (length == 1 or len(max_bucket_sizes) > 1)


def test_repeat_removal_respects_character_boundaries_and_handles_invalid_utf8(spark):
    """The second DataFrame intentionally contains invalid UTF-8."""
    docs = documents(
        spark,
        [(1, "aé shared part éa"), (2, "bĩ shared part èb"), (3, None), (4, "clean")],
    )
    deduplicated_df = drop_repeats(docs, 10).select("doc_id", "text")
    assert_rows(deduplicated_df, [(1, "aa"), (2, "bb"), (3, None), (4, "clean")])
    invalid_utf8_df = (
        spark.range(1)
        .toDF("doc_id")
        .withColumn("text", lit(b"\xffab\xfeab\xffab").cast("string"))
    )
    assert (
        bytes(with_repeats(invalid_utf8_df, 3).select("kept").first().kept) == b"\xfeab"
    )


def test_empty_input_returns_no_rows_and_zero_length_raises(spark):
    assert with_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        with_repeats(documents(spark, []), length=0)


def test_report_matches_sql_spec(spark, small_dir):
    assert_rows(
        removed_repeats(spark, small_dir), run_spec_sql(removed_repeats, small_dir)
    )
