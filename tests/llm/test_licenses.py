"""Test license detection by diagonal voting against brute-force template matching at every position."""

import random
import re

import pytest

from dwellmap.llm.corpus import read_documents
from dwellmap.llm.license_texts import BASE_PHRASES, TEMPLATES, Template
from dwellmap.llm.licenses import license_findings, with_licenses
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.results import assert_rows

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_base_matches(doc_id, text):
    words = split_words(text)
    phrases = [(phrase.label, split_words(phrase.text)) for phrase in BASE_PHRASES]
    matches = [
        (i, name)
        for name, tokens in phrases
        for i in range(len(words))
        if words[i : i + len(tokens)] == tokens
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def edit_distance(template, words, anywhere):
    row = [0 if anywhere else i for i in range(len(words) + 1)]
    for template_word in template:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != template_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def test_base_phrase_positions_match_brute_force_on_sample_and_edge_cases(
    spark, small_dir, tmp_path
):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "MIT",
        "license",
        "Apache\n",
        "gnu general_public",
        "LİCENSE",
        "é",
        "mit ",
    ]
    rows = [
        (-i, " ".join(rng.choices(fragments, k=i % 20))) for i in range(200)
    ] + make_edge_case_rows("cc by cc by")
    rows += read_documents(spark, small_dir).select("doc_id", "text").collect()
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        license_findings(spark, str(tmp_path)).select(*BASE_COLUMNS),
        [reference_base_matches(*row) for row in rows],
    )


def test_edited_notices_match_exactly_when_min_score_is_met(spark):
    rng = random.Random(1)
    notice = next(template for template in TEMPLATES if template.label == "mit-notice")
    template_words = split_words(notice.text)
    rows = []
    for doc_id in range(150):
        edited_words = list(template_words)
        for _ in range(doc_id % 16):
            position = rng.randrange(len(edited_words))
            edited_words[position : position + rng.randrange(2)] = [
                "other"
            ] * rng.randrange(2)
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 7)} {' '.join(edited_words)} {generate_text(doc_id, doc_id % 5)}",
            )
        )
    match_counts = set()
    for text, matches in (
        with_licenses(documents(spark, rows), [notice])
        .select("text", "licenses")
        .collect()
    ):
        min_distance = edit_distance(template_words, split_words(text), anywhere=True)
        score = 1 - min_distance / len(template_words)
        match_counts.add(len(matches))
        assert [match.score for match in matches] == [score] * (
            score >= notice.min_score
        )
        assert all(
            edit_distance(
                template_words, split_words(text)[m.start : m.end], anywhere=False
            )
            == min_distance
            for m in matches
        )
    assert match_counts == {0, 1}


def test_adjacent_and_overlapping_matches_are_all_reported(spark):
    notice = generate_text(0, 20)
    templates = [Template("long", notice, 0.8), Template("short", "la la")]
    matches = (
        with_licenses(documents(spark, [(1, f"{notice} {notice} la la la")]), templates)
        .first()
        .licenses
    )
    assert [(m.label, m.start) for m in matches] == [
        ("long", 0),
        ("long", 20),
        ("short", 40),
        ("short", 41),
    ]


@pytest.mark.parametrize("n_words", [255, 256])
def test_word_ids_do_not_collide_when_vocabulary_exceeds_one_byte(spark, n_words):
    template_words = [f"word{i}" for i in range(n_words)]
    rows = [
        (i, " ".join([*template_words[:i], "other", *template_words[i + 1 :]]))
        for i in range(n_words + 1)
    ]
    scanned = with_licenses(
        documents(spark, rows), [Template("long", " ".join(template_words), 0.9)]
    )
    scores = dict(scanned.select("doc_id", "licenses.score").collect())
    assert scores == {
        **dict.fromkeys(range(n_words), [1 - 1 / n_words]),
        n_words: [1.0],
    }


def test_conflicting_columns_empty_table_and_invalid_template(spark):
    docs = documents(spark, [(1, "MIT license")], clashing=True)
    assert_extra_columns_preserved(with_licenses(docs), ["n_words", "licenses"])
    assert with_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="consecutive words"):
        with_licenses(
            documents(spark, []), [Template("vague", "one two three four", 0.5)]
        )
