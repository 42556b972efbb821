"""Test the quality rules against brute-force metrics and the sample dataset's labels."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from dwellmap.llm.quality import (
    Threshold,
    filter_by_quality,
    quality_verdicts,
    with_quality,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    split,
)
from tests.support.results import assert_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    alphabet = "abAé😀#|   \n\r\t\xa0\u2028"
    rows = [
        (i, "".join(rng.choices(alphabet, k=rng.randrange(400)))) for i in range(150)
    ]
    rows += [
        (200, "a a a a"),
        (201, "a a a"),
        (202, "a b"),
        *make_edge_case_rows("<end>"),
    ]
    quality_df = with_quality(documents(spark, rows, clashing=True))
    assert_rows(
        quality_df.select(*BASE_COLUMNS),
        [reference_quality_metrics(*row) for row in rows],
    )


def test_failed_rules_lists_the_violated_rule(spark):
    lines = [generate_text(seed, 10) for seed in range(12)]
    texts = {
        "": generate_text(0, 100),
        "mean_word_length": generate_text(0, 100).replace("g", "g" * 30),
        "symbols_per_word": generate_text(0, 100)
        .replace(" of ", " of ### ")
        .replace(" the ", " the&"),
        "letterless_word_share": generate_text(0, 60)
        + " "
        + " ".join(map(str, range(1000, 1040))),
        "stop_word_share": re.sub("the|of|and", "xyz", generate_text(0, 100)),
        "duplicate_line_share": generate_text(0, 100) + "\nmenu" * 6,
        "bullet_line_share": "\n".join(f" -{line}" for line in lines),
        "ellipsis_line_share": "... \n".join(lines[:6]) + "…\n" + "\n".join(lines[6:]),
    }
    actual = (
        with_quality(documents(spark, enumerate(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(",".join(row.failed_rules), row.kept) for row in actual] == [
        (rule, not rule) for rule in texts
    ]


def test_thresholds_are_inclusive_and_unknown_languages_skip_stop_word_rule(spark):
    docs = documents(
        spark,
        [(1, generate_text(0, 100) + "#" * 10), (2, generate_text(0, 100) + "#" * 11)],
    )
    assert_rows(filter_by_quality(docs).select("doc_id"), [(1,)])
    no_stop_words_df = documents(
        spark, [(1, re.sub("the|of|and", "xyz", generate_text(0, 100)))]
    )
    assert (
        filter_by_quality(no_stop_words_df.withColumn("lang", lit("fi"))).count() == 1
    )
    assert filter_by_quality(no_stop_words_df, thresholds=()).count() == 1
    with pytest.raises(ValueError, match="unknown ratios"):
        with_quality(docs, [Threshold("charm", low=1)])


def test_filter_preserves_duplicates_and_columns_and_handles_empty_input(spark):
    filtered_df = filter_by_quality(
        documents(spark, make_edge_case_rows("end"), clashing=True)
    )
    assert_extra_columns_preserved(filtered_df)
    assert_rows(
        filtered_df.select("doc_id"), [(9003,)] * 3 + [(None,)] * 2 + [(-9004,)]
    )
    assert with_quality(documents(spark, [])).count() == 0


def test_sample_verdicts_match_labels_without_python_udf_or_shuffle(spark, small_dir):
    verdicts = quality_verdicts(spark, small_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(verdicts))
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    labelled_df = verdicts.filter("not base_failed").join(labels, "doc_id")
    assert_rows(
        labelled_df.select("quality", "kept").distinct(), [(0, False), (1, True)]
    )
