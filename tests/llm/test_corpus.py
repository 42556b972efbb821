"""Test shared operator utilities: findings joins, invalid UTF-8 handling, batching and task serialization."""

import re
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import array_join, length, lit

from dwellmap.llm import batches, corpus
from dwellmap.llm.incidence import shingle_sets
from dwellmap.llm.licenses import with_licenses
from dwellmap.llm.personal_data import with_personal_data
from dwellmap.llm.secrets import with_secrets
from dwellmap.sources.scratch import materialize
from tests.llm.support import documents, make_edge_case_rows, get_executed_plan
from tests.support.results import assert_rows


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_findings_match_their_rows_with_broadcast_and_shuffle_joins(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_FINDINGS_BYTES", limit)
    docs = documents(spark, make_edge_case_rows("end"), clashing=True)
    findings = docs.select(
        corpus.row_key().alias("key"), length("text").alias("found")
    ).distinct()
    joined, findings_col = corpus.join_findings(docs, findings.filter("found > 0"))
    assert join in get_executed_plan(joined)
    assert_rows(
        joined.select("doc_id", findings_col),
        docs.select("doc_id", "n_chars").collect(),
    )


@pytest.mark.parametrize(
    ("scan", "field", "kind"),
    [
        (with_secrets, "spans.kind", "assign"),
        (with_personal_data, "spans.kind", "email"),
        (with_licenses, "licenses.label", "mit"),
    ],
)
def test_scans_do_not_shuffle_text_above_broadcast_threshold(
    spark, monkeypatch, capsys, scan, field, kind
):
    """The credential and email address are synthetic."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_FINDINGS_BYTES", 0)
    docs = materialize(
        documents(
            spark,
            [(1, "token=abcdef for ann@mail.example, MIT license"), (2, "nothing")],
        )
    )
    kinds = scan(docs).select("doc_id", array_join(field, ","))
    kinds.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
    assert_rows(kinds, [(1, kind), (2, "")])


def test_invalid_utf8_byte_counts_as_one_character(spark):
    """The text is intentionally invalid UTF-8, and its credential is synthetic."""
    docs = (
        spark.range(1)
        .toDF("doc_id")
        .withColumn("text", lit(b"\xff token=abcdef").cast("string"))
    )
    assert [
        span.start for span in with_secrets(docs).select("spans").first().spans
    ] == [2]


def test_slices_cover_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    texts = pa.array(["a b", "", "c", "a long text", "d", ""])
    chunks = [texts[row_slice] for row_slice in batches.iter_slices(texts)]
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["a b", "", "c"],
        ["a long text"],
        ["d"],
        [""],
    ]
    assert [batches.split_words(chunk)[1].tolist() for chunk in chunks] == [
        [0, 2, 2, 3],
        [0, 3],
        [0, 1],
        [0, 0],
    ]


def test_pickled_tasks_run_without_package_installed(tmp_path):
    task = cloudpickle.dumps(lambda: len(shingle_sets(pa.array(["a b c"]), 2)[0]))
    script = "import pickle, sys; sys.modules['dwellmap'] = None; print(pickle.load(sys.stdin.buffer)())"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=task, cwd=tmp_path
        )
        == b"2\n"
    )
