"""Test that each pipeline stage's output propagates to the packed sequences. All personal data is synthetic."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dwellmap.llm.corpus import resolve_tokenizer_path
from dwellmap.llm.packing import TOKENIZER
from dwellmap.sources.scratch import shared_folder, materialize
from tests.llm.support import (
    documents,
    collect_contiguous_sequences,
    make_edge_case_rows,
    reference_pieces,
    generate_text,
    split,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (i, generate_text(100 + i, 80 + i), f"source{i % 4}") for i in range(40)
    ]
    dirty_rows = [
        (50, "too short", "source0"),
        (51, clean_rows[3][1], "source1"),
        (52, clean_rows[4][1] + " appended", "source2"),
        (53, generate_text(53, 90) + " made.up@mail.example", "source0"),
    ]
    docs = documents(
        spark, clean_rows + dirty_rows + make_edge_case_rows("end"), clashing=True
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed = (
        Counter(row[:2] for row in rows) for rows in results[:4]
    )

    assert {doc_id for doc_id, _ in filtered} == {
        *range(40),
        51,
        52,
        53,
        9003,
        -9004,
        None,
    }
    assert sorted(doc_id for doc_id, _ in filtered - deduplicated) == [51, 52, 9003]
    assert list(redacted - deduplicated) == [
        (53, generate_text(53, 90) + " [EMAIL]")
    ] and len(redacted) == len(deduplicated)
    assert mixed.keys() <= redacted.keys() and max(mixed.values()) == 2
    pieces = Counter(
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(mixed.elements(), 2048)
    )
    assert Counter(row[:5] for row in results[4]) == pieces
    assert collect_contiguous_sequences(results[4], 2048)


def test_downstream_stages_handle_edge_case_rows_in_isolation(spark):
    rows = make_edge_case_rows("end")
    docs = materialize(documents(spark, rows, clashing=True))
    results = [
        stage(spark, docs, "").collect() for _, stage in corpus_pipeline.STAGES[1:]
    ]
    deduplicated, redacted, mixed = (
        Counter(row[:2] for row in result) for result in results[:3]
    )
    assert deduplicated == Counter(set(rows)) and redacted == Counter(rows)
    assert mixed.keys() == {row for row in rows if split(row[1])}
    assert Counter((*row[:4], bytes(row.ids)) for row in results[3]) == Counter(
        reference_pieces(rows, 2048)
    )


def test_output_decodes_to_redacted_texts_and_scratch_tables_are_cleaned_up(
    spark, tmp_path
):
    rows = [
        (i, f"{generate_text(i, 80 + 150 * i)} made.up{i}@mail.example", "web")
        for i in range(8)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    scratch_dir = Path(shared_folder(spark))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .orderBy("piece")
        .collect()
    )
    assert set(scratch_dir.rglob("*.parquet")) <= existing_files

    sequences = dict(
        spark.read.parquet(f"{tmp_path}/out/sequences")
        .select("sequence_id", "ids")
        .collect()
    )
    ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    for row in pieces:
        sequence = np.frombuffer(sequences[row.sequence_id], "<u4")
        ids[row.doc_id, row["copy"]] += sequence[
            row.offset : row.offset + row.length
        ].tolist()
    decoded = Counter(
        (doc_id, tokenizer.decode(token_ids[:-1]))
        for (doc_id, _), token_ids in ids.items()
    )
    assert decoded == Counter(
        row[:2] for row in spark.read.parquet(f"{tmp_path}/out/documents").collect()
    )
    assert decoded.keys() == {
        (i, f"{generate_text(i, 80 + 150 * i)} [EMAIL]") for i in range(8)
    }
    assert max(decoded.values()) == 2
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
