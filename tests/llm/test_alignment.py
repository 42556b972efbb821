"""Test token alignment against a reference merge of both tokenizers' end offsets. All texts are synthetic."""

import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dwellmap.llm import alignment
from dwellmap.llm.corpus import resolve_tokenizer_path
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
)
from tests.support.results import assert_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\0▁ 　é漢😀ﬁ.7",
    "  ",
    " the",
    "ing",
    "'s",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]

# A byte-level vocabulary maps these bytes to code points starting at 256.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]


def tokenizer_paths():
    return resolve_tokenizer_path(alignment.TOKENIZER_A), resolve_tokenizer_path(
        alignment.TOKENIZER_B
    )


@cache
def aligner():
    return alignment.Aligner(*tokenizer_paths())


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(str(tokenizer_paths()[0]))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=str(tokenizer_paths()[1]))


def reference_alignment(text):
    tokenizer_a, tokenizer_b = tokenizers()
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    a_bytes = [
        bytes(c if c < 256 else NON_PRINTABLE_BYTES[c - 256] for c in map(ord, token))
        for token in encoded.tokens
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(tokenizer_b.id_to_piece, b_ids)
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], [], []
    ends = [list(accumulate(map(len, tokens))) for tokens in (a_bytes, b_bytes)]
    shared_ends = set(ends[0]) & set(ends[1])
    return (
        encoded.ids,
        b_ids,
        *(
            [n for n, end in enumerate(offsets, 1) if end in shared_ends]
            for offsets in ends
        ),
    )


def reference_groups(text):
    a_ids, b_ids, a_ends, b_ends = reference_alignment(text)
    group_bounds = zip(pairwise([0, *a_ends]), pairwise([0, *b_ends]))
    return [(a_ids[slice(*a)], b_ids[slice(*b)]) for a, b in group_bounds]


def reference_report(rows):
    grouped = [(doc_id, reference_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in grouped for a, b in groups)
    max_counts = {b_id: n for (_, b_id), n in reversed(counts.most_common())}
    for doc_id, groups in grouped:
        text = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(groups),
            sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups),
            sum(counts[a[-1], b[-1]] for a, b in groups),
            text and hashlib.sha256(text.encode()).hexdigest(),
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_windowed_alignment_matches_reference(texts):
    actual = [
        tuple(row.values()) for row in aligner().align(pa.array(texts)).to_pylist()
    ]
    assert actual == [reference_alignment(text) for text in texts]


def test_repeated_windows_are_memoized():
    windows = aligner().windows(
        aligner().tokens(pa.array(["unheardof word " * 50 + "word", "word"]))
    )
    unique_windows, memo_indices = aligner().memo(windows)
    assert len(unique_windows) == 2 and memo_indices.tolist() == [0, 1] * 50 + [1, 1]


def test_report_matches_reference_on_sample_and_edge_cases(spark, small_dir, tmp_path):
    sample = pq.read_table(
        f"{small_dir}/documents.parquet", columns=["doc_id", "text"]
    )[:200]
    rows = [
        *zip(*sample.to_pydict().values()),
        *enumerate(TEXT_FRAGMENTS, 5000),
        *make_edge_case_rows("<|endoftext|>"),
    ]
    documents(spark, rows, clashing=True).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        alignment.token_alignments(spark, str(tmp_path)), reference_report(rows)
    )


def test_preserves_extra_columns_and_yields_no_tokens_for_invalid_utf8(spark):
    """The second text is intentionally invalid UTF-8."""
    docs = documents(spark, [(1, "two words"), (2, None)], clashing=True).withColumn(
        "alignment", lit(0)
    )
    docs = docs.withColumn("text", coalesce("text", lit(b"a\xff").cast("string")))
    aligned = alignment.with_alignment(docs, *tokenizer_paths())
    assert_rows(
        aligned.select("alignment.*"),
        [reference_alignment("two words"), reference_alignment("")],
    )
    assert_extra_columns_preserved(aligned, replaced=["alignment"])
    assert (
        get_executed_plan(alignment.with_links(aligned)).count("ArrowEvalPython") == 1
    )


def test_tied_links_all_rank_best_and_unknown_links_score_zero(spark):
    def make_links_df(*doc_links):
        return spark.createDataFrame(
            pa.table(
                {"links": [[a << 32 | b for a, b in links] for links in doc_links]}
            )
        )

    counts = alignment.count_token_links(
        make_links_df([(1, 7), (2, 7), (3, 7)], [(1, 7), (2, 7), (3, 8)])
    )
    assert_rows(
        counts.drop("link"),
        [(1, 7, 2, True), (2, 7, 2, True), (3, 7, 1, False), (3, 8, 1, True)],
    )
    scored = alignment.with_link_scores(
        make_links_df([(1, 7), (1, 7), (3, 7), (9, 9)], []), counts
    )
    assert_rows(scored.drop("links"), [(4, 2, 5), (0, 0, 0)])


def test_empty_table_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.token_alignments(spark, str(tmp_path)).collect() == []
