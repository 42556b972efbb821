"""Test token ids against the reference tokenizer, lower bounds against exact optima, and packing round trips."""

import random
import zlib
from collections import Counter
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from dwellmap.llm.corpus import read_documents, resolve_tokenizer_path
from dwellmap.llm.packing import (
    TOKENIZER,
    best_fit_decreasing,
    lower_bound,
    pack_pieces,
    packed_documents,
    build_training_sequences,
)
from dwellmap.llm.token_ids import BatchEncoder
from tests.llm.support import (
    documents,
    collect_contiguous_sequences,
    make_edge_case_rows,
    reference_pieces,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def optimal_bin_count(lengths, capacity):
    def next_fit(order):
        n_bins, remaining = 0, 0
        for length in order:
            n_bins, remaining = (
                (n_bins, remaining - length)
                if length <= remaining
                else (n_bins + 1, capacity - length)
            )
        return n_bins

    return min(map(next_fit, set(permutations(lengths))))


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [*"   \n\r\t\x1c\x85\xa0\u2028\u3000\0\xad", "a" * 300, "e\u0301"]
    fragments += "the 's 'll ' é Ωmega жук 漢字 😀 42 ² . — <|endoftext|> <".split()
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)]
    texts += [
        f"x a{c}1{c}! {c}" for c in map(chr, [*range(1, 0x600), *range(0x2000, 0x3100)])
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    ids, offsets = BatchEncoder(resolve_tokenizer_path(name)).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_best_fit_decreasing_matches_reference():
    rng = np.random.default_rng(1)
    for capacity in rng.integers(1, 60, 200).tolist():
        lengths, loads = rng.integers(1, capacity + 1, 40), []
        for length in sorted(lengths, reverse=True):
            if best_load := max(
                (load for load in loads if load + length <= capacity), default=0
            ):
                loads.remove(best_load)
            loads.append(best_load + length)
        assert sorted(
            np.bincount(best_fit_decreasing(lengths, capacity)[0], lengths)
        ) == sorted(loads)


def test_lower_bound_never_exceeds_optimum_and_improves_on_volume_bound():
    rng = np.random.default_rng(0)
    for capacity in rng.integers(1, 30, 150).tolist():
        lengths = rng.integers(1, capacity + 1, 6)
        n_bins = best_fit_decreasing(lengths, capacity)[0].max() + 1
        bound = lower_bound(lengths, capacity)
        assert (
            lengths.sum() / capacity
            <= bound
            <= optimal_bin_count(lengths, capacity)
            <= n_bins
        )
    assert lower_bound(np.full(100, 51), 100) == 100
    assert lower_bound(np.full(100, 34), 100) == 50


def test_repacking_reduces_sequence_count_and_duplicates_do_not_skew_partitions(
    spark, caplog
):
    rng = random.Random(0)
    rows = [(i, 0, rng.randint(15, 70)) for i in range(2000)] + [(7, 1, 25)] * 1000
    pieces = spark.createDataFrame(rows, PIECES_SCHEMA).withColumn(
        "offset", lit("extra")
    )
    with caplog.at_level("INFO", "dwellmap.llm.packing"):
        packed = pack_pieces(pieces, 100, partition_pieces=100).collect()
    sequence_counts = [record.args[0] for record in caplog.records]
    assert sequence_counts == sorted(sequence_counts, reverse=True)
    assert (
        sequence_counts[0]
        > sequence_counts[-1]
        == len(collect_contiguous_sequences(packed, 100))
    )
    assert Counter(row[:3] for row in packed) == Counter(rows)
    assert max(Counter(row.partition for row in packed).values()) < 200
    for partition_id in {row.partition for row in packed}:
        partition_rows = [row for row in packed if row.partition == partition_id]
        expected = len({row.sequence_id for row in partition_rows}), lower_bound(
            np.array([r.length for r in partition_rows]), 100
        )
        assert {
            (row.partition_sequences, row.partition_bound) for row in partition_rows
        } == {expected}
        assert expected[1] <= expected[0]
    assert {row.total_bound for row in packed} == {
        lower_bound(np.array([row[2] for row in rows]), 100)
    }
    assert packed[0].total_bound <= sequence_counts[-1] == sequence_counts[-2]


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        *make_edge_case_rows("end"),
        (1, " a" * 63),
        (2, " a" * 64),
        (3, " a" * 127),
    ]
    docs = documents(spark, rows, clashing=True)
    sequences = build_training_sequences(
        docs, resolve_tokenizer_path(TOKENIZER), 64
    ).collect()
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 4 * 64 for row in sequences)
    recovered = Counter(
        (doc_id, bytes(row.ids[4 * (end - length) : 4 * end]))
        for row in sequences
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        )
    )
    assert recovered == Counter(
        (piece[0], piece[-1]) for piece in reference_pieces(rows, 64)
    )


def test_handles_empty_table_and_rejects_oversized_pieces(spark):
    assert (
        build_training_sequences(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="no length between"):
        pack_pieces(spark.createDataFrame([(1, 0, 101)], PIECES_SCHEMA), 100)


def test_sample_is_split_correctly_and_packed_near_volume_bound(spark, small_dir):
    packed = packed_documents(spark, small_dir).collect()
    pieces = reference_pieces(
        read_documents(spark, small_dir).select("doc_id", "text").collect(), 2048
    )
    assert sorted(row[:5] for row in packed) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert (
        len(collect_contiguous_sequences(packed, 2048))
        <= 1.005 * sum(row.length for row in packed) / 2048 + 1
    )
