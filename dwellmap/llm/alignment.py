"""Align the tokens of two tokenizers to transfer labels or logits between their vocabularies.

Both tokenizers encode the full text. An *anchor* is a byte offset where both start a token with a
space. Anchors split the two token id sequences into windows, usually single words. A window's alignment
depends only on its two id tuples, so it is computed once per distinct pair of tuples in a slice of text
and reused for the other occurrences.

Token boundaries shared by both tokenizers split a text into *groups*. A *link* pairs the last token from
each tokenizer in a group. Only per-task counts of distinct links are shuffled, never text or tokens.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftright,
    try_validate_utf8,
)

from dwellmap.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    ranges,
    iter_slices,
    text_bytes,
)
from dwellmap.llm.corpus import (
    read_documents,
    resolve_tokenizer_path,
    configure_arrow_batch_size,
    with_struct_fields,
)
from dwellmap.llm.spellings import TokenSequences, SpellingTokenizer
from dwellmap.sources.scratch import materialize

TOKENIZER_A = "byte_bpe_50k.json"
TOKENIZER_B = "piece_bpe_32k.model"

# Windows are deduplicated per slice. Working arrays use about 40 MB; larger slices are barely faster.
_SLICE_BYTES = 512 * 1024

_ALIGNMENT_FIELDS = ("a_ids", "b_ids", "a_ends", "b_ends")
_SUMMARY_SCHEMA = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, groups_sha256: string, links: array<bigint>>"

# A link is packed into one integer, with tokenizer B's id in this many low bits.
_ID_BITS = 32


def _take_runs(sequences: TokenSequences, indices: np.ndarray) -> TokenSequences:
    """Return the sequences at ``indices``, preserving index order and repeats."""
    lengths = np.diff(sequences.offsets)[indices]
    return TokenSequences(
        sequences.ids[ranges(sequences.offsets[indices], lengths)],
        lengths_to_offsets(lengths),
    )


def _mask_runs(sequences: TokenSequences, keep_mask: np.ndarray) -> TokenSequences:
    """Return all sequences, emptying those where ``keep_mask`` is false."""
    lengths = np.diff(sequences.offsets)
    return TokenSequences(
        sequences.ids[np.repeat(keep_mask, lengths)],
        lengths_to_offsets(lengths * keep_mask),
    )


def _shared_offset_mask(byte_offsets: list[np.ndarray], n_bytes: int) -> np.ndarray:
    """Return a boolean mask of the byte offsets present in both arrays."""
    masks = np.zeros((2, n_bytes + 1), bool)
    masks[0, byte_offsets[0]] = masks[1, byte_offsets[1]] = True
    return masks[0] & masks[1]


class Aligner:
    """Aligns slices of text. Per-tokenizer values are stored in two-element lists ordered [A, B]."""

    def __init__(self, a_path: str | Path, b_path: str | Path) -> None:
        self._sides = [SpellingTokenizer(a_path), SpellingTokenizer(b_path)]

    def tokens(self, texts: pa.Array) -> list[TokenSequences]:
        """Encode texts with both tokenizers. Texts that are empty or fail either round trip get no tokens."""
        tokens = [tokenizer.encode(texts) for tokenizer in self._sides]
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for tokenizer, seqs in zip(self._sides, tokens):
            is_valid &= tokenizer.spells(seqs, texts)
        return [_mask_runs(seqs, is_valid) for seqs in tokens]

    def _bounds(self, tokens: list[TokenSequences]) -> list[np.ndarray]:
        return [
            lengths_to_offsets(tokenizer.n_bytes[seqs.ids])
            for tokenizer, seqs in zip(self._sides, tokens)
        ]

    def windows(self, tokens: list[TokenSequences]) -> list[TokenSequences]:
        """Split the token ids into windows at anchors and text boundaries."""
        bounds = self._bounds(tokens)
        space_masks = [
            tokenizer.starts_with_space[seqs.ids]
            for tokenizer, seqs in zip(self._sides, tokens)
        ]
        anchors = _shared_offset_mask(
            [starts[:-1][mask] for starts, mask in zip(bounds, space_masks)],
            bounds[0][-1],
        )
        anchors[bounds[0][tokens[0].offsets]] = True
        return [
            TokenSequences(seqs.ids, np.flatnonzero(anchors[starts]))
            for seqs, starts in zip(tokens, bounds)
        ]

    @staticmethod
    def memo(windows: list[TokenSequences]) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate windows, returning one index per distinct pair of id tuples and the inverse indices."""
        buffers = (
            [None, pa.py_buffer(ids.itemsize * offsets), pa.py_buffer(ids)]
            for ids, offsets in windows
        )
        n_windows = len(windows[0].offsets) - 1
        id_tuples = [
            pa.Array.from_buffers(pa.large_binary(), n_windows, bufs)
            for bufs in buffers
        ]
        separator = pa.scalar(np.int32(-1).tobytes(), pa.large_binary())
        keys = pc.binary_join_element_wise(*id_tuples, separator).dictionary_encode()
        unique_indices = np.zeros(len(keys.dictionary), np.int64)
        inverse_indices = keys.indices.to_numpy()
        unique_indices[inverse_indices] = np.arange(n_windows)
        return unique_indices, inverse_indices

    def _closing(self, windows: list[TokenSequences]) -> list[TokenSequences]:
        """Replace each id with a flag for whether the other tokenizer ends a token at the same byte."""
        bounds = self._bounds(windows)
        is_shared = _shared_offset_mask(bounds, bounds[0][-1])
        return [
            TokenSequences(is_shared[ends[1:]], seqs.offsets)
            for seqs, ends in zip(windows, bounds)
        ]

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Return the alignment of each text, as described in :func:`with_alignment`."""
        tokens = self.tokens(texts)
        windows = self.windows(tokens)
        unique_indices, inverse_indices = self.memo(windows)
        columns = [to_list_array(*seqs) for seqs in tokens]
        for seqs, end_flags in zip(
            tokens,
            self._closing([_take_runs(seqs, unique_indices) for seqs in windows]),
        ):
            ends = 1 + np.flatnonzero(_take_runs(end_flags, inverse_indices).ids)
            offsets = np.searchsorted(ends, seqs.offsets, "right")
            relative_ends = ends - np.repeat(seqs.offsets[:-1], np.diff(offsets))
            columns.append(to_list_array(relative_ends.astype(np.int32), offsets))
        return pa.StructArray.from_arrays(columns, _ALIGNMENT_FIELDS)


def with_alignment(
    docs: DataFrame, a_path: str | Path, b_path: str | Path
) -> DataFrame:
    """Add an ``alignment`` column that aligns two tokenizations of the space-prefixed text.

    The struct holds the token ids in ``a_ids`` and ``b_ids``, and the cumulative token count at the end of
    each group in ``a_ends`` and ``b_ends``. Both files must be loadable by :class:`SpellingTokenizer`.

    All four lists are empty if the text is null, empty or invalid UTF-8, or if either tokenizer does not
    round-trip it exactly. Long texts are never split. All rows are preserved, including duplicates and
    regardless of id. Empty input gives empty output, and an existing ``alignment`` column is overwritten.
    """
    configure_arrow_batch_size(docs.sparkSession)
    aligner = Aligner(a_path, b_path)

    @arrow_udf(", ".join(f"{name} array<int>" for name in _ALIGNMENT_FIELDS))
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            aligner.align(texts[rows])
            for texts in batches
            for rows in iter_slices(texts, _SLICE_BYTES)
        )

    text = coalesce(try_validate_utf8(col("text").cast("string")), lit(""))
    return docs.withColumn("alignment", align(text))


def _split_into_groups(ids: pa.Array, ends: pa.Array) -> TokenSequences:
    """Split one tokenizer's ids from a batch of alignments into one sequence per group."""
    starts = lengths_to_offsets(ids.value_lengths().to_numpy())[:-1]
    offsets = ends.flatten().to_numpy() + np.repeat(
        starts, ends.value_lengths().to_numpy()
    )
    return TokenSequences(ids.flatten().to_numpy(), np.concatenate(([0], offsets)))


def _group_digests(
    a: TokenSequences, b: TokenSequences, group_offsets: np.ndarray
) -> list[str]:
    """Return the SHA-256 of each text's groups (per ``group_offsets``), serialized as ``a1,a2|b1;a3|b2,b3``."""
    ids = np.zeros(len(a.ids) + len(b.ids), np.int32)
    a_mask = np.zeros(len(ids), bool)
    a_mask[ranges(a.offsets[:-1] + b.offsets[:-1], np.diff(a.offsets))] = True
    ids[a_mask], ids[~a_mask] = a.ids, b.ids
    id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
    text, bounds = text_bytes(
        pc.binary_join_element_wise(id_strings, "", ",").take(ids)
    )
    text = text.copy()
    text[bounds[a.offsets[1:] + b.offsets[:-1]] - 1] = ord("|")
    text[bounds[a.offsets[1:] + b.offsets[1:]] - 1] = ord(";")
    byte_ranges = pairwise(
        bounds[a.offsets[group_offsets] + b.offsets[group_offsets]].tolist()
    )
    return [
        hashlib.sha256(text[start : end - 1]).hexdigest() if end > start else ""
        for start, end in byte_ranges
    ]


def _summarize_alignments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for alignments in batches:
        a_ids, b_ids, a_ends, b_ends = alignments.flatten()
        a = _split_into_groups(a_ids, a_ends)
        b = _split_into_groups(b_ids, b_ends)
        lengths = [
            lists.value_lengths().cast(pa.int64()) for lists in (a_ids, b_ids, a_ends)
        ]
        group_offsets = lengths_to_offsets(lengths[-1].to_numpy())
        links = (a.ids[a.offsets[1:] - 1].astype(np.int64) << _ID_BITS) | b.ids[
            b.offsets[1:] - 1
        ]
        columns = [
            *lengths,
            pa.array(_group_digests(a, b, group_offsets), pa.string()),
            to_list_array(links, group_offsets),
        ]
        yield pa.StructArray.from_arrays(
            columns, ["n_a", "n_b", "n_groups", "groups_sha256", "links"]
        )


def with_links(aligned_df: DataFrame) -> DataFrame:
    """Replace ``alignment`` with ``n_a``, ``n_b``, ``n_groups``, a digest of the groups, and ``links``.

    ``groups_sha256`` is empty for rows with no tokens. Each link is encoded as ``a_id << 32 | b_id``.
    """
    # Replacing the column lets Spark run both UDFs in one Python worker, so the ids never reach the JVM.
    summary_df = aligned_df.withColumn(
        "alignment", arrow_udf(_summarize_alignments, _SUMMARY_SCHEMA)("alignment")
    )
    return with_struct_fields(summary_df, col("alignment")).drop("alignment")


def count_token_links(linked_df: DataFrame) -> DataFrame:
    """Count links per (``a_id``, ``b_id``) pair as ``n``, producing a mapping between the vocabularies.

    ``is_best`` flags the highest count per ``b_id``, including ties. Two tokens end at the same byte only
    if one is a suffix of the other, so the result is bounded at about one row per byte of vocabulary
    entries, regardless of corpus size.
    """
    counts_df = (
        linked_df.select(explode("links").alias("link"))
        .groupBy("link")
        .agg(count("*").alias("n"))
    )
    a_id = shiftright("link", _ID_BITS)
    b_id = col("link") % 2**_ID_BITS
    pairs_df = counts_df.select(
        "link", a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id"), "n"
    )
    return pairs_df.withColumn(
        "is_best", col("n") == F.max("n").over(Window.partitionBy("b_id"))
    )


def with_link_scores(linked_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of best links (``n_best``) and the sum of link counts (``count_sum``).

    ``counts_df`` is the output of :func:`count_token_links` for this or another corpus; missing links
    count as 0. Its size is bounded by the vocabularies, so it is collected and sent to every task.
    """
    configure_arrow_batch_size(linked_df.sparkSession)
    lookup_table = counts_df.select(
        "link", col("is_best").cast("bigint"), "n"
    ).toArrow()
    known_links = lookup_table["link"].combine_chunks()
    metrics = [np.append(lookup_table[name].to_numpy(), 0) for name in ("is_best", "n")]

    @arrow_udf("n_links bigint, n_best bigint, count_sum bigint")
    def score(links: pa.Array) -> pa.Array:
        lengths = links.value_lengths().to_numpy().astype(np.int64)
        indices = (
            pc.index_in(links.flatten(), known_links)
            .fill_null(len(known_links))
            .to_numpy()
        )
        sums = [
            np.diff(lengths_to_offsets(metric[indices])[lengths_to_offsets(lengths)])
            for metric in metrics
        ]
        return pa.StructArray.from_arrays(
            [lengths, *sums], ["n_links", "n_best", "count_sum"]
        )

    return with_struct_fields(linked_df, score("links"))


def token_alignments(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return per-document token, group and link counts for two tokenizers, with link frequency scores."""
    paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (TOKENIZER_A, TOKENIZER_B)
    )
    aligned_df = with_alignment(read_documents(spark, tables_dir), *paths)
    linked_df = materialize(with_links(aligned_df.select("doc_id", "alignment")))
    return with_link_scores(linked_df, count_token_links(linked_df)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
