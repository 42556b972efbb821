"""WordPiece token counting with a linear-time longest-match automaton (Song et al., 2021).

The vocabulary is stored as a trie. On a mismatch, greedy matching would emit some pieces and resume
with the remaining suffix. A failure link points directly to that suffix's node and stores the number
of emitted pieces, so each character is read once and pieces are never materialized.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from dwellmap.llm.batches import byte_set, lengths_to_offsets, iter_slices, split_words
from dwellmap.llm.corpus import (
    read_documents,
    resolve_tokenizer_path,
    configure_arrow_batch_size,
    sanitized_text,
    with_struct_fields,
)

CONTINUATION = "##"

# Limits the size of the automaton sent to each task. The largest public vocabularies are half this size.
MAX_VOCABULARY = 1_000_000

_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NOWHERE = -1
_PUNCTUATION = byte_set(punctuation.encode())
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class WordPieceCounter:
    """Counts a word's WordPiece tokens by greedy matching. The ``##`` prefix marks continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        pieces = sorted(set(vocabulary) - {"", CONTINUATION})
        if len(pieces) > MAX_VOCABULARY:
            raise ValueError(
                f"a vocabulary may have {MAX_VOCABULARY} pieces, not {len(pieces)}"
            )
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._links = [_NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        self._link_nodes(terminal_nodes)

    def _insert(self, piece: str) -> int:
        node = _CONTINUATION_ROOT if piece.startswith(CONTINUATION) else _WORD_ROOT
        for character in piece.removeprefix(CONTINUATION):
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node

    def _link_nodes(self, terminal_nodes: set[int]) -> None:
        """Build failure links breadth-first, since a link always points to a shallower node."""
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._popped[node] = _CONTINUATION_ROOT, 1
                    continue
                fallback = self._links[parent]
                n_popped = self._popped[parent]
                while (
                    fallback != _NOWHERE and character not in self._children[fallback]
                ):
                    fallback, n_popped = (
                        self._links[fallback],
                        n_popped + self._popped[fallback],
                    )
                if fallback != _NOWHERE:
                    self._links[node], self._popped[node] = (
                        self._children[fallback][character],
                        n_popped,
                    )

    def count(self, word: str) -> int:
        """Return the number of pieces, or 0 if greedy matching cannot tokenize the word."""
        children = self._children
        failure_links = self._links
        pop_counts = self._popped
        node, n_pieces = _WORD_ROOT, 0
        for character in word:
            while character not in children[node]:
                node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
                if node == _NOWHERE:
                    return 0
            node = children[node][character]
        while node != _CONTINUATION_ROOT:
            node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
            if node == _NOWHERE:
                return 0
        return n_pieces


def read_vocabulary(path: str | Path) -> list[str]:
    """Read a WordPiece vocabulary from a text file (one piece per line) or a SentencePiece ``.model``.

    SentencePiece marks word-initial pieces instead. Its single characters are allowed in any position.
    """
    if Path(path).suffix != ".model":
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = (model.IsControl, model.IsUnknown, model.IsByte)
    regular_ids = (
        token_id
        for token_id in range(len(model))
        if not any(check(token_id) for check in special_checks)
    )
    vocabulary = set()
    for piece in map(model.IdToPiece, regular_ids):
        stripped = piece.lstrip("▁")
        if stripped != piece or len(stripped) == 1:
            vocabulary.add(stripped)
        if stripped == piece or len(stripped) == 1:
            vocabulary.add(CONTINUATION + stripped)
    return sorted(vocabulary - {""})


def with_token_counts(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns to each document without a shuffle.

    Text is split on ASCII whitespace, and each ASCII punctuation mark is a separate word. An
    out-of-vocabulary word counts as one unknown token. There is no maximum word length.
    Null and empty texts have counts of 0. All rows are kept, empty input gives empty output, and
    same-named columns are overwritten.
    """
    configure_arrow_batch_size(docs.sparkSession)
    counter = WordPieceCounter(vocabulary)

    @arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in _COUNT_COLUMNS)}>")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(_COUNT_COLUMNS), len(texts)), np.int64)
        for rows in iter_slices(texts):
            words, offsets = split_words(texts[rows], singles=_PUNCTUATION)
            distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
            piece_counts = np.fromiter(map(counter.count, distinct_words), np.int64)[
                words.indices.to_numpy()
            ]
            n_known, n_unknown = (
                np.diff(lengths_to_offsets(values)[offsets])
                for values in (piece_counts, piece_counts == 0)
            )
            counts[:, rows] = np.diff(offsets), n_known + n_unknown, n_unknown
        return pa.StructArray.from_arrays(list(counts), _COUNT_COLUMNS)

    return with_struct_fields(docs, count_tokens(sanitized_text()))


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words, WordPiece tokens and unknown words per document using a public vocabulary."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    counts_df = with_token_counts(read_documents(spark, tables_dir), vocabulary)
    return counts_df.select("doc_id", "source", *_COUNT_COLUMNS)
