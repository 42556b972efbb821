"""Encode text with a ``tokenizers`` file and split the token ids into chunks that fit a training sequence."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from dwellmap.llm.batches import (
    byte_set,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    iter_slices,
    text_bytes,
)
from dwellmap.llm.corpus import configure_arrow_batch_size, sanitized_text

# Regex that a byte-level tokenizer uses to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Latin, Greek, Cyrillic, punctuation, kana and ideographs, which are stable across Unicode versions.
_PLAIN_WORD_PATTERN = (
    r"^ [\n!-~\x{A1}-\x{52F}\x{2010}-\x{2027}\x{3001}-\x{30FF}\x{4E00}-\x{9FA5}]+$"
)
_MAX_PLAIN_BYTES = 256

# A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256))

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def decode_byte_level_token(token: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return token.translate(_UNPRINTABLE).encode("latin-1")


def _extract_bpe_ranks(config: dict) -> dict[bytes, int] | None:
    """Return token ranks for a standard byte-level BPE with ids in merge order, otherwise ``None``."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in added_tokens
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        return None
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if [model["vocab"][token] for token in merged] != list(
        range(256, 256 + len(merged))
    ):
        return None
    tokens = [*map(chr, [*_PRINTABLE, *_UNPRINTABLE]), *merged]
    return {decode_byte_level_token(token): model["vocab"][token] for token in tokens}


class BatchEncoder:
    """Encodes a column of texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across the space before a word. For these tokenizers, each distinct word
    in a batch is encoded once, and plain words take a fast path through a single ``tiktoken`` call.
    If ``plain_specials`` is set, special token strings are treated as ordinary text.
    """

    def __init__(self, path: str | Path, plain_specials: bool = False) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if plain_specials:
            config["added_tokens"] = [
                token for token in config["added_tokens"] if not token["special"]
            ]
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ranked = None
        if ranks := _extract_bpe_ranks(config):
            self._ranked = tiktoken.Encoding(
                "bpe",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.array(
                [len(token) for token in sorted(ranks, key=ranks.get)]
            )
            self._added = [token["content"] for token in config["added_tokens"]]
            self._word_starts = ~byte_set(
                _WHITESPACE_LEAD_BYTES
                + bytes(token.encode()[0] for token in self._added)
            )

    def _one_by_one(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sequences = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = pa.array(sequences, pa.large_list(pa.uint32()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _all_at_once(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(words)
        ids = self._ranked.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts before each word's leading space. Return the words and each text's offset into them."""
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._word_starts[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words.dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words that both encoders tokenize identically, regardless of preceding text."""
        is_short = pc.less(pc.binary_length(words), _MAX_PLAIN_BYTES)
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        )
        for token in (" \n", *self._added):
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token))
        return is_plain.to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and each text's offset into them."""
        if self._ranked is None:
            return self._one_by_one(texts)
        words, offsets = self._words(texts)
        is_plain = self._are_plain(words.dictionary)
        fast_ids, fast_offsets = self._all_at_once(words.dictionary.filter(is_plain))
        slow_ids, slow_offsets = self._one_by_one(words.dictionary.filter(~is_plain))

        id_offsets = np.concatenate((fast_offsets[:-1], len(fast_ids) + slow_offsets))
        index_map = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        indices = index_map[words.indices.to_numpy()]
        lengths = np.diff(id_offsets)[indices]
        return (
            np.concatenate((fast_ids, slow_ids))[ranges(id_offsets[indices], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    n_chunks = -(-doc_lengths // capacity)
    rows = offsets_to_parent_indices(lengths_to_offsets(n_chunks))
    chunk_index = ranges(np.zeros_like(n_chunks), n_chunks)
    end = doc_lengths[rows] - (n_chunks[rows] - 1 - chunk_index) * capacity
    length = np.minimum(end, capacity)
    buffers = [
        None,
        pa.py_buffer((4 * lengths_to_offsets(length)).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    columns = [doc_ids.take(rows), chunk_index.astype(np.int32), end - length, length]
    columns.append(pa.Array.from_buffers(pa.binary(), len(rows), buffers))
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents, appending ``eos_id``, into rows of ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Only documents longer than ``capacity`` tokens are split. The first chunk may be short; the rest are full.
    ``ids`` holds little-endian unsigned 32-bit integers. The tokenizer file is read on the driver and
    sent to the tasks.

    A null or empty text produces one chunk containing only the EOS token. Each row is chunked separately,
    even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be positive, not {capacity}")
    configure_arrow_batch_size(docs.sparkSession)
    encoder = BatchEncoder(tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_chunks(
                    batch["doc_id"][rows],
                    ids_with_eos,
                    offsets + np.arange(len(offsets)),
                    capacity,
                )

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    return texts_df.mapInArrow(tokenize, _CHUNK_SCHEMA)
