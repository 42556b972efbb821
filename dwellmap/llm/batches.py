"""Helpers for Arrow batches of text inside tasks. They work on whole buffers, not row by row."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays take some forty times the text, so this keeps a task near 100 MB.
SLICE_BYTES = 2 * 1024 * 1024

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_set(members: bytes) -> np.ndarray:
    """A table that tells for each byte whether it is a member."""
    return np.isin(np.arange(256), list(members))


SPACE_BYTES = byte_set(b" \t\n\v\f\r")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Consecutive runs as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def iter_slices(texts: pa.Array, n_bytes: int | None = None) -> Iterator[slice]:
    """Cut a column into runs of rows with about ``n_bytes`` or ``SLICE_BYTES``; no text is ever cut."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = np.unique(starts // (n_bytes or SLICE_BYTES), return_index=True)[1]
    return (slice(low, high) for low, high in pairwise([*cuts.tolist(), len(texts)]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null texts one after another, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    texts: pa.Array,
    separators: np.ndarray = SPACE_BYTES,
    singles: np.ndarray | None = None,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, dictionary-encoded, and the offsets of the texts among them.

    ``separators`` and ``singles`` are sets of ASCII bytes; each of the latter is a word by itself.
    """
    data, offsets = text_bytes(texts)
    inside = ~separators[data]
    opens = np.concatenate(([True], ~inside))
    opens[offsets] = True
    if singles is not None:
        alone = singles[data]
        opens[:-1] |= alone
        opens[1:] |= alone
    first = opens[:-1] & inside
    letters = data[inside]
    cuts = np.append(np.flatnonzero(first[inside]), len(letters))
    found = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(letters)
    )
    return found.dictionary_encode(), np.searchsorted(np.flatnonzero(first), offsets)


def word_hashes(
    texts: pa.Array, separators: np.ndarray = SPACE_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A to Z lower-cased, and the offsets of the texts among them."""
    found, offsets = split_words(pc.ascii_lower(texts), separators)
    distinct = found.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[found.indices.to_numpy()], offsets


def rolling_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every window of ``k`` consecutive hashes."""
    rolled = np.zeros(max(len(hashes) - k + 1, 0), np.uint64)
    for step in range(k):
        rolled += hashes[step : step + len(rolled)]
        rolled *= _HASH_MULTIPLIER
        rolled ^= rolled >> np.uint64(29)
    return rolled.view(np.int64)


def gram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's word ``k``-grams in order, and the offsets of the texts among them."""
    counts = np.maximum(np.diff(offsets) - k + 1, 0)
    return rolling_hashes(hashes, k)[ranges(offsets[:-1], counts)], lengths_to_offsets(
        counts
    )
