"""Task-local helpers for selecting each window's minimizer q-gram and refining suffix buckets.

Both operate on the concatenated bytes of multiple texts and the offsets that delimit them.
"""

from typing import NamedTuple

import numpy as np

from dwellmap.llm.batches import offsets_to_parent_indices

# A q-gram of this many bytes fills one machine word.
_WORD_BYTES = 8

# Windows per chunk, chosen to keep the working arrays in the CPU cache.
_STRIDE = 2**16

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)


class Passages(NamedTuple):
    """Runs of ``n_windows`` consecutive windows sharing an ``anchor``, from ``start`` in text ``row``."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


def _pack_prefixes(data: np.ndarray, width: int) -> np.ndarray:
    """Pack the first ``width`` bytes of each suffix, at most one machine word, into an integer."""
    padded = np.concatenate((data, np.zeros(_WORD_BYTES, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,)) << np.uint64(
        8 * (_WORD_BYTES - width)
    )


def _find_minimizers(data: np.ndarray, length: int, q: int) -> np.ndarray:
    """Return the position of each window's minimizer: the leftmost q-gram with the lowest prefix hash."""
    keys = _pack_prefixes(data, min(q, _WORD_BYTES))[: len(data) - q + 1]
    keys *= _ODD_MULTIPLIER
    keys &= ~_POSITION_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    span, n_qgrams = 1, length - q + 1
    while step := min(span, n_qgrams - span):
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return keys.astype(np.uint32)


def split_into_passages(
    data: np.ndarray, offsets: np.ndarray, length: int, q: int
) -> Passages:
    """Assign every ``length``-byte window that lies within a single text to exactly one passage.

    The anchor q-gram depends only on the window's contents, so identical windows select the same one.
    """
    chunk_starts = range(0, len(data) - length + 1, _STRIDE)
    chunk_anchors = [
        start + _find_minimizers(data[start : start + _STRIDE + length - 1], length, q)
        for start in chunk_starts
    ]
    anchors = np.concatenate([np.zeros(0, np.uint32), *chunk_anchors])
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate(
            (1 + np.flatnonzero(anchors[1:] != anchors[:-1]), offsets, start_limits)
        )
    )
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    rows = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (counts > 0) & (starts < start_limits[rows])
    return Passages(
        rows[is_valid],
        starts[is_valid],
        counts[is_valid],
        anchors[starts[is_valid]].astype(np.int64),
    )


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort suffixes by key, point each at its new bucket's head, and return those in non-singleton buckets."""
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    pointers[suffixes] = np.repeat(
        suffixes[is_boundary[:-1]], np.diff(np.flatnonzero(is_boundary))
    )
    return suffixes[~(is_boundary[:-1] & is_boundary[1:])]


def bucket_pointers(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Bucket suffixes by their first ``length`` bytes (based on Schürmann and Stoye, 2007).

    Two suffixes get the same bucket pointer if and only if those bytes match, except that suffixes with
    fewer bytes left in their text get -1. Initial buckets use the leading machine word. Each pass doubles
    the depth by sorting a bucket on the previous pass's pointers for later suffixes (prefix doubling).
    Singleton buckets are never sorted again.
    """
    pointers = np.arange(len(data))
    remaining_bytes = offsets[1:][offsets_to_parent_indices(offsets)] - pointers

    def refine(unresolved: np.ndarray, depth: int) -> None:
        if offset := min(depth, length - depth):
            suffixes = unresolved[remaining_bytes[unresolved] >= depth + offset]
            keys = pointers[suffixes] * len(data) + pointers[suffixes + offset]
            refine(_refine_buckets(pointers, suffixes, keys), depth + offset)

    width = min(length, _WORD_BYTES)
    suffixes = np.flatnonzero(remaining_bytes >= width)
    refine(
        _refine_buckets(pointers, suffixes, _pack_prefixes(data, width)[suffixes]),
        width,
    )
    return np.where(remaining_bytes >= length, pointers, -1)
