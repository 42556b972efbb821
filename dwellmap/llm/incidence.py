"""Task-local operations on the document by n-gram incidence matrix: rows, blocks and block products."""

from collections.abc import Iterator
from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dwellmap.llm.batches import (
    to_list_array,
    gram_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    rolling_hashes,
    word_hashes,
)

# Columns shared by many rows are multiplied as dense panels of this width.
_PANEL_WIDTH = 1024

# Rows with few entries are multiplied by summing rows of a dense stripe of the other block. These limit
# the rows and cells per stripe, and the cells summed in one step.
_STRIPE_ROWS = 4096
_STRIPE_CELLS = 2**22
_STEP_CELLS = 2**21


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct word ``n``-gram hashes per text. Texts of 1 to ``n - 1`` words get one shingle."""
    words, word_offsets = word_hashes(texts)
    ngrams, offsets = gram_hashes(words, word_offsets, n)
    sets = []
    for row, n_words in enumerate(np.diff(word_offsets).tolist()):
        if 0 < n_words < n:
            sets.append(
                rolling_hashes(
                    words[word_offsets[row] : word_offsets[row + 1]], n_words
                )
            )
        else:
            hashes = np.sort(ngrams[offsets[row] : offsets[row + 1]])
            sets.append(
                np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
            )
    return sets


def assign_entries_to_blocks(
    owners: pa.Array, sets: list[np.ndarray], n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and owner id of each matrix entry. A key encodes a column block and a 32-bit digest.

    A hash collision can only make a unique column appear shared.
    """
    return np.concatenate(sets) % (n_blocks << 32), np.repeat(
        owners.to_numpy(), list(map(len, sets))
    )


def pack_entries(keys: np.ndarray, owners: np.ndarray, span: int = 1) -> pa.RecordBatch:
    """Pack entries into one row of ``digests`` and ``owners`` per ``block``, or per range of ``span`` blocks.

    A row covering several blocks stores full keys as its digests, so it can be split by block later.
    Two entries prove that a column is shared, so at most two are kept per key. This prevents skew from common n-grams.
    """
    order = np.argsort(keys)
    keep_mask = np.ones(len(order), bool)
    keep_mask[order[2:]] = keys[order[2:]] != keys[order[:-2]]
    # Preserve row order within each block so that the owner ids form runs that compress well.
    target_blocks = (keys[keep_mask] >> 32) // span
    blocks, entry_indices = np.divmod(
        np.sort(target_blocks << 32 | np.flatnonzero(keep_mask)), 1 << 32
    )
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    offsets = np.append(starts, len(entry_indices))
    digests = keys if span > 1 else keys.astype(np.int32)
    list_arrays = (
        to_list_array(values[entry_indices], offsets) for values in (digests, owners)
    )
    return pa.record_batch(
        [blocks[starts], *list_arrays], ["block", "digests", "owners"]
    )


def unpack_entries(packed: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    """Flatten packed rows into arrays of digests and owner ids."""
    return tuple(
        pc.list_flatten(packed[name]).to_numpy() for name in ("digests", "owners")
    )


def lone_entries(block: pa.Table) -> pa.Table:
    """Return the ``owner`` of each entry whose column occurs only once across a column block's packed rows."""
    digests, owners = unpack_entries(block)
    order = np.argsort(digests)
    is_boundary = np.concatenate(([True], np.diff(digests[order]) != 0, [True]))
    is_unique = np.empty(len(order), bool)
    is_unique[order] = is_boundary[:-1] & is_boundary[1:]
    return pa.table({"owner": owners[is_unique]})


def _to_column_major(block: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return a block's row indices in column-major order, its distinct columns, and their offsets and counts."""
    columns = block.flatten().to_numpy()
    order = np.argsort(columns, kind="stable")
    rows = offsets_to_parent_indices(
        lengths_to_offsets(block.value_lengths().to_numpy())
    )[order]
    return rows, *np.unique(columns[order], return_index=True, return_counts=True)


def _build_dense_panel(
    n_rows: int, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    panel = np.zeros((len(starts), n_rows), np.float32)
    panel[
        offsets_to_parent_indices(lengths_to_offsets(counts)),
        rows[ranges(starts, counts)],
    ] = 1
    return panel


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the columns that each row of ``left`` shares with each row of ``right``.

    A sparse column's outer product is accumulated element by element, at a cost of at most twice its entry count.
    """
    left_rows, left_columns, left_starts, left_counts = _to_column_major(left)
    right_rows, right_columns, right_starts, right_counts = _to_column_major(right)
    _, left_idx, right_idx = np.intersect1d(
        left_columns, right_columns, return_indices=True
    )
    heights = left_counts[left_idx]
    widths = right_counts[right_idx]
    is_sparse = heights * widths <= 2 * (heights + widths)

    sparse_left_rows = left_rows[
        ranges(left_starts[left_idx[is_sparse]], heights[is_sparse])
    ]
    matched_columns = np.repeat(right_idx[is_sparse], heights[is_sparse])
    sparse_right_rows = right_rows[
        ranges(right_starts[matched_columns], right_counts[matched_columns])
    ]
    cells = (
        np.repeat(sparse_left_rows, right_counts[matched_columns]) * len(right)
        + sparse_right_rows
    )
    product = np.bincount(cells, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    dense_idx = np.flatnonzero(~is_sparse)
    for start in range(0, len(dense_idx), _PANEL_WIDTH):
        a = left_idx[dense_idx[start : start + _PANEL_WIDTH]]
        b = right_idx[dense_idx[start : start + _PANEL_WIDTH]]
        left_panel = _build_dense_panel(
            len(left), left_rows, left_starts[a], left_counts[a]
        )
        right_panel = _build_dense_panel(
            len(right), right_rows, right_starts[b], right_counts[b]
        )
        product += (left_panel.T @ right_panel).astype(np.int64)
    return product


def meets_jaccard_threshold(
    left: pa.ListArray, right: pa.ListArray, threshold: Fraction
) -> np.ndarray:
    """Check whether each row pair has a Jaccard similarity of at least ``threshold``, using integer arithmetic."""
    intersection = count_overlaps(left, right)
    union = (
        left.value_lengths().to_numpy()[:, None]
        + right.value_lengths().to_numpy()
        - intersection
    )
    return threshold.denominator * intersection >= threshold.numerator * union


def propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Relabel both sides of a bipartite adjacency matrix with the minimum id of each connected component."""
    left, right = left.copy(), right.copy()
    unvisited_rows = adjacency.any(axis=1)
    while unvisited_rows.any():
        rows = np.zeros(len(left), bool)
        columns = np.zeros(len(right), bool)
        frontier_rows = np.arange(len(left)) == unvisited_rows.argmax()
        while frontier_rows.any():
            rows |= frontier_rows
            frontier_columns = adjacency[frontier_rows].any(axis=0) & ~columns
            columns |= frontier_columns
            frontier_rows = adjacency[:, frontier_columns].any(axis=1) & ~rows
        left[rows] = right[columns] = min(left[rows].min(), right[columns].min())
        unvisited_rows &= ~rows
    return left, right


def _iter_overlap_chunks(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray, dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left rows, right rows and overlap counts in bounded chunks for two selections of non-empty sets."""
    lengths = sets.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)
    columns, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    rows_by_length = [
        (n, left[lengths[left] == n]) for n in np.unique(lengths[left]).tolist()
    ]
    max_width = max(
        _STRIPE_CELLS // len(columns), isqrt(_STRIPE_CELLS // int(lengths.max())), 1
    )
    width = min(max_width, _STRIPE_ROWS)
    for stripe in (
        right[start : start + width] for start in range(0, len(right), width)
    ):
        stripe_codes, dense_rows = np.unique(
            codes[ranges(starts[stripe], lengths[stripe])], return_inverse=True
        )
        dense = np.zeros((len(stripe_codes) + 1, len(stripe)), dtype)
        dense[
            dense_rows, offsets_to_parent_indices(lengths_to_offsets(lengths[stripe]))
        ] = 1
        code_to_dense_row = np.full(len(columns), len(stripe_codes))
        code_to_dense_row[stripe_codes] = np.arange(len(stripe_codes))
        for length, group in rows_by_length:
            height = 1 + _STEP_CELLS // (max(length, 8) * len(stripe))
            for rows in (
                group[start : start + height] for start in range(0, len(group), height)
            ):
                gather_idx = code_to_dense_row[
                    codes[starts[rows] + np.arange(length)[:, None]]
                ]
                yield rows, stripe, dense[gather_idx].sum(axis=0, dtype=dtype)


def find_pairs_with_min_overlap(
    sets: pa.ListArray,
    left: np.ndarray,
    right: np.ndarray,
    excess: np.ndarray,
    overlap_weight: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs whose combined ``excess`` is positive and at most ``overlap_weight`` times their overlap.

    Pairs are prefiltered using the smallest integer dtype that fits, then the candidates are verified exactly.
    """
    scaled_excess = excess // overlap_weight
    max_value = max(np.abs(scaled_excess).max(), sets.value_lengths().to_numpy().max())
    dtype = np.min_scalar_type(-2 * int(max_value) - 1)
    scaled_excess = scaled_excess.astype(dtype)
    for rows, stripe, overlaps in _iter_overlap_chunks(sets, left, right, dtype):
        cells = np.flatnonzero(
            (overlaps >= scaled_excess[rows, None] + scaled_excess[stripe])
            & (overlaps > 0)
        )
        left_rows = rows[cells // len(stripe)]
        right_rows = stripe[cells % len(stripe)]
        pair_excess = excess[left_rows] + excess[right_rows]
        is_match = (pair_excess > 0) & (
            pair_excess <= overlap_weight * overlaps.ravel()[cells].astype(np.int64)
        )
        if is_match.any():
            yield left_rows[is_match], right_rows[is_match]


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to a union-find forest in place, pointing every node directly at its component's minimum index."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
