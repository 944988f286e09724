"""Sparse document-by-n-gram incidence matrices and block products for counting overlaps."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from viewtally.llm.arrays import (
    chunks,
    offsets_of,
    offsets_to_row_indices,
    concat_ranges,
    window_hashes,
)
from viewtally.llm.words import Words

SparseRows = tuple[np.ndarray, np.ndarray]
"""A binary matrix in compressed sparse row (CSR) form: column indices and row offsets."""

# Use dense multiplication for columns that contribute to more than this fraction of output cells.
_DENSITY_THRESHOLD = 1 / 256
_CELLS_PER_BATCH = 1 << 20


def shingle_rows(texts: pa.Array, n: int) -> SparseRows:
    """Return the sorted 64-bit hashes of each text's distinct ``n``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``n`` words yields one shingle, and a text
    with no words yields none.
    """
    words = Words.of(texts, lower_case=True)
    padding = np.where(words.counts > 0, np.maximum(n - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    hashes = window_hashes(padded, n).view(np.int64)
    bounds = offsets_of(words.counts + padding)
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    shingles = hashes[concat_ranges(bounds[:-1], counts)]
    offsets = offsets_of(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def find_similar_pairs(
    left: SparseRows, right: SparseRows, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the left row, right row and overlap of pairs with Jaccard similarity >= ``threshold``.

    This requires an overlap of at least ``threshold / (1 + threshold)`` times the summed row sizes.
    """
    overlaps = count_overlaps(left, right)
    size_sums = np.diff(left[1])[:, None] + np.diff(right[1])
    numerator, denominator = threshold.as_integer_ratio()
    left_rows, right_rows = np.nonzero(
        overlaps * (numerator + denominator) >= size_sums * numerator
    )
    return left_rows, right_rows, overlaps[left_rows, right_rows]


def count_overlaps(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Count the columns shared by each pair of rows, equivalent to ``left @ right.T``."""
    (left_columns, left_rows), (right_columns, right_rows) = _sort_by_column(
        left
    ), _sort_by_column(right)
    shape = len(left[1]) - 1, len(right[1]) - 1
    match_starts = np.searchsorted(right_columns, left_columns)
    match_counts = np.searchsorted(right_columns, left_columns, "right") - match_starts
    columns, first_indices, left_counts = np.unique(
        left_columns, return_index=True, return_counts=True
    )
    is_dense = (
        left_counts * match_counts[first_indices]
        > _DENSITY_THRESHOLD * shape[0] * shape[1]
    )

    overlaps = np.zeros(shape, np.int64)
    block_size = max(_CELLS_PER_BATCH // max(shape), 1)
    for block_columns in np.split(
        columns[is_dense], range(block_size, is_dense.sum(), block_size)
    ):
        left_block = _to_dense_block(left_columns, left_rows, block_columns, shape[0])
        overlaps += (
            left_block
            @ _to_dense_block(right_columns, right_rows, block_columns, shape[1]).T
        ).astype(np.int64)

    match_counts[np.repeat(is_dense, left_counts)] = 0
    for chunk in chunks(match_counts, _CELLS_PER_BATCH):
        flat_indices = np.repeat(left_rows[chunk] * shape[1], match_counts[chunk])
        flat_indices += right_rows[
            concat_ranges(match_starts[chunk], match_counts[chunk])
        ]
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(shape)
    return overlaps


def _sort_by_column(rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(rows[0], kind="stable")
    return rows[0][order], offsets_to_row_indices(rows[1])[order]


def _to_dense_block(
    columns: np.ndarray, rows: np.ndarray, block_columns: np.ndarray, num_rows: int
) -> np.ndarray:
    starts = np.searchsorted(columns, block_columns)
    lengths = np.searchsorted(columns, block_columns, "right") - starts
    block = np.zeros((num_rows, len(block_columns)), np.float32)
    block[
        rows[concat_ranges(starts, lengths)],
        np.repeat(np.arange(len(block_columns)), lengths),
    ] = 1
    return block
