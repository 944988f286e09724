"""Vector approximations (Weber, Schek and Blott, 1998) for inner products of integer vectors.

Each dimension of a block of vectors is quantized into equal-frequency cells. A vector is
approximated by its cell index in each dimension, which bounds its inner product with any query.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewtally.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    get_values_and_offsets,
)

QUANTIZATION_CELLS = 64


class Approximation(NamedTuple):
    """Quantized vectors: per-dimension cell indices (``cells``) and cell boundaries (``marks``)."""

    cells: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Approximation":
        marks = np.sort(vectors, axis=0)[
            np.linspace(0, len(vectors) - 1, QUANTIZATION_CELLS + 1).astype(int)
        ]
        cells = [
            np.searchsorted(boundaries, values)
            for boundaries, values in zip(marks[1:-1].T, vectors.T)
        ]
        return cls(np.stack(cells, axis=1).astype(np.uint8), marks)

    @classmethod
    def from_bytes(cls, cells: bytes, marks: bytes) -> "Approximation":
        marks = np.frombuffer(marks, np.int64).reshape(QUANTIZATION_CELLS + 1, -1)
        return cls(np.frombuffer(cells, np.uint8).reshape(-1, marks.shape[1]), marks)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each query with each vector."""
        marks = self.marks.astype(float)
        num_dims = self.marks.shape[1]
        queries = resize_matrix(queries, num_dims).astype(float)
        max_abs_scores = np.abs(queries) @ np.abs(marks).max(0)
        if max_abs_scores.max() >= 2.0**63:
            raise OverflowError(
                "The inner products of these vectors may not fit in 64 bits."
            )
        low, high = (
            np.take_along_axis(marks, self.cells + offset, axis=0) for offset in (0, 1)
        )
        center = queries @ ((low + high) / 2).T
        radius = np.abs(queries) @ ((high - low) / 2).T
        # Widen the bounds to cover floating-point rounding error.
        radius += (max_abs_scores * (num_dims + 4) * np.finfo(float).eps * 2)[:, None]
        return center - radius, center + radius


def refine_top_k(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    upper_bounds: np.ndarray,
    min_score: float,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Compute exact scores in descending order of upper bound until the top ``k`` is final.

    Vectors with an upper bound below ``min_score`` are skipped. Returns the top row indices, their
    scores and the number of vectors read. Ties are broken by the smaller id.
    """
    candidates = np.flatnonzero((upper_bounds >= min_score) & (upper_bounds > -np.inf))
    candidates = candidates[np.argsort(-upper_bounds[candidates], kind="stable")]
    rows = candidates[:0]
    scores = np.zeros(0, np.int64)
    num_read = 0
    while num_read < len(candidates) and (
        len(rows) < k or upper_bounds[candidates[num_read]] >= scores[-1]
    ):
        batch = candidates[num_read : num_read + max(k, num_read // 2)]
        rows = np.append(rows, batch)
        scores = np.append(scores, vectors[batch] @ query)
        top_k = np.lexsort((ids[rows], -scores))[:k]
        rows = rows[top_k]
        scores = scores[top_k]
        num_read = num_read + len(batch)
    return rows, scores, num_read


def to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding the shorter rows."""
    values, offsets = get_values_and_offsets(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max(initial=1)), np.int64)
    matrix[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = values
    return matrix


def resize_matrix(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad a matrix to ``width`` columns."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(width - matrix.shape[1], 0))))
