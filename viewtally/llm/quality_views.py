"""Feature extraction for the two co-training views: text content and page metadata."""

import string
import zlib

import numpy as np
import pyarrow as pa

from viewtally.llm.arrays import (
    combine_hashes,
    offsets_to_row_indices,
    row_sums,
    window_hashes,
)
from viewtally.llm.words import Words

_WORD_BUCKETS = 128
_SOURCE_BUCKETS = 64
_LANGUAGE_BUCKETS = 8
_SIZE_CLASSES = 20

# Map bytes to character classes. The default, class 0, covers lowercase and non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
)
_BYTE_TO_CHAR_CLASS = np.zeros(256, np.uint8)
_BYTE_TO_CHAR_CLASS[list(string.punctuation.encode())] = len(_CHAR_CLASSES) + 1
for _kind, _members in enumerate(_CHAR_CLASSES, 1):
    _BYTE_TO_CHAR_CLASS[list(_members.encode())] = _kind
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2


def extract_content_features(words: Words) -> np.ndarray:
    """Return per-text features: hashed word frequencies, word shapes (first and last character
    class), character class frequencies, and word length, diversity and repetition statistics.
    """
    hashes = words.hashes()
    doc_indices = offsets_to_row_indices(words.offsets)
    word_counts = np.maximum(words.counts, 1)
    char_classes = _BYTE_TO_CHAR_CLASS[words.data]
    lengths = words.ends - words.starts
    word_shapes = (
        char_classes[words.starts] * _NUM_CHAR_CLASSES + char_classes[words.ends - 1]
    )
    doc_word_hashes = combine_hashes(doc_indices.view(np.uint64), hashes)
    trigram_hashes = window_hashes(np.pad(doc_word_hashes, (0, 2)), 3)
    flags = (
        _is_duplicate(doc_word_hashes),
        _is_duplicate(trigram_hashes),
        np.diff(doc_word_hashes, prepend=np.uint64(0)) == 0,
        lengths <= 3,
        lengths >= 16,
    )
    return np.column_stack(
        [
            _sqrt_class_frequencies(
                hashes.view(np.int64) % _WORD_BUCKETS, words.offsets, _WORD_BUCKETS
            ),
            _sqrt_class_frequencies(word_shapes, words.offsets, _NUM_CHAR_CLASSES**2),
            _sqrt_class_frequencies(
                char_classes, words.text_offsets, _NUM_CHAR_CLASSES
            ),
            *(row_sums(flag, words.offsets, np.int64) / word_counts for flag in flags),
            np.log1p(row_sums(lengths, words.offsets) / word_counts),
        ]
    )


def extract_page_features(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Return per-row features: hashed ``source`` and ``lang``, document size, and line layout.

    Word content is not used. Nulls are treated as a separate category.
    """
    log_size = np.log2(np.maximum(batch["n_chars"].fill_null(0).to_numpy(), 0) + 1.0)
    line_bounds = np.union1d(
        np.flatnonzero(words.data == ord("\n")) + 1, words.text_offsets
    )
    line_offsets = np.searchsorted(line_bounds, words.text_offsets)
    line_size_bins = np.minimum(
        2 * np.log2(np.diff(line_bounds)), _SIZE_CLASSES + 3
    ).astype(np.int64)
    return np.column_stack(
        [
            _hash_features(batch["source"], _SOURCE_BUCKETS),
            _hash_features(batch["lang"], _LANGUAGE_BUCKETS),
            np.eye(_SIZE_CLASSES)[
                np.minimum(log_size, _SIZE_CLASSES - 1).astype(np.int64)
            ],
            _sqrt_class_frequencies(
                np.maximum(line_size_bins - 4, 0), line_offsets, _SIZE_CLASSES
            ),
            log_size / _SIZE_CLASSES,
            np.log2(np.diff(line_offsets) + 1.0) / _SIZE_CLASSES,
        ]
    )


def _sqrt_class_frequencies(
    classes: np.ndarray, offsets: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the square roots of each row's relative class frequencies, which have unit L2 norm."""
    num_rows = len(offsets) - 1
    counts = np.bincount(
        offsets_to_row_indices(offsets) * num_classes + classes,
        minlength=num_rows * num_classes,
    )
    return np.sqrt(
        counts.reshape(num_rows, num_classes) / np.maximum(np.diff(offsets), 1)[:, None]
    )


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _hash_features(column: pa.Array, num_buckets: int) -> np.ndarray:
    """Hash each value into two buckets, so distinct values rarely collide in both."""
    hashes = np.array(
        [zlib.crc32(repr(value).encode()) for value in column.to_pylist()]
    )
    return (
        np.eye(num_buckets)[hashes % num_buckets]
        + np.eye(num_buckets)[hashes // num_buckets % num_buckets]
    ) / 2
