"""Split batches of texts into words on ASCII whitespace, and hash the words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from viewtally.llm.arrays import (
    get_bytes_and_offsets,
    combine_hashes,
    mix64,
    offsets_of,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at word index ``offsets[t]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> "Words":
        """Split texts into words, optionally lowercasing ASCII first. A null text has no words."""
        data, text_offsets = get_bytes_and_offsets(texts)
        if lower_case:
            data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
        is_non_space = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_non_space[:-1] & is_non_space[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_non_space & ~continues_word[:-1])
        ends = np.flatnonzero(is_non_space & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, deterministic across tasks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            u64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = u64_windows[self.starts[word_indices] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        chunks = combine_hashes(chunk_offsets.view(np.uint64), mix64(chunks))
        hashes[long_indices] += np.add.reduceat(
            chunks, offsets_of(extra_chunk_counts)[:-1]
        )
        return combine_hashes(hashes, lengths.view(np.uint64))
