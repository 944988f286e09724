"""Hashed bag-of-subwords features and a fastText-style classifier that averages their embeddings.

Based on Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification".
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewtally.llm.arrays import mix64, offsets_of, concat_ranges, row_sums
from viewtally.llm.words import Words

SUBWORD_BYTES = (2, 3, 4, 5)


class Subwords(NamedTuple):
    """Subword hash buckets for each distinct word, and each text's words as vocabulary indices."""

    buckets: np.ndarray
    bucket_offsets: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int) -> "Subwords":
        """Hash all 2- to 5-byte n-grams of every word, padded with a space on each side."""
        words = Words.of(texts, lower_case=True)
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        representatives = np.zeros(len(encoded.dictionary), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        lengths = (words.ends - words.starts)[representatives]
        starts = offsets_of(lengths + 1)
        padded_bytes = np.full(starts[-1] + 8, ord(" "), np.uint8)
        word_bytes = words.data[concat_ranges(words.starts[representatives], lengths)]
        padded_bytes[concat_ranges(starts[:-1] + 1, lengths)] = word_bytes

        sizes = np.array(SUBWORD_BYTES)
        counts = np.maximum(lengths[:, None] + 3 - sizes, 0)
        masks = np.tile((1 << 8 * sizes) - 1, len(lengths)).astype(np.uint64)
        uint64_view = np.ndarray(starts[-1], "<u8", padded_bytes, strides=(1,))
        subwords = uint64_view[
            concat_ranges(np.repeat(starts[:-1], len(sizes)), counts.ravel())
        ]
        subwords &= np.repeat(masks, counts.ravel())
        bucket_ids = (mix64(subwords) >> np.uint64(32)) * np.uint64(
            num_buckets
        ) >> np.uint64(32)
        return cls(
            bucket_ids.view(np.int64),
            offsets_of(counts.sum(1)),
            word_ids,
            words.offsets,
        )

    def counts(self) -> np.ndarray:
        """Return the number of subwords in each text."""
        return row_sums(np.diff(self.bucket_offsets)[self.words], self.word_offsets)

    def totals(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket values over each text's subwords."""
        word_totals = row_sums(bucket_values[self.buckets], self.bucket_offsets)
        return row_sums(word_totals[self.words], self.word_offsets)

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets of one text and their relative frequencies."""
        word_ids = self.words[
            self.word_offsets[text_index] : self.word_offsets[text_index + 1]
        ]
        starts = self.bucket_offsets[word_ids]
        bucket_ids = self.buckets[
            concat_ranges(starts, self.bucket_offsets[word_ids + 1] - starts)
        ]
        buckets, counts = np.unique(bucket_ids, return_counts=True)
        return buckets.astype(np.int32), (counts / len(bucket_ids)).astype(np.float32)


class Network(NamedTuple):
    """Per-bucket embeddings and a linear layer that maps their average to class logits."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(
        cls, num_buckets: int, embedding_dim: int, num_classes: int
    ) -> "Network":
        output = np.random.default_rng(0).normal(
            size=(embedding_dim, num_classes)
        ) / np.sqrt(embedding_dim)
        return cls(
            np.zeros((num_buckets, embedding_dim), np.float32),
            output.astype(np.float32),
        )

    def descend(
        self,
        bags: Sequence[tuple],
        labels: Sequence[int],
        order: np.ndarray,
        learning_rates: np.ndarray,
    ) -> "Network":
        """Return a new network after one SGD step on the log loss of each example in ``order``."""
        embeddings = self.embeddings.copy()
        output = self.output.copy()
        for example, learning_rate in zip(order, learning_rates.tolist(), strict=True):
            buckets, frequencies = bags[example]
            bag_embeddings = embeddings[buckets]
            hidden = frequencies @ bag_embeddings
            error = softmax(hidden @ output)
            error[labels[example]] -= 1
            # Normalize the step so the mean embedding moves equally for long and short texts.
            bag_embeddings -= np.outer(
                frequencies * (learning_rate / (frequencies @ frequencies)),
                output @ error,
            )
            embeddings[buckets] = bag_embeddings
            output -= np.outer(hidden * (learning_rate / (1 + hidden @ hidden)), error)
        return Network(embeddings, output)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)
