"""Recompression of word sequences (Jeż, 2016), used to assign an anchor to every window.

Each level first compresses every run of equal symbols into one symbol. It then partitions the
alphabet into left and right symbols and compresses every left-right pair into one symbol.
A symbol's name is a hash of what it replaces, and its side is one bit of that hash, so all tasks
in a cluster compute the same names and sides without a shared dictionary.

Every symbol tracks its *context*: the range of words its creation depends on. A symbol whose
context lies inside a window is interior to it, and appears at the same position in every copy of
that window. A window's anchor is its best interior symbol, so equal windows have equal anchors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from viewtally.llm.arrays import (
    combine_hashes,
    offsets_to_row_indices,
    concat_ranges,
    window_hashes,
)

WINDOWS_PER_BATCH = 1 << 16

_RUN_FLAG = np.uint64(1 << 62)
_INDEX_BITS = 32


class Symbols(NamedTuple):
    """Symbols that each cover the words ``[start, end)`` and have the context ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, index: np.ndarray) -> "Symbols":
        return Symbols(*(field[index] for field in self))


class Segments(NamedTuple):
    """Spans of ``count`` consecutive windows that share an anchor, from word ``first`` of a text.

    The ``digest`` covers every word of those windows.
    """

    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def iter_segment_batches(
    words: np.ndarray,
    offsets: np.ndarray,
    window: int,
    batch_size: int = WINDOWS_PER_BATCH,
) -> Iterator[Segments]:
    """Yield segments for ``batch_size`` windows at a time, to bound memory use on long texts.

    An anchor depends only on its window, so batch boundaries may split segments but do not change
    anchors.
    """
    for start in range(0, len(words) - window + 1, batch_size):
        end = min(start + batch_size + window - 1, len(words))
        segments = build_anchored_segments(
            words[start:end], np.clip(offsets, start, end) - start, window
        )
        yield segments._replace(
            first=segments.first + np.maximum(start - offsets[segments.text], 0)
        )


def build_anchored_segments(
    words: np.ndarray, offsets: np.ndarray, window: int
) -> Segments:
    """Group the windows of all texts, given as word hashes and offsets, into segments.

    Texts are recompressed as one sequence: a symbol that depends on two texts is never interior to
    a window. A window with no long interior symbol, such as one inside a long run of a single
    word, uses its own hash as its anchor.
    """
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    hashes = window_hashes(words, window)[starts]
    target_length = max(window // 4, 2)
    symbols = build_high_level_symbols(
        words, shortest=max(target_length // 2, 2), longest=target_length
    )
    symbols = symbols.at(np.flatnonzero(symbols.high - symbols.low <= window))
    best_indices = _find_best_interior_symbols(
        symbols, len(words), window, target_length
    )[starts]

    is_head = (
        (np.diff(starts, prepend=-2) != 1)
        | (np.diff(best_indices, prepend=-1) != 0)
        | (best_indices < 0)
    )
    heads = np.flatnonzero(is_head)
    anchors = hashes[heads]
    has_symbol = best_indices[heads] >= 0
    best = symbols.at(best_indices[heads][has_symbol])
    # The context's first and last words are also in the window; hashing them in reduces chance matches.
    anchors[has_symbol] = combine_hashes(
        best.name, combine_hashes(words[best.low], words[best.high - 1])
    )
    text_indices = offsets_to_row_indices(offsets)[starts[heads]]
    counts = np.diff(heads, append=len(starts))
    digests = np.add.reduceat(hashes, heads)
    return Segments(
        text_indices, starts[heads] - offsets[text_indices], counts, anchors, digests
    )


def build_high_level_symbols(words: np.ndarray, shortest: int, longest: int) -> Symbols:
    """Return symbols of at least ``shortest`` words, from levels up to mean length ``longest``.

    Symbols are ordered by level and then by position, so the order is the same in every copy.
    """
    start = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, start, start + 1, start, start + 1)
    collected = [symbols.at(slice(0))]
    # Each level shortens the sequence by about a quarter.
    for level in range(
        int(np.ceil(np.log(longest) / np.log(4 / 3))) if len(words) else 0
    ):
        symbols, runs = _compress_runs(symbols, words)
        symbols, pairs = _compress_pairs(symbols, level)
        collected += [
            new.at(np.flatnonzero(new.end - new.start >= shortest))
            for new in (runs, pairs)
        ]
    return Symbols(*map(np.concatenate, zip(*collected)))


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, Symbols]:
    """Compress each maximal run into one symbol. Return the full sequence and the new symbols."""
    is_head = np.concatenate([[True], symbols.name[1:] != symbols.name[:-1]])
    heads = np.flatnonzero(is_head)
    tails = np.append(heads[1:], len(is_head)) - 1
    name = symbols.name[heads]
    start = symbols.start[heads]
    low = symbols.low[heads]
    end = symbols.end[tails]
    high = symbols.high[tails]

    # One adjacent word usually determines a run's boundary. Otherwise, use the adjacent symbol's context.
    prev_low = symbols.low[tails[:-1]]
    next_high = symbols.high[heads[1:]]
    left_bound = np.where(
        words[start[1:] - 1] == words[end[1:] - 1], prev_low, start[1:] - 1
    )
    right_bound = np.where(
        words[end[:-1]] == words[start[:-1]], next_high, end[:-1] + 1
    )
    low = np.minimum(low, np.concatenate([[-1], left_bound], dtype=np.int32))
    high = np.maximum(
        high, np.concatenate([right_bound, [len(words) + 1]], dtype=np.int32)
    )

    runs = np.flatnonzero(tails > heads)
    name[runs] = combine_hashes(
        name[runs], (tails[runs] - heads[runs]).view(np.uint64) + _RUN_FLAG
    )
    result = Symbols(name, start, end, low, high)
    return result, result.at(runs)


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, Symbols]:
    """Compress each left-right pair into one symbol. Return the full sequence and the new symbols."""
    name, start, end, low, high = symbols
    is_left = name & np.uint64(1 << level) == 0
    # Paired or not, a left symbol depends on the next symbol and a right symbol on the previous one.
    extended_low = np.minimum(low, np.concatenate([[-1], low[:-1]], dtype=np.int32))
    extended_high = np.maximum(
        high, np.concatenate([high[1:], [end[-1] + 1]], dtype=np.int32)
    )
    low = np.where(is_left, low, extended_low)
    high = np.where(is_left, extended_high, high)

    lefts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    rights = lefts + 1
    name = name.copy()
    end = end.copy()
    name[lefts] = combine_hashes(name[lefts], name[rights])
    end[lefts], low[lefts] = end[rights], low[rights]
    keep_mask = np.ones(len(name), bool)
    keep_mask[rights] = False
    merged = Symbols(name, start, end, low, high)
    return merged.at(np.flatnonzero(keep_mask)), merged.at(lefts)


def _find_best_interior_symbols(
    symbols: Symbols, num_words: int, window: int, target_length: int
) -> np.ndarray:
    """Return the index of the best interior symbol for the window at each word, or -1 if none.

    Symbols rank by length, capped at ``target_length``, because longer symbols are rarer. Ties go
    to the narrowest context, which fits in the most windows. The range maximum uses a reverse
    sparse table: each symbol is written to two overlapping power-of-two ranges of windows, and
    the maxima are propagated from longer ranges to shorter ones.
    """
    coverage = window + 1 - (symbols.high - symbols.low)
    scores = (
        np.minimum(symbols.end - symbols.start, target_length).astype(np.int64)
        * (window + 1)
        + coverage
    )
    packed_scores = scores << _INDEX_BITS | np.arange(1, len(scores) + 1)
    start = np.maximum(symbols.high - window, 0)
    stop = symbols.low + 1

    best = np.zeros(num_words + window, np.int64)
    for span in (1 << power for power in reversed(range(window.bit_length()))):
        best[span:] = np.maximum(best[span:], best[:-span])
        indices = np.flatnonzero((stop - start) // span == 1)
        np.maximum.at(best, start[indices], packed_scores[indices])
        np.maximum.at(best, stop[indices] - span, packed_scores[indices])
    return (best & ((1 << _INDEX_BITS) - 1)) - 1
