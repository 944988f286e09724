"""Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, 2010), with escapes.

The top four bits of a 64-bit word select how many ids are packed into the other 60 bits. A slot
with all bits set is an escape: its id is stored in a separate list, so one large id does not force
wide slots on its neighbours. Words never cross a block boundary, and encoding and decoding are
vectorized across blocks.
"""

from typing import NamedTuple

import numpy as np

from viewtally.llm.arrays import offsets_of, concat_ranges

BLOCK_IDS = 1024

# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SELECTOR_SHIFT = np.uint64(60)
_COUNTS_LCM = int(np.lcm.reduce(COUNTS))


class EncodedBlocks(NamedTuple):
    """Encoded blocks, with the number of words and escaped ids in each."""

    words: np.ndarray
    escapes: np.ndarray
    word_counts: np.ndarray
    escape_counts: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode ids in blocks of ``BLOCK_IDS``. The last block is zero-padded."""
    num_blocks = -(-len(ids) // BLOCK_IDS)
    stride = BLOCK_IDS + int(COUNTS[0])
    padded_ids = np.zeros((num_blocks, stride), np.uint32)
    padded_ids[:, :BLOCK_IDS] = np.pad(ids, (0, -len(ids) % BLOCK_IDS)).reshape(
        num_blocks, BLOCK_IDS
    )
    best_selectors = _choose_selectors(padded_ids)

    is_word_start = np.zeros((num_blocks, BLOCK_IDS), bool)
    block = np.arange(num_blocks)
    position = np.zeros(num_blocks, np.int64)
    while len(block):
        is_word_start[block, position] = True
        position = position + COUNTS[best_selectors[block, position]]
        block = block[position < BLOCK_IDS]
        position = position[position < BLOCK_IDS]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors.ravel()[starts]
    starts += starts // BLOCK_IDS * (stride - BLOCK_IDS)
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    is_escaped = np.zeros(padded_ids.size, bool)
    for word_indices, shifts, slot_mask in _group_by_selector(selectors):
        slots = starts[word_indices] + np.arange(len(shifts))[:, None]
        values = np.minimum(padded_ids.ravel()[slots], slot_mask)
        is_escaped[slots[values == slot_mask]] = True
        words[word_indices] |= np.bitwise_or.reduce(values << shifts)
    escape_counts = np.count_nonzero(is_escaped.reshape(padded_ids.shape), axis=1)
    return EncodedBlocks(
        words,
        padded_ids.ravel()[is_escaped],
        np.count_nonzero(is_word_start, 1),
        escape_counts,
    )


def decode(
    words: np.ndarray, escapes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Decode consecutive blocks into ``BLOCK_IDS`` ids each."""
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = offsets_of(COUNTS[selectors])
    ids = np.zeros(starts[-1], np.uint32)
    is_escaped = np.zeros(starts[-1], bool)
    for word_indices, shifts, slot_mask in _group_by_selector(selectors):
        slots = starts[word_indices] + np.arange(len(shifts))[:, None]
        values = (words[word_indices] >> shifts) & slot_mask
        ids[slots] = values
        is_escaped[slots[values == slot_mask]] = True
    ids[is_escaped] = escapes
    block_starts = starts[offsets_of(word_counts)[:-1]]
    return ids[concat_ranges(block_starts, np.full(len(word_counts), BLOCK_IDS))]


def _group_by_selector(
    selectors: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray, np.uint64]]:
    """Return the word indices, slot shifts and slot bitmask for each selector with a payload."""
    return [
        (
            np.flatnonzero(selectors == selector),
            np.arange(0, count * width, width, dtype=np.uint64)[:, None],
            np.uint64((1 << width) - 1),
        )
        for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist()))
        if width
    ]


def _choose_selectors(padded_ids: np.ndarray) -> np.ndarray:
    """Return the selector that uses the fewest bits per id for a word starting at each position."""
    min_cost = np.full((len(padded_ids), BLOCK_IDS), np.iinfo(np.uint32).max, np.uint32)
    remaining = np.arange(BLOCK_IDS, 0, -1, dtype=np.uint32)
    for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        escape_counts = _window_sums(
            (padded_ids >= max((1 << width) - 1, 1)).view(np.uint8), count
        )
        # Costs are in half words per id, with the selector packed into the low bits. A word costs
        # two and an escape one. Zero-run selectors have no slots, so they cannot encode escapes.
        unit_cost = _COUNTS_LCM // np.minimum(remaining, count) * len(COUNTS)
        cost = escape_counts * (unit_cost if width else np.uint32(1 << 20))
        cost += 2 * unit_cost + selector
        np.minimum(min_cost, cost, out=min_cost)
    return min_cost.astype(np.uint8) & np.uint8(len(COUNTS) - 1)


def _window_sums(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the set flags in the window of size ``width`` starting at each position of a block."""
    sums = np.zeros((len(flags), BLOCK_IDS), np.uint8)
    covered = 0
    span = 1
    while True:
        if width & span:
            sums += flags[:, covered : covered + BLOCK_IDS]
            covered += span
        if covered == width:
            return sums
        flags = flags[:, :-span] + flags[:, span:]
        span = 2 * span
