"""Sequence packing plans computed from a histogram of piece lengths.

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without
cross-contamination" (2021). Runtime and plan size depend on the window size, not the piece count.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

PackingPlan = list[tuple[Counter, int]]
"""Pairs of a pack (piece counts by length for one window) and the number of windows that use it."""

# Short pieces can fill any remaining gap later, so they are down-weighted in the least-squares fit.
_SHORT_SHARE, _SHORT_WEIGHT = 1 / 16, 0.05


def plan_windows(
    histogram: Mapping[int, int], window: int, depth: int, bins: int
) -> PackingPlan:
    """Plan the packing of all pieces in ``histogram``, which maps lengths <= ``window`` to counts.

    Lengths are rounded up into ``bins`` bins. Non-negative least squares finds a repeat count for
    each combination of at most ``depth`` bins that fills a window. The counts are rounded and each
    combination is assigned actual lengths. Remaining pieces are packed greedily, longest first.
    """
    bins = min(bins, window)
    bin_counts = np.zeros(bins)
    for length, count in histogram.items():
        bin_counts[(length * bins - 1) // window] += count
    combinations = list(integer_partitions(bins, depth, bins))
    packing_matrix = np.array(
        [
            np.bincount(combination, minlength=bins + 1)[1:]
            for combination in combinations
        ]
    ).T
    weights = np.where(
        np.arange(1, bins + 1) <= _SHORT_SHARE * bins, _SHORT_WEIGHT, 1.0
    )
    repeats = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], bin_counts * weights
        )
    )

    unassigned = _UnassignedPieces(histogram)
    plan = []
    for index in np.flatnonzero(repeats):
        remaining = int(repeats[index])
        while remaining and (
            pack := unassigned.filling_like(combinations[index], window, bins)
        ):
            plan.append(unassigned.take(unassigned.topped_up(pack, window), remaining))
            remaining -= plan[-1][1]
    while unassigned.lengths:
        plan.append(unassigned.take(unassigned.topped_up(Counter(), window)))
    return plan


def integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield partitions of ``total`` into at most ``max_parts`` descending parts <= ``max_value``."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_value), (total - 1) // max_parts, -1):
        for rest in integer_partitions(total - first, max_parts - 1, first):
            yield first, *rest


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``||matrix @ x - target||`` (Lawson and Hanson)."""
    solution = np.zeros(matrix.shape[1])
    passive = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-10 * max(np.abs(target).max(), 1)
    error = np.inf
    while (residual := target - matrix @ solution) @ residual < error:
        error = residual @ residual
        neg_gradient = np.where(passive, 0, residual @ matrix)
        if neg_gradient.max() <= tolerance:
            break
        passive[neg_gradient.argmax()] = True
        while passive.any():
            current = solution[passive]
            candidate = np.linalg.lstsq(matrix[:, passive], target)[0]
            if not (infeasible := candidate < 0).any():
                solution[passive] = candidate
                break
            solution[passive] += (
                current[infeasible] / (current - candidate)[infeasible]
            ).min() * (candidate - current)
            passive &= solution > tolerance
            solution[~passive] = 0
    return solution


class _UnassignedPieces:
    """Counts, by length, of the pieces not yet assigned to a pack."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = {length: count for length, count in histogram.items() if count}
        self.lengths = sorted(self.counts)

    def filling_like(
        self, combination: tuple[int, ...], window: int, bins: int
    ) -> Counter | None:
        """Build a pack with one piece per bin in ``combination``, or return ``None`` if impossible.

        The last piece may also use any capacity left by the others.
        """
        pack, capacity = Counter(), window
        for position, bin_size in enumerate(combination, 1):
            length = self._longest(
                capacity if position == len(combination) else bin_size * window // bins,
                pack,
            )
            if length * bins <= (bin_size - 1) * window:
                return None
            pack[length] += 1
            capacity -= length
        return pack

    def topped_up(self, pack: Counter, window: int) -> Counter:
        """Fill ``pack`` in place with the longest pieces that still fit, and return it."""
        capacity = window - sum(length * count for length, count in pack.items())
        while length := self._longest(capacity, pack):
            count = min(capacity // length, self.counts[length] - pack[length])
            pack[length] += count
            capacity -= length * count
        return pack

    def take(self, pack: Counter, max_repeats: float = np.inf) -> tuple[Counter, int]:
        """Allocate pieces to as many copies of ``pack`` as possible, up to ``max_repeats``."""
        repeats = min(
            max_repeats,
            *(self.counts[length] // count for length, count in pack.items()),
        )
        for length, count in pack.items():
            self.counts[length] -= repeats * count
            if not self.counts[length]:
                self.lengths.remove(length)
        return pack, repeats

    def _longest(self, max_length: int, reserved: Counter) -> int:
        for index in reversed(range(bisect_right(self.lengths, max_length))):
            if self.counts[length := self.lengths[index]] > reserved[length]:
                return length
        return 0
