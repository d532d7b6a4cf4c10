"""Compute a bin-packing plan for sequences from a histogram of chunk lengths.

The cost depends on the sequence capacity, not on the number of chunks.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]


class PieceInventory:
    """Counts of unassigned chunks by length, with an index of sums of up to three lengths.

    ``_ways[k][total]`` counts the ordered k-tuples of available lengths that sum to ``total``, so
    one lookup tells whether a gap can be filled. It is updated whenever a length is exhausted.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = +Counter(counts)
        available = np.zeros(capacity + 1, np.int64)
        available[list(self.counts)] = 1
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0], available]
        for _ in range(2):
            self._ways.append(np.convolve(self._ways[-1], available)[: capacity + 1])

    def copies(self, pattern: Pattern) -> int:
        """Return how many copies of ``pattern`` can be built from the remaining chunks."""
        return min(
            self.counts[length] // required
            for length, required in Counter(pattern).items()
        )

    def take(self, pattern: Pattern, copies: int) -> None:
        """Remove the chunks used by ``copies`` instances of ``pattern``."""
        for length, required in Counter(pattern).items():
            self.counts[length] -= required * copies
            if not self.counts[length]:
                self._forget(length)

    def _forget(self, length: int) -> None:
        """Remove tuples containing ``length`` one, two or three times from the index."""
        for k, coefficients in ((1, [1]), (2, [2, 1]), (3, [3, 3, 1])):
            for occurrences, coefficient in enumerate(coefficients, 1):
                affected = self._ways[k][occurrences * length :]
                affected -= coefficient * self._ways[k - occurrences][: len(affected)]

    def complements(self, gap: int) -> Iterator[Pattern]:
        """Yield combinations of available lengths that sum to ``gap``.

        Combinations are ordered by fewest parts, then by most balanced split. This saves short
        chunks, which are the easiest to place, for last.
        """
        for num_parts in range(4):
            yield from self._splits(gap, num_parts, 1)

    def _splits(self, gap: int, num_parts: int, min_length: int) -> Iterator[Pattern]:
        if not self._ways[num_parts][gap]:
            return
        if num_parts <= 1:
            yield (gap,) * num_parts
            return
        lengths = np.arange(gap // num_parts, min_length - 1, -1)
        feasible = (self._ways[1][lengths] > 0) & (
            self._ways[num_parts - 1][gap - lengths] > 0
        )
        for length in lengths[feasible].tolist():
            for rest in self._splits(gap - length, num_parts - 1, length):
                yield (*rest, length)


def _find_exact_fits(inventory: PieceInventory, capacity: int) -> Counter[Pattern]:
    """Combine each chunk, longest first, with up to three others to fill a sequence exactly."""
    plan = Counter()
    for length in sorted(inventory.counts, reverse=True):
        while inventory.counts[length]:
            candidates = (
                (length, *rest) for rest in inventory.complements(capacity - length)
            )
            pattern = next(filter(inventory.copies, candidates), None)
            if pattern is None:
                break
            plan[pattern] = inventory.copies(pattern)
            inventory.take(pattern, plan[pattern])
    return plan


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing, batching equal lengths and identical sequences."""
    bins: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect.bisect_left(bins, (length,))
            is_new = index == len(bins)
            free_space, pattern, copies = (
                (capacity, (), remaining) if is_new else bins.pop(index)
            )
            per_bin = min(free_space // length, remaining)
            bins_used = min(copies, remaining // per_bin)
            bisect.insort(
                bins,
                (
                    free_space - per_bin * length,
                    pattern + (length,) * per_bin,
                    bins_used,
                ),
            )
            if bins_used < copies and not is_new:
                bisect.insort(bins, (free_space, pattern, copies - bins_used))
            remaining -= bins_used * per_bin
    plan = Counter()
    for _, pattern, copies in bins:
        plan[pattern] += copies
    return plan


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per length pattern, using exact fits first, then best fit."""
    inventory = PieceInventory(counts, capacity)
    return _find_exact_fits(inventory, capacity) + best_fit_decreasing(
        inventory.counts, capacity
    )
