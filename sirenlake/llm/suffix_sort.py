"""Sort selected suffixes of a byte string within a task, using polynomial hashes to compare them.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common
extension (LCE) of two suffixes, and the next byte determines their order. Comparisons are
vectorized within each mergesort step. The result is then verified against the raw bytes.
"""

from collections.abc import Callable

import numpy as np

from sirenlake.llm import arrays

HASH_BASE = 0x9E3779B97F4A7C15

Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Suffixes:
    """Suffixes of ``data`` that begin at ``starts`` and are truncated to ``lengths``."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = HASH_BASE,
    ) -> None:
        self._starts, self._lengths = starts, lengths
        self._width = int(lengths.max(initial=0)) + 1
        self._data = np.concatenate([data, np.zeros(self._width, np.uint8)])
        powers = np.cumprod(np.full(len(data) + 1, base, np.uint64))
        self._scales = powers[starts]
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers[:-1] * data, out=self._prefixes[1:])

    def sort(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and LCP array, sorting within each run of equal ``groups``.

        The LCP array holds each suffix's longest common prefix length with its predecessor, or -1
        at the start of a group. Falls back to exact comparison if a hash collision breaks the order.
        """
        is_group_start = arrays.run_start_mask(groups)
        non_start_indices = np.flatnonzero(~is_group_start)
        for lce_fn in (self._hashed_extension, self._exact_extension):
            order = self._mergesort(is_group_start, lce_fn)
            previous = order[non_start_indices - 1]
            current = order[non_start_indices]
            lce = self._exact_extension(current, previous)
            if not self._less(current, previous, lce).any():
                break
        lcp_array = np.full(len(order), -1)
        lcp_array[non_start_indices] = lce
        return order, lcp_array

    def _hashed_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lce = np.minimum(self._lengths[a], self._lengths[b])
        mismatches = np.flatnonzero(~self._agreement(a, b)(lce))
        hashes_match = self._agreement(a[mismatches], b[mismatches])
        low = np.zeros(len(mismatches), np.int64)
        high = lce[mismatches]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            is_match = hashes_match(middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle)
        lce[mismatches] = low
        return lce

    def _agreement(
        self, a: np.ndarray, b: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a predicate that compares each pair's prefix hashes at the given lengths."""
        prefix_hashes = self._prefixes
        start_a = self._starts[a]
        start_b = self._starts[b]
        start_hash_a = prefix_hashes[start_a]
        start_hash_b = prefix_hashes[start_b]
        scale_a = self._scales[a]
        scale_b = self._scales[b]
        return lambda length: (
            (prefix_hashes[start_a + length] - start_hash_a) * scale_b
            == (prefix_hashes[start_b + length] - start_hash_b) * scale_a
        )

    def _exact_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(self._data, self._width)
        is_mismatch = windows[self._starts[a]] != windows[self._starts[b]]
        is_mismatch[
            np.arange(len(a)), np.minimum(self._lengths[a], self._lengths[b])
        ] = True
        return is_mismatch.argmax(axis=1)

    def _less(self, a: np.ndarray, b: np.ndarray, lce: np.ndarray) -> np.ndarray:
        byte_is_less = (
            self._data[self._starts[a] + lce] < self._data[self._starts[b] + lce]
        )
        return (lce < self._lengths[b]) & ((lce == self._lengths[a]) | byte_is_less)

    def _mergesort(self, is_group_start: np.ndarray, lce_fn: Extension) -> np.ndarray:
        """Merge runs bottom-up, binary searching the left run for each suffix of the right run."""
        indices = np.arange(len(is_group_start))
        index_in_group = indices - np.maximum.accumulate(
            np.where(is_group_start, indices, 0)
        )
        order, width = indices, 1
        while len(right := np.flatnonzero(index_in_group & width)):
            high = right - (index_in_group[right] & width - 1)
            low = high - width
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) >> 1
                a, b = order[right[active]], order[middle]
                is_less = self._less(a, b, lce_fn(a, b))
                high[active[is_less]] = middle[is_less]
                low[active[~is_less]] = middle[~is_less] + 1
            sort_keys = 2 * indices + 1
            sort_keys[right] = 2 * low
            order = order[np.argsort(sort_keys, kind="stable")]
            width = 2 * width
        return order
