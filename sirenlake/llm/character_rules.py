"""Byte-level transducer for SentencePiece character normalization rules, such as NFKC.

A model serializes the rules as the trie size, a double-array trie (Aoe, 1989) of input patterns,
and the null-terminated replacement strings. Trie traversal is vectorized over all byte positions
in a batch of texts, so the number of steps is bounded by the byte length of the longest rule.
"""

import numpy as np
import pyarrow as pa

from sirenlake.llm import arrays

# Bit fields of a 32-bit trie unit. A leaf stores the offset of its replacement string instead.
_LABEL = 0xFF
_ACCEPTS = 1 << 8
_FAR = 1 << 9
_JUMP_SHIFT = 10
_LEAF = 1 << 31


class CharacterRules:
    """Normalizes text using leftmost-longest rule matching."""

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        self._labels = units & (_LEAF | _LABEL)
        self._accepts = units & _ACCEPTS > 0
        self._jumps = (units >> _JUMP_SHIFT) * np.where(units & _FAR, 256, 1)

        outputs = charsmap[4 + trie_size :].split(b"\0")
        output_offsets = arrays.lengths_to_offsets(
            np.array([len(output) + 1 for output in outputs])
        )
        self._outputs = pa.array(outputs, pa.large_binary())
        self._output_numbers = np.searchsorted(output_offsets, units & ~_LEAF)

    def rewrite(self, texts: pa.Array) -> pa.Array:
        """Apply the normalization rules to UTF-8 texts. Nulls become empty values."""
        data, offsets = arrays.flatten_bytes(texts)
        ends, output_indices = self._longest_matches(data, offsets)
        starts = _drop_overlapping_matches(ends)

        boundaries = np.unique(np.concatenate([offsets, starts, ends[starts]]))
        segments = pa.concat_arrays(
            [self._outputs, arrays.to_binary_array(data, boundaries)]
        )
        segment_indices = np.arange(len(self._outputs), len(segments))
        segment_indices[np.searchsorted(boundaries, starts)] = output_indices[starts]
        normalized_data, segment_offsets = arrays.flatten_bytes(
            segments.take(segment_indices)
        )
        return arrays.to_binary_array(
            normalized_data, segment_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _longest_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest match's end offset (0 if none) and output index at each position."""
        matches = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        states = np.full(len(data), self._jumps[0])
        length = 0
        while len(starts):
            input_bytes = data[starts + length]
            length = length + 1
            unit_indices = states ^ input_bytes
            has_transition = self._labels[unit_indices] == input_bytes
            states = unit_indices ^ self._jumps[unit_indices]
            is_match = has_transition & self._accepts[unit_indices]
            match_starts = starts[is_match]
            matches[:, match_starts] = (
                match_starts + length,
                self._output_numbers[states[is_match]],
            )
            is_active = has_transition & (starts + length < text_ends)
            starts = starts[is_active]
            text_ends = text_ends[is_active]
            states = states[is_active]
        return matches


def _drop_overlapping_matches(ends: np.ndarray) -> np.ndarray:
    """Greedily select non-overlapping matches from left to right and return their start offsets."""
    starts = np.flatnonzero(ends)
    selected_starts = []
    last_end = 0
    for start, end in zip(starts.tolist(), ends[starts].tolist()):
        if start >= last_end:
            selected_starts.append(start)
            last_end = end
    return np.array(selected_starts, np.int64)
