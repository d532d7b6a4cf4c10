"""Numpy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ROW_BITS = 12


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches to ``2**ROW_BITS`` rows and ``max_bytes`` of a column, or to one longer row."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            fitting = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            count = int(np.clip(fitting, 1, 1 << ROW_BITS))
            yield batch.slice(start, count)
            start += count


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values one after another, and their offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_utf8(values: pa.Array | pa.ChunkedArray) -> list[str]:
    """UTF-8 values as strings. Null is empty, and a damaged character is U+FFFD."""
    contents = values.fill_null(b"").to_numpy(zero_copy_only=False)
    return [content.decode(errors="replace") for content in contents]


def group_values_by_row(
    rows: np.ndarray, values: np.ndarray | pa.Array, count: int
) -> pa.ListArray:
    """One list for each of ``count`` rows, from values in ascending order of their ``rows``."""
    offsets = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before. The first does."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and the length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers: the finaliser of SplitMix64."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class ValueCounter:
    """Counts numbers that arrive in blocks, in memory proportional to the distinct ones."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []

    def __len__(self) -> int:
        return sum(len(values) for values, _ in self._parts)

    def add(self, values: np.ndarray) -> None:
        """Count a block of numbers."""
        self._parts.append(run_length_encode(np.sort(values)))
        if len(self) > 4 * len(self._parts[0][0]):
            self._parts = [self.result()]

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct numbers in ascending order, and their counts."""
        if len(self._parts) == 1:
            return self._parts[0]
        values, counts = map(np.concatenate, zip(*self._parts))
        order = np.argsort(values, kind="stable")
        starts = np.flatnonzero(run_start_mask(values[order]))
        return values[order[starts]], np.add.reduceat(counts[order], starts)


class Words(NamedTuple):
    """The words of some texts: each one's ``row``, and its ``number`` in ``vocabulary``."""

    row: np.ndarray
    number: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split at spaces and U+0009 to U+000D, after lower-casing A to Z if asked to."""
        texts = to_binary_array(*flatten_bytes(texts)).view(pa.large_string())
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        words = split.flatten().view(pa.large_binary())
        real = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        rows = pc.list_parent_indices(split).to_numpy()
        return cls(rows[real], encoded.indices.to_numpy()[real], encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """A hash for each word number, which is the same in every task. Number -1 has one too."""
        vocabulary = [*self.vocabulary.to_numpy(zero_copy_only=False), b""]
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Number the rows of a matrix from 0, so that exactly the equal ones get equal numbers."""
    kind = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        kind, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    return rows.dictionary_encode().indices.to_numpy()
