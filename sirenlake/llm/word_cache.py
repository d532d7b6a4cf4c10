"""Cache token ids per distinct word, for tokenizers that never merge across word boundaries."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sirenlake.llm import arrays

SLICE_BYTES = 1 << 22
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_MAX_CACHE_BYTES = 1 << 24
_WORD_BATCH_SIZE = 4096


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR`` if it is set.

    The file is only needed on the submitting machine; its contents are shipped with the job.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class WordCache:
    """Encodes texts word by word, caching up to 16 MB of the most frequently used words.

    ``find_boundaries`` returns a mask of the adjacent byte pairs where a text can be split.
    ``encode_words`` takes distinct words in sorted order and returns the token ids of each.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.ListArray],
    ) -> None:
        self._borders = find_boundaries
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._uses = np.zeros(0)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text, or an empty list for a null text."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._borders(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        num_cached = len(self._words)

        all_words = pa.concat_arrays(
            [self._words, arrays.to_binary_array(data, boundaries)]
        )
        all_words = all_words.dictionary_encode()
        words = all_words.dictionary
        word_indices = all_words.indices[num_cached:].to_numpy()
        ids = pa.concat_arrays([self._ids, self._encode_new(words[num_cached:])])
        self._remember(words, ids, np.bincount(word_indices, minlength=len(words)))
        ids_per_word = ids.take(word_indices)
        text_offsets = ids_per_word.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(text_offsets, ids_per_word.values)

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        batches = [self._ids[:0]]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batches.append(
                self._encode_words(words.take(order[start : start + _WORD_BATCH_SIZE]))
            )
        return pa.concat_arrays(batches).take(pc.sort_indices(order))

    def _remember(self, words: pa.Array, ids: pa.ListArray, counts: np.ndarray) -> None:
        counts = counts + 0.95 * np.pad(self._uses, (0, len(counts) - len(self._uses)))
        if words.nbytes + ids.nbytes > _MAX_CACHE_BYTES:
            sizes = (
                12
                + pc.binary_length(words).to_numpy()
                + 4 * ids.value_lengths().to_numpy()
            )
            retained = np.argsort(-counts / sizes)
            retained = np.sort(
                retained[np.cumsum(sizes[retained]) <= 0.75 * _MAX_CACHE_BYTES]
            )
            words = words.take(retained)
            ids = ids.take(retained)
            counts = counts[retained]
        self._words, self._ids, self._uses = words, ids, counts
