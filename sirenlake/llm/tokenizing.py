"""Run a Hugging Face ``tokenizers`` tokenizer inside a Spark task."""

import functools
import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sirenlake.llm import arrays
from sirenlake.llm.word_cache import TOKEN_IDS_TYPE, WordCache

_DELIMITERS = " \n.,"
# Words that can be concatenated without changing their token ids.
_JOINABLE_PATTERN = r"\A[ \n]([!-~]|[\xC3-\xDF][\x80-\xBF])+\z"


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(
        arrays.decode_utf8(texts), add_special_tokens=False
    )
    return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)


def _find_byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word boundaries between adjacent bytes.

    A boundary falls between a visible character and a space or newline, or between a letter and a
    period or comma. Outside ASCII, only U+00C0 to U+07FF are known to be visible.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    space, newline, period, comma = (after == ord(char) for char in _DELIMITERS)
    return is_visible & (space | newline) | ((before | 0x20) - ord("a") < 26) & (
        period | comma
    )


def _encode_words(
    tokenizer: Tokenizer, token_lengths: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode words, concatenating most of them into one text to halve the per-word cost."""
    joinable = pc.match_substring_regex(words, _JOINABLE_PATTERN).to_numpy(
        zero_copy_only=False
    )
    data, offsets = arrays.flatten_bytes(words.filter(joinable))
    ids = _encode_texts(tokenizer, pa.array([data.tobytes()])).values
    starts = np.searchsorted(
        arrays.lengths_to_offsets(token_lengths[ids.to_numpy()]), offsets
    )
    joinable_ids = pa.ListArray.from_arrays(starts.astype(np.int32), ids)
    encoded = pa.concat_arrays(
        [_encode_texts(tokenizer, words.filter(~joinable)), joinable_ids]
    )
    return encoded.take(np.argsort(np.argsort(joinable, kind="stable")))


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes UTF-8 texts as token ids, cached per Python worker.

    Byte-level tokenizers encode word by word when that produces the same ids.
    """
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already uses every core.
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    may_span_words = any(
        set(_DELIMITERS) & set(token["content"])
        or token["rstrip"]
        or not token["content"].isascii()
        for token in config["added_tokens"]
    )
    pre_tokenizer_items = (config["pre_tokenizer"] or {}).items()
    if (
        config["normalizer"]
        or may_span_words
        or not byte_level.items() <= pre_tokenizer_items
    ):
        return functools.partial(_encode_texts, tokenizer)

    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    encode_words = functools.partial(_encode_words, tokenizer, token_lengths)
    return WordCache(_find_byte_level_boundaries, encode_words).encode
