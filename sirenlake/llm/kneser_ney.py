"""Per-language n-gram models with interpolated modified Kneser-Ney smoothing.

Estimates follow Chen and Goodman (1998). Symbols are UTF-8 bytes, so any script works without a
tokenizer and map-side aggregation shrinks each task's counts about 100x before the shuffle.

Each n-gram's probability and backoff are combined into a single weight, as in Heafield et al.,
"Language model rest costs and space-efficient storage" (2012). The log probability of a text is
then the sum of its n-gram weights across all orders, regardless of where they are looked up.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenlake.llm import arrays
from sirenlake.llm.frames import (
    KEY,
    KEY_SCHEMA,
    document_key,
    alias_columns,
    text_bytes,
)
from sirenlake.llm.runtime import Batches, Store, keep, map_batches, workspace

MAX_ORDER = 5

# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
_START, _END = 0xFE, 0xFF
_ALPHABET_SIZE = 256
_NGRAM_BITS = 8 * MAX_ORDER
_BLOCK_BYTES = 1 << 20
_MAX_PENDING_NGRAMS = 1 << 21
# Weights are stored in fixed point so that sums do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-20


def language_key() -> Column:
    """Hash ``lang`` into the model's language key. Null is treated as its own language."""
    return F.xxhash64("lang")


def _iter_tagged_ngrams(
    texts: pa.Array, tags: np.ndarray, order: int, shift: int
) -> Iterator:
    """Yield blocks of n-grams, each shifted left by ``shift`` and ORed with its text's tag.

    One n-gram ends at each text's start marker, at each of its bytes, and at its end marker.
    """
    data, offsets = arrays.flatten_bytes(texts)
    markers = np.tile(np.uint8([_START] * order + [_END]), len(tags))
    positions = np.column_stack([offsets[:-1]] * order + [offsets[1:]]).ravel()
    symbols = np.insert(np.minimum(data, _START - 1), positions, markers)
    ends = offsets[1:] + (order + 1) * np.arange(1, len(tags) + 1)
    for start in range(0, len(symbols) - order + 1, _BLOCK_BYTES):
        block = symbols[start : start + _BLOCK_BYTES + order - 1]
        count = len(block) - order + 1
        windows = np.ndarray(count, ">u8", block.tobytes() + bytes(8), strides=1)
        ngrams = windows >> 64 - 8 * order << shift
        ngrams |= np.repeat(tags, np.diff(np.clip(ends - start, 0, count), prepend=0))
        cross_boundary = (ends[:, None] - start - np.arange(1, order)).ravel()
        yield np.delete(
            ngrams, cross_boundary[(cross_boundary >= 0) & (cross_boundary < count)]
        )


def _count_ngrams(batches: Batches, order: int) -> Iterator[list]:
    languages, counter = {}, arrays.ValueCounter()

    def build_output() -> list:
        tagged, counts = counter.result()
        is_predicted = tagged & 0xFF != _START
        tagged = tagged[is_predicted].astype(np.int64)
        language = np.array(list(languages))[tagged >> _NGRAM_BITS]
        return [language, tagged & (1 << _NGRAM_BITS) - 1, counts[is_predicted]]

    for batch in arrays.slice_batches(batches, "text", _BLOCK_BYTES):
        lang_ids = [
            languages.setdefault(key, len(languages))
            for key in batch["language"].tolist()
        ]
        for ngrams in _iter_tagged_ngrams(
            batch["text"], np.uint64(lang_ids) << _NGRAM_BITS, order, 0
        ):
            counter.add(ngrams)
            if len(counter) > _MAX_PENDING_NGRAMS:
                yield build_output()
                counter = arrays.ValueCounter()
    if len(counter):
        yield build_output()


def _ngram_suffix(length: int) -> Column:
    return F.col("gram").bitwiseAND((1 << 8 * length) - 1)


def _compute_adjusted_counts(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return n-grams of every order with their raw (``seen``) and adjusted (``count``) counts.

    Below the highest order, the adjusted count is the continuation count: the number of distinct
    preceding symbols. N-grams at the start of a text have no predecessor and keep their raw count.
    """
    levels = [ngram_counts.withColumns({"n": F.lit(order), "count": F.col("seen")})]
    for n in range(order - 1, 0, -1):
        at_start = F.shiftright("gram", 8 * (n - 1)) == _START
        levels.append(
            levels[-1]
            .groupBy("language", _ngram_suffix(n).alias("gram"))
            .agg(
                F.sum("seen").alias("seen"),
                F.lit(n).alias("n"),
                F.count("*").alias("count"),
            )
            .withColumn(
                "count", F.when(at_start, F.col("seen")).otherwise(F.col("count"))
            )
        )
    return functools.reduce(DataFrame.unionByName, levels)


def _apply_discounts(counts: DataFrame, store: Store) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``backoff`` mass."""
    count_freqs = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    ratio = F.try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * ratio * F.try_divide(
            count_freqs[k + 1], count_freqs[k]
        )
        return F.when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    discounts = counts.groupBy("language", "n").agg(
        F.array(*map(estimate_discount, (1, 2, 3))).alias("by")
    )
    discount = F.element_at("by", F.least("count", F.lit(3)).cast("int"))
    by_context = Window.partitionBy(
        "language", "n", F.shiftright("gram", 8)
    )  # at most 256 rows
    total = F.sum("count").over(by_context)
    return counts.join(store(discounts), ["language", "n"]).select(
        "language",
        "n",
        "gram",
        "seen",
        ((F.col("count") - discount) / total).alias("own"),
        (F.sum(discount).over(by_context) / total).alias("backoff"),
    )


def _compute_log_weights(discounted: DataFrame, order: int) -> DataFrame:
    """Weight each n-gram by its log gain over backing off plus its log backoff as a context."""
    levels = [discounted.where("n = 1").withColumn("lower", F.lit(1 / _ALPHABET_SIZE))]
    for n in range(2, order + 1):
        lower_order = levels[-1].selectExpr(
            "language", "gram AS suffix", "own + backoff * lower AS lower"
        )
        level = discounted.where(F.col("n") == n).withColumn(
            "suffix", _ngram_suffix(n - 1)
        )
        levels.append(level.join(lower_order, ["language", "suffix"]).drop("suffix"))
    gains = functools.reduce(DataFrame.unionByName, levels).selectExpr(
        "language", "n", "gram", "seen", "log1p(own / (backoff * lower)) AS weight"
    )
    backoffs = discounted.groupBy(
        "language", (F.col("n") - 1).alias("n"), F.shiftright("gram", 8).alias("gram")
    ).agg(F.sum("seen").alias("seen"), F.log(F.max("backoff")).alias("weight"))
    return (
        gains.unionByName(backoffs)
        .groupBy("language", "n", "gram")
        .agg(
            F.max("seen").alias("seen"),
            F.rint(F.sum("weight") / _FIXED_POINT_UNIT).cast("int").alias("weight"),
        )
    )


def _hash_ngrams(
    language: np.ndarray, n: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    tagged = (ngrams | np.int64(n) << _NGRAM_BITS) + language
    return arrays.mix64(tagged.view(np.uint64)).view(np.int64)


def _hash_entries(batches: Batches) -> Iterator[list]:
    for batch in batches:
        key = _hash_ngrams(
            *(batch[name].to_numpy() for name in ("language", "n", "gram"))
        )
        yield [key, batch["weight"], batch["seen"]]


def _look_up_weights(
    keys: np.ndarray, head: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return each key's weight (0 if absent) and a mask of the missing keys.

    Keys are sorted first to speed up the binary search.
    """
    hashes, weights = head
    sort_order = np.argsort(keys)
    positions = np.empty(len(keys), np.intp)
    positions[sort_order] = np.searchsorted(hashes, keys[sort_order])
    missing = hashes[positions] != keys
    return np.where(missing, 0, weights[positions]), missing


def _count_words(texts: pa.Array) -> np.ndarray:
    """Count the words (runs of letters and digits) in each text.

    Each character from U+0E00 upward counts as a word, since those scripts rarely use spaces.
    """
    data, offsets = arrays.flatten_bytes(texts)
    in_word = (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    is_start = arrays.run_start_mask(in_word) | (data > 0xE0)
    is_start[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8)
    is_start[offsets[offsets < len(data)]] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_start & in_word), offsets))


def _score_batches(
    batches: Batches, order: int, head: Broadcast, has_tail: bool
) -> Iterator[list]:
    for batch in arrays.slice_batches(batches, "text", _BLOCK_BYTES):
        languages, lang_ids = np.unique(
            batch["language"].to_numpy(), return_inverse=True
        )
        tags = lang_ids << _NGRAM_BITS + arrays.ROW_BITS | np.arange(len(batch))
        counter = arrays.ValueCounter()
        for ngrams in _iter_tagged_ngrams(
            batch["text"], tags.view(np.uint64), order, arrays.ROW_BITS
        ):
            counter.add(ngrams)
        packed_keys, counts = counter.result()
        rows = packed_keys.view(np.int64) & (1 << arrays.ROW_BITS) - 1
        tagged, doc_freqs = arrays.run_length_encode(
            (packed_keys >> arrays.ROW_BITS).view(np.int64)
        )
        language = languages[tagged >> _NGRAM_BITS]

        sums = np.zeros(len(tagged))
        rare = [np.zeros((3, 0), np.int64)]
        for n in range(order + 1):
            # The empty context (n = 0) applies once per prediction. Nothing is predicted after the
            # end marker, so skip it there.
            active = np.flatnonzero((tagged & 0xFF != _END) | (n > 0))
            keys = _hash_ngrams(language[active], n, tagged[active] & (1 << 8 * n) - 1)
            weights, missing = _look_up_weights(keys, head.value)
            sums[active] += weights
            if has_tail:
                lengths = doc_freqs[active[missing]]
                indices = arrays.concat_ranges(
                    arrays.lengths_to_offsets(doc_freqs)[active[missing]], lengths
                )
                rare.append(
                    [rows[indices], np.repeat(keys[missing], lengths), counts[indices]]
                )
        rare = np.hstack(rare)
        rare_rows, *fields = rare[:, np.argsort(rare[0])]
        yield [
            *(batch[name] for name in (*KEY, "language", "symbols")),
            _count_words(batch["text"]),
            np.bincount(rows, np.repeat(sums, doc_freqs) * counts, len(batch)).astype(
                np.int64
            ),
            arrays.group_values_by_row(
                rare_rows,
                pa.StructArray.from_arrays(fields, ["key", "count"]),
                len(batch),
            ),
        ]


@dataclass(frozen=True)
class NgramModel:
    """N-gram weights keyed by a hash of the language and n-gram.

    ``head`` broadcasts the most frequent n-grams as parallel arrays of sorted hashes and weights.
    ``tail`` is a materialized table of the remaining n-grams, or None if there are none.
    """

    order: int
    head: Broadcast
    tail: DataFrame | None

    def score(self, docs: DataFrame, store: Store) -> DataFrame:
        """Compute per-word ``log_perplexity`` for each distinct document key and ``language``.

        This is the negative log probability of the ``text`` bytes and end marker, divided by the
        word count plus one. Punctuation and markup therefore raise the score without adding words.
        Null text is treated as empty. In an unseen language, every byte has probability 1/256.
        """
        inputs = docs.select(
            *alias_columns(document_key()),
            language_key().alias("language"),
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("symbols"),
            text_bytes(),
        )
        scored = map_batches(
            inputs,
            functools.partial(
                _score_batches,
                order=self.order,
                head=self.head,
                has_tail=self.tail is not None,
            ),
            f"{KEY_SCHEMA}, language long, symbols int, words long, total long,"
            "rare array<struct<key: long, count: long>>",
        )
        key_cols = [*KEY, "language"]
        total = F.col("total")
        scored = store(scored.dropDuplicates(key_cols))
        if self.tail is not None:
            tail_sums = (
                scored.select(*key_cols, F.inline("rare"))
                .join(self.tail, "key")
                .groupBy(*key_cols)
                .agg(F.sum(F.col("count") * F.col("weight")).alias("rest"))
            )
            scored = scored.join(tail_sums, key_cols, "left")
            total = total + F.zeroifnull("rest")
        neg_log_prob = (
            F.col("symbols") * math.log(_ALPHABET_SIZE) - total * _FIXED_POINT_UNIT
        )
        return scored.select(
            *key_cols, (neg_log_prob / (F.col("words") + 1)).alias("log_perplexity")
        )


def _find_frequency_cutoff(entries: DataFrame, capacity: int) -> int:
    """Return the lowest power-of-two frequency cutoff that keeps at most ``capacity`` entries."""
    histogram = entries.groupBy(F.length(F.bin("seen")).alias("bits")).count().collect()
    for bits, count in sorted(histogram, reverse=True):
        capacity -= count
        if capacity < 0:
            return 1 << bits
    return 1


def fit(
    docs: DataFrame, order: int = MAX_ORDER, head_entries: int = 1_000_000
) -> NgramModel:
    """Fit a model on all n-grams in ``text``, grouped by ``lang``, without sampling or pruning.

    At most ``head_entries`` entries (12 bytes each) are broadcast. This does not affect scores.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    spark = docs.sparkSession
    partial_counts = map_batches(
        docs.select(language_key().alias("language"), text_bytes()),
        functools.partial(_count_ngrams, order=order),
        "language long, gram long, seen long",
    )
    with workspace(spark) as store:
        counts = store(
            partial_counts.groupBy("language", "gram").agg(F.sum("seen").alias("seen"))
        )
        discounted = store(
            _apply_discounts(store(_compute_adjusted_counts(counts, order)), store)
        )
        hashed = map_batches(
            _compute_log_weights(discounted, order),
            _hash_entries,
            "key long, weight int, seen long",
        )
        entries = keep(hashed.sortWithinPartitions("key"))

    cutoff = _find_frequency_cutoff(entries, head_entries)
    head = entries.where(F.col("seen") >= cutoff).drop("seen").toArrow().sort_by("key")
    # Append a max-value sentinel so that searchsorted always returns a valid index.
    hashes = np.append(head["key"].to_numpy(), np.iinfo(np.int64).max)
    weights = np.append(head["weight"].to_numpy(), np.int32(0))
    tail = entries.where(F.col("seen") < cutoff).drop("seen") if cutoff > 1 else None
    return NgramModel(order, spark.sparkContext.broadcast((hashes, weights)), tail)
