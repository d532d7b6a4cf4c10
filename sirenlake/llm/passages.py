"""Exact substring deduplication: remove all repeated passages of a minimum length from a corpus.

This has the same goal as Lee et al., "Deduplicating training data makes language models better"
(2022), but avoids a corpus-wide suffix array. Each *window* of the minimum length has an *anchor*,
or minimizer: the shorter substring with the lowest hash (Schleimer et al., "Winnowing", 2003).
Identical windows have the same anchor at the same offset, and adjacent windows usually share one.

1. Count anchors by hash. Text around a unique anchor needs no further processing.
2. Shuffle the *segment* covered by a duplicate anchor's windows to that anchor's bucket.
3. In each bucket, sort the suffixes starting at the anchors and the reversed prefixes before them.
   Two windows are equal if and only if they share an interval in both suffix arrays.
4. Split buckets that are too large for one task. Each part finds its local duplicates and emits one
   copy of each distinct window. These are reprocessed with the whole window as the anchor.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.llm import arrays
from sirenlake.llm.frames import (
    KEY,
    KEY_SCHEMA,
    join_derived_columns,
    document_key,
    let,
    alias_columns,
    salt_for,
    text_bytes,
    disable_broadcast,
)
from sirenlake.llm.runtime import Batches, Store, keep, map_batches, workspace
from sirenlake.llm.suffix_sort import HASH_BASE, Suffixes
from sirenlake.llm.tables import DOCUMENTS, read_table

_WINDOWS_PER_CHUNK = 1 << 18
_SLICE_BYTES = 1 << 19
_CACHED_BYTES = 1 << 15


class _Anchors(NamedTuple):
    """Anchors in a buffer, with start offsets of the ``first`` and ``last`` window using each.

    For text with a short period, only the first anchors are listed. ``echo`` is the length of the
    periodic span starting at ``first``, or 0 if there is none.
    """

    row: np.ndarray
    key: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    echo: np.ndarray

    def where(self, mask: np.ndarray) -> "_Anchors":
        return _Anchors(*(column[mask] for column in self))


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from 1 to ``length`` items."""
    width = 1
    while width < length:
        yield (shift := min(width, length - width))
        width += shift


def _compute_minimizers(
    data: np.ndarray, length: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``anchor``-byte substring and the anchor position of each window."""
    hashes = data.astype(np.uint64)
    for shift in _doubling_shifts(anchor):
        mixed = hashes[:-shift] * np.uint64(HASH_BASE)
        hashes = (mixed ^ mixed >> 29) + hashes[shift:]
    minimizers = hashes * np.uint64(HASH_BASE) >> 32 << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    for shift in _doubling_shifts(length - anchor + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    return hashes.view(np.int64), minimizers.astype(np.uint32)


def _find_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor: int
) -> _Anchors:
    """Find anchors of windows contained in one value. Values must be at least ``length`` bytes."""
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[offsets] = boundaries[offsets[1:] - length + 1] = True
    num_windows, parts = len(data) - length + 1, []
    for start in range(0, num_windows, _CACHED_BYTES):
        block = data[start : start + _CACHED_BYTES + length - 1]
        hashes, minimizers = _compute_minimizers(block, length, anchor)
        first = np.flatnonzero(
            arrays.run_start_mask(minimizers)
            | boundaries[start : start + len(minimizers)]
        )
        position = minimizers[first].astype(np.int64)
        parts.append((hashes[position], position + start, first + start))
    key, position, first = map(np.concatenate, zip(*parts))
    row = np.searchsorted(offsets, first, "right") - 1
    anchors = _Anchors(
        row, key, position, first, np.append(first[1:], num_windows) - 1, 0 * first
    )
    return _collapse_periodic_anchors(
        anchors.where(first + length <= offsets[row + 1]), data, offsets, length
    )


def _collapse_periodic_anchors(
    anchors: _Anchors, data: np.ndarray, offsets: np.ndarray, length: int
) -> _Anchors:
    """Collapse anchor runs in periodic text, which would otherwise have one anchor per period."""
    period = np.where(
        arrays.run_start_mask(anchors.key), 0, np.diff(anchors.place, prepend=0)
    )
    period[anchors.first - period < offsets[anchors.row]] = 0
    is_periodic = np.zeros(len(period), bool)
    for shift in np.unique(period[(period > 0) & (period <= length // 4)]):
        candidates = np.flatnonzero(period == shift)
        starts = anchors.first[candidates]
        ends = anchors.last[candidates] + length
        low, high = starts[0], ends[-1]
        mismatches = low + np.flatnonzero(
            data[low:high] != data[low - shift : high - shift]
        )
        is_periodic[candidates] = np.searchsorted(
            mismatches, starts
        ) == np.searchsorted(mismatches, ends)
    _, run_starts, run_ends = _find_true_runs(is_periodic[None])
    anchors.echo[run_starts] = (
        anchors.last[run_ends - 1] + length - anchors.first[run_starts]
    )
    return anchors.where(~is_periodic | (anchors.echo > 0))


def _find_true_runs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start column and exclusive end column of each row-wise run of true values."""
    rows, columns = np.nonzero(np.diff(matrix, axis=1, prepend=False, append=False))
    return rows[::2], columns[::2], columns[1::2]


def _list_anchors(batches: Batches, length: int, anchor: int) -> Iterator[list]:
    for batch in arrays.slice_batches(batches, "data", _SLICE_BYTES):
        anchors = _find_anchors(*arrays.flatten_bytes(batch["data"]), length, anchor)
        yield [
            batch["piece"],
            arrays.group_values_by_row(anchors.row, anchors.key, len(batch)),
        ]


def _extract_segments(batches: Batches, length: int, anchor: int) -> Iterator[list]:
    for batch in arrays.slice_batches(batches, "data", _SLICE_BYTES):
        data, offsets = arrays.flatten_bytes(batch["data"])
        anchors = _find_anchors(data, offsets, length, anchor)
        duplicates = batch["repeated"].flatten().sort()
        keys = duplicates.field("key").to_numpy()
        num_parts = duplicates.field("parts").to_numpy()
        key_idx = np.searchsorted(keys, anchors.key).clip(max=len(keys) - 1)
        is_duplicate = keys[key_idx] == anchors.key
        anchors = anchors.where(is_duplicate)
        content = data.tobytes()
        yield [
            *(batch[name].take(anchors.row) for name in KEY),
            batch["start"].to_numpy()[anchors.row]
            + anchors.first
            - offsets[anchors.row],
            anchors.key,
            num_parts[key_idx[is_duplicate]],
            anchors.place - anchors.first,
            anchors.echo,
            [
                content[a : b + length]
                for a, b in zip(anchors.first.tolist(), anchors.last.tolist())
            ],
        ]


def _align_batches_to_buckets(batches: Batches) -> Batches:
    """Rebatch input sorted by bucket so that no bucket spans multiple batches."""
    pending = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        if last_bucket_start := np.searchsorted(buckets, buckets[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
        pending.append(batch.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)


def _classify_windows(
    segments: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (segment, window) masks of the duplicates and first occurrences in each bucket."""
    data, offsets = arrays.flatten_bytes(segments["data"])
    buckets = segments["bucket"].to_numpy()
    prefix_len = segments["lead"].to_numpy()
    anchor_pos = offsets[:-1] + prefix_len
    num_windows = np.diff(offsets) - length + 1
    suffix_order, suffix_lcp = Suffixes(
        data, anchor_pos, offsets[1:] - anchor_pos
    ).sort(buckets)
    prefix_order, prefix_lcp = Suffixes(
        data[::-1], len(data) - anchor_pos, prefix_len
    ).sort(buckets)
    suffix_rank = np.argsort(suffix_order)
    prefix_rank = np.argsort(prefix_order)

    is_duplicate, is_first = np.zeros((2, len(prefix_len), num_windows.max()), bool)
    for depth in range(prefix_len.max() + 1):
        rows = np.flatnonzero(
            (depth <= prefix_len) & (prefix_len - depth < num_windows)
        )
        prefix_group = np.cumsum(prefix_lcp < depth)[prefix_rank[rows]]
        suffix_group = np.cumsum(suffix_lcp < length - depth)[suffix_rank[rows]]
        sorted_keys = np.sort(prefix_group << 42 | suffix_group << 21 | rows)
        rows = sorted_keys & (1 << 21) - 1
        is_run_start = arrays.run_start_mask(sorted_keys >> 21)
        is_duplicate[rows, prefix_len[rows] - depth] = ~(
            is_run_start & np.roll(is_run_start, -1)
        )
        is_first[rows, prefix_len[rows] - depth] = is_run_start
    return is_duplicate, is_first


def _match_segments(batches: Batches, length: int) -> Iterator[list]:
    """Yield duplicate spans (null ``data``) and split buckets' next-pass windows (with ``data``)."""
    for segments in _align_batches_to_buckets(batches):
        is_duplicate, is_first = _classify_windows(segments, length)
        segment_starts, periodic_len = (
            segments["start"].to_numpy(),
            segments["echo"].to_numpy(),
        )

        def build_spans(
            rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, data=None
        ) -> list:
            key_columns = [segments[name].take(rows) for name in KEY]
            data = pa.nulls(len(rows), pa.binary()) if data is None else data
            return [
                *key_columns,
                segment_starts[rows] + starts,
                segment_starts[rows] + ends,
                data,
            ]

        rows = np.flatnonzero(periodic_len)
        yield build_spans(rows, 0 * rows, periodic_len[rows])
        rows, starts, stops = _find_true_runs(is_duplicate)
        yield build_spans(rows, starts, stops - 1 + length)

        split_rows = np.flatnonzero(segments["parts"].to_numpy() > 1)
        rows, starts, stops = _find_true_runs(is_first[split_rows])
        rows, ends = split_rows[rows], stops - 1 + length
        texts = segments["data"].take(rows).to_pylist()
        yield build_spans(
            rows, starts, ends, [text[a:b] for text, a, b in zip(texts, starts, ends)]
        )


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded, overlapping chunks, with each window in exactly one chunk."""
    text = F.col("text")
    starts = F.sequence(F.lit(0), F.length(text) - length, F.lit(_WINDOWS_PER_CHUNK))

    def build_chunk(start: Column) -> Column:
        data = F.substring(text, start + 1, _WINDOWS_PER_CHUNK + length - 1)
        return F.struct(start.cast("long").alias("start"), data.alias("data"))

    return (
        docs.select(*alias_columns(document_key()), text_bytes())
        .where(F.length(text) >= length)
        .select(*KEY, F.inline(F.transform(starts, build_chunk)))
    )


def _find_duplicate_anchors(
    chunks: DataFrame, length: int, anchor: int, bucket_size: int, materialize: Store
) -> DataFrame:
    """Return each chunk's duplicate anchors and how many parts to split their buckets into."""
    with workspace(chunks.sparkSession) as materialize_temp:
        kernel = functools.partial(_list_anchors, length=length, anchor=anchor)
        chunk_keys = map_batches(
            chunks.select("piece", "data"), kernel, "piece long, keys array<long>"
        )
        anchors = materialize_temp(chunk_keys).select(
            "piece", F.explode("keys").alias("key")
        )
        duplicates = materialize_temp(
            anchors.groupBy("key")
            .count()
            .where("count > 1")
            .select("key", F.ceil(F.col("count") / bucket_size).alias("parts"))
        )
        return materialize(
            anchors.join(duplicates, "key")
            .groupBy("piece")
            .agg(F.collect_set(F.struct("key", "parts")).alias("repeated"))
        )


def _match_chunks(
    chunks: DataFrame, length: int, anchor: int, bucket_size: int, materialize: Store
) -> DataFrame:
    chunks = chunks.withColumn("piece", F.xxhash64(*KEY, "start"))
    duplicate_anchors = _find_duplicate_anchors(
        chunks, length, anchor, bucket_size, materialize
    )
    segments = map_batches(
        chunks.join(disable_broadcast(duplicate_anchors), "piece"),
        functools.partial(_extract_segments, length=length, anchor=anchor),
        f"{KEY_SCHEMA}, start long, key long, parts long, lead long, echo long, data binary",
    )
    bucket = F.xxhash64("key", salt_for(F.col("parts"), *KEY, "start"))
    return materialize(
        map_batches(
            segments.withColumn("bucket", bucket)
            .drop("key")
            .repartition("bucket")
            .sortWithinPartitions("bucket"),
            functools.partial(_match_segments, length=length),
            f"{KEY_SCHEMA}, start long, end long, data binary",
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _find_duplicate_spans(docs: DataFrame, length: int, bucket_size: int) -> DataFrame:
    chunks = _split_into_chunks(docs, length)
    anchor = max(length // 3, 1)
    spans = []
    with workspace(docs.sparkSession) as materialize:
        while not spans or not chunks.isEmpty():
            matched = _match_chunks(chunks, length, anchor, bucket_size, materialize)
            spans.append(matched.where("data IS NULL").drop("data"))
            chunks, anchor = matched.where("data IS NOT NULL").drop("end"), length
        return keep(_merge_spans(functools.reduce(DataFrame.union, spans)))


def _nearest_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``offset`` in the direction of ``step``."""

    def is_continuation(distance: int) -> Column:
        return F.substring(data, offset + distance * step + 1, 1).between(
            b"\x80", b"\xbf"
        )

    distance = (
        F.when(~is_continuation(0), 0)
        .when(~is_continuation(1), 1)
        .when(~is_continuation(2), 2)
        .otherwise(3)
    )
    return offset + distance * step


def _remove_spans(spans: Column, align_to_chars: bool) -> Column:
    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if align_to_chars:
                start = _nearest_char_boundary(data, start, 1)
                end = _nearest_char_boundary(data, end, -1)
            return F.substring(data, start + 1, end - start).cast("string")

        starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
        ends = F.array_append(spans["start"].cast("array<int>"), F.length(data))
        return F.array_join(F.zip_with(starts, ends, extract_gap), "")

    return F.when(spans.isNull(), F.col("text")).otherwise(
        let(text_bytes(), concat_gaps)
    )


def remove_repeats(
    docs: DataFrame, length: int = 200, bucket_size: int = 16_384
) -> DataFrame:
    """Remove every byte of ``text`` covered by a duplicated substring of ``length`` bytes.

    All occurrences are removed, including overlapping ones and those in the same document. Matches
    are exact, are computed on the original input, and never span documents. All rows are returned
    with these columns added or overwritten: ``spans`` (``start`` and ``end`` of each maximal removed
    UTF-8 byte range), ``kept_bytes`` (the remaining bytes) and ``text`` (the intact characters).

    Null text stays null and has no bytes. Rows with a null or duplicate ``doc_id`` are treated as
    separate documents, so duplicate rows have their text removed. ``bucket_size`` is roughly how
    many suffixes a task sorts per anchor; it does not affect the result.
    """
    if length < 1 or not 4 <= bucket_size <= 1 << 19:
        raise ValueError("length must be positive, and bucket_size from 4 to 524,288")

    def build_columns(result: Column) -> dict[str, Column]:
        spans = result["spans"]
        return {
            "spans": F.coalesce(spans, F.array()),
            "kept_bytes": F.coalesce(_remove_spans(spans, False), F.lit("")).cast(
                "binary"
            ),
            "text": _remove_spans(spans, True),
        }

    return join_derived_columns(
        docs,
        _find_duplicate_spans(docs, length, bucket_size),
        document_key(),
        build_columns,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on duplicate 200-byte passages and a hash of the remaining bytes."""
    num_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return remove_repeats(read_table(spark, data_dir, DOCUMENTS), length=200).select(
        "doc_id",
        (num_removed + F.length("kept_bytes")).alias("n_bytes"),
        num_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
