"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

Signatures follow Li and König, "b-bit minwise hashing" (2010). Identical texts are deduplicated
before the join, and every match is verified against the two documents' full shingle sets.
"""

import functools
import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.llm import arrays
from sirenlake.llm.clusters import connected_components, local_connected_components
from sirenlake.llm.frames import text_bytes, disable_broadcast
from sirenlake.llm.hamming import TILE_KEY, HammingJoin, CodeLayout, get_candidate_pairs
from sirenlake.llm.runtime import (
    Batches,
    Store,
    keep,
    map_batches,
    map_groups,
    workspace,
)
from sirenlake.llm.tables import DOCUMENTS, read_table

_SLICE_BYTES = 1 << 20
_BLOCK_DOCUMENTS = 1024
_BLOCK_SHINGLES = 400_000
_MATRIX_CELLS = 1 << 22


def _binomial_cdf(errors: int, trials: int, prob: float) -> float:
    return sum(
        math.comb(trials, k) * prob**k * (1 - prob) ** (trials - k)
        for k in range(errors + 1)
    )


def plan_signatures(threshold: float, miss_rate: float) -> tuple[CodeLayout, int]:
    """Return the shortest signature layout, and its Hamming cutoff, that satisfies ``miss_rate``.

    ``miss_rate`` is the allowed false negative rate for pairs with similarity ``threshold``.
    The cutoff is never below the layout's radius, so all pairs within the radius are verified.
    """
    errors = 1
    chunk_size = max(
        size
        for size in range(3, 8)
        if _binomial_cdf(errors, size, 1 - threshold) >= 0.5
    )
    miss_prob = 1 - _binomial_cdf(errors, chunk_size, 1 - threshold)
    num_chunks = (
        math.ceil(math.log(miss_rate / 2) / math.log(miss_prob)) if miss_prob > 0 else 1
    )
    layout = CodeLayout(num_chunks, chunk_size, bits=8, errors=errors)
    cutoff = layout.radius
    while 1 - _binomial_cdf(cutoff, layout.symbols, 1 - threshold) > miss_rate / 20:
        cutoff += 1
    return layout, cutoff


def _build_shingles(
    words: arrays.Words, num_docs: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's row index and word IDs. Short texts get one shingle padded with -1."""
    word_counts = np.bincount(words.row, minlength=num_docs)
    padded = np.full(len(words.row) + (num_docs + 1) * width, -1, np.int32)
    padded[np.arange(len(words.row)) + words.row * width] = words.number
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(word_counts + width)[:-1], shingle_counts
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)
    return np.repeat(np.arange(num_docs), shingle_counts), windows[starts]


def _deduplicate_shingles(
    rows: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, shingle ID) pairs as two arrays, sorted by shingle ID."""
    pairs, _ = arrays.run_length_encode(
        np.sort(arrays.factorize_rows(shingles).astype(np.int64) << 32 | rows)
    )
    return pairs & 0xFFFFFFFF, pairs >> 32


def _compute_minhashes(
    hashes: np.ndarray, starts: np.ndarray, layout: CodeLayout
) -> np.ndarray:
    multipliers = arrays.mix64(np.arange(1, layout.symbols + 1, dtype=np.uint64)) | 1
    minhashes = np.stack(
        [np.minimum.reduceat(hashes * m, starts) for m in multipliers], axis=1
    )
    return arrays.mix64(minhashes) >> 64 - layout.bits


def _compute_signatures(
    batches: Batches, layout: CodeLayout, width: int
) -> Iterator[list]:
    for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
        words = arrays.Words.of(batch["text"], lower=True)
        rows, shingles = _build_shingles(words, len(batch), width)
        set_sizes = np.bincount(
            _deduplicate_shingles(rows, shingles)[0], minlength=len(batch)
        )

        word_hashes = words.hashes()
        hashes = np.zeros(len(rows), np.uint64)
        for word_ids in shingles.T:
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[word_ids]
        signatures = np.zeros((len(batch), layout.symbols), np.int64)
        starts = np.flatnonzero(arrays.run_start_mask(rows))
        signatures[set_sizes > 0] = _compute_minhashes(
            arrays.mix64(hashes), starts, layout
        )

        texts = batch["text"].fill_null(b"").to_numpy(zero_copy_only=False)
        digests = [hashlib.blake2b(text, digest_size=16).digest() for text in texts]
        yield [batch["doc_id"], set_sizes, digests, layout.pack(signatures)]


def _compute_intersection_sizes(
    rows: np.ndarray,
    shingle_ids: np.ndarray,
    num_docs: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared shingles."""
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    rows = rows[is_shared]
    columns = np.cumsum(arrays.run_start_mask(shingle_ids[is_shared])) - 1
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    step = max(_MATRIX_CELLS // num_docs, 1)
    for offset in range(0, num_columns, step):
        block = slice(*np.searchsorted(columns, [offset, offset + step]))
        incidence = np.zeros((num_docs, min(step, num_columns - offset)), np.float32)
        incidence[rows[block], columns[block] - offset] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes


def _verify_candidates(tile: pa.Table, width: int, threshold: Fraction) -> list:
    """Verify a tile's pairs by exact Jaccard similarity, emitting at most one edge per document."""
    left, right, is_candidate = get_candidate_pairs(tile)
    words = arrays.Words.of(tile["text"].combine_chunks(), lower=True)
    rows, shingle_ids = _deduplicate_shingles(*_build_shingles(words, len(tile), width))
    set_sizes = np.bincount(rows, minlength=len(tile))
    intersection = _compute_intersection_sizes(
        rows, shingle_ids, len(tile), left, right
    )
    union = set_sizes[left, None] + set_sizes[right] - intersection
    is_similar = (intersection > 0) & (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    left_idx, right_idx = np.nonzero(is_similar & is_candidate)
    ids = tile["id"].to_numpy()
    roots = local_connected_components(ids, left[left_idx], right[right_idx])
    return [ids[ids != roots], roots[ids != roots]]


def _cluster_documents(
    docs: DataFrame, join: HammingJoin, width: int, threshold: Fraction, store: Store
) -> DataFrame:
    """Cluster within blocks first, then verify only the pairs still in different components."""
    candidate_ids = disable_broadcast(join.members.select("id"))
    texts = store(docs.toDF("id", "text").join(candidate_ids, "id", "semi").distinct())

    def find_edges(tiles: DataFrame) -> DataFrame:
        verify = functools.partial(_verify_candidates, width=width, threshold=threshold)
        return map_groups(
            tiles.join(texts, "id"), TILE_KEY, verify, "id long, component long"
        )

    components = connected_components(
        find_edges(join.home_tiles(with_leader=True)), store
    )
    return connected_components(
        components.union(find_edges(join.guest_tiles(components))), store
    )


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, miss_rate: float = 1e-5
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the connected
    component) and ``kept`` (whether that is the row's own ID) for each row. There are no false
    positives. A pair exactly at the threshold is missed with probability below ``miss_rate``, and
    more similar pairs far less often.

    Words are split on ASCII whitespace and compared with only A-Z lowercased. A text with fewer
    than ``width`` words forms a single shingle. Null texts and texts without words never match.
    Neither do rows with a null ``doc_id``, which are kept with a null component. Identical texts
    are represented by their smallest ID, and different texts represented by the same ID share their
    matches. Other columns are ignored.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("threshold must be from 0.5 to 1")
    layout, cutoff = plan_signatures(threshold, miss_rate)
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    docs = docs.select(F.col("doc_id").cast("long"), text_bytes())
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    weight = F.greatest(
        F.max("n_shingles") / _BLOCK_SHINGLES, F.lit(1 / _BLOCK_DOCUMENTS)
    )

    with workspace(docs.sparkSession) as store:
        signatures = store(
            map_batches(
                docs,
                functools.partial(_compute_signatures, layout=layout, width=width),
                "doc_id long, n_shingles long, digest binary, code array<long>",
            )
        )
        unique_docs = store(
            signatures.where(is_eligible)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("id"),
                F.first("code").alias("code"),
                weight.alias("weight"),
            )
        )
        join = HammingJoin(unique_docs.drop("digest"), layout, cutoff, store)
        clusters = unique_docs.join(
            _cluster_documents(docs, join, width, exact_threshold, store), "id", "left"
        )
        component = F.when(is_eligible, F.coalesce("component", "id")).otherwise(
            F.col("doc_id")
        )
        return keep(
            signatures.join(clusters, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` marks as kept, with all their columns.

    Rows with the same ``doc_id`` and text are deduplicated to a single row.
    """
    keep_flags = (
        near_duplicates(docs, threshold, width).groupBy("doc_id").agg(F.bool_or("kept"))
    )
    dropped = keep_flags.toDF("dropped_id", "kept").where("NOT kept")
    # Use the text hash for rows without an ID to avoid null-key skew into a single task.
    join_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    dedup_window = Window.partitionBy(
        "route", "doc_id", F.xxhash64("row.text")
    ).orderBy(F.lit(0))
    return (
        docs.select(join_key.alias("route"), "doc_id", F.struct("*").alias("row"))
        .join(
            disable_broadcast(dropped),
            F.expr("route = dropped_id AND doc_id IS NOT NULL"),
            "anti",
        )
        .withColumn("copy", F.row_number().over(dedup_window))
        .where("copy = 1")
        .select("row.*")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have Jaccard similarity of at least 0.85."""
    return near_duplicates(read_table(spark, data_dir, DOCUMENTS), threshold=0.85)
