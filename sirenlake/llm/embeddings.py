"""Near-duplicate vector detection using learned binary codes, verified by cosine similarity.

Codes come from iterative quantisation (ITQ; Gong and Lazebnik, 2011): centre the vectors, project
them onto the principal axes, and learn the rotation that minimises sign quantisation error. One
rotation gives at most one bit per axis, so a code concatenates the bits of several rotations, each
learned from a different random initialisation.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm.clusters import connected_components, local_connected_components
from sirenlake.llm.frames import salt_for
from sirenlake.llm.hamming import TILE_KEY, HammingJoin, CodeLayout, get_candidate_pairs
from sirenlake.llm.runtime import (
    Batches,
    Store,
    keep,
    map_batches,
    map_groups,
    workspace,
)
from sirenlake.llm.tables import EMBEDDINGS, read_table

_AXES = 64
_ROTATION_STEPS = 20
_MAX_TABLES = 256
_SPARE_BITS = 3
_CALIBRATION_PAIRS = 4096
_BLOCK_VECTORS = 1024
_LINKS_SCHEMA = "id long, root long, digest binary, links long"


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return _normalise(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _normalise(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1.0, points @ rotation))
        rotation = u @ vt
    return rotation


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with the given cosine by rotating sampled vectors roughly towards others."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))]
    if sample.shape[1] == 1:
        return anchors, anchors
    directions = targets + 0.05 * _normalise(rng.standard_normal(anchors.shape))
    directions = _normalise(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * directions


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes, aiming to keep similar ones within ``cutoff`` bits."""

    centre: np.ndarray
    projection: np.ndarray
    layout: CodeLayout
    cutoff: int

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of bits."""
        return (vectors - self.centre) @ self.projection > 0

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_vectors: int, cosine: float, recall: float
    ) -> "Quantiser":
        """Fit on a sample of unit vectors, adding hash tables until ``recall`` is reached.

        Chunks are long enough to keep random collisions among ``n_vectors`` vectors rare. Recall is
        measured on calibration pairs with exactly the given ``cosine`` similarity; it is higher for
        more similar pairs.
        """
        rng = np.random.default_rng(0)
        anchors, positives = _make_calibration_pairs(sample, cosine, rng)
        training = np.vstack([sample, positives[: max(len(sample) // 4, 8 * _AXES)]])
        centre = training.mean(axis=0)
        centred = training - centre
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -_AXES:]
        rotations = []
        bit_diffs = np.zeros((_CALIBRATION_PAIRS, 0), bool)

        for chunk_size in range(n_vectors.bit_length() + _SPARE_BITS, 0, -1):
            matched = np.zeros(_CALIBRATION_PAIRS, bool)
            for n_tables in range(1, _MAX_TABLES + 1):
                n_bits = n_tables * chunk_size
                while bit_diffs.shape[1] < n_bits:
                    rotations.append(axes @ learn_rotation(centred @ axes, rng))
                    signs = [
                        (side - centre) @ rotations[-1] > 0
                        for side in (anchors, positives)
                    ]
                    bit_diffs = np.hstack([bit_diffs, signs[0] != signs[1]])
                matched |= ~bit_diffs[:, n_bits - chunk_size : n_bits].any(axis=1)
                if matched.mean() >= recall:
                    layout = CodeLayout(n_tables, chunk_size, bits=1, errors=0)
                    cutoff = max(
                        layout.radius, int(bit_diffs[:, :n_bits].sum(axis=1).max())
                    )
                    return cls(centre, np.hstack(rotations)[:, :n_bits], layout, cutoff)
        # No layout reaches the target recall, so fall back to a single bucket for all vectors.
        return cls(centre, rotations[0][:, :1], CodeLayout(1, 1, bits=1, errors=1), 1)


def _encode(batches: Batches, quantiser: Quantiser) -> Iterator[list]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_VECTORS):
            rows = batch.slice(start, _BLOCK_VECTORS)
            yield [
                rows["id"],
                quantiser.layout.pack(quantiser.bits(_to_unit_vectors(rows["vector"]))),
            ]


def _rerank(tile: pa.Table, threshold: float) -> list:
    """Verify a tile's candidate pairs by exact cosine similarity.

    Returns each matched vector's id, local component root, digest and number of linked rows.
    """
    left, right, pair_mask = get_candidate_pairs(tile)
    vectors = _to_unit_vectors(tile["vector"])
    a, b = np.nonzero((vectors[left] @ vectors[right].T >= threshold) & pair_mask)
    a, b = left[a], right[b]
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    linked = np.flatnonzero(n_links)
    roots = local_connected_components(ids, a, b)
    return [
        ids[linked],
        roots[linked],
        tile["digest"].take(linked),
        n_links[linked].astype(np.int64),
    ]


def _link_similar_vectors(
    vectors: DataFrame,
    count: int,
    threshold: float,
    recall: float,
    sample_size: int,
    store: Store,
) -> DataFrame:
    """Index and rerank ``count`` distinct vectors of the same dimension."""
    oversampled = vectors.where(salt_for(F.lit(count), "digest") < 2 * sample_size)
    sample = oversampled.orderBy("digest").limit(sample_size).select("vector").toArrow()
    quantiser = Quantiser.fit(
        _to_unit_vectors(sample["vector"]), count, threshold, recall
    )
    codes = map_batches(
        vectors.select("id", "vector"),
        functools.partial(_encode, quantiser=quantiser),
        "id long, code array<long>",
    )
    items = store(codes.withColumn("weight", F.lit(1 / _BLOCK_VECTORS)))
    join = HammingJoin(items, quantiser.layout, quantiser.cutoff, store)
    tiles = join.home_tiles().union(join.guest_tiles()).join(vectors, "id")
    return map_groups(
        tiles, TILE_KEY, functools.partial(_rerank, threshold=threshold), _LINKS_SCHEMA
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & F.exists(vector, lambda x: x != 0)


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    sample_size: int = 4096,
) -> DataFrame:
    """Cluster rows by linking those whose ``embedding`` cosine similarity meets ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows directly
    linked), ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that
    id is its own). Similarity is computed in double precision. There are no false positives, and
    about ``recall`` of the pairs exactly at the threshold are found. Codes are trained on at most
    ``sample_size`` vectors; all vectors are indexed, with exact duplicates indexed once.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Rows with a null ``vec_id`` are never linked and are
    kept with a null component. Duplicate rows link to each other. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    spark = vectors.sparkSession
    vector = F.col("embedding")
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(vector)
    with workspace(spark) as store:
        rows = store(
            vectors.select(
                F.col("vec_id").cast("long"),
                vector.alias("vector"),
                F.when(is_valid, F.unhex(F.sha2(vector.cast("string"), 224))).alias(
                    "digest"
                ),
            )
        )
        distinct_vectors = store(
            rows.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("id"),
                F.count("*").alias("copies"),
                F.first("vector").alias("vector"),
            )
        )
        links = spark.createDataFrame([], _LINKS_SCHEMA).limit(0)
        dim_counts = (
            distinct_vectors.groupBy(F.size("vector")).count().where("count > 1")
        )
        for dim, count in dim_counts.collect():
            dim_vectors = distinct_vectors.where(F.size("vector") == dim)
            links = links.union(
                _link_similar_vectors(
                    dim_vectors, count, threshold, recall, sample_size, store
                )
            )
        links = store(links)

        link_counts = links.groupBy("digest").agg(F.sum("links").alias("links"))
        clusters = (
            distinct_vectors.drop("vector")
            .join(link_counts, "digest", "left")
            .join(connected_components(links.select("id", "root"), store), "id", "left")
        )
        component = F.coalesce("component", "id", "vec_id")
        n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
            "links", F.lit(0)
        )
        return keep(
            rows.join(clusters, "digest", "left").select(
                "vec_id",
                n_links.alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings table at a cosine similarity threshold of 0.95."""
    return near_duplicates(read_table(spark, data_dir, EMBEDDINGS), threshold=0.95)
