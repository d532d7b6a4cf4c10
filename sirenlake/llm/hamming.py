"""A multi-index Hamming join that groups similar codes without materialising their pairs.

Codes are split into chunks. Two codes with a small Hamming distance differ in very few symbols of
some chunk, so they collide in a hash table of that chunk with the differing symbols masked out; see
Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).

A large cluster of near duplicates has quadratically many candidate pairs, so the join returns group
assignments instead. Likely matches share a *block* of bounded weight. An item that is close to a
member of another block is replicated to *probe* that block (flagged as ``guest``), only once no
matter how many members it is close to. The caller then compares the original items exactly, in
bounded *tiles*.
"""

import functools
import itertools
import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.frames import explode_salts, salt_for
from sirenlake.llm.runtime import Store

TILE_KEY = ["block", "sitting"]

_WORD_BITS = 63
_HOME_TILE = -1


@dataclass(frozen=True)
class CodeLayout:
    """Layout of a code packed into an array of longs.

    A code has ``chunks`` chunks of ``chunk_size`` symbols, each ``bits`` bits wide. Two codes
    collide in a hash table if any chunk has at most ``errors`` differing symbols.
    """

    chunks: int
    chunk_size: int
    bits: int
    errors: int

    def __post_init__(self) -> None:
        if not 0 < self.chunk_size * self.bits <= _WORD_BITS:
            raise ValueError(f"a chunk must have 1 to {_WORD_BITS} bits")

    @property
    def symbols(self) -> int:
        """The number of symbols in a code."""
        return self.chunks * self.chunk_size

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which the pigeonhole principle guarantees a collision."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def _per_word(self) -> int:
        return _WORD_BITS // (self.chunk_size * self.bits) * self.chunk_size

    @property
    def _words(self) -> int:
        return -(-self.symbols // self._per_word)

    def _mask(self, positions, symbol: int) -> int:
        return sum(symbol << position * self.bits for position in positions)

    def pack(self, symbols: np.ndarray) -> pa.ListArray:
        """Bit-pack each row of a symbol matrix into a code."""
        padded = np.zeros((len(symbols), self._words * self._per_word), np.int64)
        padded[:, : self.symbols] = symbols
        words = (
            padded.reshape(-1, self._per_word) << np.arange(self._per_word) * self.bits
        )
        offsets = np.arange(len(symbols) + 1, dtype=np.int32) * self._words
        return pa.ListArray.from_arrays(offsets, words.sum(axis=1))

    def keys(self, code: Column) -> Column:
        """Return a code's bucket keys, one per chunk and choice of ``errors`` masked symbols."""
        keys = []
        for chunk_offset in range(0, self.symbols, self.chunk_size):
            word, start = divmod(chunk_offset, self._per_word)
            positions = range(start, start + self.chunk_size)
            for key_positions in itertools.combinations(
                positions, self.chunk_size - self.errors
            ):
                key_bits = code[word].bitwiseAND(
                    self._mask(key_positions, (1 << self.bits) - 1)
                )
                keys.append(F.xxhash64(F.lit(len(keys)), key_bits))
        return F.array(*keys)

    def distance(self, a: Column, b: Column) -> Column:
        """Return the Hamming distance between two codes, in symbols."""
        high_bit = 1 << self.bits - 1
        high_mask = self._mask(range(self._per_word), high_bit)
        low_mask = self._mask(range(self._per_word), high_bit - 1)

        def count_mismatches(word: int) -> Column:
            diff = a[word].bitwiseXOR(b[word])
            if (
                self.bits > 1
            ):  # Any differing low bit carries into its symbol's high bit.
                diff = (
                    (diff.bitwiseAND(low_mask) + low_mask)
                    .bitwiseOR(diff)
                    .bitwiseAND(high_mask)
                )
            return F.bit_count(diff)

        return functools.reduce(operator.add, map(count_mismatches, range(self._words)))


class HammingJoin:
    """Groups into tiles all items whose codes share a bucket and are within distance ``cutoff``.

    This includes every pair within both ``cutoff`` and ``layout.radius``. ``items`` is a
    materialised DataFrame of ``id``, ``code`` and ``weight``, the fraction of a block's capacity
    that the item uses. Tile rows have the :data:`TILE_KEY` columns, ``id`` and ``guest``;
    :func:`get_candidate_pairs` returns the pairs to compare in a tile.
    """

    def __init__(
        self, items: DataFrame, layout: CodeLayout, cutoff: int, store: Store
    ) -> None:
        self._layout = layout
        self._cutoff = cutoff
        self._store = store
        postings = items.select(
            "id", F.explode(layout.keys(F.col("code"))).alias("key")
        )
        shared_keys = postings.groupBy("key").count().where("count > 1").select("key")
        self._postings = store(
            postings.join(store(shared_keys), "key").join(items, "id")
        )
        self.members = store(self._assign_blocks())

    def _close(self, a: Column, b: Column) -> Column:
        return self._layout.distance(a, b) <= self._cutoff

    def _assign_blocks(self) -> DataFrame:
        """Group items by lowest-id bucket leader within the cutoff, then salt into blocks."""
        leaders = self._postings.groupBy("key").agg(
            F.min(F.struct("id", "code")).alias("leader")
        )
        is_close = self._close(F.col("code"), F.col("leader.code"))
        assignments = self._store(
            self._postings.join(self._store(leaders), "key")
            .groupBy("id")
            .agg(
                F.min(
                    F.when(is_close, F.col("leader.id")).otherwise(F.col("id"))
                ).alias("home"),
                F.max("weight").alias("weight"),
            )
        )
        group_sizes = assignments.groupBy("home").agg(
            _parts(), (F.count("*") == 1).alias("alone")
        )
        block = F.struct("home", salt_for(F.col("parts"), "id").alias("part"))
        return assignments.join(self._store(group_sizes), "home").select(
            "id", "weight", "alone", block.alias("block")
        )

    def home_tiles(self, with_leader: bool = False) -> DataFrame:
        """Return one tile per block, covering the candidate pairs within that block.

        ``with_leader`` replicates each leader to all blocks of its group so they can be linked.
        """
        members = self.members.where("NOT alone").select("block", "id")
        if with_leader:
            members = members.union(members.select("block", "block.home")).distinct()
        return members.select(
            "block", F.lit(_HOME_TILE).alias("sitting"), "id", _guest_flag(False)
        )

    def guest_tiles(self, components: DataFrame | None = None) -> DataFrame:
        """Return tiles that cover each cross-block candidate pair exactly once.

        Pairs that already share a ``component`` in ``components`` can be skipped. The item from the
        smaller component is the probe, which avoids replicating large, already connected clusters.
        """
        probes = self._store(self._visits(self._ranked(components)))
        tile_counts = self._store(probes.groupBy("block").agg(_parts()))
        salted_probes = probes.join(tile_counts, "block").select(
            "block",
            salt_for(F.col("parts"), "block", "id").alias("sitting"),
            "id",
            _guest_flag(True),
        )
        replicated_members = self.members.join(tile_counts, "block").select(
            "block",
            explode_salts(F.col("parts")).alias("sitting"),
            "id",
            _guest_flag(False),
        )
        return salted_probes.union(replicated_members)

    def _ranked(self, components: DataFrame | None) -> DataFrame:
        """Assign each member a ``rank``. Items only probe blocks that hold a lower-ranked match."""
        if components is None:
            return self.members.select("id", "block", F.col("block").alias("rank"))
        component_sizes = self._store(components.groupBy("component").count())
        rank = F.struct(
            (-F.coalesce("count", F.lit(0))).alias("smallness"), "component"
        )
        return (
            self.members.join(components, "id", "left")
            .withColumn("component", F.coalesce("component", "id"))
            .join(component_sizes, "component", "left")
            .select("id", "block", rank.alias("rank"))
        )

    def _visits(self, ranked: DataFrame) -> DataFrame:
        postings = self._store(self._postings.join(ranked, "id"))
        min_ranks = self._store(
            postings.groupBy("key")
            .agg(F.min("rank").alias("lowest"), F.max("rank").alias("highest"))
            .where("lowest < highest")
            .drop("highest")
        )
        candidates = self._store(postings.join(min_ranks, "key"))
        block_members = candidates.groupBy("key", F.col("block").alias("visited")).agg(
            F.collect_list(F.struct("rank", "code")).alias("hosts")
        )

        def is_lower_ranked_match(member: Column) -> Column:
            return (member["rank"] < F.col("rank")) & self._close(
                member["code"], F.col("code")
            )

        return (
            candidates.where("rank > lowest")
            .join(block_members, "key")
            .where(
                (F.col("block") != F.col("visited"))
                & F.exists("hosts", is_lower_ranked_match)
            )
            .groupBy("id", F.col("visited").alias("block"))
            .agg(F.max("weight").alias("weight"))
        )


def _parts() -> Column:
    return F.ceil(F.sum("weight")).alias("parts")


def _guest_flag(value: bool) -> Column:
    return F.lit(value).alias("guest")


def get_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and a boolean mask of the pairs to compare."""
    is_probe = tile["guest"].to_numpy()
    probes = np.flatnonzero(is_probe)
    members = np.flatnonzero(~is_probe)
    if tile["sitting"][0].as_py() == _HOME_TILE:
        return members, members, np.tri(len(members), k=-1, dtype=bool)
    return probes, members, np.ones((len(probes), len(members)), bool)
