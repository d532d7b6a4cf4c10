"""Tests for Hamming join tile assignment and connected component labelling."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from sirenlake.llm.clusters import connected_components, local_connected_components
from sirenlake.llm.hamming import HammingJoin, CodeLayout
from sirenlake.llm.runtime import workspace
from sirenlake.storage import files, scratch
from tests.llm.corpus import reference_connected_components
from tests.support import make_df, rows


@pytest.mark.parametrize(
    "layout", [CodeLayout(3, 4, 2, 1), CodeLayout(7, 10, 1, 0), CodeLayout(2, 7, 8, 2)]
)
def test_each_pair_within_radius_shares_exactly_one_tile(spark, layout):
    rng = np.random.default_rng(0)
    symbols = rng.integers(0, 1 << layout.bits, (6, layout.symbols))[
        rng.integers(0, 6, 150)
    ]
    mutation_mask = rng.random(symbols.shape) < 0.7 * layout.radius / layout.symbols
    symbols ^= mutation_mask * rng.integers(1, 1 << layout.bits, symbols.shape)
    records = [
        (id, code, 0.125) for id, code in enumerate(layout.pack(symbols).to_pylist())
    ]

    tiles = defaultdict(lambda: ([], []))
    with workspace(spark) as store:
        codes_df = store(
            make_df(spark, records, "id long, code array<long>, weight double")
        )
        join = HammingJoin(codes_df, layout, layout.radius, store)
        for block, tile, id, is_guest in rows(
            join.home_tiles().union(join.guest_tiles())
        ):
            tiles[block, tile][is_guest].append(id)
    pair_counts = Counter(
        frozenset(pair)
        for (_, tile), (home_ids, guest_ids) in tiles.items()
        for pair in (
            itertools.combinations(home_ids, 2)
            if tile < 0
            else itertools.product(home_ids, guest_ids)
        )
    )
    distances = (symbols[:, None] != symbols).sum(axis=2)
    close_pairs = {
        frozenset(pair) for pair in np.argwhere(np.triu(distances <= layout.radius, 1))
    }
    assert (distances == layout.radius).any() and close_pairs <= pair_counts.keys()
    assert set(pair_counts.values()) == {1}
    assert max(len(side) for sides in tiles.values() for side in sides) <= 24


def test_chains_stars_and_cycles_are_labelled_with_min_id(spark):
    rng = random.Random(0)
    ids = rng.sample(range(-50, 1000), 160)
    edges = [*zip(ids[:60], ids[1:61]), *((ids[70], leaf) for leaf in ids[70:120])]
    edges += [tuple(rng.choices(ids[120:], k=2)) for _ in range(25)] + edges[:5]
    expected = reference_connected_components(ids, edges)
    with workspace(spark) as store:
        actual = rows(
            connected_components(make_df(spark, edges, "a long, b long"), store)
        )
    assert sorted(actual) == sorted(
        (id, root) for id, root in expected.items() if id != root
    )

    left, right = np.array([list(map(ids.index, edge)) for edge in edges]).T
    assert local_connected_components(np.array(ids), left, right).tolist() == [
        expected[id] for id in ids
    ]


def test_workspace_writes_under_scratch_root_and_cleans_up_on_exit(spark):
    scratch_root = scratch.get_scratch_root(spark)
    before = files.list_names(spark, scratch_root)
    with workspace(spark) as store:
        assert all(
            scratch_root.removeprefix("file:") in f
            for f in store(spark.range(3)).inputFiles()
        )
    assert files.list_names(spark, scratch_root) == before
