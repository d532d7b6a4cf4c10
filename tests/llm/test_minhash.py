"""Tests for MinHash deduplication against a brute-force pairwise Jaccard similarity reference."""

import itertools
import random
import re
from collections import Counter

import pytest

from sirenlake.llm import minhash
from sirenlake.llm.tables import DOCUMENTS, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    reference_connected_components,
    table,
    with_changed_words,
)
from tests.support import rows


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_clusters(texts, threshold_pct):
    shingle_sets = {id: shingles(text) for id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    roots = reference_connected_components(list(shingle_sets), edges)
    return [
        (id, len(shingle_sets[id]), roots[id], roots[id] == id)
        for id in sorted(shingle_sets)
    ]


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(400)]
    chain = [" ".join(words[200 + 5 * step :][:104]) for step in (3, 0, 4, 1, 2)]
    long_text = random_text(rng, 60_000)
    texts = [
        " ".join(words[:104]),
        " ".join(words[:89]).upper(),
        " ".join(words[16:104]),
        *chain,
        long_text,
        with_changed_words(rng, long_text, 100),
        "la la la la la la la",
        "LA la\tla\nla la",
        "É é",
        "é é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    result = sorted(
        rows(minhash.near_duplicates(documents(spark, texts), threshold=0.85))
    )
    assert result == reference_clusters(dict(enumerate(texts)), 85)
    assert [row[2] for row in result[:8]] == [0, 0, 2, 3, 3, 3, 3, 3]


def test_large_clusters_spanning_many_blocks_match_reference(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_BLOCK_DOCUMENTS", 16)
    rng = random.Random(1)
    dense_base = random_text(rng, 300)
    sparse_base = random_text(rng, 150)
    texts = [with_changed_words(rng, dense_base, 1) for _ in range(100)]
    for _ in range(150):
        parent = rng.choice([sparse_base, *texts[100:]])
        texts.append(with_changed_words(rng, parent, rng.randint(1, 5)))
    texts += [dense_base] * 100 + [random_text(rng, 30) for _ in range(30)]
    rng.shuffle(texts)
    expected = reference_clusters(dict(enumerate(texts)), 80)
    assert sorted(rows(minhash.near_duplicates(documents(spark, texts)))) == expected


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    records = [
        (3, "a b"),
        (1, "A b"),
        (1, "A b"),
        (None, "a b"),
        (None, "z"),
        (5, None),
        (6, None),
    ]
    result = minhash.drop_near_duplicates(
        table(spark, records, "doc_id long, text string")
    )
    assert Counter(rows(result, "doc_id", "text")) == Counter(records[2:])
    assert_extra_columns_preserved(result)


def test_distinct_texts_share_edges_only_if_their_representative_ids_match(spark):
    records = [(1, "a"), (2, "b"), (3, "a"), (3, "b"), (4, "A"), (4, "c")]
    result = minhash.near_duplicates(table(spark, records, "doc_id long, text string"))
    expected = [(1, 1), (2, 2), (3, 1), (3, 2), (4, 1), (4, 1)]
    assert sorted(rows(result, "doc_id", "component_id")) == expected


def test_empty_input_returns_no_rows(spark):
    assert minhash.near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_verification_cutoff_covers_guaranteed_radius(threshold):
    layout, cutoff = minhash.plan_signatures(threshold, miss_rate=1e-5)
    assert layout.radius <= cutoff < layout.symbols


def test_job_clusters_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(rows(read_table(spark, data_dir, DOCUMENTS), "doc_id", "text"))
    assert sorted(
        rows(minhash.near_duplicate_documents(spark, data_dir))
    ) == reference_clusters(texts, 85)
