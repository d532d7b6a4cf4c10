"""Tests for passage deduplication against brute-force sliding window counts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from sirenlake.llm import passages
from sirenlake.llm.suffix_sort import HASH_BASE, Suffixes
from sirenlake.llm.tables import DOCUMENTS, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    table,
    with_changed_words,
)
from tests.support import rows


def reference_removal_masks(texts, length):
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    for content in contents:
        mask = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            if window_counts[content[start : start + length]] > 1:
                mask[start : start + length] = True
        yield np.frombuffer(content, np.uint8), mask


def mask_to_spans(mask):
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def assert_matches_brute_force(spark, texts, length, **options):
    result = passages.remove_repeats(documents(spark, texts), length, **options)
    actual = sorted(rows(result, "doc_id", "spans", "kept_bytes"))
    expected = [
        (doc_id, mask_to_spans(mask), content[~mask].tobytes())
        for doc_id, (content, mask) in enumerate(reference_removal_masks(texts, length))
    ]
    assert actual == expected
    return result


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1, 0], ids=["usual", "colliding", "constant"]
)
def test_suffix_sort_is_correct_despite_hash_collisions(base):
    rng = np.random.default_rng(0)
    data = rng.integers(0, 2, 3000).astype(np.uint8)
    starts = rng.integers(0, 2950, 700)
    lengths = rng.integers(0, 50, 700)
    groups = np.sort(rng.geometric(0.4, 700))
    order, lcp_array = Suffixes(data, starts, lengths, base).sort(groups)

    suffixes = [
        (g, data[s : s + n].tobytes()) for g, s, n in zip(groups, starts, lengths)
    ]
    ordered = [suffixes[index] for index in order]
    assert sorted(order) == list(range(700)) and ordered == sorted(suffixes)
    for (group, a), (next_group, b), lcp in zip(ordered, ordered[1:], lcp_array[1:]):
        expected_lcp = max(n for n in range(min(len(a), len(b)) + 1) if a[:n] == b[:n])
        assert lcp == (expected_lcp if group == next_group else -1)


def test_removes_200_byte_repeats_and_keeps_199_byte_repeats(spark):
    rng = random.Random(0)
    long = random_text(rng, 80)[:200]
    short = random_text(rng, 80)[:199]
    base = random_text(rng, 400, "cc")
    intra_doc_repeat = random_text(rng, 60, "bb")
    texts = [
        *(
            f"{delimiter}{passage}{delimiter}"
            for passage in (long, short)
            for delimiter in "12"
        ),
        *(with_changed_words(rng, base, changes) for changes in (0, 0, 1, 3, 8, 20)),
        f"{intra_doc_repeat}.{random_text(rng, 30)},{intra_doc_repeat}",
        "a" * 200,
        "b" * 201,
        "start " + "ha " * 500 + "end " + "xyzzy" * 60,
        (random_text(rng, 20)[:90] + "|") * 4,
        base[:120],
        base[120:240],
        *EDGE_CASE_TEXTS,
    ]
    result = assert_matches_brute_force(spark, texts, 200)
    assert sorted(rows(result, "doc_id", "text"))[:4] == list(
        enumerate(["11", "22", *texts[2:4]])
    )
    assert_extra_columns_preserved(result, "spans")


@pytest.mark.parametrize("length", [1, 12])
def test_finds_all_repeats_when_buckets_are_split(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)]
    assert_matches_brute_force(spark, [*texts, "c"], length, bucket_size=32)


def test_removes_frequent_passages_and_repeats_across_chunk_boundaries(spark):
    rng = random.Random(1)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 100_000)
    texts = [
        f"{random_text(rng, 20)} {passage * (n % 3 == 0)} {random_text(rng, 40)}"
        for n in range(150)
    ]
    texts += [long_text, long_text[2**18 - 150 : 2**18 + 150], "z" * 600_000]
    assert_matches_brute_force(spark, texts, 200, bucket_size=16)


def test_respects_utf8_boundaries_and_handles_null_and_duplicate_ids(spark):
    records = [
        (1, "xé-same-é"),
        (1, "yũ-same-è"),
        (None, "other"),
        (None, None),
        *[(2, "twice!")] * 2,
    ]
    result = passages.remove_repeats(
        table(spark, records, "doc_id long, text string"), 5
    )
    assert Counter(rows(result, "doc_id", "text", "kept_bytes")) == {
        (1, "x", b"x\xc3\xa9"): 1,
        (1, "y", b"y\xc5\xa8"): 1,
        (None, "other", b"other"): 1,
        (None, None, b""): 1,
        (2, "", b""): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert passages.remove_repeats(documents(spark, [])).isEmpty()


def test_job_reports_removal_stats_and_hash_of_remaining_bytes(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ids, texts = zip(
        *sorted(rows(read_table(spark, data_dir, DOCUMENTS), "doc_id", "text"))
    )
    assert sorted(rows(passages.repeated_passages(spark, data_dir))) == [
        (
            id,
            len(mask),
            mask.sum(),
            len(mask_to_spans(mask)),
            hashlib.sha256(content[~mask]).hexdigest(),
        )
        for id, (content, mask) in zip(ids, reference_removal_masks(texts, 200))
    ]
