"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sirenlake.llm import lines
from sirenlake.llm.edit_distance import may_be_within_edits, bigram_parity, within_edits
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    table,
)
from tests.support import make_df, physical_plan, rows


def is_within(a, b, edits):
    """Check that the edit distance is at most `edits` by trying each edit at the first mismatch."""
    if a == b or edits == 0 or abs(len(a) - len(b)) > edits:
        return a == b
    prefix_len = next(
        (n for n, pair in enumerate(zip(a, b)) if pair[0] != pair[1]),
        min(len(a), len(b)),
    )
    offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within(a[prefix_len + x :], b[prefix_len + y :], edits - 1)
        for x, y in offsets
    )


def add_typos(rng, text, edits, alphabet="aké🙂 "):
    """Corrupt `text` with `edits` random substitutions, deletions or insertions."""
    for _ in range(edits):
        pos, (removed, added) = rng.randint(0, len(text)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        text = text[:pos] + rng.choice(alphabet) * added + text[pos + removed :]
    return text


def reference_line_dedup(texts, edits, min_fuzzy_length):
    seen = []
    for text in texts:
        kept_lines, removed_indices = [], []
        for index, line in enumerate([] if text is None else text.split("\n")):
            edit_limits = (
                edits * (min(len(line), len(other)) >= min_fuzzy_length)
                for other in seen
            )
            if any(map(is_within, [line] * len(seen), seen, edit_limits)):
                removed_indices.append(index)
            else:
                kept_lines.append(line)
            if line.strip(" \t\v\f\r"):
                seen.append(line)
        yield text and "\n".join(kept_lines), removed_indices


@pytest.mark.parametrize("edits", [0, 1, 3, 7, 30])
def test_bit_parallel_edit_distance_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    texts = [
        "".join(rng.choices("aké🙂", k=rng.randint(0, 12 + 3 * edits)))
        for _ in range(600)
    ]
    pairs = [
        (text, add_typos(rng, text, rng.randint(0, 2 * edits + 2))) for text in texts
    ]
    a, b = F.col("a"), F.col("b")
    comparison_df = make_df(
        spark, [*pairs, ("", ""), ("", "a")], "a string, b string"
    ).select(
        (F.levenshtein(a, b) <= edits).alias("expected"),
        within_edits(a, b, edits).alias("found"),
        may_be_within_edits(bigram_parity(a), bigram_parity(b), edits).alias(
            "plausible"
        ),
    )
    outcomes = set(rows(comparison_df))
    assert {outcome[:2] for outcome in outcomes} == {(True, True), (False, False)}
    assert (True, True, False) not in outcomes


@pytest.mark.parametrize(
    "edits, shortest, bucket_size", [(3, 30, 1024), (2, 3, 4), (0, 1, 1024)]
)
def test_removes_near_duplicates_of_earlier_lines(spark, edits, shortest, bucket_size):
    rng = random.Random(edits)
    sizes = [4, 6, *range(27, 34), *range(43, 50), 62, 150]
    base_lines = [
        random_text(rng, 40, rng.choice(["aa", "cc"]))[:size] for size in sizes
    ]
    texts = [
        "\n".join(
            add_typos(
                rng, rng.choice([*base_lines, "", base_lines[-2]]), rng.randint(0, 5)
            )
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(90)
    ]
    long_line = random_text(rng, 20_000)
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_line, f"!{long_line[1:]}?\nend"]
    result = lines.remove_repeated_lines(
        documents(spark, texts), edits, shortest, bucket_size
    )
    actual = [
        row[1:] for row in sorted(rows(result, "doc_id", "text", "removed_lines"))
    ]
    assert actual == list(reference_line_dedup(texts, edits, shortest))
    assert_extra_columns_preserved(result)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(result)
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    records = [
        (None, "a\nc"),
        (7, "b\na\n\n\nb"),
        (7, "b\na\n\n\nb"),
        (8, "d"),
        (8, "e\nb"),
    ]
    result = lines.remove_repeated_lines(
        table(spark, records, "doc_id long, text string")
    )
    expected = {(None, "c"): 1, (7, "b\na\n\n"): 2, (8, "d"): 1, (8, "e"): 1}
    assert Counter(rows(result, "doc_id", "text")) == expected


def test_empty_input_returns_no_rows(spark):
    assert lines.remove_repeated_lines(documents(spark, [])).isEmpty()
