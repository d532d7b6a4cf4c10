"""Tests that sequence packing preserves every token and leaves little unused capacity."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sirenlake.llm import packing
from sirenlake.llm.packing_plan import best_fit_decreasing, plan_sequences
from sirenlake.llm.tables import DOCUMENTS, read_table
from sirenlake.llm.word_cache import read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    table,
)
from tests.support import rows


def tokenize_texts(texts, tokenizer_file=packing.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def sequence_lengths(packed_df):
    lengths = Counter()
    for sequence_id, offset, length in sorted(
        rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return lengths


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.sampled_from([1, 1, 2, 3, 7, 10**12])))
def test_plan_assigns_each_chunk_exactly_once(counts):
    assigned = Counter()
    for pattern, num_sequences in plan_sequences(counts, 30).items():
        assert num_sequences > 0 and sum(pattern) <= 30
        for length in pattern:
            assigned[length] += num_sequences
    assert assigned == counts


def test_exact_complements_use_fewer_sequences_than_best_fit_decreasing():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert best_fit_decreasing(counts, 100).total() == 11
    assert plan_sequences(counts, 100) == {(51, 26, 23): 6, (27, 27, 23, 23): 3}


@pytest.mark.parametrize("file", [packing.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_document_tokens_round_trip_through_packed_sequences(spark, file):
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u0085",
        "é",
        "à",
        "'s",
        "a",
        "7",
        "日",
        ".",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a  <|endoftext|>  b",
        random_text(rng, 30_000),
        " a" * 63,
        " a" * 64,
    ]
    packed_df = packing.pack(
        packing.chunk_documents(documents(spark, texts), file, capacity=64), 64
    )
    assert max(sequence_lengths(packed_df).values()) == 64

    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
    restored = defaultdict(list)
    chunk_counts = Counter()
    columns = "doc_id", "piece", "start", "length", "sequence_id", "offset"
    for id, chunk, start, length, sequence_id, offset in sorted(
        rows(packed_df, *columns)
    ):
        assert (chunk, start) == (chunk_counts[id], len(restored[id])) and (
            chunk == 0 or length == 64
        )
        restored[id] += np.frombuffer(sequences[sequence_id], "<u4")[offset:][
            :length
        ].tolist()
        chunk_counts[id] += 1
    assert list(restored.values()) == tokenize_texts(texts, file)


def test_packs_duplicate_rows_and_null_ids(spark):
    chunks_df = table(
        spark, [(None, 3)] * 50 + [(1, 7)] * 50, "doc_id long, length int"
    )
    packed_df = packing.pack(chunks_df, 10)
    assert sequence_lengths(packed_df) == dict.fromkeys(range(50), 10)
    assert_extra_columns_preserved(packed_df, "length")


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(table(spark, [(0,), (None,), (11,), (10,)], "length int"), 10)


def test_empty_input_returns_no_rows(spark):
    assert packing.packing_manifest(documents(spark, [])).isEmpty()


def test_job_sequence_count_is_within_one_percent_of_optimal(spark, sample_dir):
    texts = dict(rows(read_table(spark, sample_dir, DOCUMENTS), "doc_id", "text"))
    token_ids = dict(zip(texts, tokenize_texts(texts.values())))
    packed_df = packing.packed_documents(spark, sample_dir)
    for id, start, length, checksum in rows(
        packed_df, "doc_id", "start", "length", "ids_crc32"
    ):
        assert checksum == zlib.crc32(
            np.array(token_ids[id][start : start + length], "<u4")
        )
    lengths = sequence_lengths(packed_df)
    assert (
        lengths.total() == sum(map(len, token_ids.values()))
        and max(lengths.values()) == 2048
    )
    assert len(lengths) <= 1.01 * lengths.total() / 2048
