"""Tests that each corpus pipeline stage removes only the injected defects it targets."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sirenlake.llm.runtime import keep
from sirenlake.llm.tables import DOCUMENTS
from sirenlake.sources.tables import table_path
from sirenlake.storage import files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    table,
    with_changed_words,
)
from tests.support import rows


def with_lengths(docs):
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def test_each_stage_removes_only_its_target_content(spark):
    rng = random.Random(0)
    clean = [random_text(rng, 200) for _ in range(40)]
    footer = random_text(rng, 10)
    passage = random_text(rng, 60)
    texts = dict(enumerate(clean))
    texts |= {1: f"{clean[1]}\n{footer}", 2: f"{clean[2]}\n{footer}!"}
    texts |= {3: f"{clean[3]}.{passage}", 4: f"{clean[4]},{passage}"}
    texts |= {40: "too short", 41: clean[5], 42: with_changed_words(rng, clean[6], 3)}

    docs = with_lengths(documents(spark, list(texts.values())))
    expected_changes = [
        {40: None},
        {2: clean[2], 41: None},
        {42: None},
        {3: f"{clean[3]}.", 4: f"{clean[4]},"},
    ]
    for (_, stage), change in zip(corpus_pipeline.STAGES, expected_changes):
        before = docs
        docs = keep(stage(spark, docs, "unused"))
        texts = {id: text for id, text in (texts | change).items() if text}
        assert docs.dtypes == before.dtypes
        assert sorted(rows(docs, "doc_id", "text", "n_chars")) == [
            (id, text, len(text)) for id, text in texts.items()
        ]
    assert_extra_columns_preserved(docs)
    packed_df = corpus_pipeline.pack_sequences(spark, docs, "unused")
    assert {id for (id,) in rows(packed_df, "doc_id")} == texts.keys()


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("quality_rules", 0),
        ("line_dedup", 12),
        ("minhash_near_dedup", 10),
        ("suffix_array_dedup", 12),
        ("best_fit_packing", 12),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, survivors):
    records = [(id, text, None) for id, text in enumerate(EDGE_CASE_TEXTS)]
    records += [(None, "no id", "aa"), (50, "twice", "aa"), (50, "twice", "aa")]
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        len(stage(spark, with_lengths(table(spark, records)), "unused").collect())
        == survivors
    )


@pytest.mark.parametrize("count", [0, 12])
def test_end_to_end_run_packs_clean_documents_and_handles_empty_input(
    spark, tmp_path, count
):
    rng = random.Random(1)
    docs = documents(spark, [random_text(rng, 100) for _ in range(count)])
    docs.write.parquet(table_path(str(tmp_path), DOCUMENTS))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(rows(packed_df, "doc_id", "piece")) == [
        (id, 0) for id in range(count)
    ]


@pytest.mark.parametrize("name", ["line_dedup", "suffix_array_dedup"])
def test_n_chars_is_recomputed_only_for_modified_documents(spark, name):
    rng = random.Random(2)
    unique = [random_text(rng, 60) for _ in range(3)]
    shared = random_text(rng, 60)
    docs = documents(
        spark,
        [unique[0], f"{unique[1]}\n{shared}", f"{unique[2]}\n{shared}", " ", None],
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs.withColumn("n_chars", F.lit(-1)), ""
    )
    actual = {
        id: (text, length)
        for id, text, length in rows(result, "doc_id", "text", "n_chars")
    }
    assert [actual[id] for id in (0, 3, 4)] == [(unique[0], -1), (" ", -1), (None, -1)]
    assert shared not in actual[2][0] and actual[2][1] == len(actual[2][0])


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_paths, existing_by_stage = [], []

    def record_existing_inputs(spark, docs, data_dir):
        input_paths.append(docs.inputFiles()[0])
        existing_by_stage.append(
            [n for n, path in enumerate(input_paths) if files.exists(spark, path)]
        )
        return docs

    documents(spark, ["one text"]).write.parquet(table_path(str(tmp_path), DOCUMENTS))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("look_back", record_existing_inputs)] * 4
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path)), "text") == [("one text",)]
    assert existing_by_stage == [[0], [0, 1], [0, 2], [0, 3]]
    assert [files.exists(spark, path) for path in input_paths] == [
        True,
        False,
        False,
        False,
    ]
