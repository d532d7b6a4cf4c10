"""Tests for language identification on unseen texts."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from sirenlake.llm import language
from sirenlake.llm.tables import DOCUMENTS, read_table
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    random_text,
    table,
)
from tests.support import rows


def make_labelled_docs(seed, count, max_words):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [8, 2, 1], k=count)
    return [
        (id, random_text(rng, rng.randint(1, max_words), lang), lang)
        for id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (1, "1234", "yy"), (1, "unlabelled", None)]
    return language.fit(
        table(spark, make_labelled_docs(0, 600, 80) + invalid_rows * 2),
        per_language=100,
    )


def test_sparse_model_classifies_unseen_texts(spark, model):
    predictions_df = model.predict(table(spark, make_labelled_docs(1, 300, 12)))
    result = rows(predictions_df, "lang", "lang_pred", "score")
    assert model.languages == ("aa", "bb", "cc")
    assert np.mean([label == prediction for label, prediction, _ in result]) >= 0.98
    assert all(1 / 3 <= score <= 1 for *_, score in result)
    assert 0 < model.weights.any(axis=0).sum() < (model.idf < model.idf.max()).sum()
    assert_extra_columns_preserved(predictions_df, "score")


def test_long_text_is_not_truncated_and_text_without_letters_is_undetermined(
    spark, model
):
    rng = random.Random(2)
    texts = [
        f"{random_text(rng, 300)} {random_text(rng, 90_000, 'cc')}",
        None,
        "",
        " 12 !? 🙂",
        "ж",
    ]
    result = sorted(
        rows(model.predict(documents(spark, texts)), "doc_id", "lang_pred", "score")
    )
    assert result[1:4] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert result[0][1] == "cc" and result[4][1] in model.languages


def test_features_count_all_ngrams_independently_per_text():
    texts = ["ab", "", random_text(random.Random(3), 40_000), "Ab"]
    batch = language.Features.count(texts)
    for row, text in enumerate(texts):
        row_slice = slice(*batch.offsets[row : row + 2])
        single = language.Features.count([text.lower()])
        assert np.array_equal(batch.columns[row_slice], single.columns)
        assert np.array_equal(batch.values[row_slice], single.values)
        assert single.values.sum() == sum(
            max(len(text) + 3 - n, 0) for n in (1, 2, 3, 4)
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((5000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0)), (["only"], ("aa", 1))]
)
def test_fit_handles_empty_or_single_document_training_set(spark, training, expected):
    model = language.fit(documents(spark, training))
    assert rows(model.predict(documents(spark, ["text"])), "lang_pred", "score") == [
        expected
    ]
    assert model.predict(documents(spark, [])).isEmpty()


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(rows(read_table(spark, sample_dir, DOCUMENTS), "doc_id", "lang"))
    result = rows(language.document_languages(spark, sample_dir))
    assert Counter(row[0] for row in result) == Counter(labels.keys())
    assert all(
        held_out == (zlib.crc32(str(id).encode()) % 4 == 2)
        for id, held_out, *_ in result
    )
    assert (
        np.mean(
            [
                prediction == labels[id]
                for id, held_out, prediction, _ in result
                if held_out
            ]
        )
        >= 0.95
    )
