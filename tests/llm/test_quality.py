"""Tests for document quality metrics against reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sirenlake.llm import kneser_ney, quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    table,
    with_changed_words,
)
from tests.support import rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    freqs = Counter(trigrams)
    repeats = {
        n + offset
        for n, gram in enumerate(trigrams)
        if freqs[gram] > 1
        for offset in range(3)
    }
    symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(repeats) > 50 * len(words)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbols,
        duplicate_lines,
        len(repeats),
        failed,
    )


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney, computed by its recursive definition."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        raw_counts = Counter(
            g[n:] for text in texts for g in self.grams(text) for n in range(order)
        )
        continuation_counts = Counter(gram[1:] for gram in raw_counts)
        for gram, count in raw_counts.items():
            use_raw_count = len(gram) == order or gram[0] == "start"
            self.followers[gram[:-1]][gram[-1]] = (
                count if use_raw_count else continuation_counts[gram]
            )
        for size in range(order):
            n = Counter(
                c
                for h, f in self.followers.items()
                if len(h) == size
                for c in f.values()
            )
            self.discounts[size] = [0]
            for k in (1, 2, 3):
                divisor = (n[1] + 2 * n[2]) * n[k]
                estimate = k - (k + 1) * n[1] * n[k + 1] / divisor if divisor else 0
                self.discounts[size].append(estimate if 0 < estimate < k else k / 2)

    def grams(self, text):
        symbols = (
            ("start",) * (self.order - 1) + tuple((text or "").encode()) + ("end",)
        )
        return [
            symbols[n : n + self.order] for n in range(len(symbols) - self.order + 1)
        ]

    def probability(self, gram):
        if not gram:
            return 1 / 256
        backoff_prob = self.probability(gram[1:])
        next_counts = self.followers.get(gram[:-1])
        if not next_counts:
            return backoff_prob
        discount = self.discounts[len(gram) - 1]
        backoff_mass = sum(discount[min(count, 3)] for count in next_counts.values())
        count = next_counts[gram[-1]]
        return (
            count - discount[min(count, 3)] + backoff_mass * backoff_prob
        ) / next_counts.total()

    def log_perplexity(self, text):
        word_chars = r"0-9A-Za-z\x80-\u0dff"
        words = re.findall(
            rf"[{word_chars}\u0e00-\U0010ffff][{word_chars}]*", text or ""
        )
        probabilities = map(self.probability, self.grams(text))
        return -sum(map(math.log, probabilities)) / (len(words) + 1)


@pytest.mark.parametrize("order, head_entries", [(5, 10**6), (3, 150)])
def test_perplexities_match_reference_model(spark, order, head_entries):
    rng = random.Random(0)
    training = {
        "aa": [random_text(rng, 60) for _ in range(20)] + EDGE_CASE_TEXTS,
        None: [random_text(rng, 40, "cc") for _ in range(5)],
        "unseen": [],
    }
    train_rows = [(text, lang) for lang, texts in training.items() for text in texts]
    records = [
        (id, *row)
        for id, row in enumerate(train_rows + [("ka новый x", k) for k in training])
    ]
    model = kneser_ney.fit(
        table(spark, records[: len(train_rows)]), order, head_entries
    )
    assert len(model.head.value[0]) <= head_entries + 1
    assert (model.tail is None) == (head_entries > 1000)

    reference_models = {
        lang: ReferenceKneserNeyModel(texts, order) for lang, texts in training.items()
    }
    quality_df = quality.assess_quality(table(spark, records), model=model)
    result = sorted(rows(quality_df, "doc_id", "log_perplexity"))
    expected = [
        reference_models[lang].log_perplexity(text) for _, text, lang in records
    ]
    assert [perplexity for _, perplexity in result] == pytest.approx(expected, rel=1e-5)


def test_counts_match_reference_and_high_and_low_perplexity_are_rejected(spark):
    rng = random.Random(1)
    clean = [random_text(rng, rng.randint(60, 200)) for _ in range(80)]
    noise = " ".join(
        random_text(rng, 5).replace(" ", "") + rng.choice("#%") for _ in range(80)
    )
    unique = [f"w{n}" for n in range(60)]
    texts = [
        noise,
        *[" ".join(f"CLICK-HERE-TO-READ-{random_text(rng, 1)}" for _ in range(80))]
        * 60,
        *clean,
        random_text(rng, 400_000),
        " ".join(unique[:49]),
        " ".join(unique[:45] + unique[:15]),
        " ".join(unique[:44] + unique[:15]),
        "a a a a\n\n\n \n \na a a a\na a a a \na a a a",
        *EDGE_CASE_TEXTS,
    ]
    quality_df = quality.assess_quality(documents(spark, texts))
    result = sorted(rows(quality_df, "doc_id", *quality.QUALITY_COLUMNS))
    assert [row[1:7] for row in result] == [counts(text or "") for text in texts]
    assert [row[7] for row in result] == [False] * 61 + [True] * 81 + [False] * (
        len(texts) - 142
    )
    assert result[0][8] > result[0][10] and result[1][8] < result[1][9]
    assert_extra_columns_preserved(quality_df, "kept")


def test_clean_documents_stay_in_perplexity_band_despite_many_near_duplicates(spark):
    rng = random.Random(3)
    clean = [random_text(rng, 300) for _ in range(60)]
    near_duplicates = [with_changed_words(rng, clean[-1], 2) for _ in range(400)]
    accepted_df = quality.assess_quality(
        documents(spark, clean + near_duplicates)
    ).where("kept")
    assert {id for (id,) in rows(accepted_df, "doc_id")} >= set(range(59))


def test_job_matches_sample_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    quality_df = quality.document_quality(spark, sample_dir).where("NOT base_failed")
    pass_rates = (
        quality_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    assert dict(rows(pass_rates)) == {
        0: pytest.approx(0, abs=0.1),
        1: pytest.approx(1, abs=0.02),
    }


def test_assesses_every_row_regardless_of_id_and_language(spark):
    text = random_text(random.Random(2), 80)
    records = [
        (1, text, "aa"),
        (1, text, "aa"),
        (1, text, None),
        (None, text, "b"),
        (1, "x", "c"),
    ]
    result = rows(
        quality.assess_quality(table(spark, records)), "doc_id", "text", "lang", "kept"
    )
    assert Counter(result) == Counter((*row, row[1] == text) for row in records)


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(documents(spark, [])).isEmpty()
