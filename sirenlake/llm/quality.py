"""Flag documents that are too short, too repetitive, or perplexity outliers for their language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm import arrays, kneser_ney
from sirenlake.llm.frames import (
    KEY,
    KEY_SCHEMA,
    join_derived_columns,
    document_key,
    alias_columns,
    text_bytes,
)
from sirenlake.llm.runtime import Batches, keep, map_batches, workspace
from sirenlake.llm.tables import DOCUMENTS, read_table

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
QUALITY_COLUMNS = (
    *COUNT_COLUMNS,
    "base_failed",
    "kept",
    "log_perplexity",
    "band_low",
    "band_high",
)

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\v\f\r"
_SLICE_BYTES = 1 << 20
_REPEAT_WIDTH = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` percent in
    repeated trigrams. Its log perplexity must be at most ``spreads`` times the IQR outside its
    language's quartiles. That margin is at least ``min_margin``, even for very similar texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 3.0
    min_margin: float = 1.25


def _count_bytes(
    byte_mask: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    matches = np.frombuffer(
        data.tobytes().translate(byte_mask.tobytes()) + b"\0", np.uint8
    )
    return np.add.reduceat(matches, offsets[:-1], dtype=np.int64) * (
        np.diff(offsets) > 0
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    non_blank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    rows = pc.list_parent_indices(lines_by_doc).to_numpy()
    line_keys = np.sort(
        (rows << 32 | lines.dictionary_encode().indices.to_numpy())[non_blank]
    )
    return np.bincount(
        line_keys[~arrays.run_start_mask(line_keys)] >> 32, minlength=len(texts)
    )


def _find_ngram_starts(words: arrays.Words) -> np.ndarray:
    last_offset = _REPEAT_WIDTH - 1
    return np.flatnonzero(words.row[last_offset:] == words.row[:-last_offset])


def _compute_family_hashes(words: arrays.Words, num_docs: int) -> np.ndarray:
    """Return the MinHash of each document's word trigrams, which most near-duplicates share."""
    starts = _find_ngram_starts(words)
    word_hashes = words.hashes()[words.number]
    hashes = np.zeros(len(starts), np.uint64)
    min_hashes = np.zeros(num_docs, np.int64)
    for offset in range(_REPEAT_WIDTH):
        hashes = arrays.mix64(hashes + word_hashes[starts + offset])
    np.minimum.at(min_hashes, words.row[starts], hashes.view(np.int64))
    return min_hashes


def _count_repeated_words(words: arrays.Words, num_docs: int) -> np.ndarray:
    starts = _find_ngram_starts(words)
    columns = [words.number[starts + offset] for offset in range(_REPEAT_WIDTH)]
    ngram_ids = arrays.factorize_rows(
        np.column_stack([words.row[starts].astype(np.int32), *columns])
    )
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.row), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WIDTH)] = True
    return np.bincount(words.row[is_repeated], minlength=num_docs)


def _compute_batch_metrics(batches: Batches) -> Iterator[list]:
    byte_values = np.arange(256)
    starts_word_char = (byte_values & 0xC0 != 0x80) & ~np.isin(
        byte_values, list(_WHITESPACE)
    )
    is_symbol = np.isin(byte_values, list(_SYMBOLS))
    for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
        data, offsets = arrays.flatten_bytes(batch["text"])
        words = arrays.Words.of(batch["text"])
        yield [
            *(batch[name] for name in KEY),
            np.bincount(words.row, minlength=len(batch)),
            _count_bytes(starts_word_char, data, offsets),
            _count_bytes(is_symbol, data, offsets),
            _count_duplicate_lines(arrays.to_binary_array(data, offsets)),
            _count_repeated_words(words, len(batch)),
            _compute_family_hashes(words, len(batch)),
        ]


def _compute_document_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    schema = ", ".join(
        [KEY_SCHEMA, *(f"{name} long" for name in (*COUNT_COLUMNS, "family"))]
    )
    num_words = F.col("n_words")
    num_repeated = F.col("n_repeat_words")
    failed = (num_words < rules.min_words) | (
        100 * num_repeated > rules.max_repeat_percent * num_words
    )
    metrics = map_batches(
        docs.select(*alias_columns(document_key()), text_bytes()),
        _compute_batch_metrics,
        schema,
    )
    return metrics.distinct().withColumn("base_failed", failed)


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-language perplexity bounds, counting near-duplicates once to avoid bias."""
    histogram = (
        scored.groupBy("language", "family")
        .agg(F.round(F.min("log_perplexity"), 2).alias("level"))
        .groupBy("language", "level")
        .count()
    )
    q1, q3 = (
        F.percentile("level", quantile, F.col("count")) for quantile in (0.25, 0.75)
    )
    margin = F.greatest(rules.spreads * (q3 - q1), F.lit(rules.min_margin))
    return histogram.groupBy("language").agg(
        (q1 - margin).alias("band_low"), (q3 + margin).alias("band_high")
    )


def _compute_quality_results(
    docs: DataFrame, rules: QualityRules, model: kneser_ney.NgramModel | None
) -> DataFrame:
    model = model or kneser_ney.fit(docs)
    with workspace(docs.sparkSession) as materialize:
        scored = materialize(
            model.score(docs, materialize).join(
                _compute_document_metrics(docs, rules), KEY
            )
        )
        bands = materialize(
            _compute_perplexity_bands(scored.where("NOT base_failed"), rules)
        )
        in_band = F.col("log_perplexity").between(F.col("band_low"), F.col("band_high"))
        with_bands = scored.join(bands, "language", "left")
        return keep(with_bands.withColumn("kept", ~F.col("base_failed") & in_band))


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: kneser_ney.NgramModel | None = None,
) -> DataFrame:
    """Add :data:`QUALITY_COLUMNS` for each row's ``text``, overwriting columns with those names.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in repeated trigrams. ``base_failed`` flags documents that fail the
    word count or repetition ``rules``. A document is ``kept`` if it passes them and its per-word
    ``log_perplexity`` is within the inclusive band computed from passing documents of the same
    ``lang``. Low perplexity indicates boilerplate; high perplexity indicates noise or markup. If no
    ``model`` is given, one is fitted on ``docs``.

    Null text is treated as empty and rejected. A null ``lang`` is treated as a separate language.
    ``doc_id`` may be null or duplicated; identical texts in one language get identical results.
    """
    join_keys = {**document_key(), "language": kneser_ney.language_key()}

    def build_columns(result: Column) -> dict[str, Column]:
        return {name: result[name] for name in QUALITY_COLUMNS}

    return join_derived_columns(
        docs, _compute_quality_results(docs, rules, model), join_keys, build_columns
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, perplexity and whether it is suitable for training."""
    return assess_quality(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id", *QUALITY_COLUMNS
    )
