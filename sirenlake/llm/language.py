"""Language identification from character n-grams.

The model is a multinomial logistic regression on hashed TF-IDF features. It is trained with
follow-the-regularised-leader (FTRL; McMahan et al., "Ad click prediction", 2013), whose L1 penalty
leaves most weights exactly zero, and then calibrated with temperature scaling (Guo et al., 2017).
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.llm import arrays
from sirenlake.llm.frames import pack_other_columns, salt_for, text_bytes
from sirenlake.llm.runtime import Batches, map_batches, map_groups, workspace
from sirenlake.llm.tables import DOCUMENTS, read_table

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS
_BLOCK_CHARS = 1 << 17
_TEXTS_PER_SHARD = 1024
_MINIBATCH_SIZE = 16
_EXCERPT_CHARS = 48
_SEPARATORS = bytes(
    ord(" ") if n < 128 and not chr(n).isalpha() else n for n in range(256)
)


class Features(NamedTuple):
    """A feature matrix in compressed sparse row (CSR) format, with one row per text."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def count(cls, texts: list[str]) -> "Features":
        """Count hashed n-grams in up to 4,096 texts, lowercased and space-padded at both ends.

        ASCII digits and punctuation carry little language signal and are treated as spaces.
        """
        padded = [f" {text.lower()} " for text in texts]
        cleaned = "".join(padded).encode().translate(_SEPARATORS).decode()
        chars = np.frombuffer(cleaned.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(text) for text in padded])
        counter = arrays.ValueCounter()
        for start in range(0, len(chars), _BLOCK_CHARS):
            block = chars[start : start + _BLOCK_CHARS + _MAX_NGRAM_LENGTH - 1]
            lengths = np.diff(np.clip(ends - start, 0, len(block)), prepend=0)
            rows = np.repeat(
                np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, lengths
            )
            hashes = np.zeros(len(block) + 1, np.uint32)
            keys = []
            for end_offset in range(min(_MAX_NGRAM_LENGTH, len(block))):
                hashes = (hashes[:-1] + block[end_offset:]) * np.uint32(0x9E3779B1)
                start_rows = rows[: len(hashes)]
                same_text = (start_rows == rows[end_offset:])[:_BLOCK_CHARS]
                keys.append(
                    (start_rows | hashes >> 32 - _FEATURE_BITS)[:_BLOCK_CHARS][
                        same_text
                    ]
                )
            counter.add(np.concatenate(keys))
        keys, counts = counter.result()
        offsets = np.searchsorted(keys >> _FEATURE_BITS, np.arange(len(texts) + 1))
        return cls(
            (keys & _FEATURES - 1).astype(np.intp), counts.astype(np.float32), offsets
        )

    def weighted(self, idf: np.ndarray) -> "Features":
        """Apply sublinear TF-IDF weighting and scale each row to unit L2 norm."""
        values = (1 + np.log(self.values)) * idf[self.columns]
        norms = np.sqrt(np.add.reduceat(values * values, self.offsets[:-1]))
        return self._replace(values=values / np.repeat(norms, np.diff(self.offsets)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the logits for each text, given one row of ``weights`` per class."""
        sums = [
            np.add.reduceat(w[self.columns] * self.values, self.offsets[:-1])
            for w in weights
        ]
        return np.stack(sums, axis=1).astype(np.float64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser. Its state is two matrices: adjusted gradient sums and squared gradient sums.

    Training runs ``mixings`` rounds of parameter averaging. In each round, every shard trains for
    ``passes`` epochs from the same initial state, and the resulting states are averaged.
    """

    rate: float = 2.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    passes: int = 2
    mixings: int = 2

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights minimising the cumulative linearised loss plus elastic-net penalty."""
        sums, squares = state
        thresholded = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -thresholded / (
            (self.smoothing + np.sqrt(squares)) / self.rate + self.l2
        )

    def learn(self, state: np.ndarray, features: Features, labels: np.ndarray) -> None:
        """Apply one minibatch gradient to ``state`` in place, updating only the active features."""
        active, columns = np.unique(features.columns, return_inverse=True)
        sums, squares = state[:, :, active]
        weights = self.weights((sums, squares))
        errors = _softmax(features._replace(columns=columns).times(weights))
        errors[np.arange(len(labels)), labels] -= 1
        errors = (
            np.repeat(errors.T, np.diff(features.offsets), axis=1) * features.values
        )
        gradient = np.stack(
            [np.bincount(columns, class_errors) for class_errors in errors]
        )
        sigma = (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / self.rate
        state[:, :, active] = sums + gradient - sigma * weights, squares + gradient**2


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier returned by :func:`fit`. Its size depends only on the language count."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        """Return one row of calibrated logits per text."""
        return (
            Features.count(texts).weighted(self.idf).times(self.weights)
            / self.temperature
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with its predicted language ``lang_pred`` and probability ``score``.

        Texts that are null or have no letters get "und" with a score of 0, as do all texts if the
        model has no languages. Ties are broken alphabetically. All rows are returned, and existing
        ``lang_pred`` and ``score`` columns are overwritten.
        """
        inputs = docs.select(
            pack_other_columns(docs, "text", "lang_pred", "score"),
            F.when(_has_letter(), text_bytes()).alias("text"),
        )
        template = inputs.select(
            "others", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")
        )
        kernel = functools.partial(
            _predict, model=docs.sparkSession.sparkContext.broadcast(self)
        )
        return map_batches(inputs, kernel, template.schema).select(
            "others.*", "lang_pred", "score"
        )


def _predict(batches: Batches, model: Broadcast) -> Iterator[list]:
    languages = pa.array([*model.value.languages, UNDETERMINED])
    for batch in arrays.slice_batches(batches, "text", _BLOCK_CHARS):
        predictions = np.full(len(batch), len(languages) - 1)
        scores = np.zeros(len(batch))
        if model.value.languages:
            is_valid = batch["text"].is_valid().to_numpy(zero_copy_only=False)
            probs = _softmax(model.value.logits(arrays.decode_utf8(batch["text"])))[
                is_valid
            ]
            predictions[is_valid], scores[is_valid] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        yield [batch["others"], languages.take(predictions), scores]


def _count_document_frequencies(batches: Batches) -> Iterator[list]:
    """Yield the document frequency of each feature within a partition."""
    doc_freqs = np.zeros(_FEATURES, np.int64)
    for batch in arrays.slice_batches(batches, "text", _BLOCK_CHARS):
        features = Features.count(arrays.decode_utf8(batch["text"]))
        doc_freqs += np.bincount(features.columns, minlength=_FEATURES)
    yield [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]]


def _compute_idf(labelled: DataFrame, num_docs: int) -> np.ndarray:
    counts = map_batches(
        labelled.select("text"), _count_document_frequencies, "feature long, texts long"
    )
    counts = counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.bincount(
        counts["feature"].to_numpy(), counts["texts"].to_numpy(), _FEATURES
    )
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _draw_sample(
    labelled: DataFrame, doc_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Draw a stratified sample of up to ``per_language`` distinct texts from each language.

    Each row gets a class ``label`` and a pseudorandom ``rank`` within its language.
    """
    label = F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
    doc_count = F.get(F.lit(list(doc_counts.values())), label.cast("int"))
    return (
        labelled.where(salt_for(doc_count, "text") < 2 * per_language)
        .select(label.alias("label"), "text", F.xxhash64("lang", "text").alias("lot"))
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("label").orderBy("lot"))
        )
        .where(F.col("rank") <= per_language)
    )


def _build_examples(batch: pa.Table | pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    """Return texts and labels augmented with short excerpts, which are harder to classify."""
    texts = arrays.decode_utf8(batch["text"])
    labels = batch["label"].to_numpy()
    excerpts = [text[len(text) // 2 :][:_EXCERPT_CHARS] for text in texts]
    return texts + excerpts, np.tile(labels, 2)


def _train_shard(shard: pa.Table, optimiser: Ftrl, start: Broadcast) -> list:
    """Train on one shard and return the indices and deltas of the changed state entries."""
    idf, initial_state = start.value
    shard = shard.sort_by("lot")
    state = initial_state.copy()
    minibatches = []
    for offset in range(0, len(shard), _MINIBATCH_SIZE):
        texts, labels = _build_examples(shard.slice(offset, _MINIBATCH_SIZE))
        minibatches.append((Features.count(texts).weighted(idf), labels))
    for features, labels in minibatches * optimiser.passes:
        optimiser.learn(state, features, labels)
    sums, squares = (state - initial_state).reshape(2, -1)
    changed = np.flatnonzero(squares)
    return [changed, sums[changed], squares[changed]]


def _train(
    sample: DataFrame, idf: np.ndarray, num_classes: int, optimiser: Ftrl
) -> np.ndarray:
    num_shards = -(-sample.count() // _TEXTS_PER_SHARD) or 1
    sample = sample.withColumn("shard", salt_for(F.lit(num_shards), "lot"))
    state = np.zeros((2, num_classes, _FEATURES), np.float32)
    for _ in range(optimiser.mixings):
        broadcast_state = sample.sparkSession.sparkContext.broadcast((idf, state))
        kernel = functools.partial(
            _train_shard, optimiser=optimiser, start=broadcast_state
        )
        deltas = map_groups(
            sample, ["shard"], kernel, "cell long, sums float, squares float"
        )
        indices, *totals = (
            deltas.groupBy("cell").sum("sums", "squares").toArrow().columns
        )
        state.reshape(2, -1)[:, indices.to_numpy()] += np.array(totals) / num_shards
        broadcast_state.destroy()
    return optimiser.weights(state)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss, using smoothed targets as in Platt scaling."""
    num_examples, num_classes = logits.shape
    targets = (1 + num_examples * np.eye(num_classes)[labels]) / (
        num_examples + num_classes
    )

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.02, 50, 241), key=log_loss))


def _compute_holdout_logits(batches: Batches, model: LanguageModel) -> Iterator[list]:
    for batch in batches:
        for offset in range(0, len(batch), _MINIBATCH_SIZE):
            texts, labels = _build_examples(batch.slice(offset, _MINIBATCH_SIZE))
            yield [labels, list(model.logits(texts))]


def _calibrate(model: LanguageModel, holdout: DataFrame) -> LanguageModel:
    kernel = functools.partial(_compute_holdout_logits, model=model)
    scored = map_batches(holdout, kernel, "label long, logits array<double>").toArrow()
    if not len(scored):
        return model
    logits = np.array(scored["logits"].to_pylist())
    return replace(
        model, temperature=fit_temperature(logits, scored["label"].to_numpy())
    )


def fit(
    docs: DataFrame,
    per_language: int = 1500,
    optimiser: Ftrl = Ftrl(),
    max_languages: int = 256,
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Training samples at most ``per_language``
    distinct texts from each language and holds out every fifth one for temperature calibration.
    The model takes 0.5 MB per language; more than ``max_languages`` languages raises
    ``ValueError``. Other columns are ignored.
    """
    labelled = docs.where(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", text_bytes()
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    idf = _compute_idf(labelled, sum(doc_counts.values()))
    if not doc_counts:
        return LanguageModel((), idf, np.zeros((0, _FEATURES), np.float32))
    with workspace(docs.sparkSession) as store:
        sample = store(_draw_sample(labelled, doc_counts, per_language))
        is_holdout = F.col("rank") % 5 == 0
        weights = _train(sample.where(~is_holdout), idf, len(doc_counts), optimiser)
        return _calibrate(
            LanguageModel(tuple(doc_counts), idf, weights), sample.where(is_holdout)
        )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a 75% split of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    is_holdout = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    model = fit(docs.where(~is_holdout))
    return model.predict(docs.select("doc_id", is_holdout.alias("held_out"), "text"))
