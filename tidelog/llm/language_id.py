"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is an L2-normalized TF-IDF vector of hashed n-grams. The model is trained with
FTRL-Proximal and elastic-net penalties (McMahan et al., "Ad Click Prediction", 2013): in each
epoch, tasks train on separate shards of the examples and their updates are averaged. Finally,
temperature scaling on a held-out calibration set lets the scores be read as probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count,
    get,
    isnotnull,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tidelog.llm.executors import prepare_executors, share
from tidelog.llm.text import (
    SPACE,
    NormalizedTexts,
    hash_ngrams,
    iter_text_chunks,
    sizes_to_group_indices,
)
from tidelog.sources.scratch import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 17
_NUM_FEATURES = 1 << _HASH_BITS

# Capped because the weights are broadcast, at 1 MB per language during training.
MAX_LANGUAGES = 256

# Upper bounds on the average number of texts and characters per training shard.
_TEXTS_PER_SHARD = 4_000
_CHARS_PER_SHARD = 12_000_000

_TEMPERATURES = np.geomspace(1 / 16, 16, 161)

_LETTER_PATTERN = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Document frequencies are computed over all labelled texts. The weights are fitted on a
    hash-based sample of up to roughly `texts_per_language` distinct texts per language. `alpha` and
    `beta` set the FTRL learning rate, and `l1` and `l2` are the regularization strengths.

    Within each language's sample, one in every `calibration_every` texts is held out for
    calibration, starting with the second. Every language therefore has training data, and any with
    two or more distinct texts also has calibration data. If none has two, the temperature stays 1.
    """

    texts_per_language: int = 5_000
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    calibration_every: int = 5

    def __post_init__(self) -> None:
        if self.calibration_every < 2:
            raise ValueError(
                "calibration_every must be at least 2, to leave texts to learn from"
            )


class _SparseVectors(NamedTuple):
    """Sparse rows in CSR format: row `i` holds the entries in `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.slots[start:end], self.values[start:end])
            for start, end in pairwise(self.bounds.tolist())
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: sorted languages, plus an IDF and per-language weights per feature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        rows = _tf_idf(texts, self.idf).rows()
        logits = [
            values @ self.weights.take(indices, axis=0) for indices, values in rows
        ]
        return np.array(logits, np.float64).reshape(len(texts), len(self.languages))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        probs = np.exp(_log_softmax(self.logits(texts) / self.temperature))
        return [
            (
                (self.languages[label], prob)
                if _LETTER_PATTERN.search(text)
                else (UNDETERMINED, 0.0)
            )
            for text, label, prob in zip(texts, probs.argmax(axis=1), probs.max(axis=1))
        ]


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full text, and its probability `score`.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model has no
    languages. Ties are broken by language name. Predictions depend only on the text, so duplicate
    rows and nulls in other columns are preserved, and empty input gives empty output. Existing
    `lang_pred` and `score` columns are overwritten. No shuffle is needed.
    """
    broadcast_model = share(docs.sparkSession, model)
    result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [
            pred
            for chunk in iter_text_chunks(texts)
            for pred in broadcast_model.value.predict(chunk)
        ]
        return pa.array(predictions, result_type)

    prediction = predict_language(text)
    return docs.withColumns({name: prediction[name] for name in result_type.names})


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Train on the rows, if any, that have a language label and text with at least one letter.

    The model is independent of row order and partitioning.
    """
    prepare_executors(docs.sparkSession)
    labelled = docs.select(
        col(text).alias("text"), col(language).cast("string").alias("lang")
    )
    labelled = labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    language_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} values")
    idf = _compute_idf(labelled, sum(language_counts.values()))
    model = LanguageModel(
        sorted(language_counts),
        idf,
        np.zeros((_NUM_FEATURES, len(language_counts)), np.float32),
    )
    if len(language_counts) < 2:
        return model
    sample = _sample_examples(labelled, language_counts, config)
    model = replace(
        model, weights=_fit_weights(sample.filter("NOT set_aside"), model, config)
    )
    return replace(model, temperature=_temperature(sample.filter("set_aside"), model))


def _count_ngrams(texts: list[str]) -> _SparseVectors:
    """Count each text's n-grams per hash bucket. N-grams include the spaces around words."""
    normalized = NormalizedTexts(texts)
    chars = np.append(np.uint32(SPACE), normalized.chars)
    # Adjacent texts share a boundary space. An n-gram belongs to the text of its last character.
    text_keys = (
        sizes_to_group_indices(np.diff(normalized.bounds)).astype(np.uint32)
        << _HASH_BITS
    )
    keys = [hash_ngrams(normalized.chars, 1) >> (32 - _HASH_BITS) | text_keys]
    for width in range(2, _MAX_NGRAM_LENGTH + 1):
        indices = hash_ngrams(chars, width) >> (32 - _HASH_BITS)
        end_text_keys = text_keys[width - 2 :]
        keys.append(
            (indices | end_text_keys)[end_text_keys == text_keys[: len(end_text_keys)]]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    bounds = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint32) << _HASH_BITS
    )
    return _SparseVectors(
        bounds, (unique_keys & (_NUM_FEATURES - 1)).astype(np.intp), counts
    )


def _tf_idf(texts: list[str], idf: np.ndarray) -> _SparseVectors:
    bounds, indices, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(indices)
    squared_norms = np.diff(
        np.append(0, np.cumsum(values * values, dtype=np.float64))[bounds]
    )
    values /= np.repeat(np.sqrt(squared_norms).astype(np.float32), np.diff(bounds))
    return _SparseVectors(bounds, indices, values)


def _compute_idf(labelled: DataFrame, total: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                np.add.at(doc_counts, _count_ngrams(chunk).slots, 1)
        yield pa.record_batch(
            {"slot": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "slot long, texts long"
    )
    total_counts = (
        partial_counts.groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequencies = np.zeros(_NUM_FEATURES)
    doc_frequencies[total_counts["slot"].to_numpy()] = total_counts["texts"].to_numpy()
    return (1 + np.log((1 + total) / (1 + doc_frequencies))).astype(np.float32)


def _sample_examples(
    labelled: DataFrame, language_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample examples per language, with the language index as `label` and a pseudorandom `rank`."""
    languages = sorted(language_counts)
    label = array_position(lit(languages), col("lang")).cast("int") - 1
    class_size = get(
        lit([float(language_counts[language]) for language in languages]), label
    )
    uniform_hash = pmod(xxhash64("text", lit("draw")), 1 << 40) / (1 << 40)
    examples = labelled.filter(
        uniform_hash * class_size < config.texts_per_language
    ).distinct()
    language_window = Window.partitionBy("lang").orderBy(xxhash64("text", lit("fold")))
    fold = (row_number().over(language_window) - 1) % config.calibration_every
    return materialize(
        examples.select(
            "text",
            label.alias("label"),
            xxhash64("text", "lang").alias("rank"),
            (fold == 1).alias("set_aside"),
        )
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _weights(z: np.ndarray, n: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Compute FTRL weights from the sums of adjusted gradients `z` and squared gradients `n`."""
    soft_thresholded = np.clip(z, -config.l1, config.l1) - z
    return soft_thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _fit_weights(
    examples: DataFrame, model: LanguageModel, config: TrainingConfig
) -> np.ndarray:
    num_texts, num_chars = examples.agg(count("*"), F.sum(length("text"))).first()
    num_shards = max(
        ceil(num_texts / _TEXTS_PER_SHARD), ceil((num_chars or 0) / _CHARS_PER_SHARD), 1
    )
    sharded = examples.withColumn("shard", pmod("rank", num_shards))
    z = np.zeros_like(model.weights)
    n = np.zeros_like(model.weights)
    for _ in range(config.epochs):
        updates = _run_epoch(sharded, model.idf, z, n, config)
        flat_indices = updates["cell"].to_numpy()
        z.ravel()[flat_indices] += updates["z"].to_numpy() / num_shards
        n.ravel()[flat_indices] += updates["n"].to_numpy() / num_shards
    return _weights(z, n, config)


def _run_epoch(
    sharded: DataFrame,
    idf: np.ndarray,
    z: np.ndarray,
    n: np.ndarray,
    config: TrainingConfig,
) -> pa.Table:
    """Train each shard from the same initial state and return the summed updates to `z` and `n`."""
    broadcast_state = share(sharded.sparkSession, (idf, z, n))

    def train_shard(shard: pa.Table) -> pa.Table:
        idf, z_before, n_before = broadcast_state.value
        z, n = z_before.copy(), n_before.copy()
        shard = shard.sort_by("rank")
        rows = (
            row
            for chunk in iter_text_chunks(shard["text"])
            for row in _tf_idf(chunk, idf).rows()
        )
        for (indices, values), label in zip(rows, shard["label"].to_pylist()):
            z_active = z.take(indices, axis=0)
            n_active = n.take(indices, axis=0)
            weights = _weights(z_active, n_active, config)
            errors = np.exp(_log_softmax(values @ weights))
            errors[label] -= 1
            gradient = np.outer(values, errors)
            n[indices] = n_updated = n_active + gradient * gradient
            sigma = (np.sqrt(n_updated) - np.sqrt(n_active)) / config.alpha
            z[indices] = z_active + gradient - sigma * weights
        flat_indices = np.flatnonzero(z != z_before)
        return pa.table(
            {
                "cell": flat_indices,
                "z": (z - z_before).ravel()[flat_indices],
                "n": (n - n_before).ravel()[flat_indices],
            }
        )

    shard_updates = sharded.groupBy("shard").applyInArrow(
        train_shard, "cell long, z float, n float"
    )
    updates = (
        shard_updates.groupBy("cell")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.unpersist()
    return updates


def _temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss on the examples, or 1 if there are none.

    As in Platt scaling, the targets are smoothed based on the number of examples. Otherwise a
    perfectly classified set would drive the temperature to zero.
    """
    num_examples = examples.count()
    if not num_examples:
        return 1.0
    broadcast_model = share(examples.sparkSession, model)
    smoothing = 1 / (num_examples + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = np.concatenate(
                [
                    broadcast_model.value.logits(chunk)
                    for chunk in iter_text_chunks(batch["text"])
                ]
            )
            targets = np.full(logits.shape, smoothing / (logits.shape[1] - 1))
            targets[np.arange(len(logits)), batch["label"].to_numpy()] = 1 - smoothing
            losses = [
                -(targets * _log_softmax(logits / t)).sum() for t in _TEMPERATURES
            ]
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": losses})

    partial_losses = examples.select("text", "label").mapInArrow(
        compute_losses, "temperature double, loss double"
    )
    total_losses = partial_losses.groupBy("temperature").agg(
        F.sum("loss").alias("loss")
    )
    return total_losses.orderBy("loss", "temperature").first()["temperature"]
