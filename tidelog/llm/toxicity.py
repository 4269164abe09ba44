"""Toxicity scoring with a chain of linear classifiers.

Categories are predicted in order, and each logistic model uses the probabilities of the preceding
categories as extra features (Read et al., "Classifier chains for multi-label classification",
2011). Training uses out-of-fold predictions for these features, so later models weight earlier
ones according to their performance on unseen text.

Spark counts words and word stems in the labelled sample and selects those positively associated
with a category. The models are then fitted on these terms and a few text statistics.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from tidelog.llm.executors import prepare_executors, share
from tidelog.llm.text import (
    NormalizedTexts,
    to_list_array,
    count_terms,
    find_sorted,
    iter_text_chunks,
    offsets,
    sizes_to_group_indices,
)
from tidelog.operators.joins import get_top_row_per_group
from tidelog.sources.scratch import materialize

# Prefix lengths used as word stems, so a small labelled set generalizes to other word forms.
_STEM_CHARS = range(4, 8)

# Smoothing added to word counts, so a single word cannot dominate the score of a very short text.
_EXTRA_WORDS = 20

# Longer texts are also scored in sliding windows of this many words, with 50% overlap.
_WINDOW_WORDS = 200

_NEWTON_STEPS = 30
_CONJUGATE_GRADIENT_STEPS = 40


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the classifier chain.

    Training uses at most `max_examples` labelled documents, sampled by hash. Each model uses the
    terms whose G statistic for its category is at least `min_evidence`. The selected terms and
    their feature values are collected to the driver, so training fails if more than `max_terms`
    terms are selected.
    """

    max_examples: int = 30_000
    max_terms: int = 500_000
    min_evidence: float = 12.0
    folds: int = 4
    l2: float = 0.01


class _Features(NamedTuple):
    """A feature matrix with sparse term features in coordinate (COO) format and dense columns."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    dense: np.ndarray

    def extended(self, column: np.ndarray) -> "_Features":
        return self._replace(dense=np.column_stack([self.dense, column]))

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's logit. `weights` holds term weights, then dense feature weights."""
        sparse_logits = np.bincount(
            self.rows, self.values * weights[self.terms], len(self.dense)
        )
        return sparse_logits + self.dense @ weights[-self.dense.shape[1] :]

    def column_sums(self, row_weights: np.ndarray, terms: int) -> np.ndarray:
        sparse_sums = np.bincount(
            self.terms, self.values * row_weights[self.rows], terms
        )
        return np.append(sparse_sums, row_weights @ self.dense)


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain with ordered categories, sorted terms and one weight vector per category.

    Each vector holds the weights for the terms, the text statistics and the preceding categories.
    """

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: list[str]) -> np.ndarray:
        """Return each category's maximum probability over each full text and its sliding windows.

        Term features use relative frequency, so long texts would otherwise dilute toxic passages.
        """
        passages_by_text = [[text, *_split_into_windows(text)] for text in texts]
        probabilities = self.predict_whole(
            [passage for passages in passages_by_text for passage in passages]
        )
        return np.maximum.reduceat(
            probabilities,
            offsets([len(passages) for passages in passages_by_text])[:-1],
        )

    def predict_whole(self, texts: list[str]) -> np.ndarray:
        """Return probabilities for each text and category, without windowing."""
        normalized = NormalizedTexts(texts)
        features = _extract_features(texts, normalized, self.terms)
        for weights in self.weights:
            features = features.extended(_sigmoid(features.logits(weights)))
        return (
            features.dense[:, -len(self.weights) :]
            * (normalized.word_counts > 0)[:, None]
        )


def _split_into_windows(text: str) -> list[str]:
    words = text.split()
    last_start = len(words) - _WINDOW_WORDS
    starts = (
        [*range(0, last_start, _WINDOW_WORDS // 2), last_start]
        if last_start > 0
        else []
    )
    return [" ".join(words[start : start + _WINDOW_WORDS]) for start in starts]


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, text: str = "text"
) -> DataFrame:
    """Add `p_<category>` columns with the probability that the text or a passage is in a category.

    Texts that are null or have no words score 0 in every category. Scores depend only on the text,
    so duplicates and nulls in other columns are preserved, and empty input produces empty output.
    Existing columns with the same names are overwritten. No shuffle is required.
    """
    probabilities = _predict_probabilities(docs.sparkSession, chain, text)
    return docs.withColumns(
        {f"p_{category}": probabilities[category] for category in chain.categories}
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    category: str,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose `score_toxicity` probability is below `threshold`, without modifying them."""
    return docs.filter(
        _predict_probabilities(docs.sparkSession, chain, text)[category] < threshold
    )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> ClassifierChain:
    """Train a classifier chain in the order given by `categories`.

    `labels` contains the join key and one column per category with values 0, 1 or null. A null
    label excludes the document from that category's model only. Conflicting labels for the same key
    or text resolve to 1. Rows with a null key or text are ignored, and examples are deduplicated.
    A category with no positive examples, as with empty input, gets a probability near 0.
    """
    prepare_executors(docs.sparkSession)
    examples_df = _sample_examples(docs, labels, categories, config, key, text)
    terms, counts, totals = _select_informative_terms(
        examples_df, len(categories), config
    )
    features, targets, folds = _collect_training_data(
        examples_df, terms, len(categories)
    )

    def fit_category(category: int, holdout_fold: int | None) -> np.ndarray:
        fold_mask = np.arange(config.folds) != holdout_fold
        g_statistic, log_ratio = _compute_association_scores(
            counts[:, category, fold_mask].sum(axis=1),
            totals[category, fold_mask].sum(axis=0),
        )
        scales = np.where(g_statistic >= config.min_evidence, log_ratio, 0)
        train_mask = fold_mask[folds] & (targets[:, category] >= 0)
        return _fit_logistic(
            features, scales, targets[:, category] == 1, train_mask, config.l2
        )

    weights = []
    for category in range(len(categories)):
        weights.append(fit_category(category, None))
        if category < len(categories) - 1:
            logits = np.array(
                [
                    features.logits(fit_category(category, fold))
                    for fold in range(config.folds)
                ]
            )
            features = features.extended(_sigmoid(logits[folds, np.arange(len(folds))]))
    return ClassifierChain(tuple(categories), terms, tuple(weights))


def _predict_probabilities(
    spark: SparkSession, chain: ClassifierChain, text: str
) -> dict[str, Column]:
    shared_chain = share(spark, chain)

    @arrow_udf("array<double>")
    def classify(texts: pa.Array) -> pa.Array:
        probabilities = np.concatenate(
            [shared_chain.value.predict(chunk) for chunk in iter_text_chunks(texts)]
        )
        return to_list_array(
            np.full(len(probabilities), probabilities.shape[1]), probabilities.ravel()
        )

    probabilities = classify(text)
    return {category: probabilities[i] for i, category in enumerate(chain.categories)}


def _term_counts(
    normalized: NormalizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, word_indices = normalized.stem_hashes(_STEM_CHARS)
    return count_terms(
        hashes, sizes_to_group_indices(normalized.word_counts)[word_indices]
    )


def _extract_features(
    texts: list[str], normalized: NormalizedTexts, vocabulary: np.ndarray
) -> _Features:
    """Extract sparse term features and dense text statistics.

    Term values are the square root of relative term frequency, which normalizes for text length.
    The dense columns are the intercept, symbol ratio, lexical diversity and inverse length.
    """
    terms, rows, counts = _term_counts(normalized)
    smoothed_lengths = normalized.word_counts + _EXTRA_WORDS
    symbol_ratio = 1 - np.diff(normalized.bounds) / np.array(
        [len(text) + 1 for text in texts]
    )
    max_terms = (1 + len(_STEM_CHARS)) * smoothed_lengths
    lexical_diversity = np.log1p(np.bincount(rows, minlength=len(texts))) / np.log(
        max_terms
    )
    dense = np.column_stack(
        [
            np.ones(len(texts)),
            symbol_ratio,
            lexical_diversity,
            _EXTRA_WORDS / smoothed_lengths,
        ]
    )
    matches, term_indices = find_sorted(vocabulary, terms)
    return _Features(
        rows[matches],
        term_indices,
        np.sqrt(counts[matches] / smoothed_lengths[rows[matches]]),
        dense,
    )


def _group_by_row(rows: np.ndarray, values: np.ndarray, num_rows: int) -> pa.ListArray:
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    return to_list_array(np.bincount(rows, minlength=num_rows), values[order])


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
    key: str,
    text: str,
) -> DataFrame:
    """Sample deduplicated texts with their `fold` and `targets`, using -1 for missing labels."""
    target_cols = [f"target_{i}" for i in range(len(categories))]
    binary_labels = [
        (col(category).cast("double") > 0).cast("int") for category in categories
    ]
    label_aggs = [F.max(name).alias(name) for name in target_cols]
    texts_df = docs.select(key, text).toDF("id", "text")
    labelled_df = (
        labels.select(key, *binary_labels)
        .toDF("id", *target_cols)
        .dropna(how="all", subset=target_cols)
    )
    sampled_df = (
        labelled_df.groupBy("id")
        .agg(*label_aggs)
        .join(texts_df.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(config.max_examples)
    )
    matched_df = texts_df.filter(isnotnull("text")).join(broadcast(sampled_df), "id")
    deduplicated_df = (
        get_top_row_per_group(matched_df, ["id"], xxhash64("text"))
        .groupBy("text")
        .agg(*label_aggs)
    )
    return materialize(
        deduplicated_df.select(
            "text",
            pmod(xxhash64("text"), config.folds).alias("fold"),
            array([coalesce(name, lit(-1)) for name in target_cols]).alias("targets"),
        )
    )


def _compute_association_scores(
    counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's G statistic (0 unless positively associated) and smoothed log ratio.

    `counts` holds the number of examples containing each term, and `totals` the number of examples
    overall. In both, the last axis is the class: negative, then positive.
    """
    class_priors = (totals + 1) / (totals + 1).sum(axis=-1, keepdims=True)
    expected = np.maximum(counts.sum(axis=-1, keepdims=True), 1) * class_priors
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=-1)
    log_ratio = np.diff(np.log1p(counts / class_priors), axis=-1)[..., 0]
    return g_statistic * (log_ratio > 0), log_ratio


def _select_informative_terms(
    examples_df: DataFrame, num_categories: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted terms used by any model, their document frequencies and example totals.

    Counts are broken down by category, fold and target. Each model selects a subset of the terms
    using the counts from its own training folds.
    """
    shape = (num_categories, config.folds, 2)
    counts_agg = array(
        [
            count_if((col("targets")[category] == target) & (col("fold") == fold))
            for category, fold, target in np.ndindex(shape)
        ]
    ).alias("counts")
    totals = np.reshape(examples_df.agg(counts_agg).first()["counts"], shape)

    @arrow_udf("array<long>")
    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        term_arrays = []
        for chunk in iter_text_chunks(texts):
            terms, rows, _ = _term_counts(NormalizedTexts(chunk))
            term_arrays.append(_group_by_row(rows, terms, len(chunk)))
        return pa.concat_arrays(term_arrays)

    def sum_counts_per_model(fold_counts: np.ndarray) -> np.ndarray:
        total_counts = fold_counts.sum(axis=-2, keepdims=True)
        return np.concatenate([total_counts, total_counts - fold_counts], axis=-2)

    @arrow_udf("double")
    def compute_max_g_statistic(count_lists: pa.Array) -> pa.Array:
        counts = count_lists.flatten().to_numpy().reshape(-1, *shape)
        return pa.array(
            _compute_association_scores(
                sum_counts_per_model(counts), sum_counts_per_model(totals)
            )[0].max(axis=(1, 2))
        )

    occurrences_df = examples_df.withColumn(
        "term", explode(extract_distinct_terms("text"))
    )
    counts_df = occurrences_df.groupBy("term").agg(counts_agg)
    scored_df = counts_df.withColumn("evidence", compute_max_g_statistic("counts"))
    selected_df = scored_df.filter(col("evidence") >= config.min_evidence).drop(
        "evidence"
    )
    terms_table = (
        materialize(selected_df).limit(config.max_terms + 1).toArrow().sort_by("term")
    )
    if len(terms_table) > config.max_terms:
        raise ValueError(
            "more terms than max_terms are telling; raise it, or raise min_evidence"
        )
    return (
        terms_table["term"].to_numpy(),
        _flatten_to_numpy(terms_table["counts"]).reshape(-1, *shape),
        totals,
    )


def _flatten_to_numpy(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy()


def _collect_training_data(
    examples_df: DataFrame, terms: np.ndarray, num_categories: int
) -> tuple[_Features, np.ndarray, np.ndarray]:
    """Collect the sample's features, targets and folds in an order independent of partitioning."""

    def featurize_chunk(texts: list[str]) -> pa.StructArray:
        chunk_features = _extract_features(texts, NormalizedTexts(texts), terms)
        columns = [
            _group_by_row(
                chunk_features.rows, chunk_features.terms.astype(np.int32), len(texts)
            ),
            _group_by_row(
                chunk_features.rows,
                chunk_features.values.astype(np.float32),
                len(texts),
            ),
            to_list_array(
                np.full(len(texts), chunk_features.dense.shape[1]),
                chunk_features.dense.ravel(),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["terms", "values", "dense"])

    @arrow_udf("terms array<int>, values array<float>, dense array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [featurize_chunk(chunk) for chunk in iter_text_chunks(texts)]
        )

    features_df = examples_df.withColumns(
        {"found": featurize("text"), "rank": xxhash64("text")}
    )
    table = (
        features_df.select("rank", "fold", "targets", "found.*")
        .toArrow()
        .sort_by("rank")
    )
    rows = sizes_to_group_indices(
        table["terms"].combine_chunks().value_lengths().to_numpy()
    )
    dense = _flatten_to_numpy(table["dense"]).reshape(
        -1, _extract_features([], NormalizedTexts([]), terms).dense.shape[1]
    )
    features = _Features(
        rows,
        _flatten_to_numpy(table["terms"]),
        _flatten_to_numpy(table["values"]),
        dense,
    )
    return (
        features,
        _flatten_to_numpy(table["targets"]).reshape(-1, num_categories),
        table["fold"].to_numpy(),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(
    features: _Features,
    scales: np.ndarray,
    positive: np.ndarray,
    counted: np.ndarray,
    l2: float,
) -> np.ndarray:
    """Fit logistic regression weights with Newton's method on the rows selected by `counted`.

    Term features are multiplied by `scales`, so more informative terms are regularized less
    (Wang and Manning, "Baselines and Bigrams", 2012). A scale of 0 excludes the term.
    """
    weights = np.zeros(len(scales) + features.dense.shape[1])
    if not (positive & counted).any():
        weights[len(scales)] = -20
        return weights
    active_mask = (scales[features.terms] != 0) & counted[features.rows]
    rows = features.rows[active_mask]
    terms = features.terms[active_mask].astype(np.intp)
    scaled_features = _Features(
        rows, terms, features.values[active_mask] * scales[terms], features.dense
    )

    def compute_loss(weights: np.ndarray) -> float:
        logits = scaled_features.logits(weights)
        return (
            counted @ (np.logaddexp(0, logits) - positive * logits)
            + l2 / 2 * weights @ weights
        )

    column_sums = partial(scaled_features.column_sums, terms=len(scales))
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(scaled_features.logits(weights))
        gradient = column_sums(counted * (probabilities - positive)) + l2 * weights
        curvature = counted * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: column_sums(curvature * scaled_features.logits(v)) + l2 * v,
            gradient,
        )
        if step @ gradient < 1e-3:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    weights[: len(scales)] *= scales
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite linear system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if (residual_norm_sq := residual @ residual) <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
