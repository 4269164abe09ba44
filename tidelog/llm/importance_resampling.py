"""Importance resampling to select the corpus documents most similar to a target dataset.

The corpus and target are each modelled as a bag of unigrams and bigrams, hashed into buckets with
CRC-32. A document's importance weight is its log-likelihood ratio under the two models. Adding
Gumbel noise and taking the top k samples without replacement in proportion to the likelihood ratio
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

A few frequent words, the *head* of the distribution, make up most of any text. Their CRC states and
the buckets of their frequent bigrams are precomputed and broadcast; only the *tail* is hashed on
the fly. Both paths produce the same bucket, so the head affects performance but never results.
Texts are not shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    when,
)

from tidelog.llm.draws import RANDOM_RANGE, seeded_random_ints
from tidelog.llm.executors import prepare_executors, share
from tidelog.llm.rows import pack_rows, quote_column_name, unpack_rows
from tidelog.llm.text import find_sorted, offsets, sizes_to_group_indices, to_utf8_bytes
from tidelog.operators.joins import lookup_join, union_by_name
from tidelog.operators.ordering import over_groups, row_number
from tidelog.sources.scratch import materialize

# Weights and scores are fixed-point integers in thousandths of a nat, so their sums are exact.
SCALE = 1_000

_WEIGHT_COLUMNS = ["n_words", "n_features", "weight"]

# Size limits for collected and broadcast data: the per-bucket totals and the head vocabulary.
MAX_BUCKETS = 1 << 22
MAX_HEAD_ENTRIES = 1 << 20
_MAX_HEAD_WORD_BYTES = 32

# Process texts in chunks small enough for their arrays to fit in the CPU cache.
_PORTION_BYTES = 2 << 20

# Lookup table mapping word bytes to lowercase and all other bytes to 0.
_WORD_BYTES = np.array(
    [
        byte * (byte >= 0x80 or chr(byte).isalnum())
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration for tokenization and feature hashing.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    word is a feature. If `pairs` is set, so is each bigram (two adjacent words joined by a space).

    The head caches up to `head_words` words and `head_pairs` bigrams, chosen by frequency in a
    sample of about `head_documents` documents. Every feature of every text is counted regardless
    of these three settings.
    """

    buckets: int = 10_000
    pairs: bool = True
    head_words: int = 100_000
    head_pairs: int = 200_000
    head_documents: int = 10_000

    def __post_init__(self):
        if not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(f"there must be 1 to {MAX_BUCKETS} buckets")
        if not all(
            0 <= size <= MAX_HEAD_ENTRIES for size in (self.head_words, self.head_pairs)
        ):
            raise ValueError(
                f"the head holds up to {MAX_HEAD_ENTRIES} words and as many pairs"
            )


@dataclass(frozen=True)
class SamplingConfig:
    """Configuration for sampling `percent` (rounded down) of documents with at least `min_words` words."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("percentages lie between 0 and 100")


class WordBatch:
    """A batch of tokenized texts: a flat `words` array and the per-text word `counts`."""

    def __init__(self, content: np.ndarray, text_offsets: np.ndarray):
        lowercased = _WORD_BYTES.take(content)
        in_word = lowercased != 0
        after_boundary = np.append(True, ~in_word)
        after_boundary[text_offsets] = True
        is_word_start = in_word & after_boundary[:-1]
        word_bytes = lowercased[in_word]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
        self.words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        )
        self.counts = np.diff(
            np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
        )

    def pair_starts(self) -> np.ndarray:
        """Return the index of each bigram's first word. Bigrams never span two texts."""
        return np.flatnonzero(np.diff(sizes_to_group_indices(self.counts)) == 0)


def tokenize_words(texts: pa.Array) -> Iterator[WordBatch]:
    """Tokenize a batch in chunks, without splitting any text across chunks."""
    content, text_offsets = to_utf8_bytes(texts)
    splits = np.flatnonzero(np.diff(text_offsets[:-1] // _PORTION_BYTES)) + 1
    for start, end in zip([0, *splits], [*splits, len(texts)]):
        yield WordBatch(
            content[text_offsets[start] : text_offsets[end]],
            text_offsets[start : end + 1] - text_offsets[start],
        )


class Vocabulary:
    """Maps features to hash buckets, using cached hashes for the head and CRC-32 for the tail."""

    def __init__(
        self,
        config: FeatureConfig,
        words: Sequence[bytes],
        pairs: Sequence[tuple[bytes, bytes]],
    ):
        self.features = config
        self._words = pa.array(words, pa.large_binary())
        self._states = _crc_states(self._words)
        word_to_id = {word: word_id for word_id, word in enumerate(words)}
        pair_hashes = {
            word_to_id[left] * len(words)
            + word_to_id[right]: crc32(left + b" " + right)
            for left, right in pairs
            if left in word_to_id and right in word_to_id
        }
        self._pairs = np.array(sorted(pair_hashes), np.int64)
        self._pair_buckets = np.array(
            [pair_hashes[p] % config.buckets for p in self._pairs], int
        )

    def buckets(self, found: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (bucket IDs, per-text feature counts) for unigrams, then for bigrams if enabled."""
        word_ids = (
            pc.index_in(found.words, self._words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        in_head = word_ids >= 0
        crc_states = np.empty(len(word_ids), np.int64)
        crc_states[in_head] = self._states[word_ids[in_head]]
        crc_states[~in_head] = _crc_states(found.words.filter(~in_head))
        yield crc_states % self.features.buckets, found.counts
        if self.features.pairs:
            yield self._pair_buckets_of(found, word_ids, crc_states), np.maximum(
                found.counts - 1, 0
            )

    def _pair_buckets_of(
        self, found: WordBatch, word_ids: np.ndarray, crc_states: np.ndarray
    ) -> np.ndarray:
        """Return each bigram's bucket. On a cache miss, resume from the first word's CRC state."""
        starts = found.pair_starts()
        left = word_ids[starts]
        right = word_ids[starts + 1]
        pair_ids = np.where(
            (left >= 0) & (right >= 0), left * len(self._words) + right, -1
        )
        in_head, head_indices = find_sorted(self._pairs, pair_ids)
        buckets = np.full(len(starts), -1)
        buckets[in_head] = self._pair_buckets[head_indices]
        tail_starts = starts[buckets < 0]
        suffixes = (
            b" " + word for word in _as_bytes(found.words.take(tail_starts + 1))
        )
        tail_hashes = np.fromiter(
            map(crc32, suffixes, crc_states[tail_starts].tolist()),
            np.int64,
            len(tail_starts),
        )
        buckets[buckets < 0] = tail_hashes % self.features.buckets
        return buckets


def _as_bytes(words: pa.Array) -> np.ndarray:
    return words.to_numpy(zero_copy_only=False)


def _crc_states(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(crc32, _as_bytes(words)), np.int64, len(words))


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    draw: SamplingConfig = SamplingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's key, `n_words`, `n_features`, `weight`, `score` and `rank`.

    Each bucket gets the log ratio of its relative frequencies in the target and the corpus, with
    add-one smoothing. `weight` sums these log ratios over a document's features. `score` adds
    Gumbel noise derived from the seed and key. Log ratios and noise are rounded down. Sampled
    documents get a 1-based `rank`, by score descending and then key ascending; all others get null.

    Texts are never truncated. A null or empty text has no features and a weight of 0. Each row is
    a separate document, so duplicate rows are counted separately and get consecutive ranks. A null
    key gets the same noise as an empty string and sorts last in ties. Other columns are ignored.
    Empty input gives an empty DataFrame, and an empty target is treated as a uniform distribution.
    """
    spark = docs.sparkSession
    texts, target_texts = (
        df.select(quote_column_name(text)).toDF("text") for df in (docs, target)
    )
    vocabulary = share(spark, learn_head(texts, config))
    log_ratios = share(
        spark,
        _log_ratios(
            *[count_bucket_totals(df, vocabulary) for df in (texts, target_texts)]
        ),
    )
    weights = _weights(col(quote_column_name(text)), vocabulary, log_ratios).alias(
        "weights"
    )
    weighted_docs = docs.select(
        col(quote_column_name(key)).alias("id"), weights
    ).select("id", "weights.*")
    return rank_by_weight(weighted_docs, draw, "id").withColumnRenamed("id", key)


def feature_totals(
    docs: DataFrame, config: FeatureConfig = FeatureConfig(), text: str = "text"
) -> DataFrame:
    """Return the feature count (`total`) of each non-empty `bucket`, without truncating texts.

    These are the only corpus or target statistics needed to compute weights. Totals are additive,
    so they can be maintained incrementally by appending each batch's rows to a table. Each row
    records the `buckets` and `pairs` settings. Duplicate rows are counted separately; null texts
    and empty input contribute nothing.
    """
    spark = docs.sparkSession
    texts = docs.select(quote_column_name(text)).toDF("text")
    totals = count_bucket_totals(texts, share(spark, learn_head(texts, config)))
    nonzero_totals = pa.table(
        {"bucket": np.flatnonzero(totals), "total": totals[totals > 0]}
    )
    config_cols = {"buckets": lit(config.buckets), "pairs": lit(config.pairs)}
    return spark.createDataFrame(nonzero_totals).withColumns(config_cols)


def add_weights(
    docs: DataFrame,
    corpus_totals: DataFrame,
    target_totals: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    text: str = "text",
) -> DataFrame:
    """Add or overwrite `n_words`, `n_features` and `weight` using precomputed `feature_totals`.

    Use this to reweight an already counted corpus for another target in a single pass, or to weight
    a new batch without reading the corpus. All rows are returned, with the weights that
    `rank_by_importance` would assign given these totals. Raises ValueError if the totals were
    computed with different `buckets` or `pairs` settings.
    """
    spark = docs.sparkSession
    texts = docs.select(quote_column_name(text)).toDF("text")
    for totals in (corpus_totals, target_totals):
        matches_config = (totals["buckets"] == config.buckets) & (
            totals["pairs"] == config.pairs
        )
        if not totals.filter(~matches_config).isEmpty():
            raise ValueError("the totals were counted with other buckets or pairs")
    log_ratios = _log_ratios(
        *[_sum_counts(df, config.buckets) for df in (corpus_totals, target_totals)]
    )
    vocabulary = share(spark, learn_head(texts, config))
    rows = pack_rows(
        docs,
        weights=_weights(
            col(quote_column_name(text)), vocabulary, share(spark, log_ratios)
        ),
    )
    return unpack_rows(rows, **{name: col("weights")[name] for name in _WEIGHT_COLUMNS})


def rank_by_weight(
    weighted_docs: DataFrame,
    draw: SamplingConfig = SamplingConfig(),
    key: str = "doc_id",
) -> DataFrame:
    """Compute the `rank_by_importance` result from `add_weights` output, without reading the text."""
    rows = weighted_docs.select(
        col(quote_column_name(key)).alias("id"), *_WEIGHT_COLUMNS
    )
    uniform = (seeded_random_ints(col("id"), draw.seed, 1)[0] + 0.5) / RANDOM_RANGE
    score = col("weight") + floor(-SCALE * log(-log(uniform)))
    return _add_rank(rows.withColumn("score", score), draw).withColumnRenamed("id", key)


def resample(
    docs: DataFrame,
    target: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    draw: SamplingConfig = SamplingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Filter `docs` to the keys sampled by `rank_by_importance`, keeping all rows of each key."""

    def normalize_key(column: str) -> Column:
        return coalesce(col(quote_column_name(column)).cast("string"), lit(""))

    ranked = rank_by_importance(docs, target, config, draw, key, text)
    sampled_keys = ranked.filter(isnotnull("rank")).select(
        normalize_key(key).alias("name")
    )
    return unpack_rows(
        lookup_join(
            pack_rows(docs, name=normalize_key(key)),
            materialize(sampled_keys),
            ["name"],
            "left_semi",
        )
    )


def divergence(
    docs: DataFrame,
    target: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    text: str = "text",
) -> float:
    """Return the Kullback-Leibler divergence KL(target || docs), in nats per feature.

    Compare a sample's divergence with that of its corpus to check, before training, whether
    resampling moved it towards the target. Frequencies are smoothed as in `rank_by_importance` and
    computed over all rows and full texts, so input with no features has a uniform distribution.
    """
    texts, target_texts = (
        df.select(quote_column_name(text)).toDF("text") for df in (docs, target)
    )
    vocabulary = share(docs.sparkSession, learn_head(texts, config))
    corpus_freqs, target_freqs = (
        count_bucket_totals(df, vocabulary) + 1 for df in (texts, target_texts)
    )
    corpus_freqs = corpus_freqs / corpus_freqs.sum()
    target_freqs = target_freqs / target_freqs.sum()
    return float(target_freqs @ np.log(target_freqs / corpus_freqs))


def learn_head(texts: DataFrame, config: FeatureConfig) -> Vocabulary:
    """Build a vocabulary that caches the most frequent words and bigrams in a sample of the texts."""
    prepare_executors(texts.sparkSession)
    sample = texts.sample(
        min(1.0, config.head_documents / max(texts.count(), 1)), seed=0
    )
    words = [word for (word,) in _most_frequent(sample, 1, config.head_words)]
    pairs = _most_frequent(sample, 2, config.head_pairs) if config.pairs else []
    return Vocabulary(config, words, pairs)


def _most_frequent(
    texts: DataFrame, ngram_size: int, limit: int
) -> list[tuple[bytes, ...]]:
    """Return the most frequent unigrams or bigrams, skipping those seen once or with long words."""
    word_cols = [f"word_{i}" for i in range(ngram_size)]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_batch in tokenize_words(batch["text"]):
                starts = (
                    word_batch.pair_starts()
                    if ngram_size == 2
                    else np.arange(len(word_batch.words))
                )
                words = word_batch.words.cast(pa.binary())
                ngrams = pa.table(
                    [words.take(starts + i) for i in range(ngram_size)], word_cols
                )
                ngram_counts = ngrams.group_by(word_cols, use_threads=False).aggregate(
                    [([], "count_all")]
                )
                yield from ngram_counts.select([*word_cols, "count_all"]).to_batches()

    schema = ", ".join([*[f"{name} binary" for name in word_cols], "count_all long"])
    partial_counts = texts.mapInArrow(count_ngrams, schema)
    max_word_bytes = array_max(array([length(name) for name in word_cols]))
    grouped = partial_counts.filter(max_word_bytes <= _MAX_HEAD_WORD_BYTES).groupBy(
        word_cols
    )
    repeated_ngrams = grouped.agg(F.sum("count_all").alias("total")).filter("total > 1")
    top_ngrams = (
        repeated_ngrams.orderBy(desc("total"), *word_cols).limit(limit).toArrow()
    )
    return list(zip(*[top_ngrams[name].to_pylist() for name in word_cols]))


def count_bucket_totals(
    texts: DataFrame, vocabulary: Broadcast[Vocabulary]
) -> np.ndarray:
    """Count features per bucket across all texts, pre-aggregating each partition before the shuffle."""
    n_buckets = vocabulary.value.features.buckets

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for word_batch in tokenize_words(batch["text"]):
                for buckets, _ in vocabulary.value.buckets(word_batch):
                    counts += np.bincount(buckets, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "total": counts[counts > 0]}
        )

    return _sum_counts(
        texts.mapInArrow(count_buckets, "bucket long, total long"), n_buckets
    )


def _sum_counts(partial_counts: DataFrame, size: int) -> np.ndarray:
    aggregated = (
        partial_counts.groupBy("bucket").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[aggregated["bucket"].to_numpy()] = aggregated["total"].to_numpy()
    return totals


def _log_ratios(corpus_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    corpus_counts = corpus_counts + 1
    target_counts = target_counts + 1
    ratio = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def _weights(
    text: Column, vocabulary: Broadcast[Vocabulary], log_ratios: Broadcast
) -> Column:
    @arrow_udf(", ".join(f"{name} long" for name in _WEIGHT_COLUMNS))
    def compute_batch_weights(texts: pa.Array) -> pa.Array:
        weights = [
            _compute_weights(batch, vocabulary.value, log_ratios.value)
            for batch in tokenize_words(texts)
        ]
        return pa.concat_arrays(weights)

    return compute_batch_weights(text)


def _compute_weights(
    found: WordBatch, vocabulary: Vocabulary, log_ratios: np.ndarray
) -> pa.StructArray:
    n_features, weight = np.zeros((2, len(found.counts)), np.int64)
    for buckets, counts in vocabulary.buckets(found):
        n_features += counts
        weight += np.diff(offsets(log_ratios[buckets])[offsets(counts)])
    return pa.StructArray.from_arrays(
        [found.counts, n_features, weight], _WEIGHT_COLUMNS
    )


def _add_rank(scored_docs: DataFrame, draw: SamplingConfig) -> DataFrame:
    """Add `rank`, splitting the global sort into slices so that no single task holds all documents."""
    sort_keys = {"descending": -col("score"), "unnamed": isnull("id"), "id": col("id")}
    # Materialize so Catalyst can't constant-fold the single group's key, the slices' join key.
    rows = materialize(scored_docs.withColumns(sort_keys | {"all": lit(0)}))
    is_eligible = col("n_words") >= draw.min_words
    eligible_docs = rows.filter(is_eligible)
    sample_size = draw.percent * eligible_docs.count() // 100
    ranked = over_groups(eligible_docs, ["all"], list(sort_keys), place=row_number())
    rank = when(col("place") <= sample_size, col("place")).alias("rank")
    return union_by_name([ranked, rows.filter(~is_eligible)]).select(
        *scored_docs.columns, rank
    )
