"""A self-join of documents on the Jaccard similarity of their word shingles.

Texts that share a MinHash LSH band are candidate pairs. Their signatures are compared
incrementally, and a pair is pruned as soon as its posterior probability of meeting the threshold
falls below a tolerance (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).
Texts are fetched for exact verification only for the remaining pairs.

Pairs are never materialized. Texts that share buckets are partitioned into *blocks* of bounded
size, and each task processes a *tile*: the texts from two blocks that have a candidate in the other
block. Every pair belongs to exactly one tile, so a hot bucket or a large cluster of near-duplicates
only produces more tiles.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    substring,
    xxhash64,
)

from tidelog.llm import duplicates
from tidelog.llm.duplicates import TILE_KEYS
from tidelog.llm.executors import prepare_executors
from tidelog.llm.rows import pack_rows, unpack_rows
from tidelog.llm.text import (
    NormalizedTexts,
    fingerprint,
    hash_ngrams,
    iter_text_chunks,
    mix64,
    offsets,
    sizes_to_group_indices,
    decode_strings,
)
from tidelog.operators.joins import lookup_join, prefilter_by_keys
from tidelog.sources.scratch import materialize

# Number of 16-bit MinHash values per signature, and number compared in each pruning step.
_NUM_HASHES = 128
_HASHES_PER_STEP = 16
_PERMUTATIONS = (
    mix64(np.arange(1, _NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)

# Upper bounds on the average number of texts and shingles per block.
_BLOCK_TEXTS = 512
_BLOCK_SHINGLES = 400_000

# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]"
)

_WORD_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate matching.

    Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least
    `threshold`. In scripts without spaces between words, each character counts as a word.

    `tolerance` bounds both the probability that a pair at the threshold shares no band and the
    posterior probability that a pruned candidate is a true match.
    """

    words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold < 1 or not 0 < self.tolerance < 1:
            raise ValueError(
                "words must be positive, and threshold and tolerance between 0 and 1"
            )

    @cached_property
    def band_width(self) -> int:
        """The largest band width that keeps the false negative rate within the tolerance."""
        miss_rates = {
            w: (1 - self.threshold**w) ** (_NUM_HASHES // w)
            for w in range(1, _NUM_HASHES + 1)
        }
        return max(
            (width for width, rate in miss_rates.items() if rate <= self.tolerance),
            default=1,
        )

    def posteriors(self, n_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for 0 to `n_compared` matching hashes.

        With a uniform prior, the posterior is a beta distribution whose tail is a sum of binomial
        terms.
        """
        n, t = n_compared + 1, self.threshold
        return list(
            accumulate(comb(n, k) * t**k * (1 - t) ** (n - k) for k in range(n))
        )

    @cached_property
    def least_agreement(self) -> dict[int, int]:
        """The minimum matching hashes needed to avoid pruning, keyed by number of hashes compared."""
        steps = range(_HASHES_PER_STEP, _NUM_HASHES + 1, _HASHES_PER_STEP)
        return {
            n: min(n, sum(p < self.tolerance for p in self.posteriors(n)))
            for n in steps
        }


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each document's key, `class_id`, `n_links` and `kept`.

    `n_links` counts the other documents with similarity at or above the threshold. `class_id` is
    the minimum key in the document's connected component, and `kept` is true if that is its own
    key. Texts are never truncated, and a text shorter than the shingle size is a single shingle.
    Identical texts always match, even if empty. Otherwise, texts without words match nothing. Null
    texts never match.

    Each row is a separate document, so duplicate rows match each other. Rows with null keys are
    clustered but never supply the cluster ID. Other columns are ignored, and empty input gives an
    empty DataFrame.
    """
    rows, clusters = _cluster_documents(docs, config, key, text)
    return duplicates.assign_row_clusters(rows, clusters).withColumnRenamed("id", key)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per `jaccard_join` cluster, preserving all columns.

    Keeps the row with the smallest key (nulls last), and only one copy if it is duplicated. Rows
    with null text belong to no cluster and are all kept.
    """
    _, clusters = _cluster_documents(docs, config, key, text)
    rows = pack_rows(
        docs.filter(isnotnull(text)), id=key, fingerprint=fingerprint(text)
    )
    # Spark keeps only the first row per fingerprint before the shuffle, so duplicates cause no skew.
    row_number = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy(asc_nulls_last("id"))
    )
    unique_docs = rows.withColumn("place", row_number).filter("place = 1")
    representatives = unique_docs.join(
        clusters.filter(~col("leads")), "fingerprint", "left_anti"
    )
    return unpack_rows(representatives).union(docs.filter(isnull(text)))


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ID and fingerprint of each row, and the cluster assignment of each fingerprint."""
    prepare_executors(docs.sparkSession)
    texts = docs.select(
        col(key).alias("id"),
        col(text).alias("text"),
        fingerprint(text).alias("fingerprint"),
    )
    with_minhash = texts.withColumn(
        "sketch", _compute_minhash(col("text"), config.words)
    )
    rows = materialize(with_minhash.select("id", "fingerprint", "sketch.*"))
    items = duplicates.deduplicate_by_fingerprint(rows)

    tile_rows = _assign_candidate_tiles(items, config.band_width)
    candidates = materialize(
        _prune_candidates(lookup_join(tile_rows, items, ["node"], "inner"), config)
    )
    candidate_texts = prefilter_by_keys(
        texts.drop("id"), candidates, ["fingerprint"]
    ).dropDuplicates(["fingerprint"])
    verified = materialize(
        _verify(
            lookup_join(candidates, candidate_texts, ["fingerprint"], "inner"), config
        )
    )

    match_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    components = duplicates.connected_components(verified).join(match_counts, "node")
    return rows, duplicates.assign_item_clusters(items, components)


def _hash_shingles(
    texts: list[str], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles in order, and the shingle count of each text."""
    normalized = NormalizedTexts(
        [
            text if text.isascii() else _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)
            for text in texts
        ]
    )
    word_counts = normalized.word_counts
    text_idx = sizes_to_group_indices(normalized.word_counts)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    # Zero-pad after each text so that a short text still forms one full shingle.
    positions = np.arange(len(text_idx)) + text_idx * (shingle_size - 1)
    padded = np.zeros(len(text_idx) + len(texts) * (shingle_size - 1), np.uint64)
    padded[positions] = normalized.word_hashes()
    is_shingle_start = (
        np.arange(len(text_idx))
        < (offsets(word_counts)[:-1] + shingle_counts)[text_idx]
    )
    return (
        mix64(hash_ngrams(padded, shingle_size)[positions[is_shingle_start]]),
        shingle_counts,
    )


def _compute_minhash(text: Column, shingle_size: int) -> Column:
    """Return a struct of the text's shingle count (`shingles`) and MinHash `signature`."""

    def sketch_chunk(texts: list[str]) -> pa.StructArray:
        hashes, shingle_counts = _hash_shingles(texts, shingle_size)
        hashes32 = hashes.astype(np.uint32)
        starts = offsets(shingle_counts)[:-1][shingle_counts > 0]
        minhashes = np.zeros((len(texts), _NUM_HASHES), np.uint32)
        minhashes[shingle_counts > 0] = np.transpose(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in _PERMUTATIONS]
        )
        signatures = [
            values.tobytes()
            for values in (minhashes ^ (minhashes >> 16)).astype(np.uint16)
        ]
        columns = [pa.array(shingle_counts), pa.array(signatures, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["shingles", "signature"])

    @arrow_udf("shingles long, signature binary")
    def minhash(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_chunk(chunk) for chunk in iter_text_chunks(texts)]
        )

    return minhash(text)


def _assign_candidate_tiles(items: DataFrame, band_width: int) -> DataFrame:
    """Assign each `node` that has candidates to a `block` and to the tiles containing those pairs."""
    band_hashes = [
        xxhash64(lit(start), substring("signature", 2 * start + 1, 2 * band_width))
        for start in range(0, _NUM_HASHES - band_width + 1, band_width)
    ]
    node_buckets = items.filter("shingles > 0").select(
        "node", explode(array(band_hashes)).alias("bucket")
    )
    load = greatest(col("shingles") / _BLOCK_SHINGLES, lit(1 / _BLOCK_TEXTS))
    return duplicates.assign_tiles(node_buckets, items.withColumn("load", load))


def _find_candidate_pairs(
    tile: pa.Table, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs in a tile that share a band and pass Bayesian pruning."""
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint16
    ).reshape(-1, _NUM_HASHES)
    band_width = config.band_width
    block_ids = tile["block"].to_numpy()
    bands = signatures[:, : _NUM_HASHES // band_width * band_width].reshape(
        len(signatures), -1, band_width
    )
    band_hashes = bands @ mix64(np.arange(1, band_width + 1, dtype=np.uint64))
    left_rows = np.flatnonzero(block_ids == block_ids.min())
    right_rows = np.flatnonzero(block_ids == block_ids.max())
    shares_band = (band_hashes[left_rows, None] == band_hashes[None, right_rows]).any(
        axis=2
    )
    left, right = np.nonzero(
        np.triu(shares_band, 1) if len(left_rows) == len(block_ids) else shares_band
    )
    left, right = left_rows[left], right_rows[right]

    hash_matches = np.zeros(len(left), np.int64)
    for n_compared, min_matches in config.least_agreement.items():
        step_hashes = signatures[:, n_compared - _HASHES_PER_STEP : n_compared]
        hash_matches += (step_hashes[left] == step_hashes[right]).sum(axis=1)
        keep_mask = hash_matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        hash_matches = hash_matches[keep_mask]
    return left, right


def _prune_candidates(tile_rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep the rows that still belong to a candidate pair in their tile after Bayesian pruning."""

    def prune_tile(tile: pa.Table) -> pa.Table:
        candidate_indices = np.concatenate(_find_candidate_pairs(tile, config))
        return tile.filter(np.bincount(candidate_indices, minlength=len(tile)) > 0)

    tile_rows = tile_rows.select(
        *TILE_KEYS, "block", "node", "fingerprint", "copies", "signature"
    )
    return tile_rows.groupBy(TILE_KEYS).applyInArrow(
        prune_tile, tile_rows.schema.toNullable()
    )


def _verify(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Verify candidate pairs using exact Jaccard similarity.

    Returns one row per tile and matched `node`, with its match count (`links`) and the `root` of
    its connected component within that tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = _find_candidate_pairs(tile, config)
        similarities = _compute_exact_jaccard(
            decode_strings(tile["text"]), left, right, config.words
        )
        left = left[similarities >= config.threshold]
        right = right[similarities >= config.threshold]
        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        match_counts = np.zeros(len(tile), np.int64)
        np.add.at(
            match_counts, np.append(left, right), copy_counts[np.append(right, left)]
        )
        roots = nodes[duplicates.find_local_roots(len(tile), left, right)]
        return pa.table({"node": nodes, "root": roots, "links": match_counts}).filter(
            match_counts > 0
        )

    tiles = candidates.drop("fingerprint").groupBy(TILE_KEYS)
    return tiles.applyInArrow(verify_tile, "node long, root long, links long")


def _compute_exact_jaccard(
    texts: list[str], left: np.ndarray, right: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity using bitsets of shingles shared between texts."""
    hashes, shingle_counts = _hash_shingles(texts, shingle_size)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_idx = sizes_to_group_indices(shingle_counts)[order]
    is_new_hash = np.append(True, hashes[1:] != hashes[:-1])
    is_distinct = is_new_hash | np.append(True, text_idx[1:] != text_idx[:-1])
    is_new_hash = is_new_hash[is_distinct]
    text_idx = text_idx[is_distinct]
    set_sizes = np.bincount(text_idx, minlength=len(texts))

    is_shared = ~(is_new_hash & np.append(is_new_hash[1:], True))
    bit_idx = np.cumsum(is_new_hash[is_shared], dtype=np.uint64)
    bitsets = np.zeros((len(texts), int(bit_idx.max(initial=0)) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (text_idx[is_shared], bit_idx >> 6), np.uint64(1) << (bit_idx & 63)
    )
    intersection_sizes = np.zeros(len(left), np.int64)
    batch_size = max(_WORD_BATCH_SIZE // bitsets.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        intersection_sizes[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )
