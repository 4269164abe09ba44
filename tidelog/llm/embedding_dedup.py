"""Near-duplicate vector detection using random-projection LSH and a sorted-neighbourhood search.

Each pass hashes every vector to 128 bits, one per random hyperplane, and sorts by the hash. Similar
vectors share long prefixes and sort close together, so each is compared only with a sliding window
of subsequent rows. Links from all passes are merged into connected components.

All passes share one sort, which carries the hashes but not the vectors. Neighbours within a small
Hamming distance form a *candidate set*. Each set fetches its vectors once, regardless of how many
passes found it.

A set emits its verified pairs unless more than `window` of its vectors are close together. In that
case the window is too small and there are too many pairs to list, so the linked vectors form a
*dense group* (the `crowd` column) whose links are counted blockwise. The cost of a sparse component
is bounded by its number of links.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate
from math import acos, ceil, comb, cos, log, log2, pi

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidelog.llm import duplicates
from tidelog.llm.executors import prepare_executors
from tidelog.llm.text import to_list_array, fingerprint
from tidelog.operators.joins import lookup_join
from tidelog.sources.scratch import materialize

# Acceptable probability that every pass misses a pair exactly at the threshold.
_TARGET_MISS_RATE = 1e-6

# Probability that one pass's Hamming prefilter rejects such a pair. Extra passes compensate for it.
_PREFILTER_MISS_RATE = 0.01

# Rows per block. A task processes one block of sorted rows, or two of a dense group, at a time.
_BLOCK_ROWS = 1_024

# Sort entry columns. A `lane` identifies one pass over one group of comparable vectors.
_HASH_COLUMNS = ["first_bits", "last_bits"]
_ENTRY_COLUMNS = ["lane", *_HASH_COLUMNS, "node"]
_SCAN_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in _ENTRY_COLUMNS], ("nodes", pa.list_(pa.int64()))]
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: Column | str | None = None,
    window: int = 64,
    passes: int | None = None,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors, returning each row's key, `n_links`, `component_id` and `kept`.

    Vectors are linked if their double-precision cosine similarity is at least `threshold` and they
    have the same dimension and the same non-null value of `within`. `component_id` is the minimum
    key in the connected component, and `kept` is true if that is the row's own key.

    `window` does not cap the link count: when more than `window` vectors are close together, their
    links are counted exactly. Any other link is missed only if every pass misses it. `passes`
    defaults to the result of `estimate_num_passes`.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Duplicate rows count as separate vectors and are linked to each other. A row with a null key is
    clustered, but its key never identifies a component. Other columns are ignored, and empty input
    gives an empty result.
    """
    if not 0 < threshold < 1 or not 1 <= window <= _BLOCK_ROWS:
        raise ValueError(
            f"threshold must lie between 0 and 1, and window in 1 to {_BLOCK_ROWS}"
        )
    prepare_executors(vectors.sparkSession)
    fingerprinted_df = _fingerprint_vectors(
        vectors, lit(0) if within is None else within, key, vector
    )
    items = duplicates.deduplicate_by_fingerprint(fingerprinted_df)

    passes = passes or estimate_num_passes(items.count(), threshold, window)
    candidates = materialize(
        _candidates(_build_pass_entries(items, passes), threshold, window)
    )
    edges = materialize(_verify_candidates(candidates, items, threshold, window))

    clusters = duplicates.assign_item_clusters(
        items, _label_linked_nodes(edges, items, threshold)
    )
    return duplicates.assign_row_clusters(fingerprinted_df, clusters).select(
        col("id").alias(key), "n_links", col("class_id").alias("component_id"), "kept"
    )


def estimate_num_passes(num_vectors: int, threshold: float, window: int) -> int:
    """Estimate the passes needed to miss only one in a million isolated pairs at the threshold.

    A pass finds a pair if it shares a hash prefix common to at most `window` vectors. The estimate
    assumes uniformly distributed directions; vectors concentrated in a narrow cone need more passes.
    """
    prefix_bits = log2(max(num_vectors / window, 1)) + 1
    recall_per_pass = (1 - acos(threshold) / pi) ** prefix_bits * (
        1 - _PREFILTER_MISS_RATE
    )
    return ceil(log(_TARGET_MISS_RATE) / log(1 - recall_per_pass))


def _fingerprint_vectors(
    vectors: DataFrame, within: Column | str, key: str, vector: str
) -> DataFrame:
    """Add each row's comparison `group` and `fingerprint`. Invalid rows get a null fingerprint."""
    df = vectors.select(key, within, vector).toDF("id", "label", "vector")
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    is_valid = isnotnull("label") & is_finite & exists("vector", lambda x: x != 0)
    return df.select(
        "id",
        "vector",
        fingerprint(to_json(struct("label", size("vector")))).alias("group"),
        when(is_valid, fingerprint(to_json(struct("label", "vector")))).alias(
            "fingerprint"
        ),
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors into a matrix, scaling each by a power of two to avoid overflow."""
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = matrix.reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@lru_cache(maxsize=4)
def _hyperplanes(dimensions: int, words: int) -> np.ndarray:
    return (
        np.random.default_rng(dimensions)
        .standard_normal((64 * words, dimensions), np.float32)
        .T
    )


def _hash_words(vector: Column, words: int) -> Column:
    """Hash each vector to `words` 64-bit words of independent random-projection bits."""

    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        hashes = np.zeros((len(vectors), words), np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for block_indices in np.array_split(
                indices, ceil(len(indices) / _BLOCK_ROWS)
            ):
                matrix = _to_scaled_matrix(vectors.take(block_indices)).astype(
                    np.float32
                )
                sign_bits = matrix @ _hyperplanes(int(length), words) > 0
                hashes[block_indices] = np.packbits(sign_bits, axis=1).view(">i8")
        return to_list_array(np.full(len(vectors), words), hashes.ravel())

    return hash_vectors(vector)


def _build_pass_entries(items: DataFrame, passes: int) -> DataFrame:
    """Build one sort entry per item and pass."""
    hashed_df = items.withColumn(
        "words", _hash_words(col("vector"), len(_HASH_COLUMNS) * passes)
    )
    hash_slices = [
        F.slice("words", 1 + n * passes, passes).alias(name)
        for n, name in enumerate(_HASH_COLUMNS)
    ]
    exploded_df = hashed_df.select(
        "node", "group", posexplode(arrays_zip(*hash_slices)).alias("pass", "bits")
    )
    return exploded_df.select(xxhash64("group", "pass").alias("lane"), "bits.*", "node")


def _candidates(entries: DataFrame, threshold: float, window: int) -> DataFrame:
    """Return one row per `node` in each distinct `candidate_set`.

    Range partitioning also splits skewed groups and runs of equal hashes. A window that crosses a
    partition boundary only covers rows at the ends of partitions, so those few boundary rows are
    rescanned together.
    """
    num_bits = 64 * len(_HASH_COLUMNS)
    flip_prob = acos(threshold) / pi
    cdf = accumulate(
        comb(num_bits, k) * flip_prob**k * (1 - flip_prob) ** (num_bits - k)
        for k in range(num_bits)
    )
    max_hamming_distance = sum(prob < 1 - _PREFILTER_MISS_RATE for prob in cdf)
    scan_partition = partial(
        _scan_sorted_partition,
        window=window,
        most_flips=max_hamming_distance,
        block_rows=_BLOCK_ROWS,
    )

    def sort_and_scan(partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.sortWithinPartitions(_ENTRY_COLUMNS).mapInArrow(
            scan_partition, from_arrow_schema(_SCAN_SCHEMA)
        )

    partition_results = materialize(
        sort_and_scan(entries.repartitionByRange(*_ENTRY_COLUMNS))
    )
    boundary_results = sort_and_scan(
        partition_results.where("nodes IS NULL")
        .select(_ENTRY_COLUMNS)
        .repartition("lane")
    )
    candidate_sets = (
        partition_results.union(boundary_results).select("nodes").dropna().distinct()
    )
    return candidate_sets.select(
        xxhash64("nodes").alias("candidate_set"), explode("nodes").alias("node")
    )


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], window: int, most_flips: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's candidate sets as `nodes`, followed by its boundary entries."""

    def to_record_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        nulls = pa.nulls(max(map(len, columns.values())))
        return pa.record_batch(
            {n: columns.get(n, nulls) for n in _SCAN_SCHEMA.names}
        ).cast(_SCAN_SCHEMA)

    head = tail = np.empty((0, len(_ENTRY_COLUMNS)), np.int64)
    for batch in batches:
        entries = np.column_stack([batch[name].to_numpy() for name in _ENTRY_COLUMNS])
        head = np.concatenate([head, entries[: window - len(head)]])
        for start in range(0, len(entries), block_rows):
            block = np.concatenate([tail, entries[start : start + block_rows]])
            tail = block[-window:]
            if candidate_sets := _find_candidate_sets(block, window, most_flips):
                yield to_record_batch(nodes=candidate_sets)
    if len(head):
        yield to_record_batch(
            **dict(
                zip(_ENTRY_COLUMNS, np.unique(np.concatenate([head, tail]), axis=0).T)
            )
        )


def _find_candidate_sets(
    block: np.ndarray, window: int, most_flips: int
) -> pa.ListArray:
    """Return sorted sets of nodes connected by similar hashes at most `window` rows apart."""

    def look_ahead(values: np.ndarray) -> np.ndarray:
        return sliding_window_view(
            np.append(values[1:], np.zeros(window, values.dtype)), window
        )

    lanes, *words, _ = block.view(np.uint64).T
    hamming_distances = sum(
        np.bitwise_count(word[:, None] ^ look_ahead(word)) for word in words
    )
    left, offset = np.nonzero(
        (hamming_distances <= most_flips) & (lanes[:, None] == look_ahead(lanes))
    )
    right = left + offset + 1
    roots = duplicates.find_local_roots(
        len(block), left[right < len(block)], right[right < len(block)]
    )
    sizes = np.bincount(roots)
    roots, nodes = roots[sizes[roots] > 1], block[sizes[roots] > 1, -1]
    return to_list_array(sizes[sizes > 1], nodes[np.lexsort((nodes, roots))])


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return each set's verified links as edges from the larger ID (`node`) to the smaller (`root`).

    A link is flagged `crowded` if more than `window` vectors lie within twice the threshold angle
    of either endpoint. Each set reduces those links to at most one edge per node while preserving
    their connectivity.
    """
    two_hop_threshold = cos(2 * acos(threshold))

    def verify_set(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        matrix = _to_scaled_matrix(table["vector"].combine_chunks())
        cosines = _cosines(matrix, matrix)
        left, right = np.nonzero(np.triu(cosines >= threshold, 1))
        is_dense_node = (cosines >= two_hop_threshold).sum(axis=1) > window
        is_dense_edge = is_dense_node[left] | is_dense_node[right]
        roots = nodes[
            duplicates.find_local_roots(
                len(nodes), left[is_dense_edge], right[is_dense_edge]
            )
        ]
        spanning_edges = np.column_stack([nodes, roots])[nodes != roots]
        sparse_edges = np.column_stack([nodes[left], nodes[right]])[~is_dense_edge]
        smaller_ids, larger_ids = np.sort(
            np.concatenate([spanning_edges, sparse_edges])
        ).T
        is_spanning = np.arange(len(smaller_ids)) < len(spanning_edges)
        return pa.table(
            {"node": larger_ids, "root": smaller_ids, "crowded": is_spanning}
        )

    candidate_vectors = candidates.join(items.select("node", "group", "vector"), "node")
    candidate_sets = candidate_vectors.groupBy("candidate_set", "group")
    return candidate_sets.applyInArrow(
        verify_set, "node long, root long, crowded boolean"
    )


def _label_linked_nodes(
    edges: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Label each linked `node` with its `component` and its number of `links` across all passes."""
    dense_groups = materialize(
        duplicates.connected_components(edges.where("crowded")).toDF("node", "crowd")
    )
    sparse_pairs = materialize(
        _pairs_outside_dense_groups(dense_groups, edges.where("NOT crowded"))
    )

    symmetric_pairs = sparse_pairs.union(sparse_pairs.select("root", "node"))
    copy_counts = items.select(col("node").alias("root"), col("copies").alias("links"))
    sparse_counts = symmetric_pairs.join(copy_counts, "root").select("node", "links")
    link_counts = sparse_counts.union(_links_in_crowds(dense_groups, items, threshold))
    components = duplicates.connected_components(sparse_pairs.union(dense_groups))
    return (
        link_counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )


def _pairs_outside_dense_groups(crowds: DataFrame, links: DataFrame) -> DataFrame:
    """Return distinct links not internal to a dense group. A node has at most `window` per pass."""
    return (
        links.select("node", "root")
        .distinct()
        .join(crowds, "node", "left")
        .join(crowds.toDF("root", "root_crowd"), "root", "left")
        .where("(crowd = root_crowd) IS NOT TRUE")
        .select("node", "root")
    )


def _links_in_crowds(
    crowds: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Return the exact number of `links` from each `node` to each block of its dense group.

    Pairs are aggregated within each task and never shuffled.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
        block_ids = tile["part"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        low, high = [
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("low", "high")
        ]
        adjacency = (_cosines(matrix[low], matrix[high]) >= threshold) & (
            low[:, None] != high
        )
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[low], link_counts[high] = (
            adjacency @ copy_counts[high],
            copy_counts[low] @ adjacency,
        )
        return tile.select(["node"]).append_column("links", pa.array(link_counts))

    block_counts = crowds.groupBy("crowd").agg(
        F.ceil(count("*") / _BLOCK_ROWS).alias("parts")
    )
    return (
        lookup_join(crowds, block_counts, ["crowd"], "inner")
        .join(items.select("node", "copies", "vector"), "node")
        .withColumn("part", pmod(xxhash64("node"), "parts"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .groupBy("crowd", "low", "high")
        .applyInArrow(count_tile_links, "node long, links long")
    )
