from collections import Counter
from math import acos, cos, inf, nan, sin

import numpy as np

from tests.llm.support import brute_force_components, table, with_extra_columns
from tidelog.llm import embedding_dedup, jobs
from tidelog.llm.embedding_dedup import find_near_duplicate_vectors, estimate_num_passes

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def brute_force(vectors, labels):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    return brute_force_components(range(len(vectors)), lambda a, b: adjacency[a, b])


def test_links_match_brute_force_when_clusters_exceed_window_and_block_size(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((201, 32))
    vectors = np.repeat(centroids, [200] + [2] * 200, axis=0) + rng.normal(
        0, 0.13, (600, 32)
    )
    labels = (rng.random(600) < 0.1).astype(int)
    df = table(spark, zip(range(600), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA)
    actual = find_near_duplicate_vectors(df, within="label", window=8).collect()
    expected = brute_force(vectors, labels)
    assert {row.vec_id: (row.component_id, row.n_links) for row in actual} == expected
    assert max(degree for _, degree in expected.values()) > 100


def random_walk(steps, rng):
    """Generate unit vectors, each a near duplicate of the next and occasionally the one after."""
    walk = [np.eye(64)[0]]
    for direction in rng.standard_normal((steps - 1, 64)):
        next_vector = walk[-1] + 0.15 * direction / np.linalg.norm(direction)
        walk.append(next_vector / np.linalg.norm(next_vector))
    return np.array(walk)


def test_blockwise_comparison_is_limited_to_dense_clusters_in_long_chain(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    chain = random_walk(1_500, rng)
    dense_clusters = np.repeat(chain[[300, 900]], 150, axis=0) + rng.normal(
        0, 0.015, (300, 64)
    )
    vectors = np.concatenate(
        [chain, dense_clusters, chain[295:305], dense_clusters[:5]]
    )
    cluster_sizes = []
    original_fn = embedding_dedup._links_in_crowds

    def record_cluster_sizes(clusters_df, *args):
        cluster_sizes.extend(
            size for _, size in clusters_df.groupBy("crowd").count().collect()
        )
        return original_fn(clusters_df, *args)

    monkeypatch.setattr(embedding_dedup, "_links_in_crowds", record_cluster_sizes)
    df = table(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )
    actual = find_near_duplicate_vectors(df).collect()
    expected = brute_force(vectors, np.zeros(len(vectors)))
    assert {row.vec_id: (row.component_id, row.n_links) for row in actual} == expected
    assert {row.component_id for row in actual} == {0}
    assert sum(size > 150 for size in cluster_sizes) == 2 and sum(cluster_sizes) < 400


def test_window_spans_sort_partition_boundaries(spark):
    """Vectors with the same direction hash equally, so the single pass relies on a chain of neighbors."""
    df = table(spark, [(n, [2.0**n, 0.0], 1) for n in range(60)], VECTOR_SCHEMA)
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    try:
        actual = find_near_duplicate_vectors(df, window=1, passes=1).collect()
    finally:
        spark.conf.unset(COALESCE_PARTITIONS_KEY)
    assert Counter((row.component_id, row.n_links) for row in actual) == {(0, 59): 60}


def test_candidates_require_similar_hashes_in_same_group_and_window():
    in_window = [
        (1, 0, 0b000, 14),
        (1, 0, -1, 13),
        (1, 0, 0b011, 12),
        (1, 1, 0b111, 11),
    ]
    outside_window = [(1, 2, -256, 20), (1, 3, 2**40 - 1, 21), (1, 3, 0b111, 22)]
    other_group = [(0, 3, 0b111, 30), (0, 0, 0, 31)]
    block = np.array(in_window + outside_window + other_group)
    candidate_sets = embedding_dedup._find_candidate_sets(block, window=2, most_flips=2)
    assert candidate_sets.to_pylist() == [[11, 12, 14]]


def test_returns_one_row_per_edge_case_vector(spark):
    def make_unit_vector(cosine, sign):
        return [cos(acos(cosine)), sign * sin(acos(cosine))]

    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 0.0]]
    rows = [(20 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(40, [1.0, 0.0], None), (41, [1.0, 0.0], None), (42, [1.0, 0.0], 2)]
    rows += [(43, [1.0, 0.0, 0.0], 1), (44, make_unit_vector(0.98 - 1e-9, -1), 1)]
    expected = [(key, 0, key, True) for key, _, _ in rows]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (None, [1e300, 0.0], 1),
        (2, [1e-300, 0.0], 1),
    ]
    rows += [
        (3, make_unit_vector(0.98 + 1e-9, 1), 1),
        (4, [1.0] * 5_000, 1),
        (5, [2.0] * 5_000, 1),
    ]
    expected += [(key, 4, 1, key == 1) for key in (1, 1, None, 2, 3)]
    expected += [(4, 1, 4, True), (5, 1, 4, False)]
    vectors = with_extra_columns(
        table(spark, rows, VECTOR_SCHEMA), "vector", "group", "kept"
    )
    actual = find_near_duplicate_vectors(vectors, within="label").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input_has_no_components(spark):
    assert find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).collect() == []


def test_num_passes_increases_with_vector_count():
    small, medium, large = (
        estimate_num_passes(num_vectors, 0.98, 64) for num_vectors in (0, 10**6, 10**9)
    )
    assert 1 < small < medium < large


def test_job_matches_brute_force(spark, sample_dir):
    rows = sorted(jobs.read_table(spark, sample_dir, "embeddings").collect())
    ids, vectors, labels = map(np.array, zip(*rows))
    expected = [
        (ids[n], degree, ids[root], n == root)
        for n, (root, degree) in brute_force(vectors, labels).items()
    ]
    assert (
        sorted(jobs.cluster_similar_embeddings(spark, sample_dir).collect()) == expected
    )
