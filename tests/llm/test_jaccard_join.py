import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    brute_force_components,
    extra_columns_preserved,
    random_text,
    run_reference_query,
    table,
    with_extra_columns,
)
from tests.support import LARGE_SCALE_CONF, settings
from tidelog.llm import jaccard_join as joining
from tidelog.llm import jobs
from tidelog.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)

LONG_TEXT = random_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, ""),
    (4, ""),
    (5, "?!"),
    (6, "Two words"),
    (6, "Two words"),
    (7, "two,  WORDS."),
    (None, "two words"),
    (8, "two words more"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + " end"),
    (11, LONG_TEXT[: len(LONG_TEXT) // 2] + random_text("other", 30_000)),
    (12, "a b c d e f g h"),
    (13, "a b c d e f g h i"),
    (13, "another text under a repeated key"),
]


def edited(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def test_posteriors_match_beta_tail_probabilities():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for num_matches, posterior in enumerate(SimilarityConfig().posteriors(32)):
        density = grid**num_matches * (1 - grid) ** (32 - num_matches)
        assert posterior == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), rel=1e-3
        )


def test_candidates_are_pruned_only_when_match_is_unlikely():
    rng = np.random.default_rng(1)
    base = rng.integers(1 << 16, size=128, dtype=np.uint16)
    match_mask = rng.random((400, 128)) < np.repeat([0.8, 0.4], 200)[:, None]
    match_mask[:, :4] = True
    signatures = [base, *np.where(match_mask, base, ~base)]
    tile = pa.table(
        {"signature": [s.tobytes() for s in signatures], "block": [0] + [1] * 400}
    )
    _, candidate_indices = joining._find_candidate_pairs(tile, SimilarityConfig())
    assert list(candidate_indices) == list(range(1, 201))


def test_links_and_clusters_match_brute_force_when_groups_span_many_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(joining, "_BLOCK_TEXTS", 16)
    texts = [edited(random_text("hot", 120), n, n % 5) for n in range(120)]
    texts += [
        random_text("passage", 60) + " " + random_text(n, n % 30) for n in range(60)
    ]
    texts += [
        " ".join(random_text("drift", 300).split()[n : n + 80])
        for n in range(0, 200, 6)
    ]
    texts += [random_text(n) for n in range(100, 160)]
    Random(1).shuffle(texts)
    shingle_sets = [shingles(text) for text in texts]
    expected = brute_force_components(
        range(len(texts)),
        lambda a, b: 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b]),
    )
    rows = jaccard_join(table(spark, enumerate(texts)).repartition(3)).collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in rows} == expected


def test_assigns_clusters_to_edge_case_rows(spark):
    rows = jaccard_join(
        with_extra_columns(table(spark, EDGE_CASE_ROWS), "class_id", "kept")
    ).collect()
    class_ids = [1, 2, 3, 3, 5, 6, 6, 6, 6, 8, 9, 9, 11, 12, 12, 13]
    link_counts = [0, 0, 1, 1, 0, 3, 3, 3, 3, 0, 1, 1, 0, 1, 1, 0]
    assert Counter(map(tuple, rows)) == Counter(
        (key, class_id, n, key == class_id)
        for (key, _), class_id, n in zip(EDGE_CASE_ROWS, class_ids, link_counts)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = with_extra_columns(table(spark, EDGE_CASE_ROWS), "leads")
    rows = drop_near_duplicates(docs).collect()
    expected = [EDGE_CASE_ROWS[n] for n in (0, 1, 2, 4, 5, 9, 10, 12, 13, 15)]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert all(extra_columns_preserved(row) and row.leads == "leads" for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "changed", [{}, LARGE_SCALE_CONF], ids=["small", "too large to broadcast"]
)
def test_job_matches_reference_query(spark, sample_dir, changed):
    with settings(spark, changed):
        rows = sorted(jobs.link_similar_documents(spark, sample_dir).collect())
    assert rows == run_reference_query("link_similar_documents", sample_dir)


def test_links_near_duplicates_in_cjk_text_without_spaces(spark):
    # Synthetic CJK text generated by a formula; it has no meaning.
    chars = [chr(0x4E00 + n * n % 4999) if n % 15 else "，" for n in range(1200)]
    texts = ["".join(chars[:600]), "".join([*chars[:302], "改", *chars[303:600]])]
    docs = table(spark, list(enumerate([*texts, "".join(chars[600:])])))
    actual = sorted(row[:3] for row in jaccard_join(docs).collect())
    assert actual == [(0, 0, 1), (1, 0, 1), (2, 2, 0)]
