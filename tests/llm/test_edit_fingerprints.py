from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    brute_force_components,
    extra_columns_preserved,
    random_text,
    table,
    with_extra_columns,
)
from tidelog.llm import edit_fingerprints as fingerprints
from tidelog.llm.edit_fingerprints import (
    BAND_DIGITS,
    DIGITS,
    EditThreshold,
    add_fingerprints,
    bounded_edit_distance,
    compare_texts,
    compute_fingerprint_digits,
    find_known_texts,
    cluster_similar_texts,
    fingerprint_similarity,
)

ADVANCE_BITS = fingerprints.advance_bits().tolist()


def embedding(text, advance_bits):
    """Return the code points emitted by a single random walk over the text, one per step."""
    code_points = np.array([ord(char) for char in text], np.uint32)
    emitted = []
    classes = fingerprints.char_classes(code_points).tolist()
    pos = 0
    while pos < len(text):
        advance = advance_bits[classes[pos]][len(emitted) % fingerprints.ADVANCE_PERIOD]
        emitted.append(ord(text[pos]))
        pos += advance
    return emitted


def reference_digits(text):
    if not text:
        return [0] * DIGITS
    walks = [embedding(text, advance_bits) for advance_bits in ADVANCE_BITS]
    steps = fingerprints.sampled_steps(np.array([[len(walk)] for walk in walks]))
    code_points = [
        [walks[n // fingerprints.SAMPLES_PER_WALK][step]]
        for n, (step,) in enumerate(steps)
    ]
    return (
        fingerprints.sample_digits(steps, np.array(code_points, np.uint32))
        .ravel()
        .tolist()
    )


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def edited(text, edits, seed):
    rng, chars = Random(seed), list(text)
    for _ in range(edits):
        pos = rng.randrange(len(chars))
        edit_type = rng.randrange(3)
        chars[pos : pos + (edit_type != 1)] = rng.choice("bcfghjqwxyz") * (
            edit_type != 2
        )
    return "".join(chars)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text(max_size=40), max_size=8), st.integers(0, 300))
def test_vectorized_fingerprints_match_scalar_reference(texts, words):
    texts = [*texts, random_text(words, words)]
    with patch.object(fingerprints, "_PORTION_CHARS", 500):
        assert compute_fingerprint_digits(texts).tolist() == [
            reference_digits(text) for text in texts
        ]


@settings(deadline=None, max_examples=1000)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 13))
def test_bounded_edit_distance_matches_reference(left, right, max_edits):
    distance = reference_edit_distance(left, right)
    assert bounded_edit_distance(left, right, max_edits) == (
        distance if distance <= max_edits else None
    )


def test_sampled_steps_are_evenly_distributed_for_any_walk_length():
    for length in (10, 1_000, 10_000_000):
        steps = fingerprints.sampled_steps(np.full((fingerprints.WALKS, 1), length))
        bin_counts = np.bincount(5 * steps.ravel() // length)
        assert len(bin_counts) == 5 and bin_counts.min() > DIGITS / 10


@pytest.mark.parametrize("words", [40, 150, 300, 3000])
def test_texts_at_edit_threshold_share_a_band_with_high_probability(words):
    texts = [random_text(seed, words) for seed in range(200)]
    threshold = EditThreshold()
    edits = [
        min(threshold.max_edits, int(threshold.edit_rate * len(text))) for text in texts
    ]
    digits = compute_fingerprint_digits(texts)
    edited_digits = compute_fingerprint_digits(list(map(edited, texts, edits, texts)))

    def band_collision_rate(other_digits):
        return (
            (digits == other_digits)
            .reshape(len(digits), -1, BAND_DIGITS)
            .all(axis=2)
            .any(axis=1)
            .mean()
        )

    assert (
        min(edits) > 0
        and band_collision_rate(edited_digits) >= 0.97
        and band_collision_rate(np.roll(digits, 1, axis=0)) == 0
    )


def test_fingerprints_use_full_text_of_edge_case_rows(spark):
    long_text = random_text(1, 60_000)
    texts = [
        None,
        "",
        " ",
        "😀",
        "same",
        "same",
        long_text,
        long_text[:-40_000] + random_text(2, 6_000),
    ]
    docs = with_extra_columns(table(spark, [(1, text) for text in texts]), "digits")
    actual = add_fingerprints(docs, name="digits").collect()
    assert (
        len(actual) == len(texts)
        and len({row.digits for row in actual}) == len(texts) - 2
    )
    for row in actual:
        assert [int(digit, 16) for digit in row.digits] == compute_fingerprint_digits(
            [row.text or ""]
        )[0].tolist()
        assert extra_columns_preserved(row)


def test_similarity_is_chance_corrected_fraction_of_matching_digits(spark):
    rng = Random(1)
    fingerprint = "".join(rng.choices("0123456789abcdef", k=DIGITS))
    variants = [
        fingerprint[:prefix_len] + "".join(rng.choices("08f", k=DIGITS - prefix_len))
        for prefix_len in range(193)
    ]
    pairs = table(
        spark,
        [(fingerprint, variant) for variant in [*variants, None]],
        "own string, other string",
    )
    match_rates = [
        sum(map(str.__eq__, fingerprint, variant)) / DIGITS for variant in variants
    ]
    expected = [
        pytest.approx(max(0, (rate - 1 / 16) / (15 / 16))) for rate in match_rates
    ]
    assert pairs.select(fingerprint_similarity("own", "other")).toArrow()[
        0
    ].to_pylist() == [*expected, None]


def test_compare_texts_scores_similarity_and_verifies_near_duplicates(spark):
    text = random_text(1, 600)
    rows = [(text, edited(text, 1, 1), text[: len(text) // 2], random_text(2, 600))]
    rows += [(None, "", "a", None)]
    versions = table(spark, rows, "text string, typo string, half string, other string")
    result = compare_texts(
        with_extra_columns(versions, "found"), ["typo", "half", "other"]
    )
    text_row, null_row = result.collect()
    assert (
        text_row.near_typo > 0.8
        and 0.35 < text_row.near_half < 0.65
        and text_row.near_other < 0.2
    )
    assert (
        text_row.edits_to_typo,
        text_row.edits_to_half,
        text_row.edits_to_other,
    ) == (1, None, None)
    assert (null_row.near_typo, null_row.edits_to_typo, null_row.edits_to_half) == (
        1,
        0,
        None,
    )
    assert (
        null_row.fingerprint == null_row.other_fingerprint == "0" * DIGITS
        and null_row.found == "found"
    )


def test_clusters_match_brute_force_when_large_bucket_is_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(fingerprints, "_BLOCK_TEXTS", 8)
    threshold = EditThreshold(max_edits=2, edit_rate=0.05)
    base_text = random_text(1, 40)
    chain = [random_text(2, 40)]
    for seed in range(5):
        chain.append(edited(chain[-1], 2, seed))
    texts = [edited(base_text, seed % 4, seed) for seed in range(40)] + chain
    texts += [
        random_text(3),
        random_text(3),
        random_text(4),
        "",
        "",
        None,
        None,
        "a",
        "b",
    ]

    def is_linked(a, b):
        both_non_null = None not in (texts[a], texts[b])
        return both_non_null and threshold.edits_between(texts[a], texts[b]) is not None

    expected = brute_force_components(range(len(texts)), is_linked)
    docs = with_extra_columns(table(spark, [*enumerate(texts), (None, random_text(4))]))
    actual = {
        key: (cluster_id, is_kept)
        for key, cluster_id, is_kept in cluster_similar_texts(docs, threshold).collect()
    }
    assert actual.pop(None) == (texts.index(random_text(4)), False)
    assert actual == {
        key: (cluster_id, key == cluster_id)
        for key, (cluster_id, _) in expected.items()
    }
    assert (
        actual[45] == (40, False) and 1 < len({actual[key] for key in range(40)}) < 20
    )


def test_find_known_texts_matches_brute_force_nearest_neighbors(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(fingerprints, "_BLOCK_TEXTS", 8)
    threshold = EditThreshold(max_edits=2, edit_rate=0.05)
    base_text = random_text(1, 40)
    long_text = random_text(5, 30_000)
    known = [edited(base_text, 1 + seed % 3, seed) for seed in range(30)]
    known = [
        *enumerate([*known, random_text(3), random_text(3), "", None, long_text]),
        (None, random_text(4)),
    ]
    batch = [edited(base_text, seed % 4, seed) for seed in range(20, 40)]
    batch += [
        random_text(3),
        random_text(4),
        random_text(6),
        random_text(6),
        "",
        None,
        edited(long_text, 1, 1),
    ]

    def find_nearest(text):
        candidates = [(key, other) for key, other in known if None not in (text, other)]
        distances = [
            (threshold.edits_between(text, other), key is None, key)
            for key, other in candidates
        ]
        edits, _, key = min(
            (entry for entry in distances if entry[0] is not None), default=[None] * 3
        )
        return key, edits

    add_fingerprints(with_extra_columns(table(spark, known))).write.parquet(
        str(tmp_path / "corpus")
    )
    corpus = spark.read.parquet(str(tmp_path / "corpus"))
    docs = with_extra_columns(
        table(spark, [*enumerate(batch), (0, batch[0])]), "digits", "edits"
    )
    expected = [(key, *find_nearest(batch[key])) for key in [0, *range(len(batch))]]
    assert (
        sorted(map(tuple, find_known_texts(docs, corpus, threshold).collect()))
        == expected
    )
    assert {edits for _, _, edits in expected} == {None, 0, 1, 2}


def test_empty_input_returns_empty_output(spark):
    empty_df = table(spark, [])
    assert (
        add_fingerprints(empty_df).count()
        == compare_texts(empty_df, ["text"]).count()
        == 0
    )
    assert cluster_similar_texts(empty_df).count() == 0
    assert find_known_texts(empty_df, add_fingerprints(empty_df)).count() == 0
