from collections import Counter
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    extra_columns_preserved,
    random_text,
    table,
    with_extra_columns,
)
from tidelog.llm import decontamination, jobs
from tidelog.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
)
from tidelog.llm.edit_distance import find_closest_span

BENCHMARK_SCHEMA = "item_id long, text string"

# Synthetic benchmark items.
ITEMS = [
    random_text(f"item {n}", num_words)
    for n, num_words in enumerate([8, 12, 20, 30, 45, 60, 200] * 3)
]


def reference_edit_distances(pattern, text, free_start=True):
    """Return the last row of the full edit distance matrix."""
    row = [0] * (len(text) + 1) if free_start else list(range(len(text) + 1))
    for pattern_char in pattern:
        next_row = [row[0] + 1]
        for i, char in enumerate(text):
            next_row.append(
                min(row[i] + (char != pattern_char), row[i + 1] + 1, next_row[i] + 1)
            )
        row = next_row
    return row


def with_typos(item, seed, edits):
    rng, chars = Random(seed), list(item)
    for i in rng.sample([i for i, char in enumerate(item) if char != " "], edits):
        chars[i] = rng.choice(["x", chars[i] + "x", ""])
    return "".join(chars)


def contaminated_texts(count, rate):
    items = [ITEMS[n % len(ITEMS)] for n in range(count)]
    leaks = [with_typos(item, n, int(rate * len(item))) for n, item in enumerate(items)]
    return [
        f"{random_text(n, 30)} {leak} {random_text(-n, 30)}"
        for n, leak in enumerate(leaks)
    ]


@settings(max_examples=400)
@given(st.text("abc", min_size=4, max_size=14), st.text("abc", max_size=30))
def test_closest_span_matches_reference_edit_distance(pattern, text):
    row = reference_edit_distances(pattern, text)
    span = find_closest_span(pattern, text, 3)
    if min(row) > 3:
        assert span is None
    else:
        distance, start, end = span
        assert (distance, end) == (min(row), row.index(min(row)))
        assert (
            reference_edit_distances(pattern, text[start:end], free_start=False)[-1]
            == distance
        )


@pytest.mark.parametrize("rate", [0.05, 0.1])
def test_meets_target_recall_at_max_edit_rate(rate):
    results = BenchmarkIndex(ITEMS, MatchConfig(edit_rate=rate)).search(
        contaminated_texts(210, rate)
    )
    matched_ids = [[match[0] for match in matches] for matches in results]
    assert all(ids in ([], [n % len(ITEMS)]) for n, ids in enumerate(matched_ids))
    assert sum(map(len, matched_ids)) >= 0.98 * len(matched_ids)


def test_reports_exact_distances_and_ignores_matches_beyond_threshold():
    index = BenchmarkIndex(ITEMS, MatchConfig())
    texts = contaminated_texts(6, 0.03)
    for item, text, matches in zip(ITEMS, texts, index.search(texts)):
        assert matches[0][1] == min(
            reference_edit_distances(item, " ".join(text.split()))
        )
    partial_copies = [f"{item[: len(item) // 2]} {random_text(1)}" for item in ITEMS]
    assert not any(index.search(contaminated_texts(21, 0.12) + partial_copies))


def test_window_prefilter_does_not_change_results(monkeypatch):
    index = BenchmarkIndex(ITEMS, MatchConfig())
    texts = contaminated_texts(42, 0.05)
    prefiltered_results = index.search(texts)
    monkeypatch.setattr(
        decontamination._SizeClass, "may_match", lambda _, starts, grams: starts
    )
    assert index.search(texts) == prefiltered_results


def test_span_offsets_refer_to_original_text():
    cjk_item = "".join(chr(0x4E00 + 7 * n) for n in range(40))
    uppercase_item = ITEMS[2].upper().replace(" ", "!!\n ")
    texts = [f"Große Straße:  {uppercase_item}. Ende", f"前文{cjk_item}后文"]
    results = BenchmarkIndex([ITEMS[2], cjk_item], MatchConfig()).search(texts)
    assert [text[m[0][2] : m[0][3]] for text, m in zip(texts, results)] == [
        uppercase_item,
        cjk_item,
    ]


def test_handles_edge_case_rows_and_items_across_multiple_blocks(spark):
    items = [
        (1, ITEMS[1]),
        (1, ITEMS[1]),
        (2, ITEMS[2]),
        (None, ITEMS[3]),
        (4, None),
        (5, ""),
    ]
    benchmark = with_extra_columns(
        table(spark, [*items, (6, "zu"), (7, "?!")], BENCHMARK_SCHEMA), "item"
    )
    clean = [
        (1, None),
        (2, ""),
        (3, "zulu ?!"),
        (4, random_text(4)),
        (4, random_text(4)),
        (5, random_text(5)),
    ]
    contaminated = [
        (5, f"{ITEMS[2]} {ITEMS[1]} {ITEMS[1]}"),
        (None, f"{random_text(6, 50_000)} {ITEMS[3]}"),
    ]
    contaminated += [(6, "ka, Zu!")]
    docs = with_extra_columns(
        table(spark, clean + contaminated * 2), "matches", "contaminated"
    )
    config = MatchConfig(block_chars=200)

    rows = find_benchmark_items(docs, benchmark, config).collect()
    actual = [
        (r.doc_id, r.contaminated, *[(m.item_id, m.start) for m in r.matches])
        for r in rows
    ]
    assert Counter(actual) == Counter([(key, False) for key, _ in clean]) + Counter(
        {
            (5, True, (1, len(ITEMS[2]) + 1), (2, 0)): 2,
            (6, True, (6, 4)): 2,
            (None, True, (None, contaminated[1][1].index(ITEMS[3]))): 2,
        }
    )
    retained_rows = drop_contaminated(docs, benchmark, config).collect()
    assert Counter((row.doc_id, row.text) for row in retained_rows) == Counter(clean)
    assert all(
        extra_columns_preserved(row) and row.matches == "matches"
        for row in retained_rows
    )


def test_empty_tables(spark):
    docs = table(spark, [(1, ITEMS[1])])
    benchmark = table(spark, [(1, ITEMS[1])], BENCHMARK_SCHEMA)
    assert find_benchmark_items(docs, benchmark.limit(0)).collect() == [(1, False, [])]
    assert find_benchmark_items(docs.limit(0), benchmark).collect() == []


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        row.text.lower()
        for row in jobs.read_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    expected = {
        doc.doc_id: any(item in doc.text.lower() for item in items) for doc in docs
    }
    result = jobs.flag_benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(result.collect()) == expected and any(expected.values())


def test_short_items_match_as_whole_words_in_any_script():
    # The questions are synthetic test data.
    items = [
        "Who is Bo?",
        "Who wrote Pride and Prudence?",
        "中国的首都是哪座城市",
        "42",
        ITEMS[3],
    ]
    texts = [
        "So: who is BO",
        "who wrote pride and prudense",
        "请问中国的首都是哪座城市呢",
        "答案42",
    ]
    texts += [ITEMS[3], "Who is Bob? 420 142", "who is"]
    results = BenchmarkIndex(items, MatchConfig()).search([*texts, "bo"])
    distances_by_item = [[(0, 0)], [(1, 1)], [(2, 0)], [(3, 0)], [(4, 0)], [], [], []]
    assert [
        [match[:2] for match in matches] for matches in results
    ] == distances_by_item


def test_find_benchmark_items_matches_brute_force(spark):
    items = ITEMS[:4] + ITEMS[7:11]
    leaks = [
        with_typos(items[n % 8], n, n * len(items[n % 8]) // 300) for n in range(32)
    ]
    texts = [
        " ".join([random_text(n, 4), *leak.split(), random_text(-n, 4)])
        for n, leak in enumerate(leaks)
    ]
    all_pairs = product(enumerate(texts), enumerate(items))
    distances = [
        (doc_id, n, min(reference_edit_distances(item, text)))
        for (doc_id, text), (n, item) in all_pairs
    ]
    expected = {
        (doc_id, n, edits)
        for doc_id, n, edits in distances
        if edits <= len(items[n]) // 20
    }

    benchmark = table(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    rows = find_benchmark_items(
        table(spark, list(enumerate(texts))), benchmark
    ).collect()
    assert {
        (r.doc_id, m.item_id, m.distance) for r in rows for m in r.matches
    } == expected
    assert 10 < len(expected) < 30


def test_prefilter_skips_windows_with_ngrams_from_many_different_items(monkeypatch):
    items = [random_text(f"many {n}", 30)[:150] for n in range(300)]
    index = BenchmarkIndex(items, MatchConfig())
    monkeypatch.delattr(decontamination._SizeClass, "collisions")
    assert index.search([" ".join(item[:40] for item in items)]) == [[]]
