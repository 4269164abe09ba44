import re
from collections import Counter
from hashlib import sha256
from itertools import chain, pairwise
from math import floor, log
from unittest.mock import patch
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.llm.support import (
    extra_columns_preserved,
    random_text,
    run_reference_query,
    table,
    with_extra_columns,
)
from tests.support import LARGE_SCALE_CONF, settings
from tidelog.llm import importance_resampling, jobs
from tidelog.llm.importance_resampling import (
    SamplingConfig,
    FeatureConfig,
    Vocabulary,
    add_weights,
    divergence,
    feature_totals,
    learn_head,
    rank_by_importance,
    rank_by_weight,
    resample,
    tokenize_words,
)
from tidelog.operators.joins import union_by_name


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def buckets(text, features):
    bigrams = (
        [b" ".join(pair) for pair in pairwise(words(text))] if features.pairs else []
    )
    return [crc32(feature) % features.buckets for feature in words(text) + bigrams]


def reference_ranking(rows, targets, features, sampling):
    corpus = Counter(bucket for _, text in rows for bucket in buckets(text, features))
    target = Counter(bucket for text in targets for bucket in buckets(text, features))
    corpus_size, target_size = (
        counts.total() + features.buckets for counts in (corpus, target)
    )
    scored = []
    for key, text in rows:
        doc_buckets = buckets(text, features)
        ratios = [
            (target[b] + 1) * corpus_size / ((corpus[b] + 1) * target_size)
            for b in doc_buckets
        ]
        weight = sum(floor(1000 * log(ratio)) for ratio in ratios)
        digest = sha256(
            f"{sampling.seed}:{'' if key is None else key}".encode()
        ).hexdigest()
        noise = floor(-1000 * log(-log((int(digest[:8], 16) + 0.5) / 2**32)))
        scored.append(
            [key, len(words(text)), len(doc_buckets), weight, weight + noise, None]
        )
    eligible = [row for row in scored if row[1] >= sampling.min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: sampling.percent * len(eligible) // 100], 1):
        row[5] = rank
    return Counter(map(tuple, scored))


@trials(deadline=None)
@given(
    st.lists(
        st.none() | st.text(st.sampled_from("abAB É😀/09:@[`{\x00\x7f")), min_size=1
    )
)
def test_head_and_tail_buckets_match_crc32_reference(texts):
    features = FeatureConfig(buckets=997)
    vocabulary = Vocabulary(
        features, [b"a", b"b", b"ab"], [(b"a", b"b"), (b"b", b"unknown")]
    )
    with patch.object(importance_resampling, "_PORTION_BYTES", 8):
        chunks = list(tokenize_words(pa.array(texts, pa.string())))
    actual = [
        bucket
        for chunk in chunks
        for bucket_ids, _ in vocabulary.buckets(chunk)
        for bucket in bucket_ids
    ]
    assert [n for chunk in chunks for n in chunk.counts] == [
        len(words(text)) for text in texts
    ]
    assert Counter(actual) == Counter(
        bucket for text in texts for bucket in buckets(text, features)
    )


def test_only_tail_features_are_hashed(spark):
    texts = table(spark, [(n, f"Of the {n}, of the") for n in range(9)]).select("text")
    vocabulary = learn_head(texts, FeatureConfig(head_words=2, head_pairs=1))
    [chunk] = tokenize_words(pa.array(["of the", "the rare"]))
    with patch.object(importance_resampling, "crc32", wraps=crc32) as crc32_spy:
        list(vocabulary.buckets(chunk))
    assert [call.args for call in crc32_spy.call_args_list] == [
        (b"rare",),
        (b" rare", crc32(b"the")),
    ]


@pytest.mark.parametrize(
    "features",
    [
        FeatureConfig(),
        FeatureConfig(64, head_words=9, head_pairs=3),
        FeatureConfig(pairs=False, head_words=0),
    ],
)
def test_edge_case_ranking_matches_reference_for_any_head_size(spark, features):
    rows = [(key, random_text(key, key % 9)) for key in range(60)]
    rows += [
        (60, None),
        (61, "..."),
        (None, random_text(1)),
        (62, "ÉÉ éé A a"),
        (63, random_text(2, 40_000)),
    ]
    rows += [(64, random_text(3))] * 3
    targets = [random_text(3), None, "", random_text(4, syllables="ka zu")]
    sampling = SamplingConfig(60, min_words=3)
    docs = with_extra_columns(table(spark, rows), "score", "rank", "all")
    ranked = rank_by_importance(
        docs, table(spark, list(enumerate(targets))), features, sampling
    )
    assert Counter(map(tuple, ranked.collect())) == reference_ranking(
        rows, targets, features, sampling
    )


def test_ties_break_by_smallest_key_across_partitions_with_empty_target(spark):
    rows = [(key, "same words") for key in range(400)]
    sampling = SamplingConfig(90, min_words=0)
    with settings(spark, LARGE_SCALE_CONF):
        ranked = rank_by_importance(
            table(spark, rows), table(spark, []), draw=sampling
        ).collect()
    assert len({row.score for row in ranked}) < len(ranked)
    assert Counter(map(tuple, ranked)) == reference_ranking(
        rows, [], FeatureConfig(), sampling
    )


def test_batched_counting_and_weighting_match_reference_ranking(spark, tmp_path):
    batches = [[(key, random_text(key, key % 9)) for key in range(40)], []]
    batches += [
        [(60, None), (61, ""), (None, random_text(1)), (62, random_text(2, 20_000))] * 2
    ]
    features = FeatureConfig(64)
    sampling = SamplingConfig(50, min_words=2)
    totals_path = str(tmp_path / "totals")
    batch_dfs = [
        with_extra_columns(table(spark, rows), "weight", "weights") for rows in batches
    ]
    for docs in batch_dfs:
        feature_totals(docs, features).write.parquet(totals_path, mode="append")
    corpus = spark.read.parquet(totals_path)
    target = feature_totals(table(spark, [(1, random_text(3))]), features)

    weighted = union_by_name(
        add_weights(docs, corpus, target, features) for docs in batch_dfs
    )
    assert all(
        extra_columns_preserved(row) and row.weights == "weights"
        for row in weighted.collect()
    )
    actual = Counter(map(tuple, rank_by_weight(weighted, sampling).collect()))
    assert actual == reference_ranking(
        [*chain(*batches)], [random_text(3)], features, sampling
    )
    with pytest.raises(ValueError, match="other buckets or pairs"):
        add_weights(batch_dfs[0], corpus, target, FeatureConfig(64, pairs=False))


def test_resample_returns_full_rows_similar_to_target(spark):
    target_syllables = "zu bre qua xi"
    rows = [
        (
            key,
            (
                random_text(key)
                if key % 5
                else random_text(key, syllables=target_syllables)
            ),
        )
        for key in range(100)
    ]
    target = table(
        spark,
        [
            (key, random_text(1000 + key, syllables=target_syllables))
            for key in range(50)
        ],
    )
    sampled = resample(with_extra_columns(table(spark, rows), "name"), target).collect()
    assert len(sampled) == 10 and all(
        row.doc_id % 5 == 0 and extra_columns_preserved(row) for row in sampled
    )


def test_kl_divergence_matches_reference_and_is_lowest_for_similar_texts(spark):
    features = FeatureConfig(64)
    target_syllables = "zu bre qua xi"
    targets = [random_text(key, syllables=target_syllables) for key in range(20)]

    def bucket_distribution(texts):
        counts = Counter(bucket for text in texts for bucket in buckets(text, features))
        return [(counts[bucket] + 1) / (counts.total() + 64) for bucket in range(64)]

    def check_divergence(texts):
        actual = divergence(
            *[table(spark, [*enumerate(t)]) for t in (texts, targets)], features
        )
        terms = [
            p * log(p / q)
            for p, q in zip(bucket_distribution(targets), bucket_distribution(texts))
        ]
        assert actual == pytest.approx(sum(terms))
        return actual

    assert check_divergence([random_text(99, 2_000, target_syllables), None, ""]) < min(
        check_divergence([random_text(99)]), check_divergence([])
    )


def test_empty_input_returns_no_rows(spark):
    assert rank_by_importance(table(spark, []), table(spark, [(1, "a b")])).count() == 0


def test_job_matches_reference_query(spark, sample_dir):
    actual = sorted(
        map(tuple, jobs.draw_documents_like_benchmark(spark, sample_dir).collect())
    )
    assert actual == run_reference_query("draw_documents_like_benchmark", sample_dir)
