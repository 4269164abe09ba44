from collections import defaultdict
from dataclasses import replace
from math import copysign, exp, sqrt
from zlib import crc32

import numpy as np
import pytest

from tests.llm.support import (
    extra_columns_preserved,
    random_text,
    table,
    with_extra_columns,
)
from tidelog.llm import jobs, language_id
from tidelog.llm.language_id import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)

LABELLED_SCHEMA = "text string, lang string"

# Three synthetic languages for testing.
SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "sch ung ei pf ö", "cc": "ка ло ми рен ту"}


def make_examples(count, start_seed=0, words=12):
    languages = [sorted(SYLLABLES)[n % 3] for n in range(count)]
    return [
        (random_text(start_seed + n, words, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "aa"),
        ("", "zz"),
        ("123", "zz"),
        ("unlabelled", None),
        *make_examples(1) * 50,
    ]
    docs = with_extra_columns(
        table(spark, make_examples(150) + edge_cases, LABELLED_SCHEMA), "label", "rank"
    )
    return train_language_model(docs)


def test_predicts_languages_for_edge_case_rows(spark, model):
    mostly_bb = random_text(1, 500, SYLLABLES["aa"]) + random_text(
        2, 60_000, SYLLABLES["bb"]
    )
    rows = [
        (None, "und"),
        ("", "und"),
        ("12 ?!", "und"),
        (mostly_bb, "bb"),
        *make_examples(9, 999) * 2,
    ]
    docs = with_extra_columns(table(spark, rows, LABELLED_SCHEMA), "lang_pred", "score")
    predictions = identify_languages(docs, model).collect()
    assert [(row.text, row.lang_pred) for row in predictions] == rows
    assert all(
        row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1
        for row in predictions
    )
    assert extra_columns_preserved(predictions[0]) and model.languages == [
        "aa",
        "bb",
        "cc",
    ]
    assert identify_languages(docs.limit(0), model).collect() == []


def test_prediction_is_independent_of_other_texts_in_batch(model):
    texts = ["ka", "", "sch ö", "ло"]
    assert np.allclose(model.logits(texts), [model.logits([text])[0] for text in texts])


def test_ties_resolve_to_first_language(model):
    uniform_model = replace(model, weights=np.zeros_like(model.weights))
    assert uniform_model.predict(["ö"]) == [("aa", pytest.approx(1 / 3))]


def test_stronger_l1_penalty_increases_sparsity(spark, model):
    sparse = train_language_model(
        table(spark, make_examples(150), LABELLED_SCHEMA),
        TrainingConfig(l1=0.5, epochs=1),
    )
    assert 0 < np.count_nonzero(sparse.weights) < 0.5 * np.count_nonzero(model.weights)


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    # Every fifth label is deliberately wrong, which caps accuracy at 80%.
    wrong_labels = {"aa": "bb", "bb": "cc", "cc": "aa"}
    rows = [
        (t, wrong_labels[lang] if n % 5 == 0 else lang)
        for n, (t, lang) in enumerate(make_examples(6_000))
    ]
    model = train_language_model(
        table(spark, rows[:5_400], LABELLED_SCHEMA), TrainingConfig(epochs=1)
    )
    predictions = model.predict([text for text, _ in rows[5_400:]])
    accuracy = np.mean(
        [
            lang_pred == lang
            for (lang_pred, _), (_, lang) in zip(predictions, rows[5_400:])
        ]
    )
    assert accuracy > 0.75 and model.temperature != 1
    assert np.mean([score for _, score in predictions]) == pytest.approx(
        accuracy, abs=0.05
    )


@pytest.mark.parametrize("per_language, set_aside", [(1, 0), (2, 1), (12, 3)])
def test_calibrates_languages_with_few_examples(
    spark, monkeypatch, per_language, set_aside
):
    labels = []
    original_temperature = language_id._temperature

    def temperature_spy(examples, model):
        labels.extend(row.label for row in examples.collect())
        return original_temperature(examples, model)

    monkeypatch.setattr(language_id, "_temperature", temperature_spy)
    docs = table(spark, make_examples(3 * per_language) * 2, LABELLED_SCHEMA)
    model = train_language_model(docs, TrainingConfig(epochs=1))
    assert sorted(labels) == sorted([0, 1, 2] * set_aside)
    assert (model.temperature != 1) == bool(set_aside)


def test_rejects_holding_out_all_examples_for_calibration():
    with pytest.raises(ValueError, match="calibration_every"):
        TrainingConfig(calibration_every=1)


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("ka", "aa")], ("aa", 1.0))]
)
def test_trains_with_zero_or_one_language(spark, rows, expected):
    assert train_language_model(table(spark, rows, LABELLED_SCHEMA)).predict(
        ["lo"]
    ) == [expected]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = jobs.predict_languages(spark, sample_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        k: crc32(b"%d" % k) % 4 == 2 for k in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_epoch_updates_match_scalar_ftrl_reference(spark):
    config = TrainingConfig()
    idf = np.ones(language_id._NUM_FEATURES, np.float32)
    rows = [
        (text, i % 3, i, 0) for i, (text, _) in enumerate(make_examples(9, words=3))
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(cell):
        denominator = (config.beta + sqrt(n[cell])) / config.alpha + config.l2
        return -copysign(max(abs(z[cell]) - config.l1, 0), z[cell]) / denominator

    for text, label, *_ in rows:
        features = list(
            zip(*map(np.ndarray.tolist, next(language_id._tf_idf([text], idf).rows())))
        )
        exp_logits = [
            exp(
                sum(
                    x * compute_weight(3 * feature_idx + k)
                    for feature_idx, x in features
                )
            )
            for k in range(3)
        ]
        for feature_idx, x in features:
            for k in range(3):
                cell, gradient = 3 * feature_idx + k, x * (
                    exp_logits[k] / sum(exp_logits) - (k == label)
                )
                sigma = (sqrt(n[cell] + gradient**2) - sqrt(n[cell])) / config.alpha
                z[cell] += gradient - sigma * compute_weight(cell)
                n[cell] += gradient**2

    shard = table(spark, rows, "text string, label int, rank long, shard long")
    zeros = np.zeros((len(idf), 3), np.float32)
    updates = language_id._run_epoch(shard, idf, zeros, zeros, config).to_pydict()
    for name, expected in (("z", z), ("n", n)):
        assert dict(zip(updates["cell"], updates[name])) == pytest.approx(
            dict(expected), abs=1e-4
        )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    def run_prediction_job(data_dir, held_out_label):
        rows = [
            (
                key,
                text,
                (held_out_label or lang) if crc32(b"%d" % key) % 4 == 2 else lang,
            )
            for key, (text, lang) in enumerate(make_examples(90))
        ]
        docs = table(spark, rows, f"doc_id long, {LABELLED_SCHEMA}")
        docs.write.parquet(f"{data_dir}/documents.parquet")
        return sorted(jobs.predict_languages(spark, str(data_dir)).collect())

    assert run_prediction_job(tmp_path / "true", None) == run_prediction_job(
        tmp_path / "false", "zz"
    )
