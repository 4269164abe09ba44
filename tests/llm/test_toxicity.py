from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    extra_columns_preserved,
    random_text,
    table,
    with_extra_columns,
)
from tidelog.llm import jobs, toxicity
from tidelog.llm.text import NormalizedTexts
from tidelog.llm.toxicity import TrainingConfig, drop_toxic, score_toxicity, train_chain

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"

# Synthetic toxic phrases for testing.
INSULT = " you blockhead, utter blockhead"
THREAT = " beware, I will pummel you"


def make_labelled_docs(count):
    rng = Random(1)
    flags = [(int(rng.random() < 0.15), int(rng.random() < 0.1)) for _ in range(count)]
    docs = [
        (n, random_text(n, 40) + INSULT * insult + THREAT * threat)
        for n, (insult, threat) in enumerate(flags)
    ]
    return docs, [
        (n, insult, threat, insult | threat) for n, (insult, threat) in enumerate(flags)
    ]


@pytest.fixture(scope="module")
def trained(spark):
    """Return a trained classifier chain and the (features, training mask, weights) of each fit."""
    docs, labels = make_labelled_docs(400)
    docs += [(None, "no key"), (900, None), (901, ""), docs[0], docs[0]]
    labels += [
        (None, 1, 1, 1),
        (900, 1, 1, 1),
        (901, None, 0, None),
        (902, 1, 1, 1),
        labels[1],
    ]
    fits, original_fit = [], toxicity._fit_logistic

    def fit_spy(features, scales, is_positive, train_mask, l2):
        fits.append(
            (
                features,
                train_mask,
                original_fit(features, scales, is_positive, train_mask, l2),
            )
        )
        return fits[-1][-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_fit_logistic", fit_spy)
        docs = with_extra_columns(table(spark, docs), "toxic", "fold")
        labels = with_extra_columns(table(spark, labels, LABEL_SCHEMA), "text")
        return (
            train_chain(docs, labels, CATEGORIES, TrainingConfig(max_examples=380)),
            fits,
        )


def test_downstream_models_train_on_out_of_fold_probabilities(trained):
    chain, fits = trained
    first_fit = fits[0]
    fold_fits = fits[1:5]
    second_fit = fits[5]
    oof_probs = second_fit[0].dense[:, -1]
    for features, train_mask, weights in fold_fits:
        held_out = first_fit[1] & ~train_mask
        assert held_out.any()
        assert np.allclose(
            oof_probs[held_out], 1 / (1 + np.exp(-features.logits(weights)[held_out]))
        )
    assert len(oof_probs) <= 380 and (chain.weights[2][-2:] > 0).all()


def test_predicts_probabilities_for_edge_case_rows(spark, trained):
    chain = trained[0]
    clean_text = random_text("new", 40)
    text_with_toxic_suffix = (
        random_text("long", 30_000) + (INSULT + " " + random_text(1, 10)) * 2_000
    )
    texts = [None, "", clean_text, clean_text, random_text("long", 60_000)]
    texts += [clean_text + INSULT.upper(), clean_text + THREAT, text_with_toxic_suffix]
    docs = with_extra_columns(table(spark, [(None, text) for text in texts]), "p_toxic")
    rows = score_toxicity(docs, chain).collect()
    assert [[round(row[f"p_{name}"]) for name in CATEGORIES] for row in rows] == [
        *[[0, 0, 0]] * 5,
        *[[1, 0, 1], [0, 1, 1], [1, 0, 1]],
    ]
    assert rows[0].p_toxic == rows[1].p_toxic == 0 and extra_columns_preserved(rows[0])
    assert drop_toxic(docs, chain, "toxic").collect() == docs.take(5)
    assert score_toxicity(docs.limit(0), chain).collect() == []


def test_distinguishes_unseen_toxic_variants_from_words_with_same_prefix(spark):
    def make_text(seed, stem):
        return f"{random_text(seed, 30)} {stem}{random_text(f'ending {seed}', 1)}{seed}"

    docs = [(n, make_text(n, "blockade" if n % 5 else "blockhead")) for n in range(200)]
    labels = [(n, None, None, int(n % 5 == 0)) for n in range(200)]
    chain = train_chain(
        table(spark, docs), table(spark, labels, LABEL_SCHEMA), ["toxic"]
    )
    probs = chain.predict([make_text(500, "blockhead"), make_text(500, "blockade")])
    assert probs.round().tolist() == [[1], [0]]


def test_predicts_non_toxic_when_training_set_is_empty(spark):
    chain = train_chain(table(spark, []), table(spark, [], LABEL_SCHEMA), CATEGORIES)
    assert chain.predict([INSULT]).max() < 1e-6


def test_false_positive_rate_and_recall_on_held_out_documents(spark, sample_dir):
    docs, labels = [
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    ]
    held_out = col("doc_id") % 3 == 0
    chain = train_chain(docs, labels.filter(~held_out), ["toxic"])
    rows = score_toxicity(docs, chain).join(labels.filter(held_out), "doc_id").collect()
    flagged = [
        [row.p_toxic >= 0.5 for row in rows if row.toxic == label] for label in (0, 1)
    ]
    assert np.mean(flagged[0]) < 0.02 and np.mean(flagged[1]) > 0.6


def test_job_scores_every_document(spark, sample_dir):
    rows = jobs.flag_toxic_documents(spark, sample_dir).collect()
    assert len(rows) == jobs.read_table(spark, sample_dir, "documents").count()
    assert {(row.toxic, row.p_toxic >= 0.5) for row in rows} == {
        (True, True),
        (False, False),
    }


def test_detects_short_toxic_passage_anywhere_in_long_clean_text(trained):
    clean_words = random_text("long", 4_000).split()
    toxic_passage = [random_text(1, 20), INSULT * 3]
    texts = [
        " ".join([*clean_words[:offset], *toxic_passage, *clean_words[offset:]])
        for offset in (0, 190, 2_345, 4_000)
    ]
    assert trained[0].predict_whole(texts)[:, -1].max() < 0.5
    assert trained[0].predict([*texts, " ".join(clean_words)])[
        :, -1
    ].round().tolist() == [1, 1, 1, 1, 0]


def test_chain_predictions_match_dense_reference(trained):
    chain = trained[0]
    texts = [text for _, text in make_labelled_docs(30)[0]]
    features = toxicity._extract_features(texts, NormalizedTexts(texts), chain.terms)
    inputs = np.zeros((len(texts), len(chain.terms)))
    inputs[features.rows, features.terms] = features.values
    inputs = np.hstack([inputs, features.dense])
    for weights in chain.weights:
        inputs = np.column_stack([inputs, 1 / (1 + np.exp(-inputs @ weights))])
    assert np.allclose(chain.predict(texts), inputs[:, -len(CATEGORIES) :])


def test_drop_toxic_threshold_is_inclusive(spark, trained):
    docs = table(spark, [(1, random_text(1, 40))])
    [row] = score_toxicity(docs, trained[0]).collect()
    assert drop_toxic(docs, trained[0], "toxic", row.p_toxic).count() == 0
    assert drop_toxic(docs, trained[0], "toxic", row.p_toxic * 1.001).count() == 1


def test_training_fails_when_selected_terms_exceed_max_terms(spark):
    docs, labels = make_labelled_docs(100)
    docs = table(spark, docs)
    labels = table(spark, labels, LABEL_SCHEMA)
    with pytest.raises(ValueError, match="max_terms"):
        train_chain(docs, labels, ["toxic"], TrainingConfig(max_terms=2))
