"""Tests that models perform well on held-out data without data leakage."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from tests.support import at, read_table, values
from tidelog import defaults
from tidelog.models.changes import forecast_tenant_changes, predict_document_change
from tidelog.models.saves import predict_save_failure

PREDICTORS = [forecast_tenant_changes, predict_document_change, predict_save_failure]


def area_under_roc(scores, labels):
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def test_forecast_outperforms_median_baseline(spark, sample_dir, output_dir):
    forecast_pdf = forecast_tenant_changes(
        spark, sample_dir, output_dir=output_dir
    ).toPandas()
    model_error = (forecast_pdf.actual - forecast_pdf.predicted).abs().sum()
    baseline_error = (forecast_pdf.actual - forecast_pdf.actual.median()).abs().sum()

    assert (forecast_pdf.predicted >= 0).all() and model_error < 0.75 * baseline_error
    report = json.loads(Path(output_dir, "report.json").read_text())
    assert report["absolute_error"] == pytest.approx(model_error)
    assert report["constant_forecast_error"] == baseline_error
    regression = PipelineModel.load(f"{output_dir}/model").stages[-1]
    assert sum(regression.coefficients) == pytest.approx(1, rel=0.1)


@pytest.mark.parametrize(
    "job, label",
    [(predict_document_change, "changed"), (predict_save_failure, "failed")],
)
def test_classifier_meets_auc_threshold_and_is_calibrated(
    spark, sample_dir, output_dir, job, label
):
    scored_pdf = job(spark, sample_dir, output_dir=output_dir).dropna().toPandas()
    auc = area_under_roc(scored_pdf.probability, scored_pdf[label])

    assert scored_pdf.probability.between(0, 1).all() and auc > 0.75
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf[label].mean(), abs=0.05
    )
    report = json.loads(Path(output_dir, "report.json").read_text())
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.002)


@pytest.mark.parametrize("job", PREDICTORS)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, sample_dir, tables, job
):
    log_rows = read_table(sample_dir, "revstore")
    pushes = read_table(sample_dir, "pushed_docs")
    train_rows = [
        row
        for row in log_rows
        if row["last_update"] and row["last_update"] < defaults.LOG_CUTOFF
    ]
    holdout_rows = [
        row | {"last_update": defaults.LOG_CUTOFF, "global_seq": -i}
        for i, row in enumerate(train_rows[::5])
    ]
    train_batch_ids = {
        row["batch_id"] for row in pushes if row["received_at"] < defaults.PUSH_CUTOFF
    }
    replies = [
        row if row["batch_id"] in train_batch_ids else row | {"status": 500}
        for row in read_table(sample_dir, "save_replies")
    ]
    modified_dir = tables(
        revstore=train_rows + holdout_rows, pushed_docs=pushes, save_replies=replies
    )

    def collect_predictions(input_dir):
        result_df = job(spark, input_dir).drop("actual", "changed", "failed")
        return values(result_df, *result_df.columns)

    assert collect_predictions(modified_dir) == [
        pytest.approx(row) for row in collect_predictions(sample_dir)
    ]


@pytest.mark.parametrize("job", [*PREDICTORS])
def test_handles_empty_sparse_and_edge_case_history(spark, tables, odd_dir, job):
    day_before_cutoff = defaults.LOG_CUTOFF - timedelta(days=1)
    sparse_dir = tables(
        revstore=[{"id": "a", "rev": "1-a", "last_update": day_before_cutoff}],
        pushed_docs=[{"id": "a", "rev": "2-a", "received_at": defaults.PUSH_CUTOFF}],
    )
    assert job(spark, tables()).isEmpty()
    for input_dir in (sparse_dir, odd_dir):
        predictions_pdf = job(spark, input_dir).toPandas().select_dtypes("float")
        assert len(predictions_pdf) > 0 and (predictions_pdf >= 0).all(axis=None)
