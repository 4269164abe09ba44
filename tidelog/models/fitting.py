"""Helpers for fitting, saving and evaluating linear models.

Both solvers aggregate the training data into one small matrix per pass and converge in a few
passes. Two synthetic rows are added as a weak prior, so a new installation with little or no
history still gets a usable model.
"""

import json

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from tidelog.sources.output import Output


def fit_probability_model(
    examples_df: DataFrame, feature_cols: list[str]
) -> PipelineModel:
    """Fit a logistic regression on the boolean `label`. Its `prediction` is a probability."""
    weighted_df = examples_df.select(
        col("label").cast("double"), lit(1.0).alias("weight"), *feature_cols
    )
    balanced_prior = [(label, 1.0, *[0.0] * len(feature_cols)) for label in (0.0, 1.0)]
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-3)
    return _fit_pipeline(estimator, weighted_df, feature_cols, balanced_prior)


def fit_count_model(examples_df: DataFrame, feature_cols: list[str]) -> PipelineModel:
    """Fit a linear regression of the count `label` on earlier counts of the same scale.

    Variance grows with the count, so rows are weighted by the inverse of their smoothed mean count.
    Otherwise the largest tenant would dominate the fit.
    """
    mean_count = sum(col(name) for name in feature_cols) / len(feature_cols)
    weighted_df = examples_df.select(
        "label", (1 / (mean_count + 1)).alias("weight"), *feature_cols
    )
    constant_rate_prior = [
        (count, 1.0, *[count] * len(feature_cols)) for count in (1.0, 2.0)
    ]
    estimator = GeneralizedLinearRegression(
        family="gaussian", fitIntercept=False, regParam=0.01
    )
    return _fit_pipeline(estimator, weighted_df, feature_cols, constant_rate_prior)


def _fit_pipeline(
    estimator: Estimator, rows: DataFrame, feature_cols: list[str], prior: list
) -> PipelineModel:
    prior_rows = array(*[struct(*map(lit, row)) for row in prior])
    training_df = rows.union(rows.sparkSession.range(1).select(inline(prior_rows)))
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return Pipeline(stages=[assembler, estimator.setWeightCol("weight")]).fit(
        training_df
    )


def evaluate_ranking(scored_df: DataFrame, label_col: str) -> dict:
    """Compute ROC AUC and summary metrics for `probability` against non-null boolean labels."""
    labelled_df = scored_df.select(
        "probability", col(label_col).cast("double").alias("label")
    ).dropna()
    summary = labelled_df.agg(
        F.count("*").alias("rows"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("observed_share"),
    ).first()
    has_both_classes = summary.observed_share not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(labelled_df) if has_both_classes else None
    return summary.asDict() | {"area_under_roc": auc}


def save(output: Output, model: PipelineModel, report: dict) -> None:
    """Save a fitted `model` and its `report.json`. Load the model with `PipelineModel.load`."""
    model.save(output.path("model"))
    (output.folder / "report.json").publish(json.dumps(report, indent=1))
