"""Predict which write batches an application will reject, based on its past responses."""

from datetime import datetime, timedelta
from math import tau

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    log1p,
    octet_length,
    pmod,
    sin,
    unix_micros,
)

from tidelog import defaults
from tidelog.functions.expressions import coalesce_zero
from tidelog.functions.timestamps import to_micros
from tidelog.models.fitting import fit_probability_model, evaluate_ranking, save
from tidelog.operators import writes
from tidelog.sources.gateway import Gateway
from tidelog.sources.output import Output
from tidelog.sources.scratch import materialize

# Fourier terms with 24, 12 and 8 hour periods can capture a nightly window without hardcoding it.
_DAILY_HARMONICS = 3


def _summarize_batches(pushes_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Summarize each batch of replicated documents: content stats, arrival time and `failed`."""
    batches_df = (
        writes.replicated(pushes_df)
        .groupBy("batch_id")
        .agg(
            count("*").alias("docs"),
            F.min("received_at").alias("pushed_at"),
            coalesce_zero(F.sum(octet_length("body"))).alias("bytes"),
            count_if("deleted").alias("deletes"),
            count_if(~writes.is_valid_document()).alias("invalid"),
        )
    )
    outcomes_df = replies_df.select("batch_id", (col("status") >= 400).alias("failed"))
    return batches_df.join(outcomes_df, "batch_id", "left")


def _build_features() -> dict[str, Column]:
    micros_per_day = to_micros(timedelta(days=1))
    doc_count = col("docs")
    angle = pmod(unix_micros("pushed_at"), lit(micros_per_day)) * (tau / micros_per_day)
    fourier_features = {
        f"{trig_fn.__name__}_{harmonic}": trig_fn(angle * harmonic)
        for harmonic in range(1, _DAILY_HARMONICS + 1)
        for trig_fn in (sin, cos)
    }
    return fourier_features | {
        "log_docs": log(doc_count),
        "log_doc_kilobytes": log1p(col("bytes") / doc_count / 1000),
        "delete_share": col("deletes") / doc_count,
        "invalid_share": col("invalid") / doc_count,
    }


def predict_save_failure(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = defaults.PUSH_CUTOFF,
) -> DataFrame:
    """Predict the `probability` that the application rejects each batch at or after `cutoff`.

    The model is trained on batches before the cutoff that have a response, using batch size,
    content and time of day as features. The scores help size and schedule write-backs.
    """
    gateway = Gateway(spark, input_dir)
    features = _build_features()
    batches_df = materialize(
        _summarize_batches(gateway.pushes, gateway.table("save_replies"))
    )
    examples_df = batches_df.withColumns(features | {"label": col("failed")})
    is_before_cutoff = col("pushed_at") < lit(cutoff)
    model = fit_probability_model(
        examples_df.filter(is_before_cutoff & isnotnull("failed")), list(features)
    )
    scored_df = model.transform(examples_df.filter(~is_before_cutoff)).select(
        "batch_id", "docs", col("prediction").alias("probability"), "failed"
    )
    save(Output(spark, output_dir), model, evaluate_ranking(scored_df, "failed"))
    return scored_df
