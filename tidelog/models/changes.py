"""Models trained on the change log to predict next week's changes.

Training examples use cutoffs one, two and three weeks before the prediction cutoff. Features come
from the history before each cutoff, and labels from the following week. Data at or after the
prediction cutoff is never used for training.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log1p,
    max_by,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from tidelog import defaults
from tidelog.functions.timestamps import to_micros
from tidelog.models.fitting import (
    fit_count_model,
    fit_probability_model,
    evaluate_ranking,
    save,
)
from tidelog.operators.log import order_column
from tidelog.schemas import DOCUMENT_KEY, TENANT_KEY
from tidelog.sources.gateway import Gateway
from tidelog.sources.output import Output
from tidelog.sources.scratch import materialize

_TRAINING_WEEKS = 3
_RATE_FEATURES = ["last_week", "week_before", "earlier_weeks"]


def build_weekly_examples(
    log_df: DataFrame, key_cols: list[str], cutoff: datetime
) -> DataFrame:
    """Build point-in-time features and a `next_week` row count for each key and weekly cutoff.

    `weeks_back` is the offset from `cutoff`. All cutoffs are computed in a single aggregation.
    Keys with no history at a cutoff produce no row for it.
    """
    age_micros = unix_micros(lit(cutoff)) - unix_micros("last_update")
    days_ago = age_micros / to_micros(timedelta(days=1))
    log_with_age_df = log_df.filter("last_update IS NOT NULL").withColumns(
        {"days_ago": days_ago, "week": ceil(days_ago / 7)}
    )

    def aggregate_at_cutoff(weeks_back: int) -> Column:
        week = col("week") - weeks_back
        idle_days = F.min(when(week > 0, col("days_ago"))) - 7 * weeks_back
        is_deleted = max_by("deleted", when(week > 0, col(order_column(log_df))))
        return struct(
            lit(weeks_back).alias("weeks_back"),
            count_if(week > 0).alias("history_rows"),
            count_if(week == 0).alias("next_week"),
            count_if(week == 1).alias("last_week"),
            count_if(week == 2).alias("week_before"),
            (count_if(week.isin(3, 4)) / 2).alias("earlier_weeks"),
            idle_days.alias("idle_days"),
            is_deleted.cast("int").alias("is_deleted"),
        )

    cutoff_aggs = array(
        *[aggregate_at_cutoff(weeks_back) for weeks_back in range(_TRAINING_WEEKS + 1)]
    )
    examples_df = (
        log_with_age_df.groupBy(key_cols)
        .agg(cutoff_aggs.alias("cutoffs"))
        .select(*key_cols, inline("cutoffs"))
    )
    return examples_df.filter("history_rows > 0")


def forecast_tenant_changes(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    cutoff: datetime = defaults.LOG_CUTOFF,
) -> DataFrame:
    """Forecast each database's revision count in the week after `cutoff`, for capacity planning.

    The model is a linear combination of the tenant's recent weekly counts. The report compares its
    error with a baseline that predicts the median for every tenant.
    """
    history_df = build_weekly_examples(
        Gateway(spark, input_dir, store_dir).log, TENANT_KEY, cutoff
    )
    examples_df = materialize(history_df).withColumn("label", col("next_week"))
    model = fit_count_model(examples_df.filter("weeks_back > 0"), _RATE_FEATURES)
    forecasts_df = model.transform(examples_df.filter("weeks_back = 0")).select(
        *TENANT_KEY,
        "history_rows",
        greatest("prediction", lit(0.0)).alias("predicted"),
        col("next_week").alias("actual"),
    )
    median = forecasts_df.select(percentile_approx("actual", 0.5)).first()[0]
    report_df = forecasts_df.agg(
        count("*").alias("tenants"),
        F.sum(F.abs(col("actual") - col("predicted"))).alias("absolute_error"),
        F.sum(F.abs(col("actual") - lit(median))).alias("constant_forecast_error"),
    )
    save(Output(spark, output_dir), model, report_df.first().asDict())
    return forecasts_df


def predict_document_change(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    cutoff: datetime = defaults.LOG_CUTOFF,
) -> DataFrame:
    """Predict each document's `probability` of changing in the week after `cutoff`.

    The scores help prioritize document checks and refreshes. Features cover change frequency,
    recency and whether the latest change was a deletion.
    """
    log_scaled_features = {
        f"log_{name}": log1p(name) for name in (*_RATE_FEATURES, "idle_days")
    }
    history_df = build_weekly_examples(
        Gateway(spark, input_dir, store_dir).log, DOCUMENT_KEY, cutoff
    )
    examples_df = materialize(history_df).withColumns(
        log_scaled_features | {"label": col("next_week") > 0}
    )
    model = fit_probability_model(
        examples_df.filter("weeks_back > 0"), [*log_scaled_features, "is_deleted"]
    )
    scored_df = model.transform(examples_df.filter("weeks_back = 0")).select(
        *DOCUMENT_KEY,
        "history_rows",
        col("prediction").alias("probability"),
        col("label").alias("changed"),
    )
    save(Output(spark, output_dir), model, evaluate_ranking(scored_df, "changed"))
    return scored_df
