"""Data quality checks for the revision log and checkpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from tidelog.functions import revisions
from tidelog.functions.expressions import coalesce_zero
from tidelog.operators.joins import lookup_join, union_by_name
from tidelog.operators.log import order_column, with_head
from tidelog.operators.ordering import over_groups, previous_row, running_max
from tidelog.operators.tenants import resolve_tenants
from tidelog.schemas import DOCUMENT_KEY, POSITION_KEY, REVISION_KEY, TENANT_KEY


def _run_checks(rows: DataFrame, **checks: Column) -> DataFrame:
    """Return each row once per check it matches, with the check's name as `finding`."""
    finding = explode(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return rows.withColumn("finding", finding).filter("finding IS NOT NULL")


def audit_log(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each log row's findings, checked alone and against its document's prior applied row."""
    order_col = order_column(log)
    applied = col("applied")
    parsed = log.withColumn("generation", revisions.parse_generation("rev"))
    previous = previous_row("generation", "last_update", "deleted")
    with_previous = over_groups(
        parsed, [*DOCUMENT_KEY, "applied"], [order_col], before=previous
    )
    return _run_checks(
        resolve_tenants(with_previous, registry),
        unregistered=~col("registered"),
        malformed_rev=isnull("generation"),
        no_time=isnull("last_update"),
        generation_back=applied & (col("generation") < col("before.generation")),
        generation_repeat=applied & (col("generation") == col("before.generation")),
        time_back=applied & (col("last_update") < col("before.last_update")),
        resurrected=applied & col("before.deleted") & ~col("deleted"),
    ).select(order_col, "finding", *REVISION_KEY)


def audit_checkpoints(
    checkpoints: DataFrame, heads: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return a row per checkpoint and `finding` that would make capture rescan or miss changes."""
    previous_max_ts = running_max("checkpoint_ts", inclusive=False)
    with_previous = over_groups(
        checkpoints, TENANT_KEY, ["seq"], latest_before=previous_max_ts
    )
    return _run_checks(
        resolve_tenants(with_head(with_previous, heads), registry),
        unregistered=~col("registered"),
        no_time=isnull("checkpoint_ts"),
        out_of_range=~col("seq").between(0, col("head")),
        time_back=col("checkpoint_ts") < col("latest_before"),
    ).select(*POSITION_KEY, "finding", "checkpoint_ts", "head")


def find_duplicate_keys(rows: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with the row count as `copies`."""
    return (
        rows.groupBy(key_columns).agg(count("*").alias("copies")).filter("copies > 1")
    )


def find_conflicts(log: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the document generations that have multiple distinct revs, logged or pending."""
    generation_key = [*DOCUMENT_KEY, "generation"]
    logged_revs = log.filter(revisions.is_well_formed("rev")).select(
        *REVISION_KEY,
        revisions.generation("rev").alias("generation"),
        lit(True).alias("logged"),
    )
    all_revs = union_by_name([logged_revs, edits.select(*generation_key, "rev")])
    distinct_revs = all_revs.groupBy(*generation_key, "rev").agg(
        F.max("logged").alias("logged")
    )
    rev_counts = distinct_revs.groupBy(generation_key).agg(
        count("*").alias("revs"),
        count_if(isnull("logged")).alias("unlogged"),
        F.max("rev").alias("top_rev"),
    )
    replica_counts = edits.groupBy(generation_key).agg(
        count_distinct("replica").alias("replicas")
    )
    max_generations = all_revs.groupBy(DOCUMENT_KEY).agg(
        F.max("generation").alias("newest")
    )
    return lookup_join(
        rev_counts.filter("revs > 1").join(replica_counts, generation_key, "left"),
        max_generations,
        DOCUMENT_KEY,
    ).select(
        *rev_counts.columns,
        coalesce_zero("replicas").alias("replicas"),
        (col("generation") == col("newest")).alias("is_open"),
    )
