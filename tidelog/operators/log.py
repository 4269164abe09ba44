"""The revision log: feed positions, heads and current revisions.

A log comes in two forms. An export is ordered by `global_seq`, which spans all tenants and has
gaps. A stored log has `seq`, each tenant's gap-free feed position. Every operator accepts either
form, and computes positions only if it needs them and they are missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    when,
)

from tidelog.functions import revisions
from tidelog.functions.expressions import coalesce_zero
from tidelog.operators.joins import lookup_join, prefilter_by_keys, union_by_name
from tidelog.operators.ordering import next_row, over_groups, row_number, running_sum
from tidelog.schemas import DOCUMENT_KEY, LOG_ENTRY_COLUMNS, REVISION_KEY, TENANT_KEY


def order_column(log: DataFrame) -> str:
    """Return the name of the column that orders this log's rows within a tenant."""
    return "seq" if "seq" in log.columns else "global_seq"


def with_positions(log: DataFrame) -> DataFrame:
    """Add `seq`, the 1-based row number within each tenant, unless the log already has it."""
    if "seq" in log.columns:
        return log
    return over_groups(log, TENANT_KEY, ["global_seq"], seq=row_number())


def feed_heads(log: DataFrame) -> DataFrame:
    """Return the `head`, or last position, of each tenant that has rows."""
    head = F.max("seq") if "seq" in log.columns else count("*")
    return log.groupBy(TENANT_KEY).agg(head.alias("head"))


def with_head(rows: DataFrame, heads: DataFrame) -> DataFrame:
    """Add the `head` of each row's tenant, or 0 for an empty feed."""
    return lookup_join(rows, heads, TENANT_KEY).withColumn(
        "head", coalesce_zero("head")
    )


def advance_heads(heads: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the updated heads after appending sequenced entries."""
    combined = heads.unionByName(entries.select(*TENANT_KEY, col("seq").alias("head")))
    return combined.groupBy(TENANT_KEY).agg(F.max("head").alias("head"))


def assign_seq(
    rows: DataFrame,
    order: list[str],
    heads: DataFrame,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive `seq` values in `order`, starting after each tenant's head.

    Each head is unioned in and sorted before its tenant's rows, so the rows are shuffled only once.
    """
    offsets = heads.dropna(subset=TENANT_KEY).select(
        *TENANT_KEY, col("head").alias("_step")
    )
    combined = union_by_name(
        [rows.withColumns({"_is_row": lit(True), "_step": lit(1)}), offsets]
    )
    sequenced = over_groups(
        combined, TENANT_KEY, ["_is_row", *order], drawn_from, seq=running_sum("_step")
    )
    value_cols = [
        f"`{name}`"
        for name in sequenced.columns
        if name not in (*TENANT_KEY, "_is_row", "_step")
    ]
    return sequenced.filter("_is_row").select(*TENANT_KEY, *value_cols)


def with_last_seq(entries: DataFrame) -> DataFrame:
    """Add `last_seq`, the tenant's head after the sequenced entries are appended."""
    return lookup_join(
        entries, feed_heads(entries).withColumnRenamed("head", "last_seq"), TENANT_KEY
    )


def to_log_entries(rows: DataFrame, **literals: object) -> DataFrame:
    """Project sequenced revisions to the log schema, filling the other columns from `literals`."""
    return rows.withColumns(
        {name: lit(value) for name, value in literals.items()}
    ).select(LOG_ENTRY_COLUMNS)


def history_of(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Prefilter the log to the documents in `rows`. Extra rows may remain, but few for a small batch."""
    return prefilter_by_keys(log, rows, DOCUMENT_KEY)


def unlogged(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows whose document and rev match no log entry, applied or not."""
    return lookup_join(rows, log.select(REVISION_KEY), REVISION_KEY, "left_anti")


def last_applied(log: DataFrame, value: Column | str) -> Column:
    """Build an aggregate that returns `value` from the group's last applied row, or null if none.

    Using one aggregate per value lets Catalyst prune the unused ones. If none of the remaining
    values is a string, it can then use hash aggregation instead of sort aggregation.
    """
    return max_by(value, when(col("applied"), col(order_column(log))))


def current_revisions(log: DataFrame) -> DataFrame:
    """Return each document's last applied row, with its total row count as `revisions`.

    "Last" is by log order, not generation or timestamp. Documents with no applied row are omitted.
    """
    columns = [order_column(log), "rev", "deleted", "last_update"]
    documents = log.groupBy(DOCUMENT_KEY).agg(
        *[last_applied(log, name).alias(name) for name in columns],
        count("*").alias("revisions"),
    )
    return documents.filter("deleted IS NOT NULL")


def get_document_states(log: DataFrame) -> DataFrame:
    """Return the state of each document in the log, with columns named for joining to other rows.

    The `current_` columns and `logged_update` come from the current revision, or are null if there is
    none. `stored_generation` and `last_logged`, the maximum order value, include unapplied rows.
    """
    generation = revisions.generation("rev")
    return log.groupBy(DOCUMENT_KEY).agg(
        last_applied(log, "rev").alias("current_rev"),
        last_applied(log, generation).alias("current_generation"),
        last_applied(log, "deleted").alias("current_deleted"),
        last_applied(log, "last_update").alias("logged_update"),
        F.max(generation).alias("stored_generation"),
        F.max(order_column(log)).alias("last_logged"),
    )


def count_documents(log: DataFrame) -> DataFrame:
    """Count each tenant's log `rows`, live documents (`doc_count`) and deleted ones (`doc_del_count`)."""
    current = log.groupBy(DOCUMENT_KEY).agg(
        last_applied(log, "deleted").alias("deleted"), count("*").alias("rows")
    )
    return current.groupBy(TENANT_KEY).agg(
        F.sum("rows").alias("rows"),
        count_if(~col("deleted")).alias("doc_count"),
        count_if("deleted").alias("doc_del_count"),
    )


def get_revision_intervals(log: DataFrame) -> DataFrame:
    """Return each applied revision with its validity interval, as feed positions and timestamps."""
    versions = over_groups(
        with_positions(log).filter("applied"),
        DOCUMENT_KEY,
        ["seq"],
        drawn_from=log,
        version_no=row_number(),
        next=next_row("seq", "rev", "last_update"),
    )
    return versions.select(
        *TENANT_KEY,
        col("seq").alias("from_seq"),
        "id",
        "version_no",
        "rev",
        "deleted",
        col("next.seq").alias("to_seq"),
        col("next.rev").alias("next_rev"),
        col("last_update").alias("valid_from"),
        col("next.last_update").alias("valid_to"),
    )


def get_snapshot(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the live documents as of each tenant's `snapshot_seq`."""
    entries = lookup_join(with_positions(log), positions, TENANT_KEY, "inner").filter(
        "seq <= snapshot_seq"
    )
    columns = ["rev", "seq", "last_update", "snapshot_seq", "deleted"]
    snapshot = entries.groupBy(DOCUMENT_KEY).agg(
        *[last_applied(entries, c).alias(c) for c in columns]
    )
    return snapshot.filter("NOT deleted").drop("deleted")


def with_retention_reason(log: DataFrame, floors: DataFrame) -> DataFrame:
    """Add positions and `kept_as`, the reason to retain a log row, or null if there is none.

    Readers need each 'current' revision, conflict checks need each document's 'greatest' rev, and
    replicas need the 'unread' entries above their tenant's `floor`. No floor means nothing is unread.
    """
    order = order_column(log)
    documents = log.groupBy(DOCUMENT_KEY).agg(
        last_applied(log, "rev").alias("current_rev"),
        last_applied(log, order).alias("current_at"),
        F.max(revisions.rev_sort_key("rev"))["rev"].alias("greatest_rev"),
    )
    # Include rev in the join key to avoid skew from heavily edited documents.
    revs = array_distinct(array("current_rev", "greatest_rev"))
    retained_revs = documents.withColumn("rev", explode(revs))
    entries = with_positions(log)
    return lookup_join(
        lookup_join(entries, retained_revs, REVISION_KEY), floors, TENANT_KEY
    ).select(
        *entries.columns,
        when(col(order) == col("current_at"), "current")
        .when(col("rev") == col("greatest_rev"), "greatest")
        .when(col("seq") > col("floor"), "unread")
        .alias("kept_as"),
    )
