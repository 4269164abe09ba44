"""Routing, conflict resolution and application write-back for pushed documents."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    col,
    collect_list,
    count_distinct,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from tidelog.functions import ids, revisions
from tidelog.functions.expressions import is_true, coalesce_zero
from tidelog.operators.joins import (
    REMOVED_COLUMN,
    flag_candidates,
    lookup_join,
    materialize_keys,
    union_by_name,
    get_top_row_per_group,
)
from tidelog.operators.log import assign_seq, get_document_states, history_of, unlogged
from tidelog.operators.ordering import next_row, over_groups, row_number, running_max
from tidelog.operators.tenants import resolve_tenants
from tidelog.schemas import DOCUMENT_KEY, REVISION_KEY, TENANT_KEY

OPERATIONS = ("create", "update", "delete")


def route_writes(pushed: DataFrame) -> DataFrame:
    """Add each document's `route`: 'replicated', 'local' or 'unauthorized'.

    Replicas supply their own revisions and set `new_edits` to false. The gateway generates
    revisions for local documents only.
    """
    route = (
        when(~col("new_edits"), "replicated")
        .when(ids.local_id("id").isNotNull(), "local")
        .otherwise("unauthorized")
    )
    return pushed.withColumn("route", route)


def replicated(pushed: DataFrame) -> DataFrame:
    """Return the pushed documents that supply their own revision."""
    return pushed.filter(~col("new_edits"))


def classify_writes(writes: DataFrame) -> DataFrame:
    """Add an `op` column classifying each revision as 'create', 'update' or 'delete'."""
    return writes.withColumn("op", revisions.operation_type("rev", "deleted"))


def is_valid_document() -> Column:
    """Return a predicate matching documents with an id and a well-formed revision."""
    return isnotnull("id") & revisions.is_well_formed("rev")


def extract_edits(pushed: DataFrame) -> DataFrame:
    """Return valid replicated documents with their `generation` and a non-null `deleted` flag."""
    valid = replicated(pushed).filter(is_valid_document())
    return valid.withColumns(
        {"generation": revisions.generation("rev"), "deleted": is_true("deleted")}
    )


def validate_pushes(pushed: DataFrame, registry: DataFrame) -> DataFrame:
    """Return replicated documents with a rejection `reason`, which is null for valid edits."""
    reason = when(~col("registered"), "unknown_tenant").when(
        ~is_valid_document(), "invalid"
    )
    resolved = resolve_tenants(replicated(pushed), registry)
    return resolved.select(*pushed.columns, reason.alias("reason"))


def with_save_errors(pushed: DataFrame, replies: DataFrame) -> DataFrame:
    """Add `error` from the application's reply to each document's batch, null if it was saved.

    The error is 'batch_failed' without a successful reply, or 'refused' if the reply rejects the
    id. Only failures are joined in, which usually avoids shuffling the documents.
    """
    successful_replies = replies.filter("status < 400")
    rejections = (
        successful_replies.select("batch_id", inline("results"))
        .filter("NOT ok")
        .distinct()
    )
    failed_batches = (
        pushed.select("batch_id")
        .distinct()
        .join(successful_replies, "batch_id", "left_anti")
    )
    with_batch_status = lookup_join(
        pushed,
        materialize_keys(failed_batches.withColumn("_failed", lit(True))),
        ["batch_id"],
    )
    batch_failed = col("_failed") | isnull("batch_id")
    error = when(batch_failed, "batch_failed").when(~col("ok"), "refused")
    with_rejections = lookup_join(
        with_batch_status, materialize_keys(rejections), ["batch_id", "id"]
    )
    return with_rejections.select(*pushed.columns, error.alias("error"))


def _edit_rank() -> Column:
    return struct("generation", "rev", bitwise_not("pos"))


def select_winning_edits(edits: DataFrame) -> DataFrame:
    """Return the edit with the highest revision per document, breaking ties by lowest `pos`."""
    return get_top_row_per_group(edits, DOCUMENT_KEY, _edit_rank())


def select_batch_winners(edits: DataFrame) -> DataFrame:
    """Like `select_winning_edits`, but per batch, counting distinct revisions as `candidates`."""
    group_keys = ["batch_id", *DOCUMENT_KEY]
    batch_edits = edits.select(
        *group_keys, "pos", "rev", "generation", "deleted", "body"
    )
    candidate_count = count_distinct("rev").alias("candidates")
    return get_top_row_per_group(batch_edits, group_keys, _edit_rank(), candidate_count)


def get_stored_generations(log: DataFrame) -> DataFrame:
    """Return each document's highest logged generation, applied or not, as `stored_generation`."""
    return log.groupBy(DOCUMENT_KEY).agg(
        F.max(revisions.generation("rev")).alias("stored_generation")
    )


def meets_stored_generation() -> Column:
    """Return a predicate for `generation` >= `stored_generation`; the incoming edit wins ties."""
    return col("generation") >= coalesce_zero("stored_generation")


def check_write_conflicts(edits: DataFrame, log: DataFrame) -> DataFrame:
    """Check whether each document's highest pushed revision may overwrite the stored one.

    For `accepted`, the incoming edit wins generation ties. `accepted_strict` also requires a higher
    revision than the current one, so that two stores syncing with each other don't just swap them.
    """
    max_pushed_revs = edits.groupBy(DOCUMENT_KEY).agg(
        F.max(revisions.rev_sort_key("rev")).alias("pushed")
    )
    with_state = max_pushed_revs.join(
        get_document_states(log), DOCUMENT_KEY, "left"
    ).select("*", "pushed.*")
    current_sort_key = revisions.rev_sort_key("current_rev")
    exceeds_current = isnull("current_rev") | (col("pushed") > current_sort_key)
    return with_state.select(
        *REVISION_KEY,
        "generation",
        coalesce_zero("stored_generation").alias("stored_generation"),
        meets_stored_generation().alias("accepted"),
        (meets_stored_generation() & exceeds_current).alias("accepted_strict"),
    )


def select_accepted_edits(edits: DataFrame, log: DataFrame) -> DataFrame:
    """Return each document's winning unlogged edit, unless a higher generation is already logged.

    The result includes the columns from `get_document_states`.
    """
    history = history_of(log, edits)
    winners = select_winning_edits(unlogged(edits, history))
    return winners.join(get_document_states(history), DOCUMENT_KEY, "left").filter(
        meets_stored_generation()
    )


def resolve_edits(
    edits: DataFrame,
    log: DataFrame,
    heads: DataFrame,
    order_by: list[str],
    by_batch: bool = False,
) -> DataFrame:
    """Resolve edits into log entries, one per new revision, sequenced by `order_by`.

    `outcome` is 'superseded' if the same batch has a higher new revision of the document, 'stale'
    if a higher generation was already logged, and 'applied' otherwise. Losing revisions are also
    logged, so that replicas stop resending them.

    Edits form a single batch unless `by_batch` is set, in which case each `batch_id` is resolved
    against the preceding ones. No iteration is needed: regardless of its outcomes, a batch affects
    later batches only through its highest generation.
    """
    revs = _combine_new_and_logged_revs(edits, history_of(log, edits), order_by)
    is_new = isnotnull("first")
    # Logged rows have a null batch and sort first. Within a batch, the highest revision sorts last.
    batch = col("first.batch_id") if by_batch else when(is_new, 0)
    ordered = over_groups(
        revs.withColumn(
            "_turn", struct(batch.alias("batch"), (~is_new).alias("logged"))
        ),
        DOCUMENT_KEY,
        ["_turn", "generation", "rev"],
        drawn_from=edits,
        earlier=running_max("generation", inclusive=False),
        after=next_row("_turn"),
    )
    is_batch_winner = ~col("_turn").eqNullSafe(col("after._turn"))
    is_applied = when(
        is_batch_winner, col("generation") >= coalesce_zero("earlier")
    ).alias("applied")
    resolved = ordered.filter(is_new).select(
        *REVISION_KEY, "generation", "first.*", is_applied
    )
    entries = resolved.withColumns(
        {"outcome": edit_outcome("applied"), "applied": is_true("applied")}
    )
    return assign_seq(entries, [*order_by, "id"], heads, drawn_from=edits)


def _combine_new_and_logged_revs(
    edits: DataFrame, log: DataFrame, order_by: list[str]
) -> DataFrame:
    """Return deduplicated new revisions with their `generation` and earliest arrival as `first`.

    Each logged document adds a row with a null `rev` and its highest generation. Regardless of
    history length, only that row and the logged revisions that may have been resent are shuffled.
    """
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in REVISION_KEY)
    generation = revisions.generation("rev").alias("generation")
    max_generation = F.max("generation").alias("generation")
    arrival = struct(*order_by, "deleted").alias("first")
    incoming = edits.filter(keys_not_null).select(*REVISION_KEY, generation, arrival)
    flagged = flag_candidates(
        log.select(REVISION_KEY).filter(keys_not_null), edits, REVISION_KEY, "resent"
    )
    grouping_rev = expr("explode(IF(resent, array(rev, NULL), array(NULL)))").alias(
        "rev"
    )
    logged = flagged.select("*", generation).select(
        *DOCUMENT_KEY, "generation", grouping_rev
    )
    first_arrival = when(bool_and(isnotnull("first")), F.min("first")).alias("first")
    grouped_revs = union_by_name(
        [incoming, logged.groupBy(REVISION_KEY).agg(max_generation)]
    ).groupBy(REVISION_KEY)
    return grouped_revs.agg(first_arrival, max_generation).filter(
        "first IS NOT NULL OR rev IS NULL"
    )


def edit_outcome(applied_column: str) -> Column:
    """Derive a new revision's outcome from a flag that is non-null only for batch winners."""
    return (
        when(isnull(applied_column), "superseded")
        .when(col(applied_column), "applied")
        .otherwise("stale")
    )


def get_last_applied_edits(
    entries: DataFrame, edits: DataFrame, order_by: list[str]
) -> DataFrame:
    """Return the full source edit for each document's last applied entry from `resolve_edits`."""
    applied = entries.filter("applied").select(*DOCUMENT_KEY, *order_by, "seq")
    # A single batch applies at most one edit per document.
    latest = (
        get_top_row_per_group(applied, DOCUMENT_KEY, "seq")
        if "batch_id" in order_by
        else applied
    )
    return edits.join(latest, [*DOCUMENT_KEY, *order_by], "left_semi")


def build_record_changes(
    winners: DataFrame, updated_at: Column | datetime, *extra_columns: str
) -> DataFrame:
    """Convert each document's winning edit to a keyed record change timestamped `updated_at`.

    Creates and updates are both upserts, because a document created and edited offline arrives as
    an update.
    """
    last_update = lit(updated_at).alias("last_update")
    return winners.select(
        *DOCUMENT_KEY,
        last_update,
        "body",
        *extra_columns,
        col("deleted").alias(REMOVED_COLUMN),
    )


def bundle_writes(
    winners: DataFrame, size: int, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Split each tenant's edits, in `pos` order, into bundles of `size` with one array per `op`."""
    if size < 1:
        raise ValueError("a bundle needs room for at least one edit")
    writes = classify_writes(winners).select(*TENANT_KEY, "pos", "id", "body", "op")
    numbered = over_groups(writes, TENANT_KEY, ["pos"], drawn_from, place=row_number())
    write_struct = struct("pos", "id", "body")
    op_arrays = [
        sort_array(collect_list(when(col("op") == op, write_struct))).alias(op)
        for op in OPERATIONS
    ]
    bundle_no = expr(f"(place - 1) div {size:d}").alias("bundle_no")
    return numbered.groupBy(*TENANT_KEY, bundle_no).agg(*op_arrays)
