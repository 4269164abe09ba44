"""Find where a replica's unsynced edits diverge from the gateway's revision history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tidelog.functions import revisions
from tidelog.operators.joins import lookup_join
from tidelog.operators.log import get_document_states, history_of, unlogged
from tidelog.operators.replicas import winners
from tidelog.schemas import DOCUMENT_KEY, REPLICA_DOCUMENT_KEY, REPLICA_REVISION_KEY
from tidelog.sources.scratch import materialize


def find_fork_points(replica_revs: DataFrame, log: DataFrame) -> DataFrame:
    """Return each unlogged winning rev's nearest logged ancestor (`base_rev`), `depth` and `state`.

    Every unlogged revision starts an ancestor walk. Each iteration extends a walk with that of the
    revision it has reached (pointer jumping), so a chain of n edits needs log2(n) iterations.
    """
    history = history_of(log, replica_revs)
    walks = materialize(_init_ancestor_walks(replica_revs, history))
    while not walks.filter("is_winner AND next_rev IS NOT NULL").isEmpty():
        walks = materialize(_extend_ancestor_walks(walks))

    state = (
        when(col("base_rev") == col("current_rev"), "fast_forward")
        .when(isnotnull("base_rev"), "fork")
        .when(col("at_root"), "new")
        .otherwise("broken")
    )
    winner_walks = lookup_join(
        walks.filter("is_winner"), get_document_states(history), DOCUMENT_KEY
    )
    return winner_walks.select(
        *REPLICA_REVISION_KEY, "base_rev", "depth", state.alias("state")
    )


def _init_ancestor_walks(replica_revs: DataFrame, log: DataFrame) -> DataFrame:
    """Start one ancestor walk per unlogged revision. `next_rev` is null once a walk has ended."""
    logged_parents = log.select(
        *DOCUMENT_KEY, col("rev").alias("parent_rev"), col("rev").alias("base_rev")
    )
    edits = unlogged(replica_revs.select(*REPLICA_REVISION_KEY, "parent_rev"), log)
    flagged = edits.join(
        winners(replica_revs).withColumn("winner", lit(True)),
        REPLICA_REVISION_KEY,
        "left",
    )
    # Generations must strictly decrease along a walk, which also rules out cycles.
    generation_decreases = revisions.generation("parent_rev") < revisions.generation(
        "rev"
    )
    return lookup_join(
        flagged, logged_parents.distinct(), [*DOCUMENT_KEY, "parent_rev"]
    ).select(
        *REPLICA_REVISION_KEY,
        isnotnull("winner").alias("is_winner"),
        lit(1).cast("long").alias("depth"),
        when(isnull("base_rev") & generation_decreases, col("parent_rev")).alias(
            "next_rev"
        ),
        "base_rev",
        isnull("parent_rev").alias("at_root"),
    )


def _extend_ancestor_walks(walks: DataFrame) -> DataFrame:
    """Extend each active walk by that of its `next_rev`, or end it if the replica lacks the rev."""
    ancestor_walks = walks.select(
        *REPLICA_DOCUMENT_KEY,
        col("rev").alias("next_rev"),
        struct("depth", "next_rev", "base_rev", "at_root").alias("onward"),
    )
    extended = lookup_join(
        walks.filter("next_rev IS NOT NULL"),
        ancestor_walks,
        [*REPLICA_DOCUMENT_KEY, "next_rev"],
    )
    return walks.filter("next_rev IS NULL").unionByName(
        extended.select(
            *REPLICA_REVISION_KEY,
            "is_winner",
            (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
            "onward.next_rev",
            "onward.base_rev",
            "onward.at_root",
        )
    )
