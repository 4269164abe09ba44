"""Extract links between records and compute reachability over the link graph."""

from collections.abc import Iterator, Sequence
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from tidelog.functions import json_values
from tidelog.functions.expressions import bind
from tidelog.operators.joins import lookup_join, union_by_name, get_top_row_per_group
from tidelog.schemas import DOCUMENT_KEY, TENANT_KEY
from tidelog.sources.scratch import materialize

_TARGET_KEY = [*TENANT_KEY, "target"]

# Most searches converge within this many iterations. The rest are assumed to be on long chains.
_SINGLE_HOP_ITERATIONS = 10


def extract_links(records: DataFrame, members: Sequence[str]) -> DataFrame:
    """Return one row per reference to another id, `target`, in a record's named string members.

    `member_no` is the index of the referencing member in `members`.
    """
    targets = bind(
        json_values.parse_object("body", exact_numbers=False),
        lambda body: array(*[json_values.as_string(body[name]) for name in members]),
    )
    links = records.select(
        *DOCUMENT_KEY, posexplode(targets).alias("member_no", "target")
    )
    return links.filter("target != id")


def reachable(start_ids: DataFrame, links: DataFrame) -> DataFrame:
    """Return every id reachable from `start_ids` with its minimum `hops`, which is 0 for a start id.

    Each iteration follows links from the ids whose distance just improved. Long chains would take
    one iteration per link, so deep searches also add shortcut edges spanning 2, 4, 8... links.
    """
    links = materialize(links)
    steps = links.select(*DOCUMENT_KEY, "target", lit(1).cast("long").alias("length"))
    frontier = materialize(
        start_ids.select(*DOCUMENT_KEY, lit(0).cast("long").alias("hops")).distinct()
    )
    reached = frontier
    shortcuts = _iter_shortcut_edges(links)
    for iteration in count(1):
        frontier = materialize(_improved(frontier, steps, reached))
        if frontier.isEmpty():
            break
        reached = reached.unionByName(frontier)
        if iteration % _SINGLE_HOP_ITERATIONS == 0:
            reached = materialize(_min_hops_per_document(reached))
        if iteration >= _SINGLE_HOP_ITERATIONS:
            steps = union_by_name([steps, *islice(shortcuts, 1)])
    return _min_hops_per_document(reached)


def _min_hops_per_document(distances: DataFrame) -> DataFrame:
    return distances.groupBy(DOCUMENT_KEY).agg(F.min("hops").alias("hops"))


def _step(sources: DataFrame, steps: DataFrame) -> DataFrame:
    return steps.join(sources, DOCUMENT_KEY).select(
        *TENANT_KEY,
        col("target").alias("id"),
        (col("hops") + col("length")).alias("hops")
    )


def _improved(frontier: DataFrame, steps: DataFrame, reached: DataFrame) -> DataFrame:
    """Return the ids one or two steps from the frontier that are new or now have a shorter distance.

    Taking two steps at a time halves the number of comparisons against the full `reached` set.
    """
    neighbors = _min_hops_per_document(_step(frontier, steps))
    distances = union_by_name(
        [
            neighbors,
            _step(neighbors, steps),
            reached.withColumnRenamed("hops", "before"),
        ]
    )
    min_distances = distances.groupBy(DOCUMENT_KEY).agg(
        F.min("hops").alias("hops"), F.min("before").alias("before")
    )
    return min_distances.filter("before IS NULL OR hops < before").drop("before")


def _iter_shortcut_edges(links: DataFrame) -> Iterator[DataFrame]:
    """Yield edges of length 2, 4, 8... by pointer jumping, up to the longest possible acyclic path.

    To avoid fan-out, only one link per id is followed: the first whose target has an outgoing link.
    """
    sources = links.select(*TENANT_KEY, col("id").alias("target"))
    non_leaf_links = lookup_join(links, sources, _TARGET_KEY, "left_semi")
    jumps = materialize(
        get_top_row_per_group(non_leaf_links, DOCUMENT_KEY, -col("member_no")).select(
            *DOCUMENT_KEY, "target"
        )
    )
    for exponent in range(1, jumps.count().bit_length()):
        next_jumps = jumps.select(
            *TENANT_KEY, col("id").alias("target"), col("target").alias("far")
        )
        joined = lookup_join(jumps, next_jumps, _TARGET_KEY, "inner")
        jumps = materialize(joined.select(*DOCUMENT_KEY, col("far").alias("target")))
        yield jumps.withColumn("length", lit(2**exponent).cast("long"))
