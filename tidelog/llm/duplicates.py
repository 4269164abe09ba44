"""Group rows into duplicate clusters based on pairwise links.

Exact duplicates are first collapsed into a single *item*, so the similarity search processes one
row per group regardless of its size. The search links items, and the connected components of the
resulting graph are the clusters.
"""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tidelog.functions.expressions import coalesce_zero
from tidelog.operators.joins import lookup_join
from tidelog.sources.scratch import materialize

TILE_KEYS = ["low", "high"]


def deduplicate_by_fingerprint(rows: DataFrame) -> DataFrame:
    """Return one row per non-null `fingerprint`, with `first_id`, `copies` and a unique `node` id.

    All columns other than `id` are preserved and must be determined by the fingerprint.
    """
    passthrough_cols = [
        first(name).alias(name) for name in rows.drop("id", "fingerprint").columns
    ]
    items = (
        rows.filter(isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            *passthrough_cols,
        )
    )
    return materialize(items.withColumn("node", monotonically_increasing_id()))


def assign_tiles(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Assign each `node` that shares a `bucket` to a `block` and to its comparison tiles.

    A tile is a pair of blocks, and any two nodes are compared in at most one tile. An item's `load`
    is the fraction of a block it occupies, so a hot bucket produces more tiles, not larger ones.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("n")
    )
    candidates = materialize(
        lookup_join(entries, buckets.filter("n > 1").drop("n"), ["bucket"], "inner")
    )

    assignments = materialize(
        candidates.drop("first").join(_blocks(candidates, items), "node")
    )
    bucket_blocks = assignments.groupBy("bucket").agg(
        collect_set("block").alias("blocks")
    )
    candidate_blocks = array_distinct(flatten(collect_list("blocks")))
    return (
        lookup_join(assignments, bucket_blocks, ["bucket"], "inner")
        .groupBy("node", "block")
        .agg(candidate_blocks.alias("met"))
        .select("node", "block", explode("met").alias("other"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )


def _blocks(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Assign each `node` to a `block`.

    Any assignment is correct, but this one keeps the tile count low. Nodes are grouped by the
    minimum node id across their buckets, which near-duplicates usually share. Oversized groups are
    salted across several blocks.
    """
    node_groups = candidates.groupBy("node").agg(F.min("first").alias("home"))
    node_groups = node_groups.join(items.select("node", "load"), "node")
    block_counts = node_groups.groupBy("home").agg(ceil(F.sum("load")).alias("parts"))
    block = xxhash64("home", pmod(xxhash64("node"), "parts"))
    return lookup_join(node_groups, block_counts, ["home"], "inner").select(
        "node", block.alias("block")
    )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges (`left`, `right`).

    Tasks emit these roots instead of all pairs, giving one edge per item even for dense graphs.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to every `node` connected to another by an edge (`node`, `root`).

    Each iteration labels every node with the minimum of itself and its neighbours, then contracts
    nodes with the same label. The graph shrinks geometrically, and each iteration is materialized.
    """
    label_mappings = []
    edges = edges.select("node", "root").filter("node != root")
    for iteration in count():
        label_mappings.append(
            labels := materialize(_min_neighbour_labels(edges, iteration))
        )
        relabelled = _relabel(_relabel(edges, "node", labels), "root", labels)
        edges = materialize(relabelled.filter("node != root").distinct())
        if edges.isEmpty():
            break
    final_labels = label_mappings.pop()
    for previous_labels in reversed(label_mappings):
        final_labels = _relabel(previous_labels, "name", final_labels)
    return final_labels.select("node", col("name").alias("component"))


def _min_neighbour_labels(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node: Column) -> Column:
        # Ordering by id collapses a task's edges to a shared root in one iteration. Ordering by
        # hash every third iteration collapses long chains.
        rank = xxhash64(node, lit(iteration)) if iteration % 3 == 2 else node
        return struct(rank.alias("rank"), node.alias("node"))

    undirected_edges = edges.select("node", "root").union(edges.select("root", "node"))
    min_neighbour = min_by("root", sort_key(col("root"))["rank"])
    label = least(sort_key(min_neighbour), sort_key(col("node")))["node"]
    return undirected_edges.groupBy("node").agg(label.alias("name"))


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    new_labels = labels.select(col("node").alias(column), col("name").alias("new_name"))
    joined = lookup_join(rows, new_labels, [column])
    return joined.withColumn(column, coalesce("new_name", column)).drop("new_name")


def assign_item_clusters(items: DataFrame, components: DataFrame) -> DataFrame:
    """Return the `class_id`, `n_links` and `leads` shared by all rows with each `fingerprint`.

    `components` has `node`, `component` and `links`, the number of rows from other items linked to
    the node. A cluster's `class_id` is its minimum id, and `leads` marks its single representative
    item, which has that id.
    """
    items = items.select("node", "fingerprint", "first_id", "copies")
    members = materialize(components.join(items, "node"))
    sort_key = struct(isnull("first_id"), "first_id", "fingerprint")
    representatives = members.groupBy("component").agg(
        F.min("first_id").alias("least_id"), min_by("node", sort_key).alias("leader")
    )
    node_clusters = lookup_join(
        members.select("node", "component", "links"),
        representatives,
        ["component"],
        "inner",
    )
    return items.join(node_clusters, "node", "left").select(
        "fingerprint",
        coalesce("least_id", "first_id").alias("class_id"),
        (col("copies") - 1 + coalesce_zero("links")).alias("n_links"),
        (col("node") == coalesce("leader", "node")).alias("leads"),
    )


def assign_row_clusters(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return `id`, `class_id`, `n_links` and `kept` for each row.

    A row with a null fingerprint forms a singleton cluster.
    """
    class_id = coalesce("class_id", "id")
    return lookup_join(
        rows.select("id", "fingerprint"), clusters, ["fingerprint"]
    ).select(
        "id",
        class_id.alias("class_id"),
        coalesce_zero("n_links").alias("n_links"),
        col("id").eqNullSafe(class_id).alias("kept"),
    )
