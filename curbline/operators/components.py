"""Connected components for graphs of any size and diameter. Node ids are longs."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.arrow import TASK, factorize, repartition_by_group, numbers
from curbline.operators.skew import LargeScopes, lookup_join
from curbline.session import TaskLimits, materialize_with_aggregates, write_out

EDGE_SCHEMA = "node long, other long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(node, other)`` with its ``component``.

    The label is one of the component's node ids. Each task contracts its edges into stars. Stars
    that share a node define the edges of a much smaller graph, which is contracted in turn until
    it fits in one task. Labels are then propagated back through the levels with joins.
    """
    edges_per_task = TaskLimits.of(edges.sparkSession).graph_edges
    levels = []
    while True:
        stars, stats = materialize_with_aggregates(
            _contract_partitions(edges, len(levels)), edges=F.count("*")
        )
        if stats.edges <= edges_per_task:
            break
        levels.append(
            write_out(stars.groupBy("node").agg(F.min("other").alias("component")))
        )
        edges = write_out(
            stars.join(levels[-1], "node")
            .filter(F.col("other") != F.col("component"))
            .select(F.col("other").alias("node"), F.col("component").alias("other"))
            .distinct()
        )
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        edges = edges.repartitionByRange(n_partitions, "other", "node")

    labels = _contract_partitions(stars.coalesce(1), len(levels)).toDF(
        "node", "component"
    )
    while levels:
        parent_labels = labels.toDF("component", "_merged")
        labels = lookup_join(levels.pop(), parent_labels, ["component"], "node").select(
            "node", F.coalesce("_merged", "component").alias("component")
        )
    return labels


def linked_components(
    links: DataFrame, link_col: str, scope: Sequence[str]
) -> DataFrame:
    """Like :func:`connected_components`, for nodes connected by a shared ``link_col`` value.

    Each ``node`` belongs to one scope, and links apply only within that scope. Nodes that share a
    value are connected to a single anchor node, which avoids generating all pairs.
    """
    spark = links.sparkSession
    sizes = links.groupBy(*scope).agg(F.count("*").alias("n_left"))
    large_scopes = LargeScopes(
        sizes.filter(F.col("n_left") > TaskLimits.of(spark).graph_edges), scope
    )
    small_df, large_df = large_scopes.split(links)

    def label_components(table: pa.Table) -> pa.Table:
        nodes, (link_codes, unique_links) = numbers(table["node"]), factorize(
            table[link_col]
        )
        anchor = np.empty(len(unique_links), np.int64)
        anchor[link_codes] = nodes
        return pa.Table.from_batches([contract_to_stars(nodes, anchor[link_codes])])

    grouped = repartition_by_group(small_df, scope, []).groupBy(TASK, *scope)
    labels = grouped.applyInArrow(label_components, EDGE_SCHEMA).toDF(
        "node", "component"
    )
    if not large_scopes.n_scopes:
        return labels
    anchors = large_df.groupBy(*scope, link_col).agg(F.min("node").alias("other"))
    return labels.union(
        connected_components(lookup_join(large_df, anchors, [*scope, link_col], "node"))
    )


def _contract_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Contract each partition's edges into stars (node-to-root edges) without a shuffle."""
    edges_per_task = TaskLimits.of(edges.sparkSession).graph_edges

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_rows += batch.num_rows
            if n_rows >= edges_per_task:
                yield contract_to_stars(
                    *map(numbers, pa.Table.from_batches(buffer).columns), seed
                )
                buffer, n_rows = [], 0
        if n_rows:
            yield contract_to_stars(
                *map(numbers, pa.Table.from_batches(buffer).columns), seed
            )

    return edges.select("node", "other").mapInArrow(contract_batches, EDGE_SCHEMA)


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> pa.RecordBatch:
    """Replace the edges with one edge from each node to the root of its component.

    The root is the node with the lowest seeded hash, which is consistent across tasks. This
    shrinks a long chain by a constant factor per round, regardless of how its ids are ordered.
    """
    endpoints, nodes = factorize(pa.array(np.concatenate([src, dst])))
    hashes = numbers(nodes).view(np.uint64)
    for multiplier in (
        np.random.default_rng(seed).integers(2**64, size=2, dtype=np.uint64) | 1
    ):
        hashes = (hashes ^ hashes >> 32) * multiplier
    hash_order = np.argsort(hashes)
    nodes = nodes.take(hash_order)
    left, right = np.argsort(hash_order)[endpoints].reshape(2, -1)

    # Union-find: attach each edge's higher root to a lower one, compress paths, and repeat.
    root = np.arange(len(nodes))
    while left.size:
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return pa.record_batch({"node": nodes, "other": nodes.take(root)})
