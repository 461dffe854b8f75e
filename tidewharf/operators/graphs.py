"""Connected components, breadth-first search and pointer jumping, with no depth limit.

Each iteration is written to shared storage, which truncates lineage and limits recomputation after
an executor loss to one task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewharf.operators.joins import broadcast_if_small, join_dimension
from tidewharf.sources.scratch import checkpoint, write_and_count, materialize

MAX_EDGES_IN_MEMORY = 2_000_000

_LEVELS_PER_PLAN = 32
_EDGE_COLUMNS = ("src", "dst")
_STAR_SCHEMA = "node bigint, centre bigint, centre_rank bigint"


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each `node` of the bigint edges (`src`, `dst`) with its `component` representative.

    The graph is contracted until no edges remain. In each iteration, every task reduces its local
    edges to star graphs, and each node is then merged into its lowest-ranked centre. A node's edges
    never need to be in the same partition, and the edge count never grows. Centres are ranked by a
    new hash in every iteration, so the expected number of iterations is logarithmic
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    for seed in count():
        ranked_edges = edges.select(
            "src",
            "dst",
            *(
                F.xxhash64(column, F.lit(seed)).alias(f"{column}_rank")
                for column in _EDGE_COLUMNS
            ),
        )
        stars = materialize(
            ranked_edges.mapInArrow(
                partial(_reduce_partition_to_stars, edges_in_memory), _STAR_SCHEMA
            )
        )
        min_rank_centre = F.min_by("centre", "centre_rank").alias("component")
        mappings.append(stars.groupBy("node").agg(min_rank_centre))
        edges, edge_count = write_and_count(
            checkpoint, _contract_edges(stars, mappings[-1])
        )
        if not edge_count:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        labels = join_dimension(mapping, final_labels, "component").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every `node` reachable from the distinct `start_nodes` via the edges (`src`, `dst`).

    `hops` is the shortest path length, and `parent` is the smallest predecessor on a shortest path.
    Each iteration writes only the newly visited nodes.
    """
    edges = materialize(edges)
    null_parent = F.lit(None).cast(start_nodes.schema["node"].dataType).alias("parent")
    frontier, frontier_size = write_and_count(
        checkpoint, start_nodes.select("node", F.lit(0).alias("hops"), null_parent)
    )
    visited = frontier
    for hops in count(1):
        if not frontier_size:
            return visited
        sources = broadcast_if_small(frontier.selectExpr("node AS src"), frontier_size)
        edges_by_dst = edges.join(sources, "src", "left_semi").groupBy(
            F.col("dst").alias("node")
        )
        neighbours = edges_by_dst.agg(
            F.lit(hops).alias("hops"), F.min("src").alias("parent")
        )
        frontier, frontier_size = write_and_count(
            checkpoint, neighbours.join(visited, "node", "left_anti")
        )
        visited = visited.unionByName(frontier)
        if hops % _LEVELS_PER_PLAN == 0:
            visited = materialize(visited)


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Follow each `node`'s single `target` transitively until it is not itself a node.

    Returns `node`, the final `target` and the `hops` to it; both are null if the path has a cycle.
    Each iteration doubles the distance covered (pointer jumping). A terminating path has nodes at
    every distance from its end, so once an iteration resolves no new nodes, all remaining nodes are
    in a cycle or lead into one.
    """
    paths = materialize(
        pointers.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    prev_resolved_count, resolved_count = None, 0
    while resolved_count != prev_resolved_count:
        next_paths = paths.selectExpr(
            "node AS target",
            "target AS next_target",
            "hops AS next_hops",
            "ended AS next_ended",
        )
        extended_paths = join_dimension(
            paths.filter("NOT ended"), next_paths, "target"
        ).selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        prev_resolved_count = resolved_count
        paths, resolved_count = write_and_count(
            materialize, extended_paths.union(paths.filter("ended")), F.col("ended")
        )
    return paths.selectExpr(
        "node", "if(ended, target, NULL) AS target", "if(ended, hops, NULL) AS hops"
    )


def local_connected_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, computed in memory on 0-based ids."""
    parent = np.arange(node_count)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent


def _contract_edges(stars: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct edges between merged components, excluding self-loops."""
    edges = stars.filter(F.col("node") != F.col("centre"))
    edges = join_dimension(
        edges, mapping.selectExpr("node", "component AS src"), "node", "inner"
    )
    edges = join_dimension(
        edges,
        mapping.selectExpr("node AS centre", "component AS dst"),
        "centre",
        "inner",
    )
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.least(*_EDGE_COLUMNS).alias("src"),
            F.greatest(*_EDGE_COLUMNS).alias("dst"),
        )
        .distinct()
    )


def _reduce_partition_to_stars(
    edges_in_memory: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to star graphs, buffering about `edges_in_memory` at a time."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, edges_in_memory):
            buffer.append(batch.slice(offset, edges_in_memory))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= edges_in_memory:
                yield _edges_to_stars(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
    if buffer:
        yield _edges_to_stars(pa.Table.from_batches(buffer))


def _edges_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its connected component within `edges`."""
    ids = np.concatenate([edges[column].to_numpy() for column in _EDGE_COLUMNS])
    ranks = np.concatenate(
        [edges[f"{column}_rank"].to_numpy() for column in _EDGE_COLUMNS]
    )
    nodes, first_indices, inverse_indices = np.unique(
        ids, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices])
    nodes = nodes[rank_order]
    ranks = ranks[first_indices][rank_order]
    src, dst = np.split(np.argsort(rank_order)[inverse_indices], 2)
    centre = local_connected_components(len(nodes), src, dst)
    return pa.record_batch(
        {"node": nodes, "centre": nodes[centre], "centre_rank": ranks[centre]}
    )
