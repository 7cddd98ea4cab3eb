"""Connected components using distributed union-find.

Each task runs union-find on its own edges and labels every local set with a root node. A shuffle by node then
identifies overlapping sets, which are merged, and this repeats until the sets are disjoint. A task emits a node
once regardless of its degree, so the cost of a high-degree node is bounded by the number of tasks, and no component
ever has to be collected into a single partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import rebatch_by_rows, mix64, find_runs
from loanrisk.llm.frames import lookup, written

LINKS_IN_MEMORY = 2**19


def union_find(edges: DataFrame) -> DataFrame:
    """Return one row of ``node`` and ``root`` for each node in ``edges``, a DataFrame with two long columns.

    Two nodes have the same root if and only if they are connected. The root is an arbitrary node of the component:
    each iteration picks roots in a new random order, so the iteration count is logarithmic even for long chains.
    """
    memberships = edges.mapInArrow(_find_partition_components, "node long, root long")
    levels: list[DataFrame] = []
    while not levels or not memberships.isEmpty():
        by_node = memberships.repartition("node").sortWithinPartitions("node")
        merge_sets = partial(_merge_overlapping_sets, seed=len(levels) + 1)
        merged = written(
            by_node.mapInArrow(merge_sets, "node long, root long, settled boolean")
        )
        levels.append(merged.where("settled").drop("settled"))
        memberships = merged.where("NOT settled").drop("settled")

    roots = levels.pop()
    for level in reversed(levels):
        joined = lookup(level, roots.toDF("root", "final_root"), "root", "left")
        roots = written(
            joined.select("node", F.coalesce("final_root", "root").alias("root"))
        )
    return roots


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the root of each node in ``range(n_nodes)`` using vectorized union-find."""
    parents = np.arange(n_nodes)
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
    return parents


def _local_union_find(
    left: np.ndarray, right: np.ndarray, seed: int
) -> dict[str, np.ndarray]:
    endpoints = np.concatenate([left, right])
    _, indices, inverse = np.unique(
        mix64(mix64(endpoints) + np.uint64(seed)),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[indices]
    return {
        "node": nodes,
        "root": nodes[find_component_roots(*np.split(inverse, 2), len(nodes))],
    }


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_rows(batches, LINKS_IN_MEMORY):
        yield pa.record_batch(
            _local_union_find(edges[0].to_numpy(), edges[1].to_numpy(), seed=0)
        )


def _merge_overlapping_sets(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Assign each node to its first set, and emit the roots of overlapping sets as nodes for the next iteration."""
    nodes = roots = np.zeros(0, np.int64)
    for batch in rebatch_by_rows(batches, LINKS_IN_MEMORY):
        # Carry over the previous batch's last row in case its node spans the batch boundary.
        n_carried = len(nodes[-1:])
        nodes = np.concatenate([nodes[-1:], batch["node"].to_numpy()])
        roots = np.concatenate([roots[-1:], batch["root"].to_numpy()])
        starts = find_runs(nodes)[0][n_carried:]
        yield pa.record_batch(
            {
                "node": nodes[starts],
                "root": roots[starts],
                "settled": np.ones(len(starts), bool),
            }
        )
        is_overlap = (nodes[1:] == nodes[:-1]) & (roots[1:] != roots[:-1])
        merged = _local_union_find(roots[1:][is_overlap], roots[:-1][is_overlap], seed)
        yield pa.record_batch(
            {**merged, "settled": np.zeros(len(merged["node"]), bool)}
        )
