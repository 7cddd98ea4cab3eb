"""Detect near-duplicate embeddings using cross-polytope LSH candidates verified by exact cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import rebatch_by_rows, mix64, find_runs
from loanrisk.llm.collisions import (
    build_bucket_entries,
    replicate_to_tiles,
    build_neighbourhoods,
    find_key_collisions,
)
from loanrisk.llm.components import find_component_roots, union_find
from loanrisk.llm.cross_polytope import CrossPolytopeLSH
from loanrisk.llm.frames import (
    digest,
    lookup,
    restore_passthrough_columns,
    alias_passthrough_columns,
    written,
)
from loanrisk.llm.sparse_joins import sparse_lookup_join

MIN_COSINE = 0.98

# A neighbourhood is verified in tiles of two blocks with about this many vectors each.
BLOCK_SIZE = 512

_COMPONENTS_PER_BATCH = 2**13
_ROWS_PER_BATCH = 10_000

_IS_COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
                    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    scheme: CrossPolytopeLSH = CrossPolytopeLSH(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Link rows of ``vec_id``, ``embedding`` and ``label`` that share a label and meet the cosine threshold.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the smallest id in the connected
    component; and ``kept``, whether the row has that id. Cosine similarity is computed in double precision, and no
    pair below ``min_cosine`` is linked. A lower ``min_cosine`` needs a ``scheme`` with more hash tables. Identical
    vectors are verified once, and links are counted per tile, so pairs are never materialized as a table.

    A row has no links if its label is null, or its vector is null, zero or has a null or non-finite element.
    Vectors of different dimensions are never linked. Duplicate rows link to each other, and a row with a null id is
    kept only if all ids in its component are null. Other columns are preserved unless an added column replaces them.
    Empty input produces empty output.
    """
    keyed_vectors = alias_passthrough_columns(vectors, "vec_id", "embedding", "label")
    keyed_vectors = keyed_vectors.withColumn(
        "digest", F.when(F.expr(_IS_COMPARABLE), digest("label", "embedding"))
    )
    points = keyed_vectors.where("digest IS NOT NULL").groupBy("digest")
    points = points.agg(
        F.first(F.xxhash64("label", F.size("embedding"))).alias("group"),
        F.first("embedding").alias("embedding"),
        F.count("*").alias("n_copies"),
        F.min("vec_id").alias("first_id"),
    )
    points = written(points.withColumn("node", F.monotonically_increasing_id()))

    verify = partial(_verify_candidates, min_cosine=min_cosine)
    edges = written(
        _build_candidate_tiles(points, scheme, block_size).mapInArrow(
            verify, "node long, root long, n_others long"
        )
    )
    degrees = edges.groupBy("node").agg(F.sum("n_others").alias("n_others"))
    points = points.drop("embedding").join(
        union_find(edges.select("node", "root")), "node", "left"
    )
    points = written(
        points.join(degrees, "node", "left").where("n_copies > 1 OR root IS NOT NULL")
    )
    components = written(
        points.where("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    results = lookup(points, components, "root", "left").selectExpr(
        "digest",
        "n_copies - 1 + coalesce(n_others, 0) AS n_links",
        "coalesce(component_id, first_id) AS component_id",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return restore_passthrough_columns(
        sparse_lookup_join(keyed_vectors, written(results), "digest", "left"),
        vectors,
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=component_id,
        kept=F.col("vec_id").eqNullSafe(component_id),
    )


def _build_candidate_tiles(
    points: DataFrame, scheme: CrossPolytopeLSH, block_size: int
) -> DataFrame:
    """Group points that share a probed bucket into tiles, listing each point's smaller pivots in ``earlier``."""
    generate_probes = partial(_generate_probe_entries, scheme=scheme)
    collisions = find_key_collisions(
        points.select("node", "group", "embedding"),
        generate_probes,
        points.count() * scheme.n_keys,
    )
    members = written(build_neighbourhoods(collisions).drop("keys"))
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    members = (
        members.groupBy("node")
        .agg(F.sort_array(F.collect_list("pivot")).alias("pivots"))
        .join(points, "node")
    )
    members = members.select("*", F.posexplode("pivots").alias("n_earlier", "pivot"))
    members = lookup(
        members, written(block_counts.where("n_blocks > 1")), "pivot", "left"
    ).fillna({"n_blocks": 1})
    members = members.selectExpr(
        "pivot",
        "node",
        "group",
        "embedding",
        "n_copies",
        "n_blocks",
        "pmod(xxhash64(node), n_blocks) AS block",
        "slice(pivots, 1, n_earlier) AS earlier",
    )
    return replicate_to_tiles(members, F.expr("sequence(0, n_blocks - 1)"), "group")


def _l2_normalize(embeddings: pa.ListArray) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _generate_probe_entries(
    batches: Iterator[pa.RecordBatch], scheme: CrossPolytopeLSH
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_batch, step = batch.filter(dims == dim), max(
                1, _COMPONENTS_PER_BATCH // max(dim, 64)
            )
            for points in (
                dim_batch[start : start + step]
                for start in range(0, dim_batch.num_rows, step)
            ):
                keys = (
                    scheme.keys(_l2_normalize(points["embedding"]))
                    + mix64(points["group"].to_numpy())[:, None]
                )
                yield build_bucket_entries(points["node"].to_numpy(), keys)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    yield from rebatch_by_rows(
        (_find_tile_edges(tile, min_cosine) for tile in _rebatch_by_tile(batches)),
        _ROWS_PER_BATCH,
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile and group. A hash collision can put several groups in one tile."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = find_runs(
            *(batch[name].to_numpy() for name in ("pivot", "low", "high", "group"))
        )
        *complete_tiles, last_tile = (
            batch.slice(start, length) for start, length in zip(*bounds)
        )
        yield from complete_tiles
        pending = [last_tile]
    yield from pending


def _find_tile_edges(tile: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    """Return the component ``root`` and the number of linked rows for each point that has links in a tile.

    A pair may appear under several pivots, so it is counted only under the smallest.
    """
    vectors = _l2_normalize(tile["embedding"])
    blocks = tile["block"].to_numpy()
    nodes = tile["node"].to_numpy()
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    adjacency = (vectors[low] @ vectors[high].T >= min_cosine) & (low[:, None] < high)
    if adjacency.any():
        pivots, pivot_indices = np.unique(
            tile["earlier"].flatten().to_numpy(), return_inverse=True
        )
        has_pivot = np.zeros((len(nodes), len(pivots)), np.float32)
        has_pivot[tile["earlier"].value_parent_indices().to_numpy(), pivot_indices] = 1
        adjacency &= has_pivot[low] @ has_pivot[high].T == 0
    src, dst = np.nonzero(adjacency)
    src = low[src]
    dst = high[dst]
    n_copies = tile["n_copies"].to_numpy()
    degrees = np.bincount(src, n_copies[dst], len(nodes)) + np.bincount(
        dst, n_copies[src], len(nodes)
    )
    roots = nodes[find_component_roots(src, dst, len(nodes))]
    has_links = degrees > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "root": roots[has_links],
            "n_others": degrees[has_links].astype(np.int64),
        }
    )
