"""Cluster texts by exact Jaccard similarity, using locality-sensitive hashing (LSH) to generate candidates.

Two texts share an edge if they share a bucket and their full shingle sets meet the similarity threshold. Connected
components are found without enumerating pairs: identical texts map to one node, and a candidate pair is verified
only if it is not already connected. A large near-duplicate cluster therefore costs about one comparison per member.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import cache, partial
from itertools import chain, groupby, islice
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import SLICE_BYTES, rebatch_by_bytes
from loanrisk.llm.collisions import (
    build_bucket_entries,
    replicate_to_tiles,
    build_neighbourhoods,
    find_key_collisions,
)
from loanrisk.llm.components import union_find
from loanrisk.llm.frames import digest, lookup, sanitize_text, written
from loanrisk.llm.sparse_joins import sparse_lookup_join

# Target block weight when splitting a neighbourhood. A text's weight is its byte length plus a fixed overhead.
BLOCK_WEIGHT = 2**19
_WEIGHT_PER_TEXT = 1024


class LSHScheme(Protocol):
    """Defines the shingling, LSH bucket keys and Jaccard similarity threshold used to compare texts."""

    threshold: float
    n_keys: int

    def shingles(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's full shingle set as integer IDs that are comparable within this call."""

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return a row of ``n_keys`` unsigned 64-bit bucket keys for each text."""


class _TileMember(NamedTuple):
    pivot: int
    low: int
    high: int
    block: int
    root: int
    keys: np.ndarray
    text: str


def find_representatives(items: DataFrame, scheme: LSHScheme) -> DataFrame:
    """Find the representative of each (``place``, ``text``) row that has exact or near duplicates.

    Returns the row's ``place``, the ``digest`` of its text, and its component's minimum ``place`` as ``first_place``.
    """
    digests = written(items.select("place", digest("text").alias("digest")))
    duplicate_digests = (
        digests.groupBy("digest.high", "digest.low").count().where("count > 1")
    )
    duplicate_digests = duplicate_digests.select(
        F.struct("high", "low").alias("digest")
    )
    clusters = written(
        duplicate_digests.join(
            _find_components(items, scheme, digests.count()), "digest", "full"
        )
    )
    cluster_key = F.when(F.isnull("root"), F.col("digest")).otherwise(
        F.expr("struct(root AS high, 0L AS low)")
    )
    duplicates = written(
        sparse_lookup_join(digests, clusters, "digest").withColumn("kind", cluster_key)
    )
    representatives = written(
        duplicates.groupBy("kind").agg(F.min("place").alias("first_place"))
    )
    return lookup(duplicates, representatives, "kind").select(
        "place", "digest", "first_place"
    )


def _find_components(items: DataFrame, scheme: LSHScheme, n_items: int) -> DataFrame:
    """Return the ``digest`` and component ``root`` of each text that is connected to a different text."""
    texts = items.select(digest("text").alias("digest"), sanitize_text().alias("text"))
    texts = texts.withColumn("node", F.col("digest.high"))

    def to_bucket_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deduplicated = (
            batch.take(np.unique(batch["node"], return_index=True)[1])
            for batch in batches
        )
        return (
            build_bucket_entries(batch["node"].to_numpy(), scheme.keys(batch["text"]))
            for batch in rebatch_by_bytes(deduplicated)
        )

    members = written(
        build_neighbourhoods(
            find_key_collisions(
                texts.select("node", "text"), to_bucket_entries, n_items * scheme.n_keys
            )
        )
    )
    candidates = sparse_lookup_join(
        texts, written(members.select("node").distinct()), "node"
    )
    node_texts = (
        candidates.groupBy("node")
        .agg(F.min(F.struct("digest", "text")).alias("one"))
        .select("node", "one.*")
    )
    members = written(
        members.join(node_texts, "node").withColumn(
            "weight", F.octet_length("text") + _WEIGHT_PER_TEXT
        )
    )

    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("n_blocks")
    )
    members = lookup(
        members, written(block_counts.where("n_blocks > 1")), "pivot", "left"
    )
    roots = union_find(_find_verified_edges(_build_intra_block_tiles(members), scheme))
    cross_block_edges = _find_verified_edges(
        _build_cross_block_tiles(members.where("n_blocks > 1"), roots), scheme
    )
    if not cross_block_edges.isEmpty():
        roots = union_find(roots.union(cross_block_edges))
    return members.select("node", "digest").distinct().join(roots, "node").drop("node")


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to each so that near duplicates connect across blocks."""
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    assigned_block = F.array(F.pmod("node", n_blocks))
    blocks = F.when(
        F.col("node") == F.col("pivot"), F.sequence(F.lit(0), n_blocks - 1)
    ).otherwise(assigned_block)
    return replicate_to_tiles(
        members.withColumn("block", F.explode(blocks)).withColumn(
            "root", F.col("node")
        ),
        F.array("block"),
    )


def _build_cross_block_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles for the remaining comparisons in large neighbourhoods.

    Pairs within the highest-weight component (``core``) are skipped. All other members are paired with every member.
    """
    members = written(
        members.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    components = members.groupBy("pivot", "root").agg(F.sum("weight").alias("weight"))
    layout = components.groupBy("pivot").agg(
        F.max_by("root", "weight").alias("core"),
        F.ceil(F.max("weight") / BLOCK_WEIGHT).alias("n_core"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias("n_rest"),
    )
    members = lookup(members, written(layout.where("n_rest > 0")), "pivot")
    members = members.withColumn(
        "block",
        F.expr("if(root = core, n_rest + pmod(node, n_core), pmod(node, n_rest))"),
    )
    return replicate_to_tiles(
        members, F.expr("sequence(0, n_rest + if(root = core, 0, n_core) - 1)")
    )


def _find_verified_edges(tiles: DataFrame, scheme: LSHScheme) -> DataFrame:
    return written(
        tiles.select(*_TileMember._fields).mapInArrow(
            partial(_verify_candidates, scheme=scheme), "node long, root long"
        )
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], scheme: LSHScheme
) -> Iterator[pa.RecordBatch]:
    threshold = Fraction(str(scheme.threshold))
    for tiles in _batch_tiles(batches):
        shingle_sets = iter(
            scheme.shingles([member.text for tile in tiles for member in tile])
        )
        edges = []
        for tile in tiles:
            edges += _find_spanning_edges(
                tile, _ShingleSets(list(islice(shingle_sets, len(tile))), threshold)
            )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
        )


def _batch_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[list[_TileMember]]]:
    """Yield batches of complete tiles with enough text to amortise the shingling overhead."""
    columns = (
        [column.to_numpy(zero_copy_only=False).tolist() for column in batch]
        for batch in rebatch_by_bytes(batches)
    )
    rows = chain.from_iterable(map(_TileMember, *values) for values in columns)
    tiles, n_chars = [], 0
    for _, members in groupby(rows, key=lambda member: member[:3]):
        tiles.append(list(members))
        n_chars += sum(len(member.text) for member in tiles[-1])
        if n_chars >= SLICE_BYTES:
            yield tiles
            tiles, n_chars = [], 0
    if tiles:
        yield tiles


def _find_spanning_edges(
    tile: list[_TileMember], shingle_sets: _ShingleSets
) -> Iterator[tuple[int, int]]:
    """Yield verified edges that form a spanning forest of the tile. Member sets are stored as bitmasks."""
    bucket_masks = defaultdict(int)
    component_masks = defaultdict(int)
    parents = {}

    def find_root(root: int) -> int:
        while root in parents:
            root = parents[root]
        return root

    for index, member in enumerate(tile):
        candidates = 0
        for key in member.keys.tolist():
            if member.block == member.high:
                candidates |= bucket_masks[key]
            if member.block == member.low:
                bucket_masks[key] |= 1 << index
        member_root = find_root(member.root)
        component_masks[member_root] |= 1 << index
        while candidates := candidates & ~component_masks[member_root]:
            candidate_index = candidates.bit_length() - 1
            candidates ^= 1 << candidate_index
            if shingle_sets.are_similar(index, candidate_index):
                yield member.root, tile[candidate_index].root
                parents[member_root] = candidate_root = find_root(
                    tile[candidate_index].root
                )
                component_masks[candidate_root] |= component_masks.pop(member_root)
                member_root = candidate_root


class _ShingleSets:
    """Shingle sets stored as symmetric differences from the first set, which are small for near duplicates."""

    def __init__(self, sets: list[np.ndarray], threshold: Fraction):
        self._numerator, self._denominator = threshold.as_integer_ratio()
        self._sizes = [len(shingles) for shingles in sets]
        differences = [
            sets[0][:0],
            *(
                np.setxor1d(sets[0], shingles, assume_unique=True)
                for shingles in sets[1:]
            ),
        ]
        self._n_differences = [len(difference) for difference in differences]
        self._difference = cache(lambda index: set(differences[index].tolist()))

    def are_similar(self, one: int, other: int) -> bool:
        """Check whether two sets meet the Jaccard threshold.

        Sizes give lower and upper bounds on the symmetric difference. Sets are intersected only if those bounds
        are inconclusive.
        """
        left_diff_size = self._n_differences[one]
        right_diff_size = self._n_differences[other]
        total_size = self._sizes[one] + self._sizes[other]
        max_diff_size = (
            total_size
            * (self._denominator - self._numerator)
            // (self._denominator + self._numerator)
        )
        if (
            max(
                abs(left_diff_size - right_diff_size),
                abs(self._sizes[one] - self._sizes[other]),
            )
            > max_diff_size
        ):
            return False
        excess = left_diff_size + right_diff_size - max_diff_size
        return (
            excess <= 0
            or 2 * len(self._difference(one) & self._difference(other)) >= excess
        )
