"""Distributed detection of hash keys shared by multiple owners, where most keys are unique.

Signature tables have tens of entries per text, and most entries never collide. Shuffling one row per entry would
cost more than shuffling the corpus, so each task packs its entries into arrays, grouped by shard of the key space.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import (
    rebatch_by_rows,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from loanrisk.llm.frames import lookup, written

ENTRIES_PER_SHARD = 2**19

# Maximum entries per key in each packed row sent to a shard. This limits skew from hot keys.
ENTRIES_PER_KEY = 8

EntryGenerator = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def find_key_collisions(
    df: DataFrame,
    generate_entries: EntryGenerator,
    n_entries: int,
    payload: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the entries whose key has multiple owners, with the key's smallest owner as ``first_owner``.

    ``generate_entries`` maps batches of ``df`` to batches of ``key`` (a uniformly distributed uint64), ``owner``
    (int64) and any extra columns in ``payload``, a mapping of column name to SQL type. ``n_entries`` is an estimate
    used to choose the number of shards.

    Keys are truncated to a shard id plus 32 bits, so about one entry in 8,000 is a false positive at any scale.
    Keys that occur many times for a single owner are also returned. There are no false negatives: the overflow
    entries of a hot key bypass its shard and get their ``first_owner`` from a join.
    """
    n_shards = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_entries / ENTRIES_PER_SHARD),
    )
    column_types = {"owner": "long", **(payload or {})}
    packed_ddl = ", ".join(
        f"{name} array<{sql_type}>" for name, sql_type in column_types.items()
    )
    entry_ddl = ", ".join(
        f"{name} {sql_type}" for name, sql_type in column_types.items()
    )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in rebatch_by_rows(generate_entries(batches), ENTRIES_PER_SHARD):
            yield from _partition_entries(
                batch, n_shards, bypass=-1 - int(rng.integers(n_shards))
            )

    packed = df.mapInArrow(
        pack_entries, f"route long, shard long, key array<int>, {packed_ddl}"
    )
    collisions = packed.groupBy("route").applyInArrow(
        _find_shard_collisions,
        f"key long, {entry_ddl}, first_owner long, leads_crowd boolean",
    )
    collisions = written(collisions)
    hot_key_owners = collisions.where("leads_crowd").select("key", "first_owner")
    overflow = lookup(
        collisions.where("first_owner IS NULL").drop("first_owner"),
        hot_key_owners,
        "key",
    )
    return (
        collisions.where("first_owner IS NOT NULL")
        .unionByName(overflow)
        .drop("leads_crowd")
    )


def build_bucket_entries(owners: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Build entries for ``find_key_collisions`` from a matrix with one row of keys per owner."""
    return pa.record_batch(
        {"key": keys.ravel(), "owner": np.repeat(owners, keys.shape[1])}
    )


def build_neighbourhoods(collisions: DataFrame) -> DataFrame:
    """Merge buckets with the same first owner (the ``pivot``) into rows of ``pivot``, ``node`` and ``keys``.

    Similar items share many buckets but few pivots, so this reduces data replication in later shuffles.
    """
    members = collisions.groupBy(
        F.col("first_owner").alias("pivot"), F.col("owner").alias("node")
    )
    return members.agg(F.collect_set("key").alias("keys"))


def replicate_to_tiles(
    members: DataFrame, partner_blocks: Column, *partition_cols: str
) -> DataFrame:
    """Replicate each neighbourhood member to every tile that pairs its ``block`` with one of ``partner_blocks``.

    A tile is keyed by ``pivot``, ``low``, ``high`` and any additional ``partition_cols``. The result is partitioned
    and sorted so that each tile's rows are contiguous, with the lower block first.
    """
    tiled = members.withColumn("partner", F.explode(partner_blocks))
    tiled = tiled.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    tile_cols = ["pivot", "low", "high", *partition_cols]
    return (
        tiled.repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols, "block")
        .drop("partner")
    )


def _partition_entries(
    entries: pa.RecordBatch, n_shards: int, bypass: int
) -> Iterator[pa.RecordBatch]:
    hashes = entries["key"].to_numpy()
    keys = (((hashes >> 32) % n_shards) << 32 | hashes & 0xFFFFFFFF).astype(np.int64)
    entries = _sort_and_deduplicate(entries.set_column(0, "key", pa.array(keys)))
    is_overflow = (
        concat_ranges(0, find_runs(entries["key"].to_numpy())[1]) >= ENTRIES_PER_KEY
    )
    yield _pack_by_shard(entries.filter(~is_overflow))
    if is_overflow.any():
        yield _pack_by_shard(entries.filter(is_overflow), bypass)


def _pack_by_shard(entries: pa.RecordBatch, route: int | None = None) -> pa.RecordBatch:
    keys = entries["key"].to_numpy()
    starts, lengths = find_runs(keys >> 32)
    shards = keys[starts] >> 32
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    entries = entries.set_column(0, "key", pa.array(keys.astype(np.int32)))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, entries[name])
        for name in entries.schema.names
    }
    routes = shards if route is None else np.full_like(shards, route)
    return pa.record_batch({"route": routes, "shard": shards, **list_columns})


def _find_shard_collisions(parcels: pa.Table) -> pa.Table:
    """Return the colliding entries of one shard, or all entries if the route is negative (a hot-key bypass)."""
    columns = {
        name: pc.list_flatten(parcels[name]).to_numpy()
        for name in parcels.schema.names[2:]
    }
    shards = np.repeat(
        parcels["shard"].to_numpy(), pc.list_value_length(parcels["key"]).to_numpy()
    )
    columns["key"] = shards << 32 | columns["key"].view(np.uint32)
    if parcels["route"][0].as_py() < 0:
        null_owners = pa.nulls(len(shards), pa.int64())
        return pa.table(
            {
                **columns,
                "first_owner": null_owners,
                "leads_crowd": np.zeros(len(shards), bool),
            }
        )

    entries = _sort_and_deduplicate(pa.record_batch(columns))
    owners = entries["owner"].to_numpy()
    starts, lengths = find_runs(entries["key"].to_numpy())
    is_hot_key = lengths >= ENTRIES_PER_KEY
    is_collision = is_hot_key | (owners[starts] != owners[starts + lengths - 1])
    is_hot_key_start = np.zeros(len(owners), bool)
    is_hot_key_start[starts[is_hot_key]] = True
    entries = entries.append_column(
        "first_owner", pa.array(np.repeat(owners[starts], lengths))
    )
    entries = entries.append_column("leads_crowd", pa.array(is_hot_key_start))
    return pa.table(entries.filter(np.repeat(is_collision, lengths)))


def _sort_and_deduplicate(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Sort entries by key and owner, and drop consecutive duplicates."""
    keys = entries["key"].to_numpy()
    owners = entries["owner"].to_numpy()
    order = np.argsort(keys)
    lengths = find_runs(keys[order])[1]
    tied_positions = np.flatnonzero(np.repeat(lengths > 1, lengths))
    tied_rows = order[tied_positions]
    order[tied_positions] = tied_rows = tied_rows[
        np.lexsort((owners[tied_rows], keys[tied_rows]))
    ]
    run_starts = find_runs(
        *(column.to_numpy()[tied_rows] for column in entries.columns)
    )[0]
    return entries.take(np.delete(order, np.delete(tied_positions, run_starts)))
