"""Exact substring deduplication: remove passages that occur in an earlier document, using per-shard suffix arrays.

Sharding by position would miss duplicates across shards, so the corpus is sharded by content:

1. Each window of ``min_bytes`` has an *anchor* (minimizer), the minimum hash of its shorter substrings. Equal windows
   have equal anchors, so a window whose anchor occurs in no other document cannot be a duplicate and is skipped.
2. All other windows are routed to the shard of the first document with their anchor. Adjacent windows usually map to
   the same document, so whole passages are shuffled as single rows.
3. A matching anchor does not imply a matching window, so each shard trims bytes covered only by windows with a
   unique hash. This strips the context around duplicate passages, and identical passages are stored once.
4. Each shard's suffix array is built by external induced sorting. Suffixes with a long enough common prefix are
   occurrences of the same window, and all but those with the smallest ``doc_id`` are duplicates. Hashes only select
   and route candidates; matches are verified on the bytes.
5. A passage that is too frequent for one shard is salted across several. The few windows that each of those shards
   would retain are then deduplicated across shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.arrays import (
    rebatch_by_rows,
    mix64,
    generate_odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    rebatch_by_bytes,
    to_utf8_bytes,
    window_hashes,
)
from loanrisk.llm.collisions import find_key_collisions
from loanrisk.llm.external import ExternalPriorityQueue, ScratchSpace, SpooledArray
from loanrisk.llm.frames import (
    document_key,
    lookup,
    restore_passthrough_columns,
    alias_passthrough_columns,
    written,
)
from loanrisk.llm.induced_sort import sort_suffixes
from loanrisk.operators.joins import salted_join
from loanrisk.runtime.files import HadoopFileSystem
from loanrisk.runtime.workspace import get_shared_folder

MIN_BYTES = 50
SHARD_BYTES = 2**22
MAX_ITEMS_IN_MEMORY = 2**20

_NO_DOCUMENT = np.iinfo(np.int64).max
_WINDOW_RUNS_PER_BATCH = 2**18
_PASSAGES_PER_BATCH = 512
_HASHES_PER_BATCH = 2**14

_DOC_KEY_EXPR = "struct(doc_id, variant) AS doc"
_WINDOW_RUN_SCHEMA = "doc_id long, variant long, start int, n_windows int"
_PASSAGE_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("doc_id", "variant", "start", "spread", "offset", "n_windows")
    ]
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    memory_items: int = MAX_ITEMS_IN_MEMORY,
    spill_folder: str | None = None,
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Adds ``removed_spans``, the maximal runs of such bytes as ``start`` and exclusive ``end``, and ``kept_bytes``,
    the remaining UTF-8 bytes. A span boundary may split a multi-byte character. Matches never cross document
    boundaries.

    Each sort holds about ``memory_items`` tuples in memory and spills the rest to ``spill_folder``, which must be a
    filesystem path accessible to executors. It defaults to the session's shared folder if that is locally mounted.
    Otherwise nothing is spilled, and ``shard_bytes`` bounds memory usage.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Other columns are preserved unless an added column overwrites them. Empty input
    produces empty output.
    """
    if min(min_bytes, shard_bytes, memory_items) < 1:
        raise ValueError("min_bytes, shard_bytes and memory_items must be positive")
    keyed_docs = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "doc", document_key()
    )
    texts = keyed_docs.where("doc_id IS NOT NULL").select(
        "doc", F.col("text").cast("binary").alias("text")
    )
    passages = _find_candidate_passages(
        texts.where(F.length("text") >= min_bytes), min_bytes
    )

    scratch = ScratchSpace(
        spill_folder or _get_mounted_shared_folder(docs.sparkSession), memory_items
    )
    find_repeats = partial(_find_shard_repeats, min_bytes=min_bytes, scratch=scratch)
    shard_results = written(
        _shard_passages(passages, shard_bytes).mapInArrow(
            find_repeats, f"{_WINDOW_RUN_SCHEMA}, contested binary"
        )
    )
    repeats = shard_results.where("contested IS NULL").drop("contested")
    repeats = repeats.unionByName(
        _find_cross_shard_repeats(
            shard_results.where("contested IS NOT NULL").distinct(), min_bytes
        )
    )

    keyed_docs = salted_join(
        keyed_docs, _merge_spans(repeats, min_bytes), "doc", "left"
    )
    keyed_docs = keyed_docs.withColumns(
        {
            "spans": F.coalesce("spans", F.array()),
            "bytes": F.expr("binary(coalesce(text, ''))"),
        }
    )
    gaps_expr = """zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(bytes)),
                       (start, end) -> string(substring(bytes, start + 1, end - start)))"""
    return restore_passthrough_columns(
        keyed_docs,
        docs,
        removed_spans=F.col("spans"),
        kept_bytes=F.expr(f"binary(array_join({gaps_expr}, ''))"),
    )


def _get_mounted_shared_folder(spark: SparkSession) -> str | None:
    folder = get_shared_folder(spark)
    scheme, _, path = HadoopFileSystem(spark, folder).uri(folder).partition(":")
    return path if scheme == "file" else None


def _find_candidate_passages(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return passages whose windows may occur in other documents, each with the ``first_owner`` of its anchors."""
    anchor_bytes = max(1, min_bytes // 2 - 1)
    n_anchors = (
        2
        * (texts.agg(F.sum(F.length("text"))).first()[0] or 0)
        // (min_bytes - anchor_bytes + 2)
    )

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_anchor_entries(batch, min_bytes, anchor_bytes)
            for batch in rebatch_by_bytes(batches)
        )

    payload_schema = {"variant": "long", "start": "int", "n_windows": "short"}
    collisions = find_key_collisions(
        texts.select("doc.*", "text"), extract_anchors, n_anchors, payload_schema
    )
    collisions = collisions.select(
        F.col("owner").alias("doc_id"), *payload_schema, "first_owner"
    )
    collisions_by_doc = collisions.repartition(
        "doc_id", "variant"
    ).sortWithinPartitions("doc_id")
    window_runs = collisions_by_doc.mapInArrow(
        _merge_adjacent_runs, f"{_WINDOW_RUN_SCHEMA}, first_owner long"
    )
    window_runs = window_runs.groupBy(F.expr(_DOC_KEY_EXPR)).agg(
        F.collect_set(F.struct("start", "n_windows", "first_owner"))
    )

    # Most documents share some passage, so skip the broadcast size check for per-document tables.
    joined = salted_join(texts, window_runs.toDF("doc", "stretches"), "doc")
    joined = joined.select("doc.*", "text", F.inline("stretches"))
    passage_text = F.substring(
        "text", F.col("start") + 1, F.col("n_windows") + (min_bytes - 1)
    )
    return written(
        joined.withColumns(
            {"text": passage_text, "number": F.monotonically_increasing_id()}
        )
    )


def _build_anchor_entries(
    docs: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Build one entry per run of consecutive windows with the same anchor, splitting runs so lengths fit in int16."""
    texts = to_utf8_bytes(docs["text"])
    anchors = window_hashes(texts.values.astype(np.uint64), anchor_bytes)
    n_covered = 1
    hashes_per_window = min_bytes - anchor_bytes + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered = n_covered + step

    doc_starts = texts.offsets[:-1]
    window_ends = texts.offsets[1:] - min_bytes + 1
    is_boundary = np.zeros(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[doc_starts] = is_boundary[window_ends] = is_boundary[
        :: np.iinfo(np.int16).max
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    doc_indices = np.searchsorted(doc_starts, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[doc_indices]
    starts = boundaries[:-1][in_bounds]
    lengths = np.diff(boundaries)[in_bounds]
    doc_indices = doc_indices[in_bounds]
    return pa.record_batch(
        {
            "key": mix64(anchors[starts]),
            "owner": docs["doc_id"].to_numpy()[doc_indices],
            "variant": docs["variant"].to_numpy()[doc_indices],
            "start": (starts - doc_starts[doc_indices]).astype(np.int32),
            "n_windows": lengths.astype(np.int16),
        }
    )


def _merge_adjacent_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge adjacent window runs that have the same document and shard key."""
    for batch in rebatch_by_rows(batches, _WINDOW_RUNS_PER_BATCH):
        rows_per_doc = find_runs(
            batch["doc_id"].to_numpy(), batch["variant"].to_numpy()
        )[1]
        batch = batch.take(
            np.argsort(
                np.repeat(np.arange(len(rows_per_doc)) << 32, rows_per_doc)
                | batch["start"]
            )
        )
        starts = batch["start"].to_numpy()
        lengths = batch["n_windows"].to_numpy()
        group_keys = [
            batch[name].to_numpy() for name in ("doc_id", "variant", "first_owner")
        ]
        run_starts = find_runs(*group_keys, starts - lengths_to_offsets(lengths)[:-1])[
            0
        ]
        n_windows = pa.array(np.add.reduceat(lengths, run_starts, dtype=np.int32))
        yield batch.take(run_starts).set_column(
            batch.schema.get_field_index("n_windows"), "n_windows", n_windows
        )


def _shard_passages(passages: DataFrame, shard_bytes: int) -> DataFrame:
    """Partition passages by ``first_owner``. Skewed keys over ``shard_bytes`` are salted and flagged as ``spread``."""
    key_sizes = written(
        passages.groupBy("first_owner").agg(F.sum(F.length("text")).alias("load"))
    )
    total_bytes = key_sizes.agg(F.sum("load")).first()[0] or 0
    n_shards = max(
        passages.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / shard_bytes),
    )
    passages = lookup(
        passages, key_sizes.where(F.col("load") > shard_bytes), "first_owner", "left"
    )
    salt = F.pmod(F.xxhash64("number"), F.ceil(2 * F.col("load") / shard_bytes))
    shard = F.pmod(
        F.hash("first_owner") + F.coalesce(salt, F.lit(0)), F.lit(n_shards)
    ).cast("int")
    is_salted = F.col("load").isNotNull()
    sharded = passages.select(
        shard.alias("shard"),
        "doc_id",
        "variant",
        "start",
        is_salted.alias("spread"),
        "text",
    )
    return sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        F.xxhash64("text")
    )


class _Shard(NamedTuple):
    """Concatenated passage bytes, the smallest ``doc_id`` with a window at each offset, and passage metadata."""

    text: np.ndarray
    holders: np.ndarray
    pieces: np.ndarray

    def in_batches(self) -> Iterator[np.ndarray]:
        return (
            self.pieces[start : start + _PASSAGES_PER_BATCH]
            for start in range(0, len(self.pieces), _PASSAGES_PER_BATCH)
        )


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], min_bytes: int, scratch: ScratchSpace
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows within a shard.

    The remaining runs of salted passages are also yielded, with their bytes in ``contested``, for a cross-shard check.
    """
    shard = _spool_shard(batches, min_bytes, scratch)
    shard = _spool_shard(_trim_passages(shard, min_bytes, scratch), min_bytes, scratch)
    suffixes = sort_suffixes(shard.text, min_bytes, scratch)
    group_by_offset = scratch.zeros(len(shard.text), np.int32)
    min_doc_ids = scratch.zeros(len(shard.text), np.int64)
    n_groups = 0
    for block in scratch.blocks(len(shard.text)):
        starts = suffixes.starts[block]
        group_by_offset[starts] = group_ids = (
            n_groups - 1 + np.cumsum(suffixes.common[block] < min_bytes)
        )
        min_doc_ids[n_groups : group_ids[-1] + 1] = _NO_DOCUMENT
        np.minimum.at(min_doc_ids, group_ids, shard.holders[starts])
        n_groups = group_ids[-1] + 1

    for passages in shard.in_batches():
        offsets = concat_ranges(passages["offset"], passages["n_windows"])
        passage_indices = np.repeat(np.arange(len(passages)), passages["n_windows"])
        is_repeat = (
            min_doc_ids[group_by_offset[offsets]] < passages["doc_id"][passage_indices]
        )
        run_starts, lengths = find_runs(passage_indices, is_repeat)
        should_emit = is_repeat[run_starts] | (
            passages["spread"][passage_indices[run_starts]] > 0
        )
        run_starts, lengths = run_starts[should_emit], lengths[should_emit]
        passages, offsets = passages[passage_indices[run_starts]], offsets[run_starts]
        cross_shard_candidates = [
            (
                None
                if repeat
                else shard.text[offset : offset + length + min_bytes - 1].tobytes()
            )
            for repeat, offset, length in zip(is_repeat[run_starts], offsets, lengths)
        ]
        yield pa.record_batch(
            {
                "doc_id": passages["doc_id"],
                "variant": passages["variant"],
                "start": (passages["start"] + offsets - passages["offset"]).astype(
                    np.int32
                ),
                "n_windows": lengths.astype(np.int32),
                "contested": pa.array(cross_shard_candidates, pa.binary()),
            }
        )


def _spool_shard(
    batches: Iterator[pa.RecordBatch], min_bytes: int, scratch: ScratchSpace
) -> _Shard:
    """Stream a shard to scratch space, deduplicating passage bytes within each batch."""
    text = SpooledArray(scratch, np.uint8)
    doc_ids = SpooledArray(scratch, np.int64)
    passages = SpooledArray(scratch, _PASSAGE_DTYPE)
    for batch in rebatch_by_bytes(batches, scratch.capacity):
        encoded = batch["text"].dictionary_encode()
        unique_texts = to_utf8_bytes(encoded.dictionary)
        dict_indices = encoded.indices.to_numpy()
        n_windows = unique_texts.lengths - min_bytes + 1
        metadata_cols = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in _PASSAGE_DTYPE.names[:4]
        ]
        passages.append(
            np.rec.fromarrays(
                [
                    *metadata_cols,
                    text.length + unique_texts.offsets[dict_indices],
                    n_windows[dict_indices],
                ],
                _PASSAGE_DTYPE,
            )
        )
        text.append(unique_texts.values)

        min_doc_ids = np.full(len(n_windows), _NO_DOCUMENT)
        np.minimum.at(min_doc_ids, dict_indices, batch["doc_id"].to_numpy())
        doc_id_by_offset = np.repeat(min_doc_ids, unique_texts.lengths)
        doc_id_by_offset[
            concat_ranges(
                unique_texts.offsets[:-1] + n_windows, unique_texts.lengths - n_windows
            )
        ] = _NO_DOCUMENT
        doc_ids.append(doc_id_by_offset)
    return _Shard(text.finish(), doc_ids.finish(), passages.finish())


def _trim_passages(
    shard: _Shard, min_bytes: int, scratch: ScratchSpace
) -> Iterator[pa.RecordBatch]:
    """Yield the passage segments covered by candidate windows, ordered so that identical segments are adjacent."""
    may_repeat = _flag_candidate_windows(shard, min_bytes, scratch)
    queue = ExternalPriorityQueue(scratch)
    for passages in shard.in_batches():
        offsets = concat_ranges(passages["offset"], passages["n_windows"])
        is_candidate = may_repeat[offsets]
        offsets, passage_indices = (
            offsets[is_candidate],
            np.repeat(np.arange(len(passages)), passages["n_windows"])[is_candidate],
        )
        # Keep overlapping windows in one segment, so that the segments' total length never exceeds the passage's.
        run_starts, lengths = find_runs(
            passage_indices, np.cumsum(np.diff(offsets, prepend=0) > min_bytes)
        )
        n_windows = offsets[run_starts + lengths - 1] - offsets[run_starts] + 1
        segments, offsets = passages[passage_indices[run_starts]], offsets[run_starts]
        segments["start"] += offsets - segments["offset"]
        segments["offset"], segments["n_windows"] = offsets, n_windows
        prefixes = shard.text[offsets[:, None] + np.arange(min_bytes)]
        sort_keys = (prefixes @ generate_odd_multipliers(0, min_bytes)).view(
            np.int64
        ) + n_windows
        queue.push(
            np.array([sort_keys, *(segments[name] for name in _PASSAGE_DTYPE.names)])[
                :, sort_keys.argsort()
            ]
        )

    for _, *metadata_cols, offsets, n_windows in queue.drained(_PASSAGES_PER_BATCH):
        texts = [
            shard.text[start:end].tobytes()
            for start, end in zip(offsets, offsets + n_windows + min_bytes - 1)
        ]
        yield pa.record_batch(
            {
                **dict(zip(_PASSAGE_DTYPE.names, metadata_cols)),
                "text": pa.array(texts, pa.large_binary()),
            }
        )


def _flag_candidate_windows(
    shard: _Shard, min_bytes: int, scratch: ScratchSpace
) -> np.ndarray:
    """Flag offsets whose window may have a duplicate: its hash collides, or its passage is duplicated or salted."""
    may_repeat = scratch.zeros(len(shard.text), bool)
    queue = ExternalPriorityQueue(scratch)
    offset_mask = 2 ** len(shard.text).bit_length() - 1
    for block in scratch.blocks(len(shard.text) - min_bytes + 1):
        hashes = window_hashes(
            shard.text[block.start : block.stop + min_bytes - 1].astype(np.uint64),
            min_bytes,
        )
        keys = hashes.view(np.int64) & ~offset_mask | np.arange(block.start, block.stop)
        queue.push(np.sort(keys)[None])

    keys = np.zeros(0, np.int64)
    for (batch_keys,) in queue.drained(_HASHES_PER_BATCH):
        keys = np.concatenate([keys[-1:], batch_keys])
        collisions = np.flatnonzero((keys[1:] ^ keys[:-1]) & ~offset_mask == 0)
        may_repeat[keys[collisions] & offset_mask] = may_repeat[
            keys[collisions + 1] & offset_mask
        ] = True

    for passages in shard.in_batches():
        candidates = passages[
            (passages["spread"] > 0)
            | (passages["doc_id"] > shard.holders[passages["offset"]])
        ]
        candidates = candidates[find_runs(candidates["offset"])[0]]
        may_repeat[concat_ranges(candidates["offset"], candidates["n_windows"])] = True
    return may_repeat


def _find_cross_shard_repeats(contested: DataFrame, min_bytes: int) -> DataFrame:
    """Return windows retained by their own shard that have a smaller ``doc_id`` in another shard.

    Each shard contributes one document per window.
    """
    windows = contested.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1))
    ).select(
        "doc_id",
        "variant",
        (F.col("start") + F.col("step")).alias("start"),
        F.substring("contested", F.col("step") + 1, min_bytes).alias("window"),
    )
    with_min_doc_id = windows.withColumn(
        "winner", F.min("doc_id").over(Window.partitionBy("window"))
    )
    return with_min_doc_id.where("doc_id > winner").select(
        "doc_id", "variant", "start", F.lit(1).alias("n_windows")
    )


def _merge_spans(repeats: DataFrame, min_bytes: int) -> DataFrame:
    """Merge each document's runs of duplicate windows into maximal byte ranges."""
    intervals = repeats.selectExpr(
        _DOC_KEY_EXPR, "start", f"start + n_windows + {min_bytes - 1} AS end"
    )
    bounds = intervals.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("covered")
    )
    bounds = bounds.selectExpr(
        "doc", "sort_array(covered.start) AS starts", "sort_array(covered.end) AS ends"
    )
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    starts_expr = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]) AS start"
    ends_expr = (
        "filter(ends, (end, i) -> i = size(ends) - 1 OR starts[i + 1] > end) AS end"
    )
    return bounds.selectExpr("doc", starts_expr, ends_expr).select(
        "doc", F.arrays_zip("start", "end").alias("spans")
    )
