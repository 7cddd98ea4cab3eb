"""Remove exact and near-duplicate lines across the corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.columns import prevent_inlining
from loanrisk.llm.arrays import (
    RaggedArray,
    generate_odd_multipliers,
    lengths_to_offsets,
    hash_rows,
    shingle_hashes,
    shingle_sets,
)
from loanrisk.llm.frames import (
    document_key,
    has_words,
    restore_passthrough_columns,
    alias_passthrough_columns,
    written,
)
from loanrisk.llm.jaccard import find_representatives
from loanrisk.llm.sparse_joins import sparse_lookup_join

_EMPTY_SLOT = np.uint32(2**32 - 1)
_ATTEMPTS_PER_BATCH = 12


@dataclass(frozen=True)
class CharacterMinHashLSH:
    """Banded MinHash LSH over the character shingles of trimmed, lowercased lines.

    With the defaults, a pair becomes a candidate with probability 0.997 at the threshold, 0.99996 at a Jaccard
    similarity of 0.85, and 0.002 at a similarity of 0.3.
    """

    shingle_chars: int = 5
    threshold: float = 0.8
    n_keys: int = 32
    hashes_per_key: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and min(self.shingle_chars, self.n_keys, self.hashes_per_key) > 0
        ):
            raise ValueError(
                f"all settings must be positive, and the threshold at most 1: {self}"
            )

    def shingles(self, texts: list[str]) -> list[np.ndarray]:
        return shingle_sets(_to_code_points(texts), self.shingle_chars)

    def keys(self, texts: pa.Array) -> np.ndarray:
        shingles = shingle_hashes(
            _to_code_points(texts.to_pylist()), self.shingle_chars
        )
        signatures = _compute_minhash_signatures(
            shingles, self.n_keys * self.hashes_per_key
        )
        return hash_rows(
            signatures.reshape(len(texts), self.n_keys, self.hashes_per_key)
        )


def dedup_lines(
    docs: DataFrame, scheme: CharacterMinHashLSH = CharacterMinHashLSH()
) -> DataFrame:
    """Keep the first line in each connected component of similar lines, ordered by ``doc_id`` and then position.

    Rewrites ``text`` and adds ``n_lines`` and ``removed_lines`` (zero-based indices of the removed lines).
    Lines are split on line feeds and may be of any length. Blank lines are never compared or removed.

    All rows are preserved. Null text stays null and has no lines. Null IDs sort last, and different texts with the
    same ID are ordered by hash. Rows with identical ID and text are treated as one document and get the same result.
    Other columns pass through unless overwritten by an output column. Empty input produces empty output.
    """
    output_columns = {
        "text": F.col("kept_text"),
        "n_lines": F.col("n_lines"),
        "removed_lines": F.col("removed"),
    }
    return restore_passthrough_columns(
        _with_deduplicated_text(docs, scheme), docs, **output_columns
    )


def drop_repeated_lines(
    docs: DataFrame, scheme: CharacterMinHashLSH = CharacterMinHashLSH()
) -> DataFrame:
    """Deduplicate as in ``dedup_lines``, keeping the input columns and dropping documents that lost all their words."""
    rows = _with_deduplicated_text(docs, scheme).where(
        (F.size("removed") == 0) | has_words("kept_text")
    )
    return restore_passthrough_columns(rows, docs, text=F.col("kept_text"))


def _with_deduplicated_text(docs: DataFrame, scheme: CharacterMinHashLSH) -> DataFrame:
    rows = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "doc", document_key()
    )
    lines = rows.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    sort_key = F.struct(F.isnull("doc.doc_id").alias("lacks_id"), "doc", "number")
    lines = lines.where(has_words("text")).select(sort_key.alias("place"), "text")

    removals = (
        find_representatives(lines, scheme)
        .where("place != first_place")
        .groupBy(F.col("place.doc").alias("doc"))
    )
    removals = written(
        removals.agg(F.sort_array(F.collect_set("place.number")).alias("removed"))
    )

    rows = sparse_lookup_join(rows, removals, "doc", "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    # If inlined into a downstream filter, the split would be re-evaluated for every line of a document.
    rows = rows.withColumn("lines", prevent_inlining(F.split("text", "\n")))
    kept_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    )
    kept_text = F.when(F.size("removed") > 0, F.array_join(kept_lines, "\n")).otherwise(
        F.col("text")
    )
    return rows.withColumns(
        {
            "kept_text": kept_text,
            "n_lines": F.expr("if(text != '', bigint(size(lines)), 0)"),
        }
    )


def _to_code_points(lines: list[str]) -> RaggedArray:
    lines = [line.strip().lower() or line for line in lines]
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    return RaggedArray(
        code_points + 1, lengths_to_offsets([len(line) for line in lines])
    )


def _compute_minhash_signatures(sets: RaggedArray, n_hashes: int) -> np.ndarray:
    """Compute ``n_hashes`` MinHash values for each non-empty set, using one hash per element.

    Uses densified one-permutation hashing (Li, Owen, Zhang 2012; Shrivastava 2017). Each hash maps to a slot, and
    each slot keeps its minimum. An empty slot copies the first non-empty slot in a fixed random probe sequence,
    with the attempt number stored in the high bits.
    """
    value_bits = 32 - (n_hashes - 1).bit_length()
    slots = np.full((len(sets.lengths), n_hashes), _EMPTY_SLOT)
    slot_indices = sets.values * np.int64(n_hashes) >> 32
    slot_indices += np.repeat(np.arange(len(slots)) * n_hashes, sets.lengths)
    np.minimum.at(slots.ravel(), slot_indices, sets.values & (2**value_bits - 1))

    shifted = sliding_window_view(np.hstack([slots, slots]), n_hashes, axis=1)
    probe_offsets = 1 + np.argsort(generate_odd_multipliers(0, n_hashes - 1))
    unfilled_rows = np.arange(len(slots))
    for first_attempt in range(1, n_hashes, _ATTEMPTS_PER_BATCH):
        unfilled_rows = unfilled_rows[slots[unfilled_rows].max(axis=1) == _EMPTY_SLOT]
        attempts = np.arange(
            first_attempt,
            min(first_attempt + _ATTEMPTS_PER_BATCH, n_hashes),
            dtype=np.uint32,
        )[:, None]
        probed_values = shifted[unfilled_rows, probe_offsets[attempts - 1]]
        probed_values |= attempts[:, None] << value_bits
        slots[unfilled_rows] = np.minimum(
            slots[unfilled_rows], probed_values.min(axis=0)
        )
    return slots
