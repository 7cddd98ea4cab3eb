"""Detect near-duplicate documents using MinHash LSH with tensored banding."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.arrays import (
    RaggedArray,
    find_words,
    mix64,
    generate_odd_multipliers,
    hash_rows,
    shingle_hashes,
    shingle_sets,
    to_utf8_bytes,
)
from loanrisk.llm.frames import (
    digest,
    has_words,
    map_text_batches,
    restore_passthrough_columns,
    alias_passthrough_columns,
    written,
)
from loanrisk.llm.jaccard import find_representatives
from loanrisk.llm.sparse_joins import sparse_lookup_join


@dataclass(frozen=True)
class TensoredMinHashLSH:
    """MinHash LSH over word shingles, with hash table keys built from all pairs of a small set of half keys.

    ``m`` half keys give ``m (m - 1) / 2`` tables, so the number of MinHash values grows only with the square root of
    the number of tables. ``m`` is the smallest value whose false negative probability at the threshold is at most
    ``miss_chance``. The defaults derive 253 tables of 8 MinHash values each from 92 computed values.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes_per_half: int = 4
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.miss_chance > 0
            and min(self.shingle_words, self.hashes_per_half) > 0
        ):
            raise ValueError(
                f"all settings must be positive, and the threshold at most 1: {self}"
            )

    @property
    def n_halves(self) -> int:
        collision_prob = self.threshold**self.hashes_per_half
        return next(
            m
            for m in count(2)
            if (1 - collision_prob) ** (m - 1) * (1 + (m - 1) * collision_prob)
            <= self.miss_chance
        )

    @property
    def n_keys(self) -> int:
        return math.comb(self.n_halves, 2)

    def shingles(self, texts: list[str]) -> list[np.ndarray]:
        words = pa.array(
            [text.encode().lower().split() for text in texts], pa.list_(pa.binary())
        )
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        return shingle_sets(
            RaggedArray(word_ids + 1, words.offsets.to_numpy()), self.shingle_words
        )

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return the LSH table keys for each text. Every text must contain at least one word."""
        shingles = shingle_hashes(
            find_words(to_utf8_bytes(texts)).hashes, self.shingle_words
        )
        n_halves = self.n_halves
        permutations = (
            generate_odd_multipliers(0, n_halves * self.hashes_per_half)
            .astype(np.uint32)
            .reshape(n_halves, -1, 1)
        )
        minhashes = [
            np.minimum.reduceat(
                multipliers * shingles.values, shingles.offsets[:-1], axis=1
            )
            for multipliers in permutations
        ]
        half_keys = hash_rows(np.transpose(minhashes, (2, 0, 1)))
        first, second = np.triu_indices(n_halves, 1)
        return mix64(half_keys[:, first] + half_keys[:, second])


def find_near_duplicates(
    docs: DataFrame, scheme: TensoredMinHashLSH = TensoredMinHashLSH()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum ``doc_id``) and ``kept`` to each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size yields
    one shingle. Candidates are verified against their full shingle sets, regardless of text length.

    Null or blank text has no shingles and matches nothing. ``kept`` is true when ``doc_id`` equals ``component_id``,
    so all rows with that ID are kept, and a row with a null ID is kept only if its component has no non-null ID.
    Other columns pass through unless overwritten by an output column. Empty input produces empty output.
    """

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(map(len, scheme.shingles(texts.to_pylist())), pa.int64())

    return restore_passthrough_columns(
        _with_components(docs, scheme),
        docs,
        n_shingles=map_text_batches(count_shingles, "long"),
        component_id=F.col("component_id"),
        kept=F.col("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: TensoredMinHashLSH = TensoredMinHashLSH()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with the columns of ``docs``.

    Rows with identical ID and text are deduplicated. Rows with null or blank text are always kept.
    """
    kept_docs = _with_components(docs, scheme).where("kept")
    deduplicated = kept_docs.where("has_copies").dropDuplicates(["doc_id", "digest"])
    return restore_passthrough_columns(
        kept_docs.where("has_copies IS NULL").unionByName(deduplicated), docs
    )


def _with_components(docs: DataFrame, scheme: TensoredMinHashLSH) -> DataFrame:
    rows = alias_passthrough_columns(docs, "doc_id", "text")
    items = rows.where(has_words("text")).select(F.col("doc_id").alias("place"), "text")
    representatives = written(
        find_representatives(items, scheme).drop("place").distinct()
    ).withColumn("has_copies", F.lit(True))
    rows = sparse_lookup_join(
        rows.withColumn("digest", digest("text")), representatives, "digest", "left"
    )
    rows = rows.withColumn("component_id", F.coalesce("first_place", "doc_id"))
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
