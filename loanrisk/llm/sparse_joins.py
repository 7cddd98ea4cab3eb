"""Joins that shuffle only the rows that may have a match.

Findings cover a small fraction of a corpus but quickly become too large to broadcast, and a regular join would then
shuffle every document. A Bloom filter on their join keys stays small enough to broadcast and keeps the other
documents out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.frames import is_broadcastable, written
from loanrisk.operators.joins import salted_join

# Maximum Bloom filter size in 64-bit words. More keys raise the false positive rate but never cause false negatives.
FILTER_WORDS = 2**22

# This load factor gives a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join wide ``rows`` to a materialized lookup ``table`` that matches few of them.

    The table is broadcast if it is small enough. Otherwise, rows that pass its Bloom filter are joined with hot keys
    salted, and a left join rescans the remaining rows instead of shuffling them. Null keys never match.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), key, how)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, table, key)
    joined_df = salted_join(candidates_df, table, key, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in the materialized ``table`` and those whose key is not.

    The key must have the same data type on both sides.
    """
    n_words = min(FILTER_WORDS, table.count() // _KEYS_PER_WORD + 1)
    bloom_df = written(
        table.withColumns(_bloom_filter_probe(key, n_words))
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_present"))
    )
    probed_df = rows.withColumns(_bloom_filter_probe(key, n_words)).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    might_match = (
        F.col("_present").bitwiseAND(F.col("_bits")).eqNullSafe(F.col("_bits"))
    )
    return probed_df.where(might_match).select(rows.columns), probed_df.where(
        ~might_match
    ).select(rows.columns)


def _bloom_filter_probe(key: str, n_words: int) -> dict[str, Column]:
    """Return columns for a key's Bloom filter word index and the mask of the four bits it sets in that word."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    return {
        "_word": F.pmod(F.xxhash64(key), F.lit(n_words)),
        "_bits": F.expr(" | ".join(bit_exprs)),
    }
