"""Broadcast and salted joins for data with skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from loanrisk.operators.frames import coalesce_for_sketches

MAX_BROADCAST_BYTES = 64 * 2**20

# Keys with at least this share of the rows are salted. Adaptive query execution handles milder skew.
HOT_KEY_MIN_SHARE = 0.01

# Hot keys cannot be detected up front in a stream, so every key is salted across up to this many buckets.
STREAM_SALT_BUCKETS = 16

_BYTES_PER_FIELD = 16


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    keys_df: DataFrame | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Join a materialized lookup ``table``: broadcast it if its measured size is small, otherwise use a salted join."""
    if measure_size_bytes(table) <= (
        MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    ):
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, key, how, keys_df)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join skewed ``rows`` to a ``table`` with few rows per key, salting the hot keys.

    One pass over the join key finds at most ``1 / HOT_KEY_MIN_SHARE`` hot keys; pass ``keys_df`` if it
    is a cheaper source of that column than ``rows``. The salt is derived from the input partition ID,
    so it is stable across task retries. Matching ``table`` rows are replicated to every salt bucket.
    """
    num_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if rows.isStreaming:
        is_hot_key = F.lit(True)
        num_buckets = min(num_buckets, STREAM_SALT_BUCKETS)
    else:
        is_hot_key = F.xxhash64(key).isin(
            hot_fingerprints(rows if keys_df is None else keys_df, key)
        )
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot_key, F.spark_partition_id() % num_buckets).otherwise(0)
    )
    replicated_df = table.withColumn(
        "_salt",
        F.explode(
            F.sequence(F.lit(0), F.when(is_hot_key, num_buckets - 1).otherwise(0))
        ),
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def hot_fingerprints(rows: DataFrame, key: str) -> list[int]:
    """Return the ``xxhash64`` of each key with at least ``HOT_KEY_MIN_SHARE`` of the rows. May include false positives."""
    key_hashes = coalesce_for_sketches(rows).select(
        F.xxhash64(key).alias("fingerprint")
    )
    return key_hashes.freqItems(["fingerprint"], HOT_KEY_MIN_SHARE).first()[0]


def measure_size_bytes(table: DataFrame) -> int:
    """Scan a table to estimate its uncompressed size, which can be many times its size on disk."""
    row_bytes = sum(
        _value_bytes(F.col(field.name), field.dataType) for field in table.schema
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(0),
        )
    if isinstance(kind, (StringType, BinaryType, ArrayType, MapType)):
        return (
            F.coalesce(F.octet_length(value.cast("string")), F.lit(0))
            + _BYTES_PER_FIELD
        )
    return F.lit(_BYTES_PER_FIELD)
