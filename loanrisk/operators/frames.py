"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanrisk.functions.columns import prevent_inlining

MAX_SKETCHES = 8192


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def coalesce_for_sketches(rows: DataFrame) -> DataFrame:
    """Coalesce to at most ``MAX_SKETCHES`` partitions, without a shuffle.

    Each partition produces a sketch and a single task merges them, so the partition count must stay bounded.
    """
    return rows.coalesce(MAX_SKETCHES)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame to executor memory and disk, and unpersist it when the block exits."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as parsed numbers, without predicate pushdown.

    A plain ``where`` would be pushed towards the scan, which cannot use it, and the columns would be recomputed there.
    """
    return (
        rows.withColumn("_passes", prevent_inlining(condition))
        .where("_passes")
        .drop("_passes")
    )
