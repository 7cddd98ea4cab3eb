"""Exact pairwise Pearson and Spearman correlations."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.frames import create_small_df
from loanrisk.operators.joins import lookup_join
from loanrisk.operators.running import running_totals
from loanrisk.runtime.workspace import materialize


def compute_correlations(df: DataFrame) -> DataFrame:
    """Correlate each pair of columns, which must hold finite doubles. Null if either has fewer than two distinct values."""
    columns = df.columns
    indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    n_rows = indexed.count()
    pearson = _compute_pearson(indexed.select(columns))
    spearman = _compute_pearson(_compute_average_ranks(indexed, columns))
    pairs = [
        (columns[i], columns[j], n_rows, pearson.get((i, j)), spearman.get((i, j)))
        for i, j in _column_index_pairs(len(columns))
    ]
    schema = "feature_a string, feature_b string, n_rows bigint, pearson double, spearman double"
    return create_small_df(df.sparkSession, pairs, schema)


def _column_index_pairs(n_columns: int) -> list[tuple[int, int]]:
    return list(combinations(range(n_columns), 2))


def _compute_average_ranks(indexed: DataFrame, columns: list[str]) -> DataFrame:
    """Rank the values in each column, assigning ties their average rank. Only distinct values are sorted."""
    unpivoted = indexed.select(
        "_row", F.posexplode(F.array(*columns)).alias("slot", "value")
    )
    counts = running_totals(
        materialize(unpivoted.groupBy("slot", "value").count()),
        ["slot"],
        F.col("value"),
        ["count"],
    )
    join_key = F.struct("slot", "value").alias("cell")
    ranks = materialize(
        counts.select(join_key, F.expr("running_count - (count - 1) / 2").alias("rank"))
    )
    ranks_by_row = lookup_join(
        unpivoted.select("_row", join_key), ranks, "cell"
    ).groupBy("_row")
    pivot_aggs = (
        F.max(F.when(F.col("cell.slot") == index, F.col("rank"))).alias(name)
        for index, name in enumerate(columns)
    )
    return materialize(ranks_by_row.agg(*pivot_aggs).drop("_row"))


def _compute_pearson(df: DataFrame) -> dict[tuple[int, int], float]:
    """Return the Pearson correlation of each pair of non-constant columns, keyed by column indices."""
    bounds = df.agg(*(F.array(F.min(name), F.max(name)) for name in df.columns)).first()
    has_variance = [min_value != max_value for min_value, max_value in bounds]
    if not any(has_variance):
        return {}
    # Scaling by a power of two is lossless and prevents products of extreme values from overflowing.
    scales = [
        math.ldexp(0.5, math.frexp(max(-min_value, max_value))[1])
        for min_value, max_value in bounds
    ]
    scaled = [F.col(name) / scale for name, scale in zip(df.columns, scales)]
    means = df.agg(*map(F.avg, scaled)).first()
    centred = df.select(
        F.array(*(value - mean for value, mean in zip(scaled, means))).alias("others")
    )
    by_column = centred.select(
        "others", F.posexplode("others").alias("slot", "one")
    ).groupBy("slot")
    product_sums = dict(
        by_column.agg(
            F.array(*(F.sum(F.expr(f"one * others[{j}]")) for j in range(len(scaled))))
        ).collect()
    )
    pairs = [
        (i, j)
        for i, j in _column_index_pairs(len(scaled))
        if has_variance[i] and has_variance[j]
    ]
    return {
        (i, j): product_sums[i][j] / math.sqrt(product_sums[i][i] * product_sums[j][j])
        for i, j in pairs
    }
