"""Exact and approximate quantiles of columns that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.running import running_totals

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def approximate_quantiles(column: str, probabilities: Sequence[float]) -> Column:
    """Build an aggregate that returns the column's approximate quantile at each probability."""
    return F.percentile_approx(column, list(probabilities), SKETCH_ACCURACY)


def exact_medians(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` per group, ignoring nulls. Groups with only nulls are omitted."""
    value_counts = (
        df.where(F.isnotnull(column))
        .groupBy(*group_cols, column)
        .agg(F.count("*").alias("n"))
    )
    upper_bound = 2 * F.col("running_n")
    lower_bound = 2 * (F.col("running_n") - F.col("n"))
    is_middle_value = F.col("total_n").between(lower_bound, upper_bound)
    middle_values = running_totals(
        value_counts, group_cols, F.col(column), ["n"]
    ).where(is_middle_value)
    return middle_values.groupBy(*group_cols).agg(F.avg(column).alias("median"))
