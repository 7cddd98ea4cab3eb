"""Descriptive statistics for exploring how features relate to late payment before fitting a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.feature_sets import CATEGORIES
from loanrisk.functions.columns import explode_records, alias_columns
from loanrisk.functions.status import (
    LATE,
    STATUS,
    is_history,
    is_late,
    is_open,
    outcome,
)
from loanrisk.functions.values import is_finite, issue_year
from loanrisk.operators.changes import VERSION_COLUMNS, get_latest_records
from loanrisk.operators.cleaning import parse_feature
from loanrisk.operators.cohorts import combine_cohorts
from loanrisk.operators.frames import coalesce_for_sketches
from loanrisk.operators.quantiles import approximate_quantiles, exact_medians
from loanrisk.operators.running import running_totals

_CELL_SCHEMA = (
    "struct<column_name: string, stored_type: string, number: double, length: int>"
)


def summarize_by_zip(loans: DataFrame) -> DataFrame:
    """Return loan and member counts, the historical late rate and the median debt-to-income ratio per zip prefix."""
    loans_with_zip = (
        combine_cohorts(loans)
        .withColumns(
            {"zip_prefix": parse_feature("zip_code"), "dti": parse_feature("dti")}
        )
        .where(F.isnotnull("zip_prefix"))
    )
    n_history = F.count_if(is_history())
    n_late = F.count_if(outcome() == LATE)
    counts = loans_with_zip.groupBy("zip_prefix").agg(
        n_history.alias("n_history"),
        F.count_if(is_open()).alias("n_open"),
        n_late.alias("n_late"),
        F.try_divide(n_late, n_history).alias("late_rate"),
        F.count_distinct("member_id").alias("n_members"),
    )
    medians = exact_medians(loans_with_zip, ["zip_prefix"], "dti").withColumnRenamed(
        "median", "median_dti"
    )
    return counts.join(medians, "zip_prefix", "left")


def summarize_by_vintage(loans: DataFrame) -> DataFrame:
    """Return loan counts, the share of loans that have ended and their late rate per issue year and term."""
    n_history = F.count_if(is_history())
    n_late = F.count_if(outcome() == LATE)
    return (
        combine_cohorts(loans)
        .groupBy(
            issue_year("issue_d").alias("issue_year"),
            parse_feature("term").alias("term_months"),
        )
        .agg(
            n_history.alias("n_history"),
            F.count_if(is_open()).alias("n_open"),
            n_late.alias("n_late"),
            (n_history / F.count("*")).alias("share_ended"),
            F.try_divide(n_late, n_history).alias("late_rate"),
        )
    )


def count_status_transitions(loans: DataFrame, feed: DataFrame) -> DataFrame:
    """Count loan rows by status before and after the change feed. Loans with no feed record keep their status."""
    before_df = loans.groupBy("id", F.col(STATUS).alias("from_status")).agg(
        F.count("*").alias("n")
    )
    after_df = get_latest_records(feed.select("id", *VERSION_COLUMNS, STATUS))
    to_status = (
        F.when(F.isnull("record_id"), F.col("from_status"))
        .otherwise(F.col(STATUS))
        .alias("to_status")
    )
    transitions = (
        before_df.join(after_df, "id", "left")
        .groupBy("from_status", to_status)
        .agg(F.sum("n").alias("n"))
    )
    return transitions.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("from_status"))
    )


def drift(df: DataFrame, in_first_group: Column, features: Sequence[str]) -> DataFrame:
    """Measure the distribution drift of each feature between two groups of rows.

    Uses the exact Kolmogorov-Smirnov distance for numeric features and the total variation distance
    for categorical features. The result is null if either group is empty.
    """
    value_counts = (
        df.withColumn("in_first", in_first_group)
        .unpivot("in_first", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.count_if("in_first").alias("first"),
            F.count_if(~F.col("in_first")).alias("second"),
        )
    )

    def abs_share_diff(prefix: str) -> Column:
        return F.abs(
            F.try_divide(f"{prefix}first", "total_first")
            - F.try_divide(f"{prefix}second", "total_second")
        )

    distance = F.when(
        F.col("feature").isin(*CATEGORIES), F.sum(abs_share_diff("")) / 2
    ).otherwise(F.max(abs_share_diff("running_")))
    cumulative_counts = running_totals(
        value_counts, ["feature"], F.col("value"), ["first", "second"]
    )
    return cumulative_counts.groupBy("feature").agg(distance.alias("drift"))


def summarize_features(
    df: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each feature per group."""
    return (
        df.unpivot(group_col, list(features), "feature", "value")
        .groupBy(group_col, "feature")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return row and non-null counts, the finite numeric range and total string length per file and column.

    The first column must hold the file name; the rest must be string or numeric.
    """
    dtypes = df.dtypes[1:]
    cell_structs = [
        F.struct(
            F.lit(name),
            F.lit(dtype),
            (
                F.lit(None)
                if dtype == "string"
                else F.col(f"value_{index}").cast("double")
            ),
            F.length(f"value_{index}") if dtype == "string" else F.lit(None),
        ).cast(_CELL_SCHEMA)
        for index, (name, dtype) in enumerate(dtypes)
    ]
    finite_value = F.when(is_finite("number"), F.col("number"))
    return (
        df.toDF("file_name", *(f"value_{index}" for index in range(len(dtypes))))
        .select(
            "file_name", F.inline(F.array(*cell_structs).cast(f"array<{_CELL_SCHEMA}>"))
        )
        .groupBy("file_name", "column_name", "stored_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(F.coalesce("number", "length")).alias("n_values"),
            F.min(finite_value).alias("min_number"),
            F.max(finite_value).alias("max_number"),
            F.sum("length").alias("n_chars"),
        )
    )


def estimate_bin_edges(
    df: DataFrame, features: Sequence[str], num_bins: int
) -> DataFrame:
    """Estimate the inner edges of equal-frequency bins for each feature in a single pass."""
    probabilities = [edge / num_bins for edge in range(1, num_bins)]
    quantiles_df = coalesce_for_sketches(df).agg(
        F.count("*").alias("n_rows"),
        *(approximate_quantiles(name, probabilities).alias(name) for name in features),
    )
    return (
        quantiles_df.select(
            "n_rows",
            explode_records(
                {"feature": name, "edges": F.col(name)} for name in features
            ),
        )
        .select(
            "feature", F.posexplode("edges").alias("position", "edge_value"), "n_rows"
        )
        .select(
            "feature", (F.col("position") + 1).alias("edge"), "edge_value", "n_rows"
        )
    )


def find_best_cutoffs(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Find the cutoff for each feature that splits late from non-late rows with the lowest Gini impurity.

    Every distinct value is evaluated, and ties resolve to the lowest. Constant features are omitted.
    """
    value_counts = (
        examples.unpivot("label", list(features), "feature", "cutoff")
        .groupBy("feature", "cutoff")
        .agg(F.count("*").alias("n"), F.count_if(is_late()).alias("n_late"))
    )
    split_counts = {
        "n_left": F.col("running_n"),
        "n_left_late": F.col("running_n_late"),
        "n_right": F.col("total_n") - F.col("running_n"),
        "n_right_late": F.col("total_n_late") - F.col("running_n_late"),
    }
    candidates = (
        running_totals(value_counts, ["feature"], F.col("cutoff"), ["n", "n_late"])
        .select("feature", "cutoff", *alias_columns(split_counts))
        .where(F.col("n_right") > 0)
    )
    # Use a single fraction so that floating-point rounding does not break ties between equally good cutoffs.
    left, left_late, right, right_late = (
        F.col(name).cast("double") for name in split_counts
    )
    numerator = (
        left_late * (left - left_late) * right
        + right_late * (right - right_late) * left
    )
    gini = (2 * (numerator / (left * right)) / (left + right)).alias("gini")
    best_splits = candidates.groupBy("feature").agg(
        F.min(F.struct(gini, "cutoff", *split_counts)).alias("best")
    )
    return best_splits.select(
        "feature", *(f"best.{name}" for name in ("cutoff", "gini", *split_counts))
    )
