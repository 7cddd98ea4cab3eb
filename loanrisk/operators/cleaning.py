"""Feature validation and data quality reports on rejected loans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.feature_sets import (
    CATEGORIES,
    CORE4,
    FEATURE_SETS,
    MIXED20,
    NUMERIC13,
    FeatureSet,
    get_distinct_features,
)
from loanrisk.functions.columns import concat_matching_names, all_not_null
from loanrisk.functions.status import HISTORY, OPEN, is_history, outcome_token
from loanrisk.functions.values import number, term_months, zip_prefix
from loanrisk.operators.cohorts import combine_cohorts, history, with_readable_names
from loanrisk.operators.frames import create_small_df, filter_without_pushdown
from loanrisk.schema import source_column

# Cleaning stages, from least to most restrictive
STAGES = ("raw", HISTORY, CORE4.name, NUMERIC13.name, MIXED20.name)

_FEATURE_PARSERS = {"zip_code": zip_prefix, "term": term_months}


def parse_feature(feature: str) -> Column:
    """Parse a feature from its raw column, returning null if it is unusable. Categorical features remain strings."""
    parser = F.col if feature in CATEGORIES else _FEATURE_PARSERS.get(feature, number)
    return parser(source_column(feature))


def with_usability_flags(
    loans: DataFrame, feature_sets: Sequence[FeatureSet] = FEATURE_SETS
) -> DataFrame:
    """Add a boolean column named after each feature set, true if the raw row has all of its features."""
    flags = {
        fs.name: all_not_null(f"parsed_{feature}" for feature in fs.features)
        for fs in feature_sets
    }
    return _with_checks(loans, get_distinct_features(feature_sets), flags)


def _with_checks(
    loans: DataFrame, features: Iterable[str], checks: dict[str, Column]
) -> DataFrame:
    """Add the ``checks`` columns, which can reference each parsed feature as ``parsed_<feature>``."""
    parsed_columns = {
        f"parsed_{feature}": parse_feature(feature) for feature in features
    }
    return loans.withColumns(parsed_columns).withColumns(checks).drop(*parsed_columns)


def select_complete_history(loans: DataFrame, feature_set: FeatureSet) -> DataFrame:
    """Select a feature set's unparsed columns from historical loans, dropping rows with nulls. NaN is not null."""
    selected = with_readable_names(history(loans)).select(
        "id", "outcome", *feature_set.features
    )
    return selected.where(all_not_null(feature_set.features))


def with_stage_flags(loans: DataFrame) -> DataFrame:
    """Add a boolean column named after each of the ``STAGES``, true if the raw row reaches that stage."""
    has_label = outcome_token() != ""
    feature_set_flags = {fs.name: has_label & F.col(fs.name) for fs in FEATURE_SETS}
    return with_usability_flags(loans).withColumns(
        {"raw": F.lit(True), HISTORY: is_history(), **feature_set_flags}
    )


def count_funnel(loans: DataFrame) -> DataFrame:
    """Count the rows (``n``) that reach each cleaning ``stage`` in a single pass."""
    counts = with_stage_flags(loans).agg(
        *(F.count_if(stage).alias(stage) for stage in STAGES)
    )
    return counts.unpivot([], None, "stage", "n")


def with_validation_errors(
    loans: DataFrame, feature_set: FeatureSet = MIXED20
) -> DataFrame:
    """Add ``missing_columns`` and ``unparsable_columns``, each a comma-separated list."""
    numeric_sources = {
        feature: source_column(feature)
        for feature in feature_set.features
        if feature not in CATEGORIES
    }
    missing = {source: f"{source} IS NULL" for source in feature_set.sources}
    unparsable = {
        source: f"{source} IS NOT NULL AND parsed_{feature} IS NULL"
        for feature, source in numeric_sources.items()
    }
    errors = {
        "missing_columns": concat_matching_names(missing),
        "unparsable_columns": concat_matching_names(unparsable),
    }
    return _with_checks(loans, numeric_sources, errors)


def get_rejected_loans(
    loans: DataFrame, feature_set: FeatureSet = MIXED20
) -> DataFrame:
    """Return the raw historical and open rows that fail validation, with their cohort and invalid columns."""
    validated = with_validation_errors(combine_cohorts(loans), feature_set)
    return filter_without_pushdown(
        validated, F.concat("missing_columns", "unparsable_columns") != ""
    )


def count_errors_by_column(
    loans: DataFrame, feature_set: FeatureSet = MIXED20
) -> DataFrame:
    """Count, per cohort and source column, the rows where it is missing, unparsable, or the only invalid column.

    Rows are pre-aggregated by error combination, so only the distinct combinations are exploded
    into one row per source column.
    """
    combinations = (
        with_validation_errors(combine_cohorts(loans), feature_set)
        .groupBy("cohort", "missing_columns", "unparsable_columns")
        .agg(F.count("*").alias("n"))
    )
    placeholders = [(cohort, "", "", 0) for cohort in (HISTORY, OPEN)]
    combinations = combinations.union(
        create_small_df(loans.sparkSession, placeholders, combinations.schema)
    )

    column = F.col("column_name")
    conditions = {
        "n_rows": F.lit(True),
        "n_missing": F.find_in_set(column, "missing_columns") > 0,
        "n_unparsable": F.find_in_set(column, "unparsable_columns") > 0,
        "n_sole_cause": F.concat("missing_columns", "unparsable_columns") == column,
    }
    return (
        combinations.withColumn(
            "column_name", F.explode(F.lit(list(feature_set.sources)))
        )
        .groupBy("cohort", "column_name")
        .agg(
            *(
                F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
