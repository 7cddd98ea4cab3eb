"""Cohort selection: historical loans, which have an outcome, and open loans, which do not have one yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.status import STATUS, cohort, is_history, is_open, outcome
from loanrisk.schema import READABLE_NAMES


def history(loans: DataFrame) -> DataFrame:
    """Return historical loans with an ``outcome`` column in addition to the raw status."""
    return loans.where(is_history()).withColumn("outcome", outcome())


def get_recoded_history(loans: DataFrame) -> DataFrame:
    """Return historical loans with the raw status replaced by the outcome."""
    return loans.where(is_history()).withColumn(STATUS, outcome())


def get_open_loans(loans: DataFrame) -> DataFrame:
    """Return the loans that are still being repaid."""
    return loans.where(is_open())


def combine_cohorts(loans: DataFrame) -> DataFrame:
    """Return both historical and open loans, tagged with a ``cohort`` column."""
    return loans.where(is_open() | is_history()).withColumn("cohort", cohort())


def with_readable_names(loans: DataFrame) -> DataFrame:
    """Rename abbreviated columns to their full names. Missing columns are ignored."""
    return loans.withColumnsRenamed(READABLE_NAMES)


def count_classes(loans: DataFrame) -> DataFrame:
    """Count the historical rows (``n``) per outcome."""
    return get_recoded_history(loans).groupBy(STATUS).agg(F.count("*").alias("n"))


def audit_statuses(loans: DataFrame) -> DataFrame:
    """Return each raw status with the cohort and outcome it maps to, its row count and its distinct loan count."""
    counts = loans.groupBy(STATUS).agg(
        F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_loans")
    )
    return counts.select(
        STATUS,
        cohort().alias("cohort"),
        outcome().alias("outcome"),
        "n_rows",
        "n_loans",
    )
