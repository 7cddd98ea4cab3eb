"""Jobs that parse raw loan columns and report the rows dropped during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.feature_sets import FEATURE_SETS, NUMERIC13
from loanrisk.operators import cleaning
from loanrisk.operators.cleaning import parse_feature
from loanrisk.operators.frames import union_all
from loanrisk.sources.store import Store
from loanrisk.sources.tables import read_loans


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 13 numeric columns of every loan. Invalid and non-finite values become null."""
    parsed_columns = (parse_feature(name).alias(name) for name in NUMERIC13.features)
    return read_loans(spark, data_dir).select("id", *parsed_columns)


def parse_zip_and_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every loan's masked zip code and term as numbers. Invalid values become null."""
    return read_loans(spark, data_dir).select(
        "id",
        parse_feature("zip_code").alias("zip_prefix"),
        parse_feature("term").alias("term_months"),
    )


def complete_cases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each feature set's raw columns for the historical loans with no nulls in those columns."""
    loans = read_loans(spark, data_dir)
    tables = {
        feature_set.name: cleaning.select_complete_history(loans, feature_set)
        for feature_set in FEATURE_SETS
    }
    published = Store(spark, output).publish(**tables)
    return union_all(
        published.read(name).select(F.lit(name).alias("feature_set"), "id", "outcome")
        for name in tables
    )


def rejected_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the loans rejected by cleaning to ``quarantine``, listing their missing and unparsable columns."""
    published = Store(spark, output).publish(
        quarantine=cleaning.get_rejected_loans(read_loans(spark, data_dir))
    )
    return published.read("quarantine").select(
        "id", "cohort", "missing_columns", "unparsable_columns"
    )


def cleaning_loss_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors per column, including the rows rejected solely because of that column."""
    return cleaning.count_errors_by_column(read_loans(spark, data_dir))


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after the status filters and after cleaning each feature set."""
    return cleaning.count_funnel(read_loans(spark, data_dir))
