"""Jobs that profile the loans and their features without fitting a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.feature_sets import CATEGORIES, DEFAULT_BINS, MIXED20, NUMERIC13
from loanrisk.functions.split import TRAIN, split_by_id
from loanrisk.functions.status import (
    OPEN,
    REPAID_LABEL,
    STATUS,
    is_late,
    is_open,
    outcome_token,
)
from loanrisk.operators import profiles
from loanrisk.operators.categories import compute_late_rates
from loanrisk.operators.correlations import compute_correlations
from loanrisk.operators.features import filter_complete_rows, encode, has_features
from loanrisk.operators.frames import filter_without_pushdown
from loanrisk.operators.vocabulary import Vocabulary
from loanrisk.plans.features import features_mixed20, features_numeric13
from loanrisk.sources.tables import read_feed, read_loans


def late_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate per category value to identify predictive categorical features."""
    return compute_late_rates(read_loans(spark, data_dir))


def late_rate_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate, open loan count, member count and median debt-to-income ratio per zip prefix."""
    return profiles.summarize_by_zip(read_loans(spark, data_dir))


def late_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate and the share of loans with a known outcome, by issue year and term."""
    return profiles.summarize_by_vintage(read_loans(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions since the loan snapshot, showing how often loans labelled late recover."""
    return profiles.count_status_transitions(
        read_loans(spark, data_dir), read_feed(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between open and historical loans, on a scale from 0 to 1."""
    loans = read_loans(spark, data_dir)
    open_or_labelled = loans.where(is_open() | (outcome_token() != ""))
    encoded = encode(
        open_or_labelled,
        Vocabulary.learn(loans, CATEGORIES),
        MIXED20.features,
        keep=[STATUS],
    )
    return profiles.drift(
        filter_complete_rows(encoded, MIXED20), is_open(), MIXED20.features
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature summary statistics for repaid, late and open loans to reveal signal and drift."""
    loans = read_loans(spark, data_dir)
    vocabulary = Vocabulary.learn(loans, CATEGORIES)
    loan_group = (
        F.when(is_open(), OPEN)
        .when(is_late(), "late")
        .when(F.col("label") == REPAID_LABEL, "repaid")
    )
    encoded = encode(
        vocabulary.with_label(loans),
        vocabulary,
        MIXED20.features,
        [loan_group.alias("loan_group")],
    )
    valid_df = filter_without_pushdown(
        encoded, F.isnotnull("loan_group") & has_features(MIXED20)
    )
    return profiles.summarize_features(valid_df, "loan_group", MIXED20.features)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations among the 20 features and the late flag to find redundant features."""
    features = features_mixed20(spark, data_dir)
    return compute_correlations(
        features.select(*MIXED20.features, is_late().cast("double").alias("late"))
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 32 quantile bins per numeric feature, matching the split granularity of the tree models."""
    return profiles.estimate_bin_edges(
        features_numeric13(spark, data_dir), NUMERIC13.features, DEFAULT_BINS
    )


def best_single_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best decision stump for each numeric feature, as a baseline for the tree models."""
    train_df = features_numeric13(spark, data_dir).where(split_by_id() == TRAIN)
    return profiles.find_best_cutoffs(train_df, NUMERIC13.features)
