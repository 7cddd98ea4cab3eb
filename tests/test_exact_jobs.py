"""Every job with an exact result equals its SQL definition, on real, odd and empty tables."""

import pytest

from loanrisk.plans import (
    categories,
    categories_sql,
    cleaning,
    cleaning_sql,
    cohorts,
    cohorts_sql,
    features,
    features_sql,
    profiles,
    profiles_sql,
    refresh,
    refresh_sql,
    scorecards,
    scorecards_sql,
)
from loanrisk.runtime.session import run_concurrently
from loanrisk.streaming import ingest, monitors, monitors_sql
from tests.support import assert_matches_sql, plan_of

REFERENCE_SQL_BY_JOB = {
    cohorts.status_audit: cohorts_sql.STATUS_AUDIT,
    cohorts.class_distribution: cohorts_sql.CLASS_DISTRIBUTION,
    cohorts.history_outcomes: cohorts_sql.HISTORY_OUTCOMES,
    cohorts.renamed_cohorts: cohorts_sql.RENAMED_COHORTS,
    cleaning.parse_numbers: cleaning_sql.PARSE_NUMBERS,
    cleaning.parse_zip_and_term: cleaning_sql.PARSE_ZIP_AND_TERM,
    cleaning.complete_cases: cleaning_sql.COMPLETE_CASES,
    cleaning.rejected_loans: cleaning_sql.REJECTED_LOANS,
    cleaning.cleaning_loss_by_column: cleaning_sql.CLEANING_LOSS_BY_COLUMN,
    cleaning.row_funnel: cleaning_sql.ROW_FUNNEL,
    categories.token_spellings: categories_sql.TOKEN_SPELLINGS,
    categories.category_vocabulary: categories_sql.CATEGORY_VOCABULARY,
    categories.category_cardinality: categories_sql.CATEGORY_CARDINALITY,
    categories.encode_categories: categories_sql.ENCODE_CATEGORIES,
    categories.unseen_categories: categories_sql.UNSEEN_CATEGORIES,
    categories.title_vocabulary: categories_sql.TITLE_VOCABULARY,
    categories.encode_titles: categories_sql.ENCODE_TITLES,
    features.features_core4: features_sql.FEATURES_CORE4,
    features.features_numeric13: features_sql.FEATURES_NUMERIC13,
    features.features_mixed20: features_sql.FEATURES_MIXED20,
    features.features_open_loans: features_sql.FEATURES_OPEN_LOANS,
    features.feature_slots: features_sql.FEATURE_SLOTS,
    features.train_test_split: features_sql.TRAIN_TEST_SPLIT,
    features.training_tables_publish: features_sql.TRAINING_TABLE_BALANCE,
    profiles.late_rate_by_category: profiles_sql.LATE_RATE_BY_CATEGORY,
    profiles.late_rate_by_zip: profiles_sql.LATE_RATE_BY_ZIP,
    profiles.late_rate_by_vintage: profiles_sql.LATE_RATE_BY_VINTAGE,
    profiles.status_transitions: profiles_sql.STATUS_TRANSITIONS,
    profiles.feature_drift: profiles_sql.FEATURE_DRIFT,
    profiles.feature_profile: profiles_sql.FEATURE_PROFILE,
    profiles.best_single_cutoffs: profiles_sql.BEST_SINGLE_CUTOFFS,
    scorecards.score_outcome_pairs: scorecards_sql.SCORE_OUTCOME_PAIRS,
    scorecards.threshold_metrics: scorecards_sql.THRESHOLD_METRICS,
    scorecards.approx_threshold_curve: scorecards_sql.HUNDRED_POINT_CURVES,
    scorecards.curve_areas: scorecards_sql.CURVE_AREAS,
    scorecards.best_f1_threshold: scorecards_sql.BEST_F1_THRESHOLD,
    scorecards.predicted_class_metrics: scorecards_sql.PREDICTED_CLASS_METRICS,
    scorecards.metrics_by_grade: scorecards_sql.METRICS_BY_GRADE,
    scorecards.scorecard_forecast: scorecards_sql.SCORECARD_FORECAST,
    refresh.loan_book_upsert: refresh_sql.MERGED_BOOK,
    refresh.vocabulary_extend: refresh_sql.EXTENDED_VOCABULARY,
    refresh.features_refresh: refresh_sql.REFRESHED_FEATURES,
    ingest.stream_book_upsert: refresh_sql.MERGED_BOOK,
    monitors.stream_class_distribution: monitors_sql.LIVE_CLASS_DISTRIBUTION,
    monitors.stream_daily_funnel: monitors_sql.DAILY_FUNNEL,
    monitors.stream_unseen_categories: monitors_sql.UNKNOWN_FEED_CATEGORIES,
    monitors.stream_scorecard_confusion: monitors_sql.LIVE_SCORECARD_CONFUSION,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_equals_its_sql(spark, small_dir, odd_dir, empty_dir, job):
    def checked(data_dir):
        result = job(spark, data_dir)
        assert_matches_sql(result, REFERENCE_SQL_BY_JOB[job], data_dir)
        return result

    for plan in map(
        plan_of, run_concurrently(spark, checked, [small_dir, odd_dir, empty_dir])
    ):
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
